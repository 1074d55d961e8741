"""Small synthetic corpora for the tests."""

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row node kept score size block count words key piece length offset identity carried failure_bits n_words"


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeinorstlü")
    separators = [" "] * 10 + [", ", ". ", ".\n"]
    return "".join(
        f"w{rng.randrange(vocab_size):03}".translate(digit_to_letter)
        + rng.choice(separators)
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One TWO",
    "É é no break either \x00 \x1f \U0001f319\U0001f319",
    "x" * 50_000 + " " + "x" * 50_000 + "y",
    "same line\nsame line\r\nsame line\n \n \n#*$%&|<>",
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit(name)
            for name in [*CONFLICTING_COLUMN_NAMES.split(), "__counts", "dotted.name"]
        }
    )


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
