"""Detect licence notices by sentence matching (German, Manabe and Inoue, 2010), in a single projection.

Each text is split into sentences. Those containing legal keywords are normalised and replaced by the ids of known
licence sentences, or by ``unknown``. Rules are then applied in order to match sequences of ids.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import with_non_inlined_column
from tabwright.llm.licence_catalogue import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    HEADER_SENTENCE_IDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

# Notices are often line-wrapped, so a blank line ends a sentence but a single newline does not. Nor does the dot in "v. 2.0".
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*\n"
NOT_NEGATED_PATTERN = "(?<!not |never |no longer |n t |not be |not been )"
UNKNOWN = "unknown"


def _contains_legal_keywords(text: Column, keywords: Sequence[str]) -> Column:
    has_keyword = F.lit(False)
    for keyword in keywords:
        has_keyword |= text.contains(keyword)
    return has_keyword


def _normalise_sentence(sentence: Column) -> Column:
    return F.replace(
        F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "),
        F.lit("licenc"),
        F.lit("licens"),
    )


def _extract_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the pattern ids matching a normalised sentence, in text order. Headers without full stops match several."""
    matches = [
        F.struct(
            F.regexp_instr(
                sentence, F.lit(rf"\b{NOT_NEGATED_PATTERN}{pattern}\b")
            ).alias("at"),
            F.lit(sentence_id).alias("name"),
        )
        for sentence_id, pattern in patterns.items()
    ]
    return F.sort_array(F.filter(F.array(*matches), lambda match: match["at"] > 0))[
        "name"
    ]


def _sequence_pattern(sentence_ids: Sequence[str]) -> str:
    return "".join(
        f"(?:<{re.escape(sentence_id.rstrip('?'))}>){'?' * sentence_id.endswith('?')}"
        for sentence_id in sentence_ids
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """Return the indices of the matching rules, in text order. Each rule consumes the sequence it matches."""
    header_pattern = f"(?:{_sequence_pattern(HEADER_SENTENCE_IDS)})?"
    replacements = [
        F.struct(
            F.lit(header_pattern + _sequence_pattern(rule.sentences)).alias("run"),
            F.lit(f"[{index}]").alias("mark"),
        )
        for index, rule in enumerate(rules)
    ]
    joined_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    replaced = F.aggregate(
        F.array(*replacements),
        joined_ids,
        lambda acc, x: F.regexp_replace(acc, x["run"], x["mark"]),
    )
    rule_indices = F.regexp_extract_all(replaced, F.lit(r"\[(\d+)\]")).cast(
        "array<int>"
    )
    return F.when(
        F.exists(sentence_ids, lambda sentence_id: sentence_id != UNKNOWN), rule_indices
    ).otherwise(F.array())


def scan_licences(
    docs: DataFrame,
    patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Detect the licences declared anywhere in each row's ``text``, without a shuffle.

    Returns ``doc_id``; ``licences``, deduplicated and in text order; the most restrictive ``category`` among them, or
    null; ``sentence_ids``, the known sentences found; and ``n_unknown_sentences``, which contain legal keywords but
    match no pattern. A negation such as "not licensed under" counts as unknown. A null or empty text has no licences.
    Duplicate rows and null ids each produce a row, other columns are ignored, and empty input returns no rows.
    """

    def default_to_unknown(ids: Column) -> Column:
        return F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN)))

    def lookup_rule_values(values: list) -> Column:
        return F.transform(
            "claimed", lambda rule_index: F.get(F.lit(values), rule_index)
        )

    legal_sentences = F.filter(
        F.split("text", SENTENCE_END_PATTERN),
        lambda sentence: _contains_legal_keywords(sentence, keywords),
    )
    ids_per_sentence = F.transform(
        F.transform(legal_sentences, _normalise_sentence),
        lambda sentence: _extract_sentence_ids(sentence, patterns),
    )
    sentence_ids = F.when(
        _contains_legal_keywords(F.col("text"), keywords),
        F.flatten(F.transform(ids_per_sentence, default_to_unknown)),
    )

    scanned = with_non_inlined_column(
        docs.select("doc_id", "text"), "text", F.lower("text")
    )
    scanned = with_non_inlined_column(
        scanned, "identifiers", sentence_ids.otherwise(F.array())
    ).drop("text")
    scanned = with_non_inlined_column(
        scanned, "claimed", _match_rules(F.col("identifiers"), rules)
    )
    max_category_index = F.array_max(
        lookup_rule_values([CATEGORIES.index(rule.category) for rule in rules])
    )
    known_ids = F.array_remove("identifiers", UNKNOWN)
    return scanned.select(
        "doc_id",
        F.array_distinct(lookup_rule_values([rule.licence for rule in rules])).alias(
            "licences"
        ),
        F.get(F.lit(list(CATEGORIES)), max_category_index).alias("category"),
        known_ids.alias("sentence_ids"),
        (F.size("identifiers") - F.size(known_ids))
        .cast("long")
        .alias("n_unknown_sentences"),
    )
