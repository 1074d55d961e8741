"""Compute per-document text statistics in a single pass, for use by the quality rules and the quality classifier."""

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.tasks import rebatch_by_text_size
from tabwright.llm.words import SLICE_BYTES, encode_utf8, split_words
from tabwright.runtime import ship_library

REPEAT_WINDOW = 5

# Code points are counted by their UTF-8 lead byte. All non-ASCII characters count as letters.
UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
LETTERS = string.ascii_letters.encode() + UTF8_LEAD_BYTES
CHARACTER_CLASSES = {
    "word_chars": bytes(range(0x80)).translate(None, string.whitespace.encode())
    + UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": LETTERS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!",
    "n_stops": b".,;:?",
}
LINE_MEASURES = ("n_lines", "n_dup_lines")
WORD_MEASURES = (
    "n_words",
    "n_lettered_words",
    "n_distinct_words",
    "n_top_word",
    "n_stutters",
    "n_repeat_words",
)
MEASURES = (*WORD_MEASURES, *LINE_MEASURES, *CHARACTER_CLASSES)


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


IS_LETTER = _build_byte_mask(LETTERS)
CHARACTER_CLASS_MASKS = np.array(
    [_build_byte_mask(byte_values) for byte_values in CHARACTER_CLASSES.values()],
    np.int64,
)


def _measure_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _count_words_in_repeated_windows(window_hashes: np.ndarray) -> int:
    sorted_hashes = np.sort(window_hashes)
    duplicates = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicates):
        return 0
    starts = np.flatnonzero(np.isin(window_hashes, duplicates))
    return np.minimum(np.diff(starts), REPEAT_WINDOW).sum() + REPEAT_WINDOW


def _measure_words(
    hashes: np.ndarray, has_letter: np.ndarray, window_hashes: np.ndarray
) -> tuple[int, ...]:
    frequencies = np.unique(hashes, return_counts=True)[1]
    n_consecutive_repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    n_repeat_words = _count_words_in_repeated_windows(window_hashes)
    return (
        len(hashes),
        np.count_nonzero(has_letter),
        len(frequencies),
        frequencies.max(initial=0),
        n_consecutive_repeats,
        n_repeat_words,
    )


def _measure_texts(texts: pa.Array) -> pa.Array:
    rows = []
    for batch in rebatch_by_text_size(
        pa.table({"text": texts}).to_batches(), SLICE_BYTES
    ):
        encoded = encode_utf8(batch["text"])
        words = split_words(encoded)
        window_hashes = words.ngrams(REPEAT_WINDOW)[-1]
        has_letter = np.logical_or.reduceat(IS_LETTER[words.data], words.starts)
        for text, (start, end) in zip(encoded, words.spans()):
            doc_window_hashes = window_hashes[
                start : max(start, end - REPEAT_WINDOW + 1)
            ]
            word_metrics = _measure_words(
                words.hashes[start:end], has_letter[start:end], doc_window_hashes
            )
            char_counts = CHARACTER_CLASS_MASKS @ np.bincount(
                np.frombuffer(text, np.uint8), minlength=256
            )
            rows.append((*word_metrics, *_measure_lines(text), *char_counts.tolist()))
    return pa.StructArray.from_arrays(
        list(np.array(rows, np.int64).reshape(-1, len(MEASURES)).T), MEASURES
    )


def measure_documents(docs: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for each row's ``text``; all are 0 for a null or blank text.

    - ``n_words``, ``n_distinct_words``: total and distinct words. ``n_lettered_words``: words containing a letter.
      ``n_top_word``: occurrences of the most frequent word.
    - ``n_stutters``: words equal to the previous word. ``n_repeat_words``: words inside five-word windows that occur
      more than once, including the first occurrence.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``word_chars``: code points in words, plus a count for each of the other ``CHARACTER_CLASSES``.
    """
    ship_library(docs.sparkSession)
    # Mark the UDF non-deterministic, or the optimizer would inline it into every filter that uses one of its counts.
    measure_udf = F.arrow_udf(
        _measure_texts, ", ".join(f"{name} long" for name in MEASURES)
    ).asNondeterministic()
    return (
        docs.select(*passthrough_cols, measure_udf("text").alias("__counts"))
        .select("*", "__counts.*")
        .drop("__counts")
    )
