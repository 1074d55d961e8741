"""64-bit hashing of words and word n-grams. Words are delimited by ASCII whitespace."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 19
LONG_WORD_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
GOLDEN, FIRST_MULTIPLIER, SECOND_MULTIPLIER = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def combine_hashes(prefix_hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Hash sequences by combining each prefix hash with the next item."""
    return mix_bits(prefix_hashes * GOLDEN + items)


def encode_utf8(texts: pa.Array, lower: bool = False) -> list[bytes]:
    """Encode texts as UTF-8, treating null as an empty string. ``lower`` lowercases A-Z only."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    return [text.lower() for text in encoded] if lower else encoded


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Words:
    """The concatenated words of several texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def spans(self) -> Iterator[tuple[int, int]]:
        return pairwise(self.bounds.tolist())

    def ngrams(self, max_n: int) -> list[np.ndarray]:
        """Return the n-gram hashes at each position for n from 1 to ``max_n``. N-grams may cross text boundaries."""
        ngram_hashes = [self.hashes]
        for offset in range(1, max_n):
            ngram_hashes.append(
                combine_hashes(ngram_hashes[-1][:-1], self.hashes[offset:])
            )
        return ngram_hashes


def split_words(texts: Sequence[bytes]) -> Words:
    """Split texts into words and hash them eight bytes at a time, without creating a Python object per word."""
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))

    hashes = combine_hashes(
        lengths.astype(np.uint64),
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = combine_hashes(
            hashes[pending],
            uint64_view[starts[pending] + offset]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            joined[starts[index] : starts[index] + lengths[index]]
        )
    return Words(
        data,
        starts,
        hashes,
        np.searchsorted(starts, np.cumsum([1, *(len(text) + 1 for text in texts)])),
    )
