"""Encode text as token ids using a ``tokenizers`` file."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
MAX_CACHE_BYTES = 64 << 20
WORD_BATCH_SIZE = 2000
WHITESPACE_PROBE_TEXT = " It's\ttwo\r\n words,\x0b 12\x0cmore "


class Encoder:
    """Encodes texts without adding special tokens.

    Many tokenizers drop whitespace and never merge across it. For these, each distinct word is encoded once and
    cached, which gives the same ids several times faster. Other tokenizers encode the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = self._whole(WHITESPACE_PROBE_TEXT) == [
            token
            for word in WHITESPACE_PROBE_TEXT.split()
            for token in self._whole(word)
        ]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text, treating null as an empty string."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_word:
            return [
                np.array(self._whole(text), np.uint32) for text in texts.to_pylist()
            ]
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()[1:-1]],
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Common words appear early, so a full cache just stops adding entries."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        batches = (
            uncached_words.slice(start, WORD_BATCH_SIZE)
            for start in range(0, len(uncached_words), WORD_BATCH_SIZE)
        )
        ids = pa.concat_arrays([self._ids, *map(self._word_by_word, batches)])
        if self._words.nbytes + self._ids.nbytes < MAX_CACHE_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _word_by_word(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.array(encoding.word_ids, np.int32), np.arange(len(words) + 1)
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )


@lru_cache(maxsize=1)
def get_shared_encoder(definition: str) -> Encoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return Encoder(definition)
