"""Encode texts to token ids with the ``tokenizers`` library.

Ids are packed into binary values as little-endian unsigned 32-bit integers. Spark transfers each value
as a single blob, and ``numpy.frombuffer(ids, "<u4")`` reads it without copying.
"""

from __future__ import annotations

import os
import string
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crowdtopics.llm.arrays import (
    MEGABYTE,
    binary_array,
    bytes_and_offsets,
    list_array,
    lengths_to_offsets,
)
from crowdtopics.llm.sharing import share
from crowdtopics.llm.words import hash_strings

ID_TYPE = np.dtype("<u4")
END_ID = 1
DEFAULT_TOKENIZER = "word_bpe_49k.json"
BATCH_BYTES = 3 * MEGABYTE

_MAX_CACHE_BYTES = 48 * MEGABYTE
_N_CACHE_SLOTS = 1 << 23
_WORDS_PER_LINE = 64
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PROBE_TEXT = " Tea's  ready,\n\nsaid\tÉmile. it's. A, b:\r\n12.5 %\x0b東京\x0c(x) "


class _BinaryList:
    """A list of binary values backed by one growable buffer, using far less memory than Python objects."""

    def __init__(self, initial_value: bytes) -> None:
        self._data = bytearray(initial_value)
        self._offsets = array("i", [0, len(initial_value)])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = bytes_and_offsets(values)
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data.data

    def keep(self, n_values: int) -> None:
        del self._offsets[n_values + 1 :], self._data[self._offsets[-1] :]

    def take(self, indices: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(indices)


class TextEncoder:
    """Produces the ids of ``tokenizer.encode(text, add_special_tokens=False)``, followed by ``end_id``.

    A tokenizer that splits on whitespace and discards it encodes each word independently of context.
    In that case ids are cached per word, and only cache misses are tokenized. Any other tokenizer
    is run on full texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int = END_ID,
        max_remembered_bytes: int = _MAX_CACHE_BYTES,
    ):
        self._definition = tokenizer_json
        self._end_id = end_id
        self._max_remembered_bytes = max_remembered_bytes
        # A space is never a word, so it serves as the end-of-text sentinel.
        self._words = _BinaryList(b" ")
        self._word_ids = _BinaryList(np.array(end_id, ID_TYPE).tobytes())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark allocates one core per task, but the library would start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _slots(self) -> np.ndarray:
        """The cache index of the most recently inserted word for each hash slot."""
        return np.zeros(_N_CACHE_SLOTS, np.int32)

    @cached_property
    def largest_id(self) -> int:
        """The largest id that ``encode`` can return."""
        return max(self._end_id, *self._tokenizer.get_vocab().values())

    @cached_property
    def works_word_by_word(self) -> bool:
        """Whether pre-tokenizing a full text gives the same result as pre-tokenizing each word separately."""
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        added_tokens_intact = (
            _split_words(pa.array(added_tokens, pa.string()))[0].to_pylist()
            == added_tokens
        )
        if (
            self._tokenizer.pre_tokenizer is None
            or not added_tokens_intact
            or any(map(str.isalpha, added_tokens))
        ):
            return False
        words, _ = _split_words(pa.array([_PROBE_TEXT]))
        return self._pieces(_PROBE_TEXT) == [
            piece for word in words.to_pylist() for piece in self._pieces(word)
        ]

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize a text into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return [
            piece
            for piece, _ in pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(text) if normalizer else text
            )
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the ``len(texts) + 1`` offsets that delimit them."""
        if self.works_word_by_word:
            words, text_offsets = _split_words(texts)
            cache_indices = np.insert(self._remember(words), text_offsets[1:], 0)
            data, offsets = bytes_and_offsets(self._word_ids.take(cache_indices))
            return (
                data.view(ID_TYPE),
                offsets[text_offsets + np.arange(len(text_offsets))]
                // ID_TYPE.itemsize,
            )
        encodings = (
            self._tokenizer.encode_batch_fast([text.as_py()], add_special_tokens=False)
            for text in texts
        )
        ids = [
            np.array([*encoding.ids, self._end_id], ID_TYPE)
            for (encoding,) in encodings
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index."""
        while (
            self._words.nbytes + self._word_ids.nbytes > self._max_remembered_bytes
            and len(self._words) > 1
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            self._words.keep(len(self._words) // 2)
            self._word_ids.keep(len(self._words))
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        n_cached = len(self._words)
        slots = (hash_strings(distinct_words) % _N_CACHE_SLOTS).view(np.int64)
        cache_indices = np.minimum(self._slots[slots], n_cached - 1)
        # Compare the actual words, so a hash collision causes a cache miss and never a wrong id.
        misses = np.flatnonzero(
            pc.not_equal(
                self._words.take(cache_indices), distinct_words.view(pa.binary())
            )
        )
        self._slots[slots[misses]] = cache_indices[misses] = n_cached + np.arange(
            len(misses)
        )
        new_words = distinct_words.take(misses)
        self._word_ids.extend(self._encode_words(new_words))
        self._words.extend(new_words)
        return cache_indices[dict_encoded.indices.to_numpy()]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's ids as one binary value. Words that need no preprocessing go directly to the model."""
        is_plain = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words)).to_numpy(
            zero_copy_only=False
        )
        is_plain &= self._pieces(string.ascii_lowercase) == [string.ascii_lowercase]
        ids = [
            self._encode_pieces(words.filter(is_plain)),
            self._encode_lines(words.filter(~is_plain)),
        ]
        return pa.concat_arrays(ids).take(
            np.argsort(np.argsort(~is_plain, kind="stable"))
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        ids, offsets = [], [0]
        for tokens in map(
            self._tokenizer.model.tokenize, pieces.to_numpy(zero_copy_only=False)
        ):
            ids += [token.id for token in tokens]
            offsets.append(len(ids))
        return binary_array(
            np.array(ids, ID_TYPE), np.array(offsets) * ID_TYPE.itemsize
        )

    def _encode_lines(self, words: pa.Array) -> pa.Array:
        """Run the full tokenizer on words joined into lines, which is twice as fast as one word at a time."""
        word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
        first_word_indices = np.arange(0, len(words), _WORDS_PER_LINE)
        lines = pc.binary_join(
            list_array(words, np.diff(first_word_indices, append=len(words))), " "
        )
        ids = [np.empty(0, ID_TYPE)]
        token_starts = [np.empty(0, np.int64)]
        for line, line_start in zip(lines.to_pylist(), word_starts[first_word_indices]):
            encoding = self._tokenizer.encode(line, add_special_tokens=False)
            ids.append(np.array(encoding.ids, ID_TYPE))
            token_starts.append(
                line_start
                + np.array([start for start, _ in encoding.offsets], np.int64)
            )
        offsets = np.searchsorted(np.concatenate(token_starts), word_starts)
        return binary_array(np.concatenate(ids), offsets * ID_TYPE.itemsize)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and per-text offsets. A trailing period or comma after a letter becomes a separate word."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    data, offsets = bytes_and_offsets(word_lists.flatten())
    multibyte_indices = np.flatnonzero(np.diff(offsets) > 1)
    split_indices = multibyte_indices[
        _IS_PUNCTUATION[data[offsets[multibyte_indices + 1] - 1]]
    ]
    split_indices = split_indices[_IS_LETTER[data[offsets[split_indices + 1] - 2]]]
    words = binary_array(
        data, np.insert(offsets, split_indices + 1, offsets[split_indices + 1] - 1)
    ).view(pa.string())
    text_offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return words, text_offsets + np.searchsorted(split_indices, text_offsets)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str | None, end_id: int
) -> Broadcast[TextEncoder]:
    """Broadcast a ``TextEncoder`` to the executors. Its size is bounded by the tokenizer's vocabulary.

    Each Python worker reuses its copy, including the word cache, across tasks. If no path is given,
    ``DEFAULT_TOKENIZER`` is loaded from the directory in the TOKENIZER_DIR environment variable.
    """
    if tokenizer_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return share(spark, TextEncoder(path.read_text(encoding="utf-8"), end_id))
