"""A byte-level BPE tokenizer, loaded from a rank file and applied on the executors."""

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, reduce
from itertools import compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowsieve.errors import InputError
from flowsieve.llm.arrays import GOLDEN_RATIO_64, text_slices

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# The GPT-2 pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPACE_BEFORE_WHITE_SPACE = re.compile(r" \s")
_SPACE_BEFORE_WORD = re.compile(r" (?!\s)")
_REMEMBERED_WORDS = 1 << 20
_LONGEST_REMEMBERED = 64
_KEY_BYTES, _SLOT_BITS = 24, 19
# One mask per word length, padding the key with 0xFF, which never occurs in UTF-8.
_KEY_PADDING_MASKS = np.triu(
    np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)
).view(np.uint64)


def load_encoding(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a ``.tiktoken`` vocabulary, by default ``DEFAULT_RANKS`` in ``TOKENIZER_DIR``."""
    if ranks_file is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"Name a rank file, or set TOKENIZER_DIR to hold {DEFAULT_RANKS}."
            )
        ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        Path(ranks_file).stem,
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _prefix_keys(words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's prefix as a row of integers, and whether it covers the whole word."""
    _, offsets_buffer, data = words.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1, 8 * words.offset)
    padded = data.to_pybytes() + bytes(_KEY_BYTES)
    sizes = np.diff(offsets)
    prefixes = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)[
        offsets[:-1]
    ]
    keys = _KEY_PADDING_MASKS.take(sizes, axis=0, mode="clip")
    keys |= prefixes.view(np.uint64).reshape(keys.shape)
    return keys, sizes <= _KEY_BYTES


class _CachedTokenCounter(dict):
    """A token counter that caches the count for each word.

    The result is exact because a space that precedes a word always starts a new token.
    """

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding = encoding
        self.encode = encoding.encode_ordinary

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        tokens = self.encoding.token_byte_values()
        sizes = np.zeros(self.encoding.n_vocab, np.int64)
        sizes[list(map(self.encoding.encode_single_token, tokens))] = list(
            map(len, tokens)
        )
        return sizes

    @cached_property
    def _recent(self) -> np.ndarray:
        """A direct-mapped cache holding the key and token count of each slot's last short word."""
        return np.zeros((1 << _SLOT_BITS, _KEY_PADDING_MASKS.shape[1] + 1), np.uint64)

    def __missing__(self, word: str) -> int:
        n_tokens = len(self.encode(" " + word))
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED:
            self[word] = n_tokens
        return n_tokens

    def count(self, text: str) -> int:
        is_single_spaced = not _SPACE_BEFORE_WHITE_SPACE.search(text)
        words = iter(
            text.split(" ") if is_single_spaced else _SPACE_BEFORE_WORD.split(text)
        )
        return len(self.encode(next(words))) + sum(map(self.__getitem__, words))

    def count_all(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text like :meth:`count`, batching the word lookups."""
        texts = texts.fill_null("").cast(pa.large_string())
        strings = texts.to_pylist()
        irregular = [
            text.endswith(" ") or _SPACE_BEFORE_WHITE_SPACE.search(text)
            for text in strings
        ]
        needs_fallback = np.array(irregular, bool)
        counts = np.zeros(len(texts), np.int64)
        counts[needs_fallback] = list(map(self.count, compress(strings, irregular)))
        words = pc.split_pattern(texts.filter(~needs_fallback), " ")
        offsets = words.offsets.to_numpy()
        tail_words = pc.list_slice(words, 1).flatten()
        prefix_sums = np.append(0, self._count_occurrences(tail_words).cumsum())
        head_counts = [
            len(self.encode(word))
            for word in words.values.take(offsets[:-1]).to_pylist()
        ]
        counts[~needs_fallback] = (
            np.diff(prefix_sums[offsets - np.arange(len(offsets))]) + head_counts
        )
        return counts

    def _count_occurrences(self, words: pa.LargeStringArray) -> np.ndarray:
        """Count tokens like :meth:`_count_words`, creating no Python objects for recent words."""
        if not len(words):
            return np.zeros(0, np.int64)
        keys, fits_key = _prefix_keys(words)
        hashes = reduce(
            lambda acc, lane: (acc ^ lane) * GOLDEN_RATIO_64, keys.T, np.uint64(0)
        )
        slots = (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)
        *cached_keys, counts = self._recent.take(slots, axis=0).T
        is_hit = reduce(
            np.logical_and, map(np.equal, cached_keys, keys.T), fits_key & (counts > 0)
        )
        misses = words.filter(~is_hit).dictionary_encode()
        counts[~is_hit] = self._count_words(misses.dictionary)[
            misses.indices.to_numpy()
        ]
        insert_rows = np.flatnonzero(fits_key & ~is_hit)
        self._recent[slots[insert_rows]] = np.column_stack(
            [keys[insert_rows], counts[insert_rows]]
        )
        return counts.view(np.int64)

    def _count_words(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each space-prefixed word, encoding all uncached words in one call."""
        strings = words.to_numpy(zero_copy_only=False)
        counts = np.fromiter(map(self.get, strings, repeat(0)), np.int64, len(words))
        if len(misses := np.flatnonzero(counts == 0)):
            tokens = self.encoding.encode_to_numpy(" " + " ".join(strings[misses]))
            sizes = pc.binary_length(words).to_numpy()[misses]
            ends = (
                self._token_bytes[tokens]
                .cumsum()
                .searchsorted((sizes + 1).cumsum(), "right")
            )
            counts[misses] = np.diff(ends, prepend=0)
            if len(self) >= _REMEMBERED_WORDS:
                self.clear()
            cacheable = misses[sizes <= _LONGEST_REMEMBERED]
            self.update(zip(strings[cacheable], counts[cacheable].tolist()))
        return counts


class Tokenizer:
    """Tokenization column functions for one vocabulary. Only the driver needs the rank file."""

    def __init__(self, spark: SparkSession, ranks_file: str | None = None):
        encoding = load_encoding(ranks_file)
        self.end_of_text = encoding.n_vocab
        self._encoding = spark.sparkContext.broadcast(encoding)
        # Workers reuse broadcast values, so the token count cache persists across tasks.
        self._counter = spark.sparkContext.broadcast(_CachedTokenCounter(encoding))

    def count(self, text: Column | str) -> Column:
        """Return the number of tokens in a text, or zero for null."""
        counter = self._counter

        @F.arrow_udf("long")
        def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                counts = [
                    counter.value.count_all(texts[rows]) for rows in text_slices(texts)
                ]
                yield pa.array(np.concatenate(counts) if counts else [], pa.int64())

        return n_tokens(text)

    def encode(self, text: Column | str) -> Column:
        """Return the token ids of a text, or an empty array for null."""
        encoding = self._encoding

        @F.arrow_udf("array<int>")
        def token_ids(texts: pa.Array) -> pa.Array:
            encode = encoding.value.encode_to_numpy
            ids = [encode(text.as_py() or "").astype("i4") for text in texts]
            return pa.array(ids, pa.list_(pa.int32()))

        return token_ids(text)
