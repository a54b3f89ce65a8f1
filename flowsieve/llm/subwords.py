"""Represent texts as bags of hashed subwords: each word and the character n-grams of ``<word>``."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from flowsieve.llm.arrays import GOLDEN_RATIO_64

BUCKET_BITS = 22
N_BUCKETS = 1 << BUCKET_BITS
SHORTEST, LONGEST = 3, 6


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _extract_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every subword in ``words``."""
    wrapped = [f"<{word}>" for word in words]
    code_points = np.frombuffer("".join(wrapped).encode("utf-32-le"), np.uint32)
    word_indices = np.arange(len(words), dtype=np.int32)
    char_to_word = np.repeat(
        word_indices, np.fromiter(map(len, wrapped), np.int64, len(words))
    )
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, wrapped)), np.uint64, len(words)
    )
    parent_indices = [word_indices]
    buckets = [_hash_to_bucket(word_hashes)]
    hashes = code_points * GOLDEN_RATIO_64
    for n in range(2, LONGEST + 1):
        hashes = (hashes[:-1] ^ code_points[n - 1 :]) * GOLDEN_RATIO_64
        if n >= SHORTEST:
            is_within_word = char_to_word[: len(hashes)] == char_to_word[n - 1 :]
            parent_indices.append(char_to_word[n - 1 :][is_within_word])
            buckets.append(_hash_to_bucket(hashes[is_within_word]))
    return np.concatenate(parent_indices), np.concatenate(buckets)


@dataclass(frozen=True)
class SubwordBags:
    """Text-to-token and word-to-subword mappings, so that each distinct word is split only once."""

    n_texts: int
    n_words: int
    token_text: np.ndarray
    token_word: np.ndarray
    subword_word: np.ndarray
    subword_bucket: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build bags from texts split on whitespace, ignoring case and surrounding punctuation."""
        tokens = pc.utf8_split_whitespace(texts.fill_null(""))
        encoded = tokens.flatten().dictionary_encode()
        normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), string.punctuation)
        words = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        token_word = words.indices.take(encoded.indices)
        return cls(
            len(texts),
            len(words.dictionary),
            tokens.value_parent_indices().filter(token_word.is_valid()).to_numpy(),
            token_word.drop_null().to_numpy(),
            *_extract_subwords(words.dictionary.to_pylist()),
        )

    def sums(self, bucket_values: np.ndarray | None = None) -> np.ndarray:
        """Sum the bucket values of each text's subwords, or count them if no values are given."""
        values = None if bucket_values is None else bucket_values[self.subword_bucket]
        word_sums = np.bincount(self.subword_word, values, self.n_words)
        return np.bincount(self.token_text, word_sums[self.token_word], self.n_texts)

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text index, bucket) pairs and their counts, ordered by text."""
        order = np.argsort(self.subword_word, kind="stable")
        offsets = np.searchsorted(self.subword_word[order], np.arange(self.n_words + 1))
        token_buckets = pa.LargeListArray.from_arrays(
            offsets, self.subword_bucket[order]
        ).take(self.token_word)
        text_indices = self.token_text[token_buckets.value_parent_indices().to_numpy()]
        pairs, counts = np.unique(
            text_indices << BUCKET_BITS | token_buckets.flatten().to_numpy(),
            return_counts=True,
        )
        return pairs >> BUCKET_BITS, pairs & (N_BUCKETS - 1), counts
