"""Bag-of-subwords features: character n-grams of each word, hashed into a fixed number of buckets."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from modelframes.llm.texts import SPACE, Words
from modelframes.llm.vectors import (
    lengths_to_bounds,
    mix64,
    segment_ids,
    pair_hashes,
    concat_ranges,
    sums,
)

BUCKET_BITS = 20
N_BUCKETS = 2**BUCKET_BITS
SHORTEST, LONGEST = 3, 6
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def word_counts(texts: Sequence[str]) -> list[dict[str, list]]:
    """Return each text's distinct UTF-8 ``words``, normalized as in ``SubwordBags``, and their ``counts``."""
    counters = (
        Counter(text.lower().encode().translate(_SEPARATORS_TO_SPACES).split())
        for text in texts
    )
    return [
        {"words": list(counter), "counts": list(counter.values())}
        for counter in counters
    ]


class SubwordBags(NamedTuple):
    """Subwords for a batch of texts, dictionary-encoded so that each distinct word is split into n-grams only once.

    Text ``i`` has the word ids ``words[text_bounds[i]:text_bounds[i + 1]]``, and the word with id ``j``
    has the subword buckets ``buckets[word_bounds[j]:word_bounds[j + 1]]``.
    """

    text_bounds: np.ndarray
    words: np.ndarray
    word_bounds: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> SubwordBags:
        """Build bags from lowercased words without ASCII punctuation, padded with spaces to mark word boundaries."""
        words = Words.of([text.lower() for text in texts], _SEPARATORS)
        dictionary_encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = dictionary_encoded.indices.to_numpy().astype(np.int64)
        representatives = np.empty(len(dictionary_encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        starts = words.starts[representatives] - 1
        ends = words.ends[representatives] + 1
        delimited_words = (
            words.data[concat_ranges(starts, ends - starts)].tobytes().decode()
        )

        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4")
        bounds = np.append(np.flatnonzero(code_points == SPACE)[::2], len(code_points))
        remaining_chars = bounds[1:][segment_ids(bounds)] - np.arange(len(code_points))
        padded = np.append(code_points, np.zeros(LONGEST, np.uint64))
        ngram_hashes = [mix64(padded[: len(code_points)])]
        for length in range(1, LONGEST):
            ngram_hashes.append(
                pair_hashes(
                    ngram_hashes[-1], padded[length : length + len(code_points)]
                )
            )
        fits_in_word = remaining_chars[:, None] >= np.arange(SHORTEST, LONGEST + 1)
        buckets = (
            np.column_stack(ngram_hashes[SHORTEST - 1 :])[fits_in_word]
            >> 64 - BUCKET_BITS
        ).view(np.int64)
        return cls(
            words.bounds,
            word_ids,
            lengths_to_bounds(
                np.clip(remaining_chars - SHORTEST + 1, 0, fits_in_word.shape[1])
            )[bounds],
            buckets,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of subwords in each text."""
        return sums(np.diff(self.word_bounds)[self.words], self.text_bounds)

    def totals(self, bucket_values: np.ndarray) -> np.ndarray:
        """Sum ``bucket_values`` over the subword buckets of each text."""
        return sums(
            sums(bucket_values[self.buckets], self.word_bounds, np.float64)[self.words],
            self.text_bounds,
        )

    def flattened(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated subword buckets of all texts and the offsets that delimit each text."""
        n_subwords = np.diff(self.word_bounds)[self.words]
        return (
            self.buckets[concat_ranges(self.word_bounds[self.words], n_subwords)],
            lengths_to_bounds(n_subwords)[self.text_bounds],
        )
