"""Encode whole texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from modelframes.llm.texts import SLICE_BYTES, slice_by_bytes, hash_spans
from modelframes.llm.vectors import lengths_to_bounds

ID_TYPE = np.dtype("<u4")
# An encoder clears its word cache when the cache exceeds this size.
_MEMORY_BYTES = 64 * 2**20
_WORDS_PER_CALL = 512

_BYTES = np.arange(256)
_MAY_BEGIN_WORD = np.isin(_BYTES, list(b" \n!#$%&*,.:;?")).tobytes()
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# Possible leading bytes of a UTF-8 whitespace character.
_MAY_BE_WHITESPACE = np.isin(_BYTES, [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_PROBE_TEXT = "It's one of the  12,345 ΟΔΟΣ tests.\n\nIn e.g. a$b é ́    New York!\t 東京 ! 'll \nend "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of the tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array of the slices of ``data`` delimited by ``bounds``."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def _unpack_binary_array(
    values: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``(data, bounds)`` of an Arrow binary array. This is the inverse of ``binary_array``."""
    _, offsets, data = values.buffers()
    bounds = (
        np.frombuffer(offsets, np.int32, len(values) + 1).astype(np.int64)
        // dtype.itemsize
    )
    return np.frombuffer(data, dtype, bounds[-1]), bounds


def _find_word_boundaries(
    text_bytes: bytes,
    text_bounds: np.ndarray,
    added_token_pattern: re.Pattern[bytes] | None,
) -> np.ndarray:
    """Return byte offsets at which the input can be split without breaking a token.

    Boundaries fall between texts, before the last whitespace preceding a word, and between a letter and punctuation.
    An added token terminates preceding whitespace as the end of a text would, so no split is made in or next to one.
    """
    data = np.frombuffer(text_bytes, np.uint8)
    candidates = np.flatnonzero(
        np.frombuffer(text_bytes.translate(_MAY_BEGIN_WORD), bool)[:-1]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 0x20,
        ~_MAY_BE_WHITESPACE[data[candidates + 1]],
        _IS_LETTER[data[candidates - 1]],
    )
    for match in (
        added_token_pattern.finditer(text_bytes) if added_token_pattern else ()
    ):
        is_boundary[max(match.start() - 1, 0) : match.end() + 1] = False
    is_boundary[text_bounds - 1] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class _WordTokenCache:
    """A word-to-token-ids cache backed by flat arrays. Words are looked up by hash, then checked for equality."""

    def __init__(self) -> None:
        self.words = pa.array([""])
        self.ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            array.nbytes for array in (self.words, self.ids, self._hashes, self._places)
        )

    def ids_of(
        self, distinct_words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        data, bounds = _unpack_binary_array(distinct_words, np.dtype(np.uint8))
        hashes = hash_spans(data, bounds[:-1], bounds[1:])
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        cache_indices = np.empty(len(order), np.int32)
        cache_indices[order] = self._places[slots]

        is_miss = pc.not_equal(self.words.take(cache_indices), distinct_words).to_numpy(
            zero_copy_only=False
        )[order]
        misses = order[is_miss]
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self.words = pa.concat_arrays([self.words, distinct_words.take(misses)])
        self.ids = pa.concat_arrays([self.ids, encode(distinct_words.take(misses))])
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[misses])
        self._places = np.insert(self._places, slots[is_miss], cache_indices[misses])
        return self.ids.take(cache_indices)


class Encoder:
    """Encodes texts as the tokenizer does with ``add_special_tokens=False``, and appends ``end_id`` to each.

    Special token strings within a text are encoded as special tokens unless ``specials_as_text`` is set.

    Common tokenizers encode a word independently of its context, so each distinct word is encoded once and cached,
    which is about ten times faster. If a check on probe texts shows otherwise, whole texts are encoded instead.
    """

    def __init__(
        self, definition: str, end_id: int, specials_as_text: bool = False
    ) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._lexicon = _WordTokenCache()

        # A vocabulary marks either a word's last token with an end-of-word suffix, or its first with a space prefix.
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        tokens = [
            self._tokenizer.id_to_token(token_id) or ""
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        self._marks_ends = bool(suffix)
        self._is_marked = np.array(
            [
                token.endswith(suffix) if suffix else token.startswith("Ġ")
                for token in tokens
            ]
        )
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added_tokens = (
            re.compile("|".join(map(re.escape, added_tokens)).encode())
            if added_tokens
            else None
        )
        probe_texts = [
            _PROBE_TEXT,
            *(f"a \n\n{token}\n\n b{token.upper()}." for token in added_tokens),
        ]
        self._words_stand_alone = np.array_equal(
            self._by_word(probe_texts)[0], self._one_by_one(probe_texts)[0]
        )

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        ids, bounds = (
            self._by_word(texts) if self._words_stand_alone else self._one_by_one(texts)
        )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded slices of the batches, each with the token ids and offsets of its ``text`` column."""
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], 2 * SLICE_BYTES):
                yield batch[row_slice], *self.encode(
                    batch["text"][row_slice].to_pylist()
                )

    def _one_by_one(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE), np.searchsorted(
            encoding.word_ids, np.arange(len(texts) + 1)
        )

    def _as_one_text(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode space-prefixed alphabetic words as one string, at half the cost, and split at word boundary tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        marker_indices = np.flatnonzero(self._is_marked[ids])
        if len(marker_indices) != len(words):
            return self._one_by_one(words)
        return ids, (
            np.append(0, marker_indices + 1)
            if self._marks_ends
            else np.append(marker_indices, len(ids))
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        strings = words.to_numpy(zero_copy_only=False)
        chunks = []
        for mask, encode in (
            (~is_alpha, self._one_by_one),
            (is_alpha, self._as_one_text),
        ):
            chunks += [
                binary_array(*encode(batch))
                for batch in batched(strings[mask], _WORDS_PER_CALL)
            ]
        take_indices = (
            np.where(
                is_alpha,
                np.cumsum(is_alpha) + np.count_nonzero(~is_alpha),
                np.cumsum(~is_alpha),
            )
            - 1
        )
        return pa.chunked_array(chunks, pa.binary()).combine_chunks().take(take_indices)

    def _by_word(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        if self._lexicon.nbytes > _MEMORY_BYTES:
            self._lexicon = _WordTokenCache()
        encoded = [text.encode() for text in texts]
        text_bytes = b"".join(encoded)
        text_bounds = lengths_to_bounds([len(text) for text in encoded])
        word_bounds = _find_word_boundaries(text_bytes, text_bounds, self._added_tokens)
        words = (
            binary_array(np.frombuffer(text_bytes, np.uint8), word_bounds)
            .view(pa.string())
            .dictionary_encode()
        )
        ids, bounds = _unpack_binary_array(
            self._lexicon.ids_of(words.dictionary, self._encode_words).take(
                words.indices
            ),
            ID_TYPE,
        )
        return ids, bounds[np.searchsorted(word_bounds, text_bounds)]


def broadcast_encoder(
    spark: SparkSession,
    tokenizer_file: str,
    end_id: int,
    specials_as_text: bool = False,
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that tasks call to get an encoder.

    Only the driver needs access to the tokenizer file. The encoder is cached in the broadcast value, so tasks on the
    same Python worker share its word cache.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in tokenizer_broadcast.value:
            # Each task has a single core, so disable tokenizer parallelism by default.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"], end_id, specials_as_text
            )
        return tokenizer_broadcast.value["encoder"]

    return get_encoder
