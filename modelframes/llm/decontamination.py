"""Detect and remove benchmark contamination in a corpus, using a suffix automaton built from the benchmark items."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from itertools import batched, chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column, let
from modelframes.llm.frames import stored, unique_column_name
from modelframes.llm.sieve import BloomFilter, bloom_filtered_join
from modelframes.llm.suffix_automaton import ROOT, SuffixAutomaton
from modelframes.llm.texts import Words, text_digest, make_text_udf, text_or_empty
from modelframes.llm.vectors import window_hashes
from modelframes.operators.relational import RunningSum, with_running_sums
from modelframes.session import materialize, union_all

# An automaton needs roughly 100 times the size of its items in memory.
SHARD_BYTES = 2 * 2**20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS_TYPE = "array<struct<start: int, end: int, first_word: int, end_word: int>>"
_MATCH_SCHEMA = f"n_words bigint, longest_match bigint, item_ids array<string>, spans {_SPANS_TYPE}, splices boolean"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the benchmark ``items``.

    Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
    n-gram is ``width`` consecutive words of an item, or the whole item if it is shorter. The added columns are
    ``n_words``; ``n_hit``, the number of words covered by a matching n-gram; ``hit_spans``, the covered ranges as
    zero-based, end-exclusive UTF-8 byte and word offsets; ``longest_match``, the word count of the longest match that
    ends in an n-gram; and ``item_ids``, the ids of the items with a matching n-gram, as sorted strings.

    The items are split into shards of about ``shard_bytes``, each of which is broadcast and built into an automaton.
    All documents are scanned against the first shard without a shuffle. The other shards only scan the distinct texts
    that pass a Bloom filter of their n-grams, so the corpus is read at most three times regardless of the shard count.
    The filter saturates at about 15 million n-grams; beyond that nearly all texts pass and are rescanned by each shard.

    Null text has no words. Items with the same id count as one, and items with a null id match but are not listed.
    Texts are searched in full regardless of length. Empty ``docs`` produces no rows, and empty ``items`` no matches.
    Input columns with the same names as the added ones are overwritten.
    """
    return _annotate_contamination(
        docs, text_col, _shards(items, item_id_col, item_text_col, shard_bytes), width
    )


def remove_contamination(
    annotated: DataFrame, max_coverage: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Remove the spans found by ``find_contamination``, and drop heavily contaminated documents.

    A document is dropped if more than ``max_coverage`` of its words match. Unmatched and null texts are unchanged.
    """
    text = text_or_empty(text_col)
    starts = F.concat(F.array(F.lit(0)), "hit_spans.end")
    ends = F.concat("hit_spans.start", F.array(F.octet_length(text)))

    def extract_clean_segments(text_bytes: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    cleaned_text = F.array_join(let(text.cast("binary"), extract_clean_segments), "")
    filtered = annotated.where(F.col("n_hit") <= max_coverage * F.col("n_words"))
    return filtered.withColumn(
        text_col, F.when(F.col("n_hit") > 0, cleaned_text).otherwise(column(text_col))
    )


def without_quotations(
    docs: DataFrame,
    items: DataFrame,
    width: int = 10,
    max_coverage: float = 0.5,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Find and remove contamination, so that no output text contains any benchmark n-gram.

    Removing a span joins the words on either side, which can create a new match. Modified texts are therefore searched
    again and dropped if they still match. Null handling and added columns follow ``find_contamination`` and
    ``remove_contamination``.
    """
    shards = _shards(items, item_id_col, item_text_col, shard_bytes)
    if len(shards) == 1:
        # A single automaton sees every span to remove, so it rechecks the cleaned text in the same call.
        return remove_contamination(
            _annotate_contamination(docs, text_col, shards, width, drop_spliced=True),
            max_coverage,
            text_col,
        )
    cleaned = stored(
        remove_contamination(
            _annotate_contamination(docs, text_col, shards, width),
            max_coverage,
            text_col,
        ),
        "cut-texts",
    )
    modified_text = F.when(F.col("n_hit") > 0, column(text_col)).alias("remains")
    rechecked = _annotate_contamination(
        cleaned.select(
            modified_text, F.struct(*map(column, cleaned.columns)).alias("row")
        ),
        "remains",
        shards,
        width,
    )
    return rechecked.where("n_hit = 0").select("row.*")


def _annotate_contamination(
    docs: DataFrame,
    text_col: str,
    shards: Sequence[DataFrame],
    width: int,
    drop_spliced: bool = False,
) -> DataFrame:
    if width < 1:
        raise ValueError("A window has at least one word.")
    first_shard, *other_shards = shards
    match_col, digest_col, other_matches_col = (
        unique_column_name(docs, name) for name in ("found", "digest", "more")
    )
    text, matches = text_or_empty(text_col), F.array(match_col)
    if other_shards:
        other_matches = _find_matches_by_digest(
            docs.select(text.alias("text")), other_shards, width
        )
        docs = bloom_filtered_join(
            docs.withColumn(digest_col, text_digest(text)),
            other_matches.toDF(digest_col, other_matches_col),
            digest_col,
            "left",
        )
        matches = F.coalesce(F.concat(matches, other_matches_col), matches)
    result = docs.withColumn(match_col, _make_search_udf(first_shard, width)(text))
    if drop_spliced:
        result = result.where(~F.col(match_col)["splices"])

    def flatten_and_sort(field_name: str) -> Column:
        return F.sort_array(F.flatten(matches[field_name]))

    summary_cols = {
        "n_words": F.col(match_col)["n_words"],
        "longest_match": F.array_max(matches["longest_match"]),
        "item_ids": F.array_distinct(flatten_and_sort("item_ids")),
        "hit_spans": let(flatten_and_sort("spans"), _merge_spans),
    }
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return (
        result.withColumns(summary_cols)
        .withColumn("n_hit", n_hit)
        .drop(match_col, digest_col, other_matches_col)
    )


class _BenchmarkMatcher:
    """A word-level suffix automaton over benchmark items, with their n-grams indexed by state."""

    def __init__(self, items: Sequence[tuple[str | None, str]], width: int) -> None:
        tokenized_items = [
            (item_id, words)
            for item_id, text in items
            if (words := _normalize_text(text).split())
        ]
        automaton = self._automaton = SuffixAutomaton(
            words for _, words in tokenized_items
        )
        self._shortest = min([width, *(len(words) for _, words in tokenized_items)])

        # Map each state to the state that represents its last ``width`` words.
        order = automaton.parents_first()
        ngram_states = list(range(len(automaton.links)))
        for state in order:
            if automaton.lengths[automaton.links[state]] >= width:
                ngram_states[state] = ngram_states[automaton.links[state]]
        # Ids of the items containing each n-gram, keyed by the n-gram's state and length.
        self._windows: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item_id, words in tokenized_items:
            length = min(width, len(words))
            for _, _, state in automaton.matches(words, length):
                self._windows[ngram_states[state]].setdefault(length, set()).add(
                    item_id
                )

        # Map each state to the nearest state with n-grams along its suffix links, including itself.
        self._nearest = [ROOT] * len(ngram_states)
        for state in order:
            self._nearest[state] = (
                state
                if state in self._windows
                else self._nearest[automaton.links[state]]
            )

    def find(
        self, text: str
    ) -> tuple[int, int, list[str], list[tuple[int, int, int, int]], bool]:
        """Return the ``_MATCH_SCHEMA`` fields for a text. The last is true if removing the spans creates a new match."""
        normalized = _normalize_text(text)
        words = normalized.split()
        longest_match, matched_ngrams, word_ranges = self._hits(words)
        if not word_ranges:
            return len(words), 0, [], [], False

        byte_offsets = [word.span() for word in re.finditer(b"[^ ]+", normalized)]
        spans = [
            (byte_offsets[start][0], byte_offsets[end - 1][1], start, end)
            for start, end in word_ranges
        ]
        item_ids = set().union(
            *(self._windows[state][length] for state, length in matched_ngrams)
        )
        gaps = batched([0, *chain.from_iterable(word_ranges), len(words)], 2)
        *_, new_ranges = self._hits(
            [word for start, end in gaps for word in words[start:end]]
        )
        return (
            len(words),
            longest_match,
            sorted(item_ids - {None}),
            spans,
            bool(new_ranges),
        )

    def _hits(
        self, words: Sequence[bytes]
    ) -> tuple[int, set[tuple[int, int]], list[tuple[int, int]]]:
        """Return the longest match length, the (state, length) of each matched n-gram, and the matched word ranges."""
        longest_match = 0
        matched_ngrams = set()
        word_ranges = []
        for end, match_length, state in self._automaton.matches(words, self._shortest):
            start = end
            while (state := self._nearest[state]) != ROOT:
                for length in self._windows[state]:
                    if length <= match_length:
                        start = min(start, end - length)
                        matched_ngrams.add((state, length))
                state = self._automaton.links[state]
            if start < end:
                longest_match = max(longest_match, match_length)
                while word_ranges and word_ranges[-1][1] >= start:
                    start = min(start, word_ranges.pop()[0])
                word_ranges.append((start, end))
        return longest_match, matched_ngrams, word_ranges


def _normalize_text(text: str) -> bytes:
    return text.encode().translate(_NORMALIZATION_TABLE)


def _shards(
    items: DataFrame, id_col: str, text_col: str, shard_bytes: int
) -> list[DataFrame]:
    """Split the items into one or more shards. A shard may exceed ``shard_bytes`` by less than its first item's size."""
    items = items.select(
        column(id_col).cast("string").alias("item_id"),
        text_or_empty(text_col).alias("text"),
    )
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 1
    if (items.agg(F.sum(item_bytes)).first()[0] or 0) <= shard_bytes:
        return [items]
    with_offsets = with_running_sums(
        items.distinct(), [], ["item_id", "text"], RunningSum("end", item_bytes)
    )
    sharded = materialize(
        with_offsets.withColumn("shard", F.expr(f"end div {shard_bytes}"))
    )
    shard_ids = sorted(
        row.shard for row in sharded.select("shard").distinct().collect()
    )
    return [
        sharded.where(F.col("shard") == shard_id).select("item_id", "text")
        for shard_id in shard_ids
    ]


def _make_search_udf(shard: DataFrame, width: int) -> Callable[[Column], Column]:
    """Create a UDF that searches texts for a shard's items. Each Python worker builds the automaton once."""
    shard_broadcast = shard.sparkSession.sparkContext.broadcast(
        {"items": [tuple(row) for row in shard.collect()]}
    )

    def search(texts: list[str]) -> list[tuple]:
        if "quotations" not in shard_broadcast.value:
            shard_broadcast.value["quotations"] = _BenchmarkMatcher(
                shard_broadcast.value["items"], width
            )
        return list(map(shard_broadcast.value["quotations"].find, texts))

    return make_text_udf(search, _MATCH_SCHEMA)


def _find_matches_by_digest(
    texts: DataFrame, shards: Sequence[DataFrame], width: int
) -> DataFrame:
    """Return a materialized DataFrame with the digest of each matching text and its per-shard match results."""
    may_match = _make_prefilter(union_all(shards), width)
    candidates = stored(texts.where(may_match("text")).distinct(), "suspect-texts")
    digest = text_digest(F.col("text")).alias("digest")
    matches = union_all(
        candidates.select(digest, _make_search_udf(shard, width)("text").alias("found"))
        for shard in shards
    )
    return materialize(
        matches.where(F.size("found.spans") > 0)
        .groupBy("digest")
        .agg(F.collect_list("found"))
    )


def _make_prefilter(items: DataFrame, width: int) -> Callable[[Column], Column]:
    """Create a Bloom filter UDF that is true for every text containing an item n-gram, with few false positives."""

    def hash_ngrams(item_text: str) -> tuple[int, np.ndarray]:
        hashes = Words.of([_normalize_text(item_text).decode()]).hashes()
        length = min(width, len(hashes))
        return length, window_hashes(hashes, length).view(np.int64)

    ngrams_udf = make_text_udf(
        lambda texts: list(map(hash_ngrams, texts)), "length int, hashes array<bigint>"
    )
    ngrams = materialize(
        items.select(ngrams_udf("text").alias("windows"))
        .select("windows.*")
        .where("length > 0")
    )
    lengths, n_ngrams = ngrams.agg(
        F.collect_set("length"), F.sum(F.size("hashes"))
    ).first()
    bloom_filter = BloomFilter(ngrams.select(F.explode("hashes")), n_ngrams or 0)

    def may_match(texts: list[str]) -> np.ndarray:
        words = Words.of([_normalize_text(text).decode() for text in texts])
        hashes = words.hashes()
        is_candidate = np.zeros(len(texts), bool)
        for length in lengths:
            starts = words.window_starts(length)
            candidate_starts = starts[
                bloom_filter.admits(window_hashes(hashes, length)[starts])
            ]
            is_candidate[
                np.searchsorted(words.bounds, candidate_starts, "right") - 1
            ] = True
        return is_candidate

    return make_text_udf(may_match, "boolean")


def _merge_spans(spans: Column) -> Column:
    """Merge sorted spans that overlap or touch. With ends sorted too, a start past the previous end begins a new group."""

    def merge_with_sorted_ends(ends: Column) -> Column:
        def merge_group(
            group_starts: Column, start_idx: Column, group_idx: Column
        ) -> Column:
            group_end = F.get(
                ends, F.coalesce(F.get(group_starts, group_idx + 1), F.size(spans)) - 1
            )
            return (
                F.get(spans, start_idx)
                .withField("end", group_end["end"])
                .withField("end_word", group_end["end_word"])
            )

        def index_if_group_start(span: Column, idx: Column) -> Column:
            return F.when(
                (idx == 0) | (span["first_word"] > F.get(ends, idx - 1)["end_word"]),
                idx,
            )

        start_indices = F.array_compact(F.transform(spans, index_if_group_start))
        return let(
            start_indices,
            lambda group_starts: F.transform(
                group_starts,
                lambda start_idx, group_idx: merge_group(
                    group_starts, start_idx, group_idx
                ),
            ),
        )

    return let(
        F.sort_array(
            F.transform(spans, lambda span: span.dropFields("start", "first_word"))
        ),
        merge_with_sorted_ends,
    )
