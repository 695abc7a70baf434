"""Near-duplicate clustering: BagMinHash LSH generates candidates, and exact weighted Jaccard verifies them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelframes.functions.columns import column, invert_order
from modelframes.llm.bag_minhash import (
    TOLERANCE,
    ShingleBags,
    compute_band_keys,
    merge_similar,
    compute_signatures,
)
from modelframes.llm.components import connected_components
from modelframes.llm.frames import (
    MAX_ID,
    broadcast_if_small,
    materialize_and_count,
    id_sort_key,
    join_to_texts,
    stored,
    unique_column_name,
    default_num_partitions,
)
from modelframes.llm.texts import text_digest, list_array, make_text_udf, text_or_empty
from modelframes.llm.vectors import lengths_to_bounds
from modelframes.operators.relational import lookup_join
from modelframes.session import materialize, union_all

# Fixed overhead in bytes added to each text's size, which bounds the number of texts per chunk.
_TEXT_OVERHEAD = 1024
# Chunks are never shrunk below this size just to increase parallelism.
_SMALL_PIECE_BYTES = 2**16
# Splitting a group by shingles shuffles about as much data as replicating each text to this many comparison batches.
_COST_OF_SPLITTING = 6
_MEMBER_COLUMNS = "arena", "node", "class", "is_main", "size"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings.

    Two texts match if the weighted Jaccard similarity of their word shingles is at least ``threshold``. With the
    default bands, a pair exactly at the default threshold has a false negative rate of three in a million. Texts are
    verified in chunks of up to about ``piece_bytes``, which does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_rows: int = 5
    piece_bytes: int = 3 * 2**20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_rows, self.piece_bytes)
            < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes at least 1."
            )


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and its ``class_id``, the lowest id in its connected component of near duplicates.

    Exact duplicates collapse into one node. Texts that share an LSH bucket are verified without materializing pairs:

    1. Each text is grouped under the lowest node it shares a bucket with, and each group is clustered. Skewed groups
       are hashed into chunks twice with different salts, which connects even a third of the corpus at linear cost.
    2. Buckets that still contain multiple clusters are compared chunk by chunk. Texts in the dominant cluster need not
       be compared with each other. Skewed groups are first split repeatedly by their texts' rarest phrases, which
       loses no matches and separates texts that only share boilerplate.

    Null text is treated as empty. Texts without words match only exact duplicates. A cluster whose ids are all null has
    a null ``class_id``. Texts are never truncated, empty input returns no rows, and other columns are dropped.
    """
    duplicates = _find_duplicated_texts(docs, similarity, id_col, text_col)
    rows = docs.select(
        column(id_col).cast("bigint").alias("id"),
        text_digest(text_or_empty(text_col)).alias("digest"),
    )
    class_id = F.coalesce(F.nullif("first_id", F.lit(MAX_ID)), "id")
    return (
        rows.join(broadcast_if_small(duplicates), "digest", "left")
        .select("id", class_id)
        .toDF(id_col, "class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row with the lowest id per ``cluster_near_duplicates`` cluster, preserving all columns."""
    digest_col = unique_column_name(docs, "digest")
    cluster_col = unique_column_name(docs, "copy")
    duplicates = _find_duplicated_texts(docs, similarity, id_col, text_col)
    duplicates = duplicates.select("digest", F.struct("first_id", "leads")).toDF(
        digest_col, cluster_col
    )
    joined = join_to_texts(
        docs.withColumn(digest_col, text_digest(text_or_empty(text_col))),
        duplicates,
        digest_col,
        "left",
    )
    canonical = joined.where(
        F.col(cluster_col)["leads"]
        & (F.col(cluster_col)["first_id"] == id_sort_key(id_col))
    )
    return (
        joined.where(F.col(cluster_col).isNull())
        .union(canonical.dropDuplicates([digest_col]))
        .drop(digest_col, cluster_col)
    )


def _find_duplicated_texts(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``(digest, first_id, leads)`` for each distinct text in a cluster of more than one row.

    ``first_id`` is the cluster's lowest id, and ``leads`` marks its canonical text.
    """

    def compute_buckets(texts: list[str]) -> pa.Array:
        text_to_index = {text: index for index, text in enumerate(dict.fromkeys(texts))}
        bags = ShingleBags.of(list(text_to_index), similarity.shingle_words)
        keys = compute_band_keys(
            compute_signatures(bags, similarity.n_bands * similarity.band_rows),
            similarity.n_bands,
        )
        has_words = bags.totals() > 0
        buckets = list_array(
            keys[has_words].ravel(), lengths_to_bounds(has_words * similarity.n_bands)
        )
        return buckets.take([text_to_index[text] for text in texts])

    rows = docs.select(
        id_sort_key(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    rows = rows.withColumn("digest", text_digest(F.col("text")))
    nodes = materialize(
        rows.select(
            "id",
            "digest",
            make_text_udf(compute_buckets, "array<bigint>")("text").alias("buckets"),
        )
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("n_rows"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("lowest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    candidates, _ = materialize_and_count(
        members.join(broadcast_if_small(shared_buckets.drop("n")), "bucket")
    )

    node_groups = (
        candidates.groupBy("node")
        .agg(F.min("lowest").alias("arena"))
        .join(nodes.select("node", "digest"), "node")
    )
    texts = (
        join_to_texts(rows, node_groups, "digest")
        .select("node", "arena", "text")
        .dropDuplicates(["node"])
    )
    texts = stored(
        texts.withColumn("size", F.octet_length("text") + _TEXT_OVERHEAD),
        "candidate-texts",
    )

    roots = broadcast_if_small(
        connected_components(_find_local_edges(texts, similarity))
    )
    cross_cluster_edges = _find_cross_cluster_edges(
        _find_unresolved_buckets(candidates, roots), texts, similarity
    )
    merged_roots = broadcast_if_small(connected_components(cross_cluster_edges))

    first_pass = _assign_clusters(nodes.drop("buckets"), roots).withColumn(
        "node", F.col("class")
    )
    clustered = _assign_clusters(first_pass, merged_roots)
    clusters = clustered.groupBy("class").agg(
        F.min(F.struct("id", "digest")).alias("first"), F.sum("n_rows").alias("n")
    )
    return clustered.join(broadcast_if_small(clusters.where("n > 1")), "class").select(
        "digest",
        F.col("first.id").alias("first_id"),
        (F.col("digest") == F.col("first.digest")).alias("leads"),
    )


def _assign_clusters(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        nodes.join(roots, "node", "left")
        .withColumn("class", F.coalesce("root", "node"))
        .drop("root")
    )


def _make_chunk_count_agg(
    texts: DataFrame, similarity: SimilarityConfig
) -> Callable[[Column], Column]:
    """Return an aggregate function that counts the chunks needed for the texts matching a condition.

    The chunk size is capped at one task's share of the total size, unless that is below ``_SMALL_PIECE_BYTES``.
    """
    bytes_per_task = (
        texts.agg(F.sum("size")).first()[0] or 0
    ) // default_num_partitions(texts.sparkSession)
    chunk_bytes = min(max(bytes_per_task, _SMALL_PIECE_BYTES), similarity.piece_bytes)
    return lambda condition: F.ceil(
        F.sum(F.when(condition, F.col("size")).otherwise(0)) / chunk_bytes
    )


def _find_local_edges(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    count_chunks = _make_chunk_count_agg(texts, similarity)
    skewed_groups = (
        texts.groupBy("arena")
        .agg(count_chunks(F.lit(True)).alias("n_pieces"))
        .where("n_pieces > 1")
    )
    salted = texts.join(broadcast_if_small(skewed_groups), "arena", "left").withColumn(
        "class", F.col("node")
    )
    salted = salted.withColumn(
        "deal",
        F.explode(F.sequence(F.lit(0), F.col("n_pieces").isNotNull().cast("int"))),
    )
    chunk_id = F.coalesce(F.pmod(F.xxhash64("node", "deal"), "n_pieces"), F.lit(0))
    return _verified_links(salted, 2 * chunk_id + F.col("deal"), similarity)


def _find_unresolved_buckets(candidates: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(arena, node, class)`` for the members of buckets that contain multiple clusters.

    Buckets with the same dominant cluster form one group, whose key ``arena`` is that cluster's id.
    """
    members = _assign_clusters(candidates, roots)
    cluster_sizes = members.groupBy("bucket", "class").count()
    dominant_cluster = invert_order(
        F.max(F.struct("count", invert_order(F.col("class")).alias("class")))["class"]
    )
    mixed_buckets = (
        cluster_sizes.groupBy("bucket")
        .agg(dominant_cluster.alias("arena"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        members.join(broadcast_if_small(mixed_buckets), "bucket")
        .select("arena", "node", "class")
        .distinct()
    )


def _find_cross_cluster_edges(
    unresolved: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Chunk each group, non-dominant clusters first, and compare each non-dominant chunk with every later chunk."""
    members = (
        texts.select("node", "size")
        .join(unresolved, "node")
        .withColumn("is_main", F.expr("class = arena"))
    )
    members = materialize_and_count(members)[0]
    texts = texts.select("node", "text")
    is_main = F.col("is_main")
    count_chunks = _make_chunk_count_agg(members, similarity)
    members = _split_skewed_groups(members, texts, count_chunks(~is_main), similarity)

    chunk_counts = count_chunks(~is_main).alias("n_other"), count_chunks(is_main).alias(
        "n_main"
    )
    groups = members.groupBy("arena").agg(*chunk_counts, _has_multiple_clusters())
    with_counts = members.join(
        broadcast_if_small(groups.where("is_mixed AND n_other > 0")), "arena"
    )
    # Pair a single chunk with an empty one so that its texts are still compared with each other.
    n_other = F.col("n_other")
    n_main = F.greatest("n_main", 2 - F.col("n_other"))
    node_hash = F.xxhash64("node")
    chunk_id = F.when(is_main, n_other + F.pmod(node_hash, n_main)).otherwise(
        F.pmod(node_hash, n_other)
    )
    partner_ids = F.array_remove(
        F.sequence(F.lit(0), F.when(is_main, n_other).otherwise(n_other + n_main) - 1),
        chunk_id,
    )
    chunk_pair_id = F.greatest(chunk_id, "partner") * n_other + F.least(
        chunk_id, "partner"
    )
    replicated = join_to_texts(texts, with_counts, "node").withColumn(
        "partner", F.explode(partner_ids)
    )
    return _verified_links(replicated, chunk_pair_id, similarity)


def _has_multiple_clusters() -> Column:
    return (F.min("class") < F.max("class")).alias("is_mixed")


def _split_skewed_groups(
    members: DataFrame, texts: DataFrame, n_other: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Split each skewed group into one group per rare phrase, repeating while that halves the bytes to compare.

    ``n_other`` counts the chunks outside the dominant cluster. A skewed group that is not worth splitting is still
    pruned of texts that share no rare phrase with another cluster.
    """
    cost = (F.sum("size") * n_other).alias("cost")
    finalized = []
    while True:
        groups = members.groupBy("arena").agg(n_other.alias("n_other"), cost)
        skewed_groups, n_skewed = materialize_and_count(
            groups.where(F.col("n_other") > _COST_OF_SPLITTING)
        )
        if not n_skewed:
            return union_all([*finalized, members])
        skewed_groups = broadcast_if_small(skewed_groups, at_most=n_skewed)
        skewed_texts = join_to_texts(
            texts, members.join(skewed_groups, "arena", "semi"), "node"
        )
        split, _ = materialize_and_count(
            _explode_rare_phrases(skewed_texts, similarity)
        )
        split_costs = (
            split.groupBy("arena", "phrase")
            .agg(cost)
            .groupBy("arena")
            .agg(F.sum("cost").alias("split_cost"))
        )
        to_split = broadcast_if_small(
            split_costs.join(skewed_groups, "arena")
            .where("2 * split_cost <= cost")
            .select("arena")
        )
        finalized += [
            members.join(skewed_groups, "arena", "anti"),
            split.join(to_split, "arena", "anti").drop("phrase").distinct(),
        ]
        members = (
            split.join(to_split, "arena", "semi")
            .withColumn("arena", F.xxhash64("arena", "phrase"))
            .drop("phrase")
        )


def _explode_rare_phrases(
    skewed_texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per group member and rare ``phrase``. Any two members that could match share a rare phrase.

    A phrase is a set of shingles that occur in exactly the same texts of a group, such as a shared passage. This is
    prefix filtering: of the phrases a text shares with other clusters, the most frequent are dropped as long as their
    combined weight is too low to reach the threshold.
    """

    def compute_shingles(texts: list[str]) -> pa.Array:
        bags = ShingleBags.of(texts, similarity.shingle_words)
        entries = pa.StructArray.from_arrays(
            [bags.elements.view(np.int64), bags.weights], ["shingle", "weight"]
        )
        return list_array(entries, bags.bounds)

    bag = make_text_udf(
        compute_shingles, "array<struct<shingle: bigint, weight: bigint>>"
    )("text").alias("bag")
    total_weight = F.aggregate(
        "bag.weight", F.lit(0).cast("bigint"), lambda acc, weight: acc + weight
    )
    bags = skewed_texts.select(*_MEMBER_COLUMNS, bag).withColumns(
        {"total": total_weight, "member": F.monotonically_increasing_id()}
    )
    bags = materialize(bags)
    entries = bags.select("arena", "member", "class", F.inline("bag"))
    entries = entries.withColumn("shingle", F.xxhash64("arena", "shingle"))
    shingle_aggs = (
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("member")).alias("phrase"),
        _has_multiple_clusters(),
    )
    shared_shingles = lookup_join(
        entries,
        entries.groupBy("shingle").agg(*shingle_aggs).where("is_mixed"),
        "shingle",
    )

    phrases = shared_shingles.groupBy("member", "n_holders", "phrase").agg(
        F.sum("weight").alias("weight")
    )
    frequency_window = Window.partitionBy("member").orderBy(
        F.desc_nulls_last("n_holders"), "phrase"
    )
    cumulative = phrases.withColumn(
        "reached", F.sum("weight").over(frequency_window)
    ).join(bags.drop("bag"), "member")
    meets_threshold = (
        F.col("reached") >= similarity.threshold * F.col("total") - TOLERANCE
    )
    return cumulative.where(F.col("phrase").isNotNull() & meets_threshold).select(
        *_MEMBER_COLUMNS, "phrase"
    )


def _verified_links(
    texts: DataFrame, meeting: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Cluster each comparison batch by exact similarity, returning one edge per cluster merged into a lower one.

    ``meeting`` is the batch id within a group. Batches are assigned to tasks round-robin.
    """

    def cluster_batch(batch: pa.Table) -> pa.Table:
        labels = new_labels = batch["class"].to_numpy()
        if labels.min() < labels.max():
            bags = ShingleBags.of(batch["text"].to_pylist(), similarity.shingle_words)
            new_labels = merge_similar(labels, bags, similarity.threshold)
        changed_labels, first_indices = np.unique(
            labels[labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "node": changed_labels,
                "root": new_labels[labels != new_labels][first_indices],
            }
        )

    n_tasks = default_num_partitions(texts.sparkSession)
    task_id = F.pmod(F.hash("arena") + F.col("meeting"), F.lit(n_tasks)).cast("int")
    assigned = texts.select(
        "arena", meeting.alias("meeting"), "class", "text"
    ).withColumn("task", task_id)
    batches = assigned.repartitionById(n_tasks, "task").groupBy(
        "task", "arena", "meeting"
    )
    return batches.applyInArrow(cluster_batch, "node bigint, root bigint")
