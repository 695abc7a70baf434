"""Predefined corpus queries over a directory with ``documents``, ``labels``, ``benchmark`` and ``embeddings``."""

from __future__ import annotations

import logging
import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelframes.llm.decontamination import find_contamination
from modelframes.llm.filter_audit import audit_filters
from modelframes.llm.filter_rules import RULES, evaluate_filter_rules, add_label_flags
from modelframes.llm.hard_negatives import mine_hard_negatives
from modelframes.llm.mixing import MixConfig, plan_mix
from modelframes.llm.near_duplicates import cluster_near_duplicates
from modelframes.llm.packing import pack_documents
from modelframes.llm.pseudonyms import pseudonymize
from modelframes.llm.quality import QualityModel, fit_quality_model
from modelframes.llm.repeats import remove_repeated_passages
from modelframes.llm.sharding import assign_shards, record_size
from modelframes.llm.texts import text_digest, text_or_empty
from modelframes.llm.token_store import read_token_store, write_token_store
from modelframes.llm.tokens import tokenizer_path
from modelframes.llm.toxicity import fit_toxicity_model
from modelframes.operators.relational import with_row_numbers
from modelframes.session import materialize, new_scratch_path, repartition_small_scan

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
N_SHARDS = 40
# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
# Spark redacts config keys containing "secret" from its logs.
SECRET_CONF_KEY = "spark.modelframes.pseudonyms.secret"
_DEMO_SECRET = "public, for trials only"

_log = logging.getLogger(__name__)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_pseudonym_secret(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret. If unset, log a warning and fall back to a public demo secret."""
    if secret := spark.conf.get(SECRET_CONF_KEY, None):
        return secret.encode()
    _log.warning("%s is not set, so anyone can undo the pseudonyms.", SECRET_CONF_KEY)
    return _DEMO_SECRET.encode()


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the two thirds of the labeled documents that are not held out."""
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(
        ~_is_held_out(3, 1)
    )
    return fit_quality_model(_read_texts(spark, data_dir), train_labels_df)


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its token ids and their checksum."""
    pieces_df = pack_documents(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-fit packing position of each document piece, with a checksum in place of its token ids."""
    return build_training_pieces(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. A quarter of the ids is held out of training for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = _is_held_out(4, 2)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return _select_predictions(model.transform(docs), held_out, TOXICITY_THRESHOLD)


REPEATED_PASSAGES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT *, place + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20+ words and return each document's word counts and a digest of what remains."""
    deduplicated_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), width=20
    )
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 40 shards of near-equal byte size, with slots ordered by id within each shard.

    Identical texts go to the same shard.
    """
    text = text_or_empty("text")
    records_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size("text").alias("size"),
        F.crc32(text).alias("text_crc32"),
        text_digest(text).alias("digest"),
    )
    sharded_df = assign_shards(
        materialize(records_df), F.col("digest"), F.col("size"), N_SHARDS
    )
    numbered_df = with_row_numbers(
        sharded_df, ["shard"], [F.col("doc_id").asc_nulls_last(), "digest"], "number"
    )
    return numbered_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("number") - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(_read_texts(spark, data_dir))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC, then read them back and return each document's start offset and checksum."""

    def compute_checksums(ids: pa.Array) -> pa.Array:
        values = ids.values.to_numpy().astype("<i4", copy=False)
        bounds = ids.offsets.to_pylist()
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in zip(bounds, bounds[1:])],
            pa.int64(),
        )

    path = new_scratch_path(spark, "token-store")
    write_token_store(
        read_corpus_table(spark, data_dir, "documents"),
        path,
        tokenizer_path("byte_bpe_50k.json"),
        0,
    )
    return (
        read_token_store(spark, path)
        .withColumn("ids_crc32", F.arrow_udf(compute_checksums, "bigint")("ids"))
        .drop("ids")
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, along with the count, types and positions of the replacements."""
    pseudonymized_df = pseudonymize(
        _read_texts(spark, data_dir), get_pseudonym_secret(spark)
    )
    return pseudonymized_df.select(
        "doc_id", "text", F.size("pii_spans").alias("n_replaced"), "pii_spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with log odds for ranking. A third of the ids is held out for evaluation."""
    scored_df = train_quality_model(spark, data_dir).transform(
        _read_texts(spark, data_dir), log_odds_col="log_odds"
    )
    return _select_predictions(
        scored_df, _is_held_out(3, 1), QUALITY_THRESHOLD, "log_odds"
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-gram matches with benchmark items, with a digest of the item ids."""
    overlap_df = find_contamination(
        _read_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        width=10,
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word contribution to a weighted mix 1.5 times the corpus size, capped at two epochs."""
    sources_df = (
        read_corpus_table(spark, data_dir, "documents").select("source").distinct()
    )
    numbered_df = with_row_numbers(
        sources_df, [], [F.col("source").asc_nulls_last()], "number"
    )
    weight = F.get(
        F.lit(list(SOURCE_WEIGHTS)),
        ((F.col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int"),
    )
    plan_df = plan_mix(
        _read_texts(spark, data_dir, "source"),
        numbered_df.withColumn("weight", weight),
        MixConfig(1.5, max_epochs=2),
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


FILTER_INTERACTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(rank() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) > 1, 'E', '')
    ) AS failed
    FROM worded
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x
), steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
), followed AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           translate(failed, filter_order[:step - 1], '') <> failed AS gone
    FROM judged, steps
), counted AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT gone AND NOT fails) AS kept,
           count(*) FILTER (NOT gone AND fails) AS removed,
           count(*) FILTER (gone AND fails) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (NOT gone AND fails AND is_good) AS good_lost,
           count(*) FILTER (NOT gone AND fails AND is_toxic) AS toxic_lost
    FROM followed LEFT JOIN (
        SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic FROM labels GROUP BY doc_id
    ) USING (doc_id)
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per language, the total, good and toxic documents removed by five filters in all 120 orderings.

    The filters are A (too short), B (repetitive), C (excessive uppercase), D (symbols) and E (exact duplicates).
    """
    evaluated_df = evaluate_filter_rules(
        _read_texts(spark, data_dir, "lang"), F.col("lang")
    )
    labeled_df = add_label_flags(
        evaluated_df, read_corpus_table(spark, data_dir, "labels"), "quality", "toxic"
    )
    failures = dict(zip("ABCDE", map(F.col, RULES)))
    loss_flags = {"good_lost": "quality", "toxic_lost": "toxic"}
    audit_df = audit_filters(
        labeled_df,
        failures,
        F.col("part"),
        {name: F.col(flag) for name, flag in loss_flags.items()},
    )
    return audit_df.withColumn("filter_order", F.array_join("filter_order", "")).drop(
        "filter"
    )


HARD_NEGATIVES_SQL = """
WITH quantized AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id AS id, a.label = r.label AS is_alike,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(a.vector, r.vector)]), 0)::BIGINT AS score
    FROM quantized a JOIN quantized r ON a.vec_id <> r.vec_id
    WHERE a.vec_id % 100 = 0
), positives AS (
    FROM scored WHERE is_alike QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id))::INT AS rank,
       n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 30 * p.score AND 90 * p.score
QUALIFY rank <= 10
"""


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine ten hard negatives for each of the top five positives of every hundredth embedding."""
    return mine_hard_negatives(
        read_corpus_table(spark, data_dir, "embeddings"),
        is_anchor=F.col("vec_id") % 100 == 0,
    )


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "text", *extra_cols
        ),
        "doc_id",
    )


def _is_held_out(modulus: int, remainder: int) -> Column:
    """Return a hash-based holdout predicate. It is false for null ids, which cannot have a label anyway."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
