"""Document fingerprints using improved consistent weighted sampling (Ioffe, 2010), in pure Spark SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelframes.functions.columns import column, let
from modelframes.llm.texts import text_or_empty

# Hex digits kept per sample. Two different samples collide with probability 1 in 65,536.
_HEX_DIGITS_PER_SAMPLE = 4
# Pruning threshold. A text's minimum key times its total weight follows a standard exponential distribution, which
# exceeds this value with probability 1 in 500 million.
_HOPELESS = 20.0


def fingerprint_texts(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    n_samples: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Return the ``keys`` and a ``fingerprint`` per text: ``n_samples`` weighted samples of its terms, hex-encoded.

    Terms are lowercased words split on ASCII whitespace and weighted by their counts. The probability that two texts
    match in a sample equals their generalised Jaccard similarity (the sum of minimum counts over the sum of maximum
    counts), which ``likeness`` estimates. A fingerprint depends only on its text and the parameters.

    For each sample, every term draws ``r`` and ``c`` from Gamma(2, 1) and ``b`` from Uniform(0, 1). With
    ``t = floor(ln(weight) / r + b)`` its key is ``c / exp(r * (t - b + 1))``, and the sample is the term and ``t`` with
    the minimum key. Terms and draws stay within their task and only the minimum keys are shuffled. No shuffle is needed
    if the input is already partitioned by a subset of ``keys``.

    Null, empty and blank texts have a single empty term, so they match only each other. Null is a valid value in
    ``keys``. Rows with equal ``keys`` are merged into one, using each term's maximum count across those rows.
    Long texts are not truncated, empty input returns no rows, and other columns are dropped.
    """
    if n_samples < 1:
        raise ValueError("A fingerprint needs at least one sample.")
    key_cols = [f"key_{i}" for i in range(len(keys))]
    texts_df = docs.select(
        *[column(key).alias(name) for key, name in zip(keys, key_cols)],
        text_or_empty(text_col).alias("text"),
    )
    terms_df = texts_df.select(
        *key_cols, F.inline_outer(_weighted_terms(F.col("text"), seed))
    )
    draws_df = terms_df.withColumn("sample", F.explode(F.lit(list(range(n_samples)))))

    # r = -ln(u_below * u_above) and b = -ln(u_below) / r are independent and have the distributions in the docstring.
    first_hash = F.xxhash64("term", "sample")
    second_hash = F.xxhash64("term", F.bitwise_not("sample"))
    u_above = _hash_to_uniform(first_hash, 32, 32)
    u_below = _hash_to_uniform(second_hash, 32, 32)
    u = _hash_to_uniform(first_hash, 16, 16)
    v = _hash_to_uniform(first_hash, 0, 16)
    weight = F.col("weight")
    t_is_zero = weight * u_above < 1

    # Logarithms dominate the cost, so use a lower bound on the key to prune draws that cannot be the minimum.
    key_lower_bound = (
        (2 - u - v) * u_above * F.when(t_is_zero, 1.0).otherwise(u_below / weight)
    )
    candidates_df = draws_df.where(key_lower_bound * F.col("total") < _HOPELESS)
    exp_neg_r = u_below * u_above
    t = F.floor(F.log(u_below / weight) / F.log(exp_neg_r))
    key = (
        -F.log(u * v) * u_above * F.when(t_is_zero, 1.0).otherwise(F.pow(exp_neg_r, t))
    )
    min_keys_df = candidates_df.groupBy(*key_cols, "sample").agg(
        F.min(key).alias("key")
    )

    # The key is a function of the term and t, so its hash identifies both.
    code = F.pmod(F.xxhash64("key"), F.lit(16**_HEX_DIGITS_PER_SAMPLE))
    pivot_exprs = [
        F.max(F.when(F.col("sample") == i, F.col("code"))).alias(f"code_{i}")
        for i in range(n_samples)
    ]
    codes_df = min_keys_df.withColumn("code", code).groupBy(*key_cols).agg(*pivot_exprs)
    ordered_codes = F.array(*codes_df.columns[len(key_cols) :])
    hex_codes = F.transform(
        ordered_codes,
        lambda value: F.lpad(
            F.lower(F.hex(F.coalesce(value, F.lit(0)))), _HEX_DIGITS_PER_SAMPLE, "0"
        ),
    )
    return codes_df.select(*key_cols, F.array_join(hex_codes, "")).toDF(
        *keys, "fingerprint"
    )


def likeness(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, from 0 to 1, or null if either is null."""
    positions = F.sequence(
        F.lit(1), F.octet_length(left), F.lit(_HEX_DIGITS_PER_SAMPLE)
    )
    left_bytes = left.cast("binary")
    right_bytes = right.cast("binary")
    matches = F.filter(
        positions,
        lambda pos: F.substring(left_bytes, pos, _HEX_DIGITS_PER_SAMPLE)
        == F.substring(right_bytes, pos, _HEX_DIGITS_PER_SAMPLE),
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.size(matches) / F.size(positions)
    )


def _weighted_terms(text: Column, seed: int) -> Column:
    """Return ``(term, weight, total)`` for each distinct word by run-length encoding the sorted word hashes."""

    def run_length_encode(hashes: Column) -> Column:
        total = F.size(hashes)

        def build_term(starts: Column, start: Column, index: Column) -> Column:
            weight = F.coalesce(F.get(starts, index + 1), total) - start
            return F.struct(
                F.get(hashes, start).alias("term"),
                weight.alias("weight"),
                total.alias("total"),
            )

        positions = F.sequence(F.lit(0), total - 1)
        run_starts = F.filter(
            positions,
            lambda pos: ~F.get(hashes, pos).eqNullSafe(F.get(hashes, pos - 1)),
        )
        return let(
            run_starts,
            lambda starts: F.transform(
                starts, lambda start, index: build_term(starts, start, index)
            ),
        )

    def hash_word(word: Column) -> Column:
        return F.xxhash64(word, F.lit(seed))

    empty_hash = hash_word(F.lit(""))
    hashes = F.sort_array(
        F.array_remove(
            F.transform(F.split(F.lower(text), r"\s"), hash_word), empty_hash
        )
    )
    return let(
        let(
            hashes,
            lambda values: F.when(F.size(values) > 0, values).otherwise(
                F.array(empty_hash)
            ),
        ),
        run_length_encode,
    )


def _hash_to_uniform(hash_value: Column, bit_offset: int, n_bits: int) -> Column:
    """Map ``n_bits`` bits of a hash to a uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(hash_value, bit_offset)
        .bitwiseAND(2**n_bits - 1)
        .cast("double")
        + 0.5
    ) * 2.0**-n_bits
