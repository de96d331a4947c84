"""Approximate and sampled statistics with stated error bounds.

Quantiles use Spark's `percentile_approx` sketch (rank error at most n / accuracy),
snapped to real input values; distinct counts use theta sketches; sampling is a per-row
hash draw, so the same seed picks the same rows however the input is split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.operators.activity import with_block_day
from tokenlens.operators.stats import approx_quantiles

#: Size of the sketches for distinct counts.
SKETCH_BITS = 14


def approx_median_gas(txns: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median of all gas prices (rank error below 0.01 n), with the exact n."""
    q = approx_quantiles(txns, "gas_price", [0.5], ["approx_median"], accuracy=accuracy)
    total = txns.agg(F.count("gas_price").alias("n"))
    return total.join(q.drop("n"), how="left").select("n", F.col("approx_median").cast("decimal(38,0)"))


def approx_daily_gas_quantiles(txns: DataFrame, blocks: DataFrame, accuracy: int = 10000) -> DataFrame:
    priced = with_block_day(txns.where(F.col("gas_price").isNotNull()), blocks)
    out = approx_quantiles(priced, "gas_price", [0.5, 0.9, 0.99], ["p50", "p90", "p99"], keys=["day"], accuracy=accuracy, few_groups=True)
    return out.select("day", "n", "p50", "p90", "p99")


def party_sketches(decoded: DataFrame, *keys: str) -> DataFrame:
    """Per token and `keys`: transfer count, and theta sketches of its senders and recipients.

    Sketches of any parts of the data, such as days, merge into that of the whole.
    """
    sketch = lambda c: F.theta_sketch_agg(c, SKETCH_BITS)
    return decoded.groupBy("token", *keys).agg(
        F.count(F.lit(1)).alias("transfers"), sketch("from_address").alias("senders"), sketch("to_address").alias("recipients")
    )


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """The sketches of party_sketches merged to one row per token and `keys`."""
    merged = lambda c: F.theta_union_agg(c, SKETCH_BITS).alias(c)
    return sketches.groupBy("token", *keys).agg(F.sum("transfers").alias("transfers"), merged("senders"), merged("recipients"))


def approx_distinct_senders(decoded: DataFrame) -> DataFrame:
    """Per token: exact transfer count and approximate distinct senders and recipients.

    A sketch keeps up to 2**SKETCH_BITS hashes, so smaller counts are exact and larger ones have a
    standard error of 0.8%.
    """
    return party_sketches(decoded).select(
        "token", "transfers", F.theta_sketch_estimate("senders").alias("approx_senders"), F.theta_sketch_estimate("recipients").alias("approx_recipients")
    )


def sampled_gas_average(txns: DataFrame, blocks: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Per UTC day, the mean gas price of a uniform sample of rows (each kept with probability f).

    The draw is a 64-bit hash of the seed and the row's key mapped to [0, 1), so it is
    the same for the same seed and input whatever the partitioning.
    """
    u = (F.xxhash64(F.lit(seed), F.col("tx_hash")).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / float(1 << 53))
    kept = with_block_day(txns, blocks).where((u < fraction) & F.col("gas_price").isNotNull())
    return kept.groupBy("day").agg(
        F.count(F.lit(1)).alias("sampled"), F.avg(F.col("gas_price").cast("double")).alias("est_mean")
    )


def approx_top_tokens(decoded: DataFrame, blocks: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the k tokens with the most Transfer logs.

    Counts per (day, token) are combined map-side, so the shuffle carries one row per
    token and day from each partition; the counts are exact, which meets any error bound.
    The rank filter is planned as a per-partition group limit before the final sort.
    """
    per = with_block_day(decoded, blocks).groupBy("day", "token").agg(F.count(F.lit(1)).alias("est_count"))
    n = per.groupBy("day").agg(F.sum("est_count").cast("bigint").alias("n"))
    w = Window.partitionBy("day").orderBy(F.col("est_count").desc(), F.col("token"))
    top = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(n, "day").select("day", "rank", "token", "est_count", "n")
