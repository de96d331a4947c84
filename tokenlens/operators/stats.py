"""Aggregates over transfers and prices: daily sums, counts and exact or approximate medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions.exact import epoch_seconds, utc_date
from tokenlens.operators.ordering import running_totals
from tokenlens.sources.sinks import checkpointed


def priced_transfers(transfers: DataFrame) -> DataFrame:
    """Rows with a gas price, zero included, as the statistics read them."""
    return transfers.where(F.col("gas_price").isNotNull())


def drop_unpriced(df: DataFrame) -> DataFrame:
    """Rows whose gas price is present and not zero, as the fill writes them."""
    return df.where(F.col("gas_price").isNotNull() & (F.col("gas_price") != 0))


def sum_by_date(transfers: DataFrame, value: str = "gas_price", ts: str = "ts") -> DataFrame:
    """Exact sum of `value` per UTC date of `ts`, for dates with at least one priced row."""
    return (
        priced_transfers(transfers)
        .groupBy(utc_date(ts).alias("day"))
        .agg(F.sum(F.col(value).cast("decimal(38,0)")).alias("gas_sum"), F.count(F.lit(1)).alias("rows"))
        .select(
            "day",
            F.col("day").cast("string").alias("day_text"),
            "gas_sum",
            F.col("gas_sum").cast("string").alias("sum_text"),
            "rows",
        )
    )


def report_counts(transfers: DataFrame) -> DataFrame:
    """How many events and moving-average points an export holds, and over how many days."""
    priced = F.col("gas_price").isNotNull()
    return transfers.agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(priced, 1)).alias("avg_points"),
        F.count_distinct(F.when(priced, utc_date("ts"))).alias("days"),
    )


def _middle_ranks(n: Column) -> tuple[Column, Column]:
    """Ranks (n + 1) div 2 and (n + 2) div 2: one middle rank for odd n, two for even."""
    return F.floor((n + 1) / 2), F.floor((n + 2) / 2)


# Slices of a median bracket ranked in parallel by the prefix scan.
_RANK_SLICES = 4096


def exact_median(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    result_type: str = "decimal(38,1)",
    accuracy: int = 10000,
    name: str = "median",
    materialize: bool = False,
    few_groups: bool = False,
) -> DataFrame:
    """Exact median of `value` per `keys` group (nulls ignored, ties as separate ranks).

    An approximate quantile sketch brackets the middle ranks; exact counts below and
    inside the bracket confirm it (a group whose bracket misses falls back to its whole
    range). Only the distinct values inside the bracket are ranked, each with its count,
    so a heavily repeated value is one row and no group is sorted whole.
    Returns keys, `n` and `name`; with no keys, one row (median null when n = 0).

    The values are read in several passes. With `materialize`, the narrow (keys, value)
    rows are checkpointed first, so an input built by joins is computed once, not per pass.
    `few_groups` says that the groups are bounded in number, such as days; their brackets are
    then broadcast, and the values aren't shuffled to meet them.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    if materialize:
        vals = checkpointed(vals)
    delta = 4.0 / accuracy
    summary = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", [max(0.0, 0.5 - delta), min(1.0, 0.5 + delta)], accuracy).alias("_q"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    k1, k2 = _middle_ranks(F.col("n"))
    summary = summary.select(
        *keys, "n", "_min", "_max", F.col("_q")[0].alias("_lo"), F.col("_q")[1].alias("_hi"),
        k1.alias("_k1"), k2.alias("_k2"),
    )
    # A sketch depends on the order in which its parts arrive, so another run gives other brackets.
    # Every later step must see the same ones.
    summary = checkpointed(summary)

    def bracketed(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
        small = F.broadcast(bounds) if few_groups or not keys else bounds
        rows = vals.join(small, keys) if keys else vals.crossJoin(small)
        cls = F.when(F.col("_v") < F.col(lo), -1).when(F.col("_v") > F.col(hi), 1).otherwise(0)
        return rows.groupBy(*keys, cls.alias("_cls"), F.when(cls == 0, F.col("_v")).alias("_cv")).agg(
            F.count(F.lit(1)).alias("_cnt")
        )

    first = bracketed(summary, "_lo", "_hi")
    check = first.groupBy(*keys).agg(
        F.sum(F.when(F.col("_cls") == -1, F.col("_cnt")).otherwise(0)).alias("_below"),
        F.sum(F.when(F.col("_cls") <= 0, F.col("_cnt")).otherwise(0)).alias("_upto"),
    )
    verdict = summary.join(check, keys, "left") if keys else summary.crossJoin(check)
    verdict = verdict.withColumn(
        "_ok", (F.coalesce(F.col("_below"), F.lit(0)) < F.col("_k1")) & (F.coalesce(F.col("_upto"), F.lit(0)) >= F.col("_k2"))
    )
    good = verdict.where("_ok").select(
        *keys, "n", "_k1", "_k2", F.coalesce("_below", F.lit(0)).alias("_below"),
        F.col("_lo").alias("_blo"), F.col("_hi").alias("_bhi"),
    )
    bad = verdict.where(~F.col("_ok")).select(*keys, "n", "_k1", "_k2", "_min", "_max")
    first_in = first.where(F.col("_cls") == 0).select(*keys, "_cv", "_cnt")
    cand_good = (first_in.join(good, keys) if keys else first_in.crossJoin(good)).select(
        *keys, "_cv", "_cnt", "n", "_k1", "_k2", "_below", "_blo", "_bhi"
    )
    retry = bracketed(bad, "_min", "_max").where(F.col("_cls") == 0).select(*keys, "_cv", "_cnt")
    cand_bad = (retry.join(bad, keys) if keys else retry.crossJoin(bad)).select(
        *keys, "_cv", "_cnt", "n", "_k1", "_k2", F.lit(0).cast("bigint").alias("_below"),
        F.col("_min").alias("_blo"), F.col("_max").alias("_bhi"),
    )
    cand = cand_good.unionByName(cand_bad)
    # Rank the bracket's distinct values by a blockwise prefix scan, not one window per
    # group: equal-width slices of the bracket are the blocks, so even with no keys the
    # values are spread over many tasks.
    width = (F.col("_bhi") - F.col("_blo")).cast("double")
    offset = (F.col("_cv") - F.col("_blo")).cast("double")
    slice_ = F.when(width > 0, F.floor(offset / width * _RANK_SLICES)).otherwise(F.lit(0)).cast("bigint")
    ranked = running_totals(cand, [F.col("_cv")], [slice_], {"_run": F.col("_cnt")}, keys)
    ranked = ranked.withColumn("_last", F.col("_run") + F.col("_below")).withColumn(
        "_first", F.col("_last") - F.col("_cnt") + 1
    )
    hit1 = (F.col("_first") <= F.col("_k1")) & (F.col("_k1") <= F.col("_last"))
    hit2 = (F.col("_first") <= F.col("_k2")) & (F.col("_k2") <= F.col("_last"))
    picked = ranked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        F.max(F.when(hit1, F.col("_cv"))).alias("_v1"),
        F.max(F.when(hit2, F.col("_cv"))).alias("_v2"),
    )
    med = ((F.col("_v1") + F.col("_v2")) / F.lit(2)).cast(result_type)
    out = picked.select(*keys, "n", med.alias(name))
    if keys:
        return out
    # One row even when there is nothing to rank.
    total = vals.agg(F.count(F.lit(1)).alias("n"))
    return total.join(out.drop("n"), how="left").select("n", name)


def gas_price_percentiles_by_hour(transfers: DataFrame) -> DataFrame:
    """Per UTC hour, the number of priced rows and the exact median and 90th percentile of their gas price.

    The percentile is the smallest price that at least 90% of the hour's rows don't exceed.
    """
    seconds = epoch_seconds("ts")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    prices = priced_transfers(transfers).groupBy(hour.alias("hour"), "gas_price").agg(F.count(F.lit(1)).alias("_cnt"))
    # Equal prices are one row; slices of the price's logarithm spread a busy hour over tasks.
    slice_ = F.floor(F.log2(F.col("gas_price").cast("double") + 1) * 64)
    ranked = running_totals(prices, [F.col("gas_price")], [slice_], {"_last": F.col("_cnt")}, ["hour"])
    hours = prices.groupBy("hour").agg(F.sum("_cnt").alias("n"))
    n, low, high = F.col("n"), *_middle_ranks(F.col("n"))
    at = lambda rank: F.min(F.when(F.col("_last") >= rank, F.col("gas_price")))
    # One row per hour of the calendar: small enough to broadcast.
    picked = ranked.join(F.broadcast(hours), "hour").groupBy("hour", "n").agg(
        at(low).alias("_v1"), at(high).alias("_v2"), at(F.floor((9 * n + 9) / 10)).alias("p90_gas")
    )
    median = ((F.col("_v1") + F.col("_v2")) / F.lit(2)).cast("decimal(38,1)")
    return picked.select("hour", "n", median.alias("median_gas"), F.col("p90_gas").cast("decimal(38,0)").alias("p90_gas"))


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    accuracy: int = 10000,
    few_groups: bool = False,
) -> DataFrame:
    """Approximate quantiles per group, each snapped to an actual input value.

    `few_groups` says that the groups are bounded in number, such as days; they are then broadcast.

    `percentile_approx` keeps rank error below n / accuracy but works in doubles, so
    its answer is moved to the nearest input value at or above it; the rank error bound
    is kept because no input value lies strictly between the two.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    q = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("_v", list(probs), accuracy).alias("_q")
    )
    q = q.select(*keys, "n", *[F.col("_q")[i].alias(f"_q{i}") for i in range(len(probs))])
    small = F.broadcast(q) if few_groups or not keys else q
    rows = vals.join(small, keys) if keys else vals.crossJoin(small)
    snapped = rows.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[
            F.coalesce(
                F.min(F.when(F.col("_v") >= F.col(f"_q{i}"), F.col("_v"))),
                F.max(F.when(F.col("_v") <= F.col(f"_q{i}"), F.col("_v"))),
            ).alias(name)
            for i, name in enumerate(names)
        ],
    )
    return snapped


def with_total_count(staff: DataFrame, value: str = "salary", tie: str = "employee_id") -> DataFrame:
    """Every row with the table's row count, the count of non-null values and each value's
    ascending rank (ties broken by `tie`), computed by the blockwise prefix scan."""
    counts = staff.agg(F.count(F.lit(1)).alias("total"), F.count(value).alias("valued"))
    valued = staff.where(F.col(value).isNotNull())
    ranked = running_totals(
        valued,
        [F.col(value).asc(), F.col(tie).asc()],
        [F.floor(F.col(value) / 1000), F.struct(F.col(value), F.floor(F.col(tie) / 4096))],
        {"rank_asc": F.lit(1).cast("bigint")},
    )
    unranked = staff.where(F.col(value).isNull()).withColumn("rank_asc", F.lit(None).cast("bigint"))
    return ranked.unionByName(unranked).crossJoin(F.broadcast(counts)).select(
        tie, value, "total", "valued", "rank_asc"
    )


# Reference SQL (DuckDB) for the statistics over the stored table.
SUM_BY_DATE_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day,
       strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d') AS day_text,
       CAST(sum(gas_price) AS DECIMAL(38,0)) AS gas_sum,
       CAST(CAST(sum(gas_price) AS HUGEINT) AS VARCHAR) AS sum_text,
       count(*) AS rows
FROM stored_transfers WHERE gas_price IS NOT NULL GROUP BY 1, 2
"""

REPORT_COUNTS_SQL = """
SELECT count(*) AS events, count(gas_price) AS avg_points,
       count(DISTINCT CASE WHEN gas_price IS NOT NULL THEN CAST(timezone('UTC', ts) AS DATE) END) AS days
FROM stored_transfers
"""

PRICED_TRANSFERS_SQL = "SELECT * FROM stored_transfers WHERE gas_price IS NOT NULL"

# Median by middle ranks over integer cents, so no decimal average is rounded.
MEDIAN_SALARY_SQL = """
WITH v AS (SELECT CAST(salary * 100 AS HUGEINT) AS c,
                  row_number() OVER (ORDER BY salary) AS r, count(*) OVER () AS n
           FROM staff_pay WHERE salary IS NOT NULL)
SELECT CAST(CAST(sum(c) AS DECIMAL(38,2)) * CASE WHEN count(*) = 2 THEN 0.005 ELSE 0.01 END AS DECIMAL(14,6))
       AS median_salary
FROM v WHERE r IN ((n + 1) // 2, (n + 2) // 2)
"""

EXACT_MEDIAN_GAS_SQL = """
WITH v AS (SELECT CAST(gas_price AS HUGEINT) AS g,
                  row_number() OVER (ORDER BY gas_price) AS r, count(*) OVER () AS n
           FROM stored_transfers WHERE gas_price IS NOT NULL),
m AS (SELECT CAST(CAST(sum(g) AS DECIMAL(38,1)) * CASE WHEN count(*) = 2 THEN 0.5 ELSE 1.0 END AS DECIMAL(38,1)) AS median_gas
      FROM v WHERE r IN ((n + 1) // 2, (n + 2) // 2))
SELECT (SELECT count(gas_price) FROM stored_transfers) AS n, median_gas FROM m
"""

WITH_TOTAL_COUNT_SQL = """
SELECT employee_id, salary, count(*) OVER () AS total, count(salary) OVER () AS valued,
       CASE WHEN salary IS NOT NULL THEN
         row_number() OVER (PARTITION BY salary IS NULL ORDER BY salary, employee_id) END AS rank_asc
FROM staff_pay
"""
