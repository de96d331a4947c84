"""Positions, running sums and moving windows over one total order, without a single task.

A Spark window with no ``partitionBy`` moves every row to one task. Here the order is
cut into nested blocks (for time orders: UTC day, then second). Each level's block
totals are small aggregated tables; their exclusive running totals become offsets that
are joined back to the finer level. The only window over raw rows is partitioned by the
finest block, whose size is bounded by the domain (transfers sharing one block time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokenlens.functions.exact import round_half_up_ratio

_UNB = Window.unboundedPreceding


def _scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    levels: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add `<v>_run`, the inclusive running sum of each value column, to `df`."""
    if not levels:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(_UNB, 0)
        return df.select("*", *[F.sum(v).over(w).alias(f"{v}_run") for v in values])
    block, outer = levels[-1], list(levels[:-1])
    blocks = df.groupBy(*keys, *outer, block).agg(*[F.sum(v).alias(v) for v in values])
    blocks = _scan(blocks, keys, [F.col(block)], outer, values)
    offsets = blocks.select(
        *keys, block, *[(F.col(f"{v}_run") - F.col(v)).alias(f"{v}_off") for v in values]
    )
    w = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(_UNB, 0)
    return df.join(offsets, [*keys, block]).select(
        *df.columns, *[(F.sum(v).over(w) + F.col(f"{v}_off")).alias(f"{v}_run") for v in values]
    )


def running_totals(
    df: DataFrame,
    order: Sequence[Column],
    levels: Sequence[Column],
    values: dict[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Inclusive running sums of `values` along `order`, restarting for each `keys` group.

    `levels` run from coarsest to finest; each must be non-decreasing along `order`
    (for a descending time order, use negated day and second numbers). Returns `df` with
    one column per entry of `values`.
    """
    level_names = [f"_lvl{i}" for i in range(len(levels))]
    value_names = [f"_val{i}" for i in range(len(values))]
    prepared = df.select(
        "*",
        *[c.alias(n) for c, n in zip(levels, level_names)],
        *[c.alias(n) for c, n in zip(values.values(), value_names)],
    )
    scanned = _scan(prepared, list(keys), list(order), level_names, value_names)
    return scanned.select(
        *df.columns,
        *[F.col(f"{n}_run").alias(out) for n, out in zip(value_names, values.keys())],
    )


def newest_first_order(ts: str = "ts", tie: str = "tx_hash") -> list[Column]:
    """The library's one total order: time descending, then hash ascending."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).asc()]


def newest_first_levels(ts: str = "ts") -> list[Column]:
    """Nested time blocks (UTC day, second), non-decreasing along `newest_first_order`."""
    e = F.coalesce(F.unix_seconds(F.col(ts)), F.lit(-(2**62)))
    return [-F.floor(e / 86400), -e]


def oldest_first_levels(seconds: Column) -> list[Column]:
    return [F.floor(seconds / 86400)]


def global_row_number(
    df: DataFrame, order: Sequence[Column], levels: Sequence[Column], keys: Sequence[str] = (), name: str = "pos"
) -> DataFrame:
    """Number rows from 1 along `order` within each `keys` group (all rows when none)."""
    return running_totals(df, order, levels, {name: F.lit(1).cast("bigint")}, keys)


def running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    levels: Sequence[Column],
    keys: Sequence[str] = (),
    pos: str = "pos",
    name: str = "running_sum",
) -> DataFrame:
    """Position and exact running sum of `value` along one order."""
    return running_totals(
        df,
        order,
        levels,
        {pos: F.lit(1).cast("bigint"), name: F.col(value).cast("decimal(38,0)")},
        keys,
    )


def moving_avg_rows(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    levels: Sequence[Column],
    rows: int = 7,
    keys: Sequence[str] = (),
    pos: str = "pos",
    running: str = "running_sum",
    chunk: int = 4096,
) -> DataFrame:
    """Mean of `value` over the current row and up to `rows - 1` rows before it, exactly.

    Positions come from the prefix scan. The order is then cut into chunks of `chunk`
    positions; each row is also copied into the later chunks its next `rows - 1`
    positions fall in, so a window partitioned by chunk sees every row's full frame. Only the copy in a row's
    own chunk is kept. Adds `pos`, the running sum, `moving_avg` and `window_size`; the
    mean is rounded to an integer with halves up.
    """
    keys = list(keys)
    stats = running_sum(df, value, order, levels, keys, pos=pos, name=running)
    own = F.floor((F.col(pos) - 1) / chunk).cast("bigint")
    reach = F.floor((F.col(pos) - 1 + (rows - 1)) / chunk).cast("bigint")
    copies = stats.withColumn("_own", own).withColumn("_chunk", F.explode(F.sequence(own, reach)))
    w = Window.partitionBy(*keys, "_chunk").orderBy(pos).rowsBetween(-(rows - 1), 0)
    framed = copies.select(
        "*",
        F.sum(F.col(value).cast("decimal(38,0)")).over(w).alias("_wsum"),
        F.count(F.lit(1)).over(w).cast("int").alias("window_size"),
    ).where(F.col("_chunk") == F.col("_own"))
    return framed.select(
        *stats.columns,
        round_half_up_ratio(F.col("_wsum"), F.col("window_size")).alias("moving_avg"),
        "window_size",
    )


def moving_avg_time(
    df: DataFrame,
    value: str,
    seconds: Column,
    width: int = 604800,
    keys: Sequence[str] = (),
    scale: int = 2,
) -> DataFrame:
    """Mean of `value` over all rows whose time lies in [t - width, t], ties included.

    Each second with rows enters the window at t and leaves it at t + width + 1. The
    enter and leave deltas are summed per point and scanned in time order; the scan at a
    row's own second is its window. Adds `window_rows` and `avg_gas`.
    """
    keys = list(keys)
    rows = df.withColumn("_t", seconds.cast("bigint"))
    per_second = rows.groupBy(*keys, "_t").agg(
        F.sum(F.col(value).cast("decimal(38,0)")).alias("_s"), F.count(F.lit(1)).alias("_c")
    )
    deltas = per_second.select(*keys, F.col("_t").alias("_p"), "_s", "_c").unionByName(
        per_second.select(
            *keys,
            (F.col("_t") + width + 1).alias("_p"),
            (-F.col("_s")).cast("decimal(38,0)").alias("_s"),
            (-F.col("_c")).alias("_c"),
        )
    )
    points = deltas.groupBy(*keys, "_p").agg(F.sum("_s").alias("_s"), F.sum("_c").alias("_c"))
    scanned = running_totals(
        points,
        [F.col("_p")],
        oldest_first_levels(F.col("_p")),
        {"_ws": F.col("_s"), "_wc": F.col("_c")},
        keys,
    ).select(*keys, F.col("_p").alias("_t"), "_ws", "_wc")
    out = rows.join(scanned, [*keys, "_t"])
    return out.select(
        *df.columns,
        F.col("_wc").cast("bigint").alias("window_rows"),
        round_half_up_ratio(F.col("_ws"), F.col("_wc"), scale).alias("avg_gas"),
    )
