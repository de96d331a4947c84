"""Reading and scanning the chain tables, on hand-made logs of one token."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import UTC, addr, blocks_df, log_row, logs_df, transfers_df, txns_df
from tokenlens.functions.evm import TRANSFER_TOPIC
from tokenlens.operators import approx, logs as logops, models, quality
from tokenlens.plans import jobs
from tokenlens.schemas import FILL_REQUESTS, TRANSFERS
from tokenlens.sources.tables import SchemaMismatch, read_transfers

A, B, T = addr("a"), addr("b"), addr("t")


def feed():
    """Logs around blocks 10 to 52; the odd ones differ from a plain transfer in one way each."""
    return [
        log_row("low", 9, 0, T, A, B, 1), log_row("first", 10, 0, T, A, B, 1), log_row("last", 52, 0, T, A, B, 1), log_row("high", 53, 0, T, A, B, 1),
        log_row("upper", 20, 0, T.upper().replace("0X", "0x"), A, B, 1), log_row("other", 20, 1, B, A, B, 1), log_row("gone", 20, 2, T, A, B, 1, removed=True),
        log_row("event", 20, 3, T, A, B, 1, topics=["0x" + "8" * 64]), log_row("empty", 20, 4, T, A, B, 1, topics=[]), log_row("short", 20, 5, T, A, B, 1, topics=[TRANSFER_TOPIC]),
        log_row("no data", 21, 0, T, A, B, 1, data="0x"), log_row("twice", 22, 0, T, A, B, 1), log_row("twice", 22, 0, T, A, B, 1),
    ]


def test_scan_returns_the_tokens_logs_as_they_are(spark):
    got = logops.scan_logs(logs_df(spark, feed()), f" {T.upper().replace('0X', '0x')} ", 10, 52)
    assert got.columns == ["address", "topics", "data", "tx_hash", "block_number", "log_index", "ingested_at"]
    assert sorted(r.tx_hash for r in got.collect()) == ["first", "last", "no data", "short", "twice", "twice", "upper"]


def test_extracts_of_all_ranges_keep_every_copy(spark, tmp_path):
    tables = {
        "tx_logs": logs_df(spark, feed()), "chain_blocks": blocks_df(spark, [(5, 1), (52, 2)]),
        "fill_requests": spark.createDataFrame([(1, A, T, 5, dt.datetime(2025, 4, 1, tzinfo=UTC))], FILL_REQUESTS),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    got = sorted((r.range_idx, r.tx_hash) for r in jobs.union_batches(spark, str(tmp_path)).collect())
    # Ranges of 21 blocks: 32 to 52, 11 to 31, and 0 to 10. Block 53 lies above the head.
    assert got == [(0, "last"), (1, "no data"), (1, "short"), (1, "twice"), (1, "twice"), (1, "upper"), (2, "first"), (2, "low")]


def test_stored_table_is_read_with_its_declared_schema(spark, tmp_path):
    missing, other, good = (str(tmp_path / n) for n in ("missing", "other", "good"))
    with pytest.raises(FileNotFoundError):
        read_transfers(spark, missing)
    empty = read_transfers(spark, missing, missing_ok=True)
    assert empty.schema == TRANSFERS and empty.collect() == []
    table = transfers_df(spark, [("x", "2025-03-01 00:00:00", 5)])
    table.withColumn("gas_price", F.col("gas_price").cast("string")).write.parquet(other)
    with pytest.raises(SchemaMismatch):
        read_transfers(spark, other)
    table.write.parquet(good)
    assert [r.gas_price for r in read_transfers(spark, good).collect()] == [Decimal(5)]


def test_withdrawn_transfers_count_whatever_their_parties_look_like(spark):
    odd = [TRANSFER_TOPIC, "0x12", "not a word"]
    rows = [
        log_row("gone", 1, 0, T, A, B, 1, removed=True), log_row("gone", 1, 0, T, A, B, 1),
        log_row("odd", 1, 1, T, A, B, 1, removed=True, topics=odd),
        log_row("stands", 1, 2, T, A, B, 1, removed=True), log_row("stands", 1, 3, T, A, B, 1, topics=odd),
        log_row("two topics", 1, 4, T, A, B, 1, removed=True, topics=odd[:2]),
    ]
    names = ["gone", "odd", "stands", "two topics", "no log"]
    stored = transfers_df(spark, [(n, "2025-03-01 00:00:00", 5) for n in names])
    got = quality.removed_log_cleanup(stored, logs_df(spark, rows))
    assert sorted((r.tx_hash, r.logs) for r in got.collect()) == [("gone", 1), ("odd", 1)]


def test_forecast_covers_the_last_days_that_have_prices(spark):
    days = [d for d in range(40) if d not in (33, 35, 36)]
    start = 1740787200
    blocks = blocks_df(spark, [(d, start + 86400 * d) for d in range(40)])
    txns = txns_df(spark, [(f"t{d}", d, 1000 + 10 * d) for d in days] + [("free", 33, None)])
    got = {(r.day - dt.date(2025, 3, 1)).days: r for r in models.gas_price_forecast(txns, blocks).collect()}
    assert sorted(got) == days[-7:]
    assert {r.naive for r in got.values()} == {Decimal(1000 + 10 * days[-8])}


def test_sketches_of_parts_merge_into_the_whole(spark):
    rows = spark.range(60_000).select(
        F.when(F.col("id") < 50, "small").otherwise("large").alias("token"), (F.col("id") % 4).alias("day"),
        F.concat(F.lit("s"), F.col("id") % 40_000).alias("from_address"), F.concat(F.lit("r"), F.col("id") % 7).alias("to_address"),
    )
    count = lambda c: F.theta_sketch_estimate(c)
    merged = approx.merge_sketches(approx.party_sketches(rows, "day")).select("token", "transfers", count("senders"), count("recipients"))
    for got in (merged, approx.approx_distinct_senders(rows)):
        found = {r[0]: r[1:] for r in got.collect()}
        assert found["small"] == (50, 50, 7) and found["large"][0] == 59_950 and found["large"][2] == 7
        assert abs(found["large"][1] / 40_000 - 1) < 0.03
