"""Holder balances, hourly gas percentiles, run reports and the narrowed second scan of the logs."""

import random
from collections import Counter
from decimal import Decimal

from helpers import addr, blocks_df, log_row, logs_df, transfers_df, txns_df
from tokenlens.functions.evm import ZERO_ADDRESS
from tokenlens.operators import activity, logs as logops, requests, stats

A, B, T, U = addr("A"), addr("B"), addr("T"), addr("U")


def test_holder_balances_are_exact_and_add_up(spark):
    big = 2**256 - 1
    moves = [(T, ZERO_ADDRESS, A, big), (T, ZERO_ADDRESS, A, big), (T, A, B, 7), (T, B, B, 3), (T, B, ZERO_ADDRESS, 2), (U, A, B, 5)]
    logs = logs_df(spark, [log_row(f"t{i}", 10 + i, 0, *m) for i, m in enumerate(moves)])
    limbs = activity.holder_limbs(logops.decode_transfers(logs))
    want = {}
    for token, sender, recipient, amount in moves:
        want.setdefault((token, recipient), [0, 0])[0] += amount
        want.setdefault((token, sender), [0, 0])[1] += amount
    got = {(r.token, r.account): (r.received, r.sent, r.balance) for r in activity.token_holder_balances(limbs).collect()}
    assert got == {k: (str(i), str(o), str(i - o)) for k, (i, o) in want.items()}
    totals = {r.token: (r.held, r.issued, r.agrees) for r in activity.holder_totals(limbs).collect()}
    assert totals == {T: (str(2 * big - 2), str(2 * big - 2), True), U: ("0", "0", True)}


def test_hourly_percentiles_match_sorted_prices(spark):
    rng = random.Random(4)
    rows, hours = [], {}
    for i in range(400):
        hour = rng.choice([0, 7, 8, 23])
        price = rng.choice([None, 0, 5, rng.randrange(10**9), 2**70 + rng.randrange(9)])
        rows.append((f"t{i}", f"2025-03-09 {hour:02}:{rng.randrange(60):02}:59", price))
        if price is not None:
            hours.setdefault(hour, []).append(price)
    rows.append(("only", "2025-03-10 00:00:00", 3))
    got = {}
    table = stats.gas_price_percentiles_by_hour(transfers_df(spark, rows))
    for r in table.selectExpr("unix_seconds(hour) div 3600 AS h", "*").collect():
        got[r.h] = (r.n, r.median_gas, r.p90_gas)
    base = min(got)
    want = {}
    for hour, prices in {**hours, 24: [3]}.items():
        prices.sort()
        n = len(prices)
        middle = Decimal(prices[(n + 1) // 2 - 1] + prices[(n + 2) // 2 - 1]) / 2
        want[hour] = (n, middle, prices[(9 * n + 9) // 10 - 1])
    assert {h - base: v for h, v in got.items()} == want


def test_second_scan_reads_only_blocks_that_hold_a_match(spark, tmp_path):
    rows = [log_row(f"t{b}", b, 0, T if b in (5, 6, 900000) else U, A, B, b) for b in (5, 6, 7, 400000, 900000)]
    # A later version of one log belongs to another token.
    rows.append(log_row("t6", 6, 0, U, A, B, 1, ingested=rows[-1][-1]))
    logs_df(spark, rows).write.parquet(str(tmp_path / "logs"))
    logs = spark.read.parquet(str(tmp_path / "logs"))
    found = logops.decoded_for(logs, token=T)
    assert {r.tx_hash for r in found.collect()} == {"t5", "t900000"}
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        scan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = scan.split("PushedFilters: [")[1].split("ReadSchema")[0]
    assert "LessThanOrEqual(block_number" in pushed and "Or(" in pushed
    near = logops.with_keys_of(logs, logs.where("tx_hash IN ('t5', 't900000')"))
    assert {r.tx_hash for r in near.collect()} == {"t5", "t900000"}
    assert logops.with_keys_of(logs, logs.limit(0)).count() == 0


def test_requests_report_their_counts(spark):
    logs = logs_df(spark, [log_row(f"t{b}", b, 0, T, A, B, 1) for b in (10, 50, 99)])
    txns = txns_df(spark, [("t10", 10, 5), ("t50", 50, 0), ("t99", 99, 5)])
    blocks = blocks_df(spark, [(b, 1740787200 + b) for b in (10, 50, 99)])
    asked = [(1, A, T, 2), (2, B, T, 9), (3, B, U, 1)]
    usable = spark.createDataFrame(asked, "request_id long, account string, token string, min_transactions long")
    incoming, counts = requests.requests_incoming(logs, txns, blocks, usable)
    assert {tuple(r) for r in counts.select("request_id", "selected", "stored").collect()} == {(1, 2, 1), (2, 3, 2), (3, 0, 0)}
    assert Counter(r.request_id for r in incoming.collect()) == {1: 1, 2: 2}
