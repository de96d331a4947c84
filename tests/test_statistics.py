import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import UTC, addr, blocks_df, log_row, logs_df, transfers_df, txns_df
from tokenlens.operators import activity, ordering, stats
from tokenlens.plans import export

# Nine transfers: a and b tie, c and d straddle midnight, f is exactly seven days
# before a and g one second earlier.
NINE = [
    ("a", "2025-05-31 02:40:47", 10),
    ("b", "2025-05-31 02:40:47", 21),
    ("c", "2025-05-31 00:00:00", 30),
    ("d", "2025-05-30 23:59:59", 40),
    ("e", "2025-05-28 12:00:00", 50),
    ("f", "2025-05-24 02:40:47", 60),
    ("g", "2025-05-24 02:40:46", 70),
    ("h", "2025-05-20 00:00:00", 80),
    ("i", "2025-05-01 00:00:00", 90),
]
RUNNING = [10, 31, 61, 101, 151, 211, 281, 361, 451]
AVERAGE = [10, 16, 20, 25, 30, 35, 40, 50, 60]
SIZE = [1, 2, 3, 4, 5, 6, 7, 7, 7]
TIME_AVG = ["35.17", "35.17", "50.00", "55.00", "60.00", "70.00", "75.00", "80.00", "90.00"]


@pytest.mark.parametrize("chunk", [1, 2, 64])
def test_row_statistics_any_chunk(spark, chunk):
    df = transfers_df(spark, NINE).select("tx_hash", "ts", "gas_price")
    out = ordering.moving_avg_rows(
        df, "gas_price", ordering.newest_first_order(), ordering.newest_first_levels(), chunk=chunk
    )
    rows = sorted(out.collect(), key=lambda r: r.pos)
    assert [r.tx_hash for r in rows] == list("abcdefghi")
    assert [int(r.running_sum) for r in rows] == RUNNING
    assert [int(r.moving_avg) for r in rows] == AVERAGE
    assert [r.window_size for r in rows] == SIZE


def test_time_window_average(spark):
    df = transfers_df(spark, NINE).select("tx_hash", "ts", "gas_price")
    out = ordering.moving_avg_time(df, "gas_price", F.unix_seconds("ts"))
    got = {r.tx_hash: str(r.avg_gas) for r in out.collect()}
    assert [got[k] for k in "abcdefghi"] == TIME_AVG


def test_time_window_rounds_once(spark):
    rows = [(f"t{i}", "2025-05-31 00:00:00", 1) for i in range(200)] + [("x", "2025-05-31 00:00:00", 2)]
    out = ordering.moving_avg_time(transfers_df(spark, rows).select("tx_hash", "ts", "gas_price"), "gas_price", F.unix_seconds("ts"))
    assert {str(r.avg_gas) for r in out.collect()} == {"1.00"}


def test_report_lines_hold_events_and_days(spark, tmp_path):
    transfers_df(spark, NINE).write.parquet(f"{tmp_path}/table")
    events, days = export.export_jsonl(spark, f"{tmp_path}/table", f"{tmp_path}/report")
    rows = spark.read.json(events).orderBy("pos").collect()
    assert [r.txHash for r in rows] == list("abcdefghi") and rows[0].timeStamp == "2025-05-31T02:40:47.000Z"
    priced = [r for r in rows if r.stat_pos]
    assert [r.cumulativeSum for r in priced] == RUNNING and [r.slidingAvg for r in priced] == AVERAGE
    assert {"2025-05-31": "61", "2025-05-30": "40"}.items() <= {r.date: r["sum"] for r in spark.read.json(days).collect()}.items()


def test_first_and_last_seen(spark):
    decoded = spark.createDataFrame(
        [("t", "a", "b", 5), ("t", "b", "b", 7), ("t", "c", "a", 9), ("u", "a", "c", 6)],
        "token string, from_address string, to_address string, block_number long",
    )
    got = activity.account_first_last_seen(decoded, blocks_df(spark, [(5, 50), (6, 60), (9, 90)]))
    rows = got.selectExpr("token", "account", "first_block", "last_block", "unix_seconds(first_seen)", "unix_seconds(last_seen)").collect()
    assert sorted(map(tuple, rows), key=str) == [
        ("t", "a", 5, 9, 50, 90), ("t", "b", 5, 7, 50, None), ("t", "c", 9, 9, 90, 90), ("u", "a", 6, 6, 60, 60), ("u", "c", 6, 6, 60, 60),
    ]


def _salaries(spark, values):
    return spark.createDataFrame(
        [(i, None if v is None else Decimal(v)) for i, v in enumerate(values)], "employee_id long, salary decimal(10,2)"
    )


@pytest.mark.parametrize(
    "values, expected",
    [
        ([50000 + 2000 * i for i in range(20)], Decimal("69000")),
        ([50000 + 2000 * i for i in range(19)], Decimal("68000")),
        (["1.01", "1.02"], Decimal("1.015")),
        ([None, 10, 20, 30], Decimal("20")),
        ([5, 5, 5, 7], Decimal("5")),
    ],
)
def test_exact_median(spark, values, expected):
    out = stats.exact_median(_salaries(spark, values), "salary", result_type="decimal(14,6)").first()
    assert out.median == expected


def test_median_of_nothing_is_one_null_row(spark):
    rows = stats.exact_median(_salaries(spark, [None]), "salary").collect()
    assert len(rows) == 1 and rows[0].n == 0 and rows[0].median is None


def test_median_keeps_wide_integers(spark):
    df = spark.createDataFrame([(Decimal(9007199254740993),), (Decimal(9007199254740993),)], "g decimal(38,0)")
    assert stats.exact_median(df, "g").first().median == Decimal(9007199254740993)


def test_grouped_median_matches_python(spark):
    import random
    import statistics

    rng = random.Random(3)
    rows = [(rng.choice("xyz"), Decimal(rng.choice([rng.randint(0, 50), 7]))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v decimal(38,0)")
    got = {r.k: r.median for r in stats.exact_median(df, "v", keys=["k"]).collect()}
    for k in "xyz":
        expect = statistics.median(sorted(v for kk, v in rows if kk == k))
        assert got[k] == Decimal(expect)


def test_rank_with_total(spark):
    df = _salaries(spark, [30, None, 10, 30, 20])
    got = {r.employee_id: r for r in stats.with_total_count(df).collect()}
    assert {r.total for r in got.values()} == {5} and {r.valued for r in got.values()} == {4}
    assert [got[i].rank_asc for i in range(5)] == [3, None, 1, 4, 2]


@pytest.mark.parametrize("accuracy", [10, 10000])
def test_ungrouped_median_of_wide_distinct_values_matches_python(spark, accuracy):
    import random
    import statistics

    rng = random.Random(11)
    values = [rng.randrange(0, 10**30) for _ in range(4001)] + [5] * 300
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,0)")
    out = stats.exact_median(df, "v", accuracy=accuracy).first()
    assert out.n == len(values)
    assert out.median == Decimal(statistics.median(sorted(values)))


def test_median_holds_when_every_run_sketches_another_bracket(spark, monkeypatch):
    draw = F.java_method(F.lit("java.lang.Math"), F.lit("random")).cast("double")
    bracket = F.array((draw * 500).cast("bigint") + 1, (draw * 499).cast("bigint") + 502)
    df = spark.range(1, 1002).select("id", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("k"))
    with monkeypatch.context() as m:
        m.setattr(stats.F, "percentile_approx", lambda *_: bracket)
        median = stats.exact_median(df, "id", keys=["k"])
    assert {(r.k, r.n, int(r.median)) for r in median.collect()} == {(k, 1001, 501) for k in range(1, 21)}


def test_account_statistics_of_crowded_accounts(spark):
    """A busy account goes through the ordered scan, others don't; a versioned log and one without a block are in between."""
    late = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = [log_row(f"h{i}", 100 + i // 3, i, addr("T"), addr("busy"), addr(f"x{i % 7}"), 1) for i in range(40)]
    rows += [log_row("h3", 101, 3, addr("T"), addr("busy"), addr("new"), 1, ingested=late), log_row("h5", 999, 0, addr("T"), addr("busy"), addr("busy"), 1)]
    logs, txns = logs_df(spark, rows), txns_df(spark, [(f"h{i}", 0, None if i == 8 else i) for i in range(40)])
    blocks = blocks_df(spark, [(b, 1740787200 + b // 2) for b in range(100, 120)])
    want = []
    sides = {(a, i) for i in range(40) for a in ("busy", "new" if i == 3 else f"x{i % 7}")} - {("busy", 5)}
    for account in {a for a, _ in sides}:
        own = sorted((i for a, i in sides if a == account and i not in (0, 8)), key=lambda i: (-((100 + i // 3) // 2), f"h{i}"))
        for k, i in enumerate(own):
            last = own[max(0, k - 6) : k + 1]
            want.append((addr(account), f"h{i}", k + 1, i, (2 * sum(last) + len(last)) // (2 * len(last)), sum(own[: k + 1])))
    for most in (1 << 20, 20):
        got = activity.gas_stats_per_account(logs, txns, blocks, most).drop("token", "ts").collect()
        assert sorted((r[0], r[1], *map(int, r[2:])) for r in got) == sorted(want)


def test_account_statistics_move_rows_three_times(spark):
    logs = logs_df(spark, [log_row("h1", 1, 0, addr("T"), addr("a"), addr("b"), 1)])
    stats = activity.gas_stats_per_account(logs, txns_df(spark, [("h1", 1, 5)]), blocks_df(spark, [(1, 9)]))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    # By block, by transaction and by account; prices and block times come to the rows.
    assert sum("Exchange hashpartitioning" in line and "REPARTITION_BY_COL" in line for line in plan.split("\n")) == 3
    assert plan.count("Exchange ") <= 5
