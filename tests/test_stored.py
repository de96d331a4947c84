"""Importing an all-text transfers table and repairing a stored one, on made-up rows."""

import datetime as dt
from decimal import Decimal

from helpers import UTC, addr, blocks_df, txns_df
from tokenlens.operators import stored
from tokenlens.schemas import TRANSFERS

A, B = addr("a"), addr("b")
TIME = dt.datetime(2025, 3, 1, 12, 30, 5, tzinfo=UTC)
utc = lambda t: t and t.astimezone(UTC)


def test_text_import_reads_whole_values_only(spark):
    good = ("7", "1", "2", "2025-03-01T12:30:05.000Z")
    rows = {
        "plain": good,
        "zeros": ("007", "000", "0", good[3]),
        "large": ("9223372036854775807", "9" * 90, "9" * 38, good[3]),
        "too large": ("9223372036854775808", "1", "1" + "0" * 38, good[3]),
        "junk": ("7 ", "0x1", "null", "Invalid Date"),
        "signs": ("-7", "+1", "1e5", "2025-03-01T12:30:05Z"),
        "other digits": ("٣", "1\n", "1.0", "2025-02-30T12:30:05.000Z"),
        "no time": ("7", "1", "2", "2025-03-01T24:30:05.000Z"),
        "empty": ("", "", "", ""),
        "missing": (None, None, None, None),
    }
    text = [(k, b, A.upper(), B, a, g, t) for k, (b, a, g, t) in rows.items()]
    df = spark.createDataFrame(text, "tx_hash string, block_number string, from_address string, to_address string, amount string, gas_price string, ts string")
    got = {r.tx_hash: (r.block_number, r.amount, r.gas_price, utc(r.ts), r.unread) for r in stored.import_text_transfers(df).collect()}
    every = "block_number,amount,gas_price,ts"
    nothing = (None, None, None, None, every)
    assert got == {
        "plain": (7, "1", Decimal(2), TIME, ""),
        "zeros": (7, "0", Decimal(0), TIME, ""),
        "large": (2**63 - 1, "9" * 90, Decimal("9" * 38), TIME, ""),
        "too large": (None, "1", None, TIME, "block_number,gas_price"),
        "no time": (7, "1", Decimal(2), None, "ts"),
        **dict.fromkeys(["junk", "signs", "other digits", "empty", "missing"], nothing),
    }
    assert all(r.from_address == A.lower() for r in stored.import_text_transfers(df).collect())


def test_repair_takes_the_chain_values_and_is_stable(spark):
    old = TIME - dt.timedelta(days=9)
    table = spark.createDataFrame(
        [
            ("right", 1, A, B, "5", Decimal(3), TIME),
            ("wrong", 9, A.upper().replace("0X", "0x"), B, "6", None, old),
            ("padded", 1, A, B, "05", Decimal(3), TIME),
            ("other party", 1, B, A, "7", Decimal(3), TIME),
            ("free", 1, A, B, "5", Decimal(8), TIME),
            ("unknown", 77, A, B, "5", None, old),
        ],
        TRANSFERS,
    )
    logs = [("right", 1, 0, "5"), ("right", 1, 4, "6"), ("wrong", 2, 3, "1"), ("wrong", 2, 5, "2"), ("wrong", 2, 4, "3"), ("padded", 1, 0, "5"), ("other party", 1, 0, "5")]
    decoded = spark.createDataFrame([(h, b, i, A, B, a) for h, b, i, a in logs], "tx_hash string, block_number bigint, log_index int, from_address string, to_address string, amount string")
    txns = txns_df(spark, [("right", 1, 3), ("wrong", 2, 4), ("padded", 1, 3), ("other party", 1, None), ("free", 1, 0)])
    blocks = blocks_df(spark, [(1, int(TIME.timestamp())), (2, int(TIME.timestamp()) + 12)])
    fixed = stored.repair_stored_transfers(table, decoded, txns, blocks)
    got = {r.tx_hash: (r.block_number, r.amount, r.gas_price, utc(r.ts), r.changed) for r in fixed.collect()}
    assert got == {
        "right": (1, "5", Decimal(3), TIME, ""),
        "wrong": (2, "2", Decimal(4), TIME + dt.timedelta(seconds=12), "block_number,amount,gas_price,ts"),
        "padded": (1, "05", Decimal(3), TIME, ""),
        "other party": (1, "7", Decimal(3), TIME, ""),
        "free": (1, "5", Decimal(8), TIME, ""),
        "unknown": (77, "5", None, old, ""),
    }
    assert {r.from_address for r in fixed.where("tx_hash = 'wrong'").collect()} == {A.upper().replace("0X", "0x")}
    assert {r.column: r.rows for r in stored.change_counts(fixed).collect()} == dict.fromkeys(["block_number", "amount", "gas_price", "ts"], 1)
    again = stored.repair_stored_transfers(fixed.drop("changed"), decoded, txns, blocks)
    assert again.where("changed <> ''").isEmpty()
