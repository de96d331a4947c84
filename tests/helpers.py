"""Small hand-built chain tables for tests; every address and hash here is made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tokenlens.functions.evm import TRANSFER_TOPIC
from tokenlens.schemas import CHAIN_BLOCKS, CHAIN_TXNS, TRANSFERS, TX_LOGS

UTC = dt.timezone.utc


def addr(name: str) -> str:
    """A made-up 20-byte address derived from a short name."""
    return "0x" + name.encode().hex().rjust(40, "0")[-40:]


def word_of_address(a: str) -> str:
    return "0x" + "0" * 24 + a[2:]


def word(n: int) -> str:
    return "0x" + format(n, "064x")


def log_row(tx, block, idx, token, frm, to, amount, removed=False, ingested=None, topics=None, data=None):
    ingested = ingested or dt.datetime(2025, 3, 1, tzinfo=UTC) + dt.timedelta(seconds=block)
    if topics is None:
        topics = [TRANSFER_TOPIC, word_of_address(frm), word_of_address(to)]
    return (token, topics, word(amount) if data is None else data, tx, block, idx, removed, ingested)


def logs_df(spark, rows):
    return spark.createDataFrame(rows, TX_LOGS)


def txns_df(spark, rows):
    """rows: (tx_hash, block_number, gas_price or None)."""
    return spark.createDataFrame(
        [(h, b, 0, addr("sender"), addr("contract"), None if g is None else Decimal(g)) for h, b, g in rows], CHAIN_TXNS
    )


def blocks_df(spark, rows):
    """rows: (block_number, block_time)."""
    return spark.createDataFrame([(b, f"0xblock{b}", t) for b, t in rows], CHAIN_BLOCKS)


def transfers_df(spark, rows):
    """rows: (tx_hash, ts as 'YYYY-MM-DD HH:MM:SS' UTC, gas_price or None)."""
    out = []
    for i, (h, ts, g) in enumerate(rows):
        t = dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        out.append((h, 100 + i, addr("a"), addr("b"), "1", None if g is None else Decimal(g), t))
    return spark.createDataFrame(out, TRANSFERS)
