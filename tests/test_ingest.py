import pytest
from pyspark.sql import functions as F

from helpers import addr, blocks_df, log_row, logs_df, transfers_df, txns_df, word
from tokenlens.functions.evm import TRANSFER_TOPIC
from tokenlens.operators import ingest, logs as logops
from tokenlens.plans.fill import FillSettings, fill

A, B, C = addr("A"), addr("B"), addr("C")
T, U = addr("T"), addr("U")


def chain(spark):
    """Account A, token T, head 100: ranges 80-100, 59-79, 38-58, 17-37 and 0-16."""
    logs = [
        log_row("t1", 100, 0, T, A, B, 1),
        log_row("t1", 100, 1, T, B, A, 2),
        log_row("t1", 100, 2, T, B, C, 3),
        log_row("t2", 80, 0, T, A, A, 0),
        log_row("t3", 79, 0, T, A, B, 5),
        log_row("t4", 70, 0, T, B, A, 6),
        log_row("t5", 59, 0, T, A, B, 2**256 - 1),
        log_row("t6", 58, 0, T, A, B, 8),
        log_row("t7", 90, 0, U, A, B, 9),
        log_row("t8", 20, 0, T, A, B, 10),
        log_row("t9", 0, 0, T, A, B, 11),
        # Undecodable rows that must be ignored.
        log_row("u1", 95, 5, T, A, B, 1, topics=[TRANSFER_TOPIC, word(1), word(2), word(3)]),
        log_row("u2", 95, 6, T, A, B, 1, topics=[]),
        log_row("u3", 95, 7, T, A, B, 1, data="0x"),
        log_row("u4", 95, 8, T, A, B, 1, removed=True),
    ]
    txns = [("t1", 100, 10), ("t2", 80, 20), ("t3", 79, 0), ("t4", 70, None), ("t5", 59, 50),
            ("t7", 90, 70), ("t8", 20, 80), ("t9", 0, 90), ("u1", 95, 1), ("u2", 95, 1), ("u3", 95, 1), ("u4", 95, 1)]
    blocks = [(b, 1740787200 + 12 * b) for b in range(0, 101) if b != 20]
    return logs_df(spark, logs), txns_df(spark, txns), blocks_df(spark, blocks)


CASES = [
    (1, "t1 t2", "t1 t2", ""),
    (2, "t1 t2", "t1 t2", ""),
    (3, "t1 t2 t3 t4 t5", "t1 t2 t5", ""),
    (6, "t1 t2 t3 t4 t5 t6", "t1 t2 t5", "t6"),
    (100, "t1 t2 t3 t4 t5 t6 t8 t9", "t1 t2 t5 t9", "t6 t8"),
]


@pytest.mark.parametrize("n, selected, stored, unmatched", CASES)
def test_fill_threshold_dedupe_and_lookups(spark, n, selected, stored, unmatched):
    logs, txns, blocks = chain(spark)
    settings = FillSettings.checked(" " + A.upper().replace("0X", "0x") + " ", T, n)
    ranged = logops.decoded_for(logs, token=settings.token, account=settings.account)
    ranged = ingest.assign_block_ranges(ranged, blocks)
    taken = ingest.take_recent_ranges(ranged, n)
    assert sorted({r.tx_hash for r in taken.collect()}) == selected.split()
    empty = transfers_df(spark, [])
    result = fill(logs, txns, blocks, empty, settings)
    merged = {r.tx_hash: r for r in result.merged.collect()}
    assert sorted(merged) == stored.split()
    assert sorted(r.tx_hash for r in result.unmatched.collect()) == unmatched.split()
    assert merged["t1"].amount == "2" and merged["t1"].from_address == B
    if "t5" in merged:
        assert merged["t5"].amount == str(2**256 - 1)


def test_bad_settings_are_refused():
    for account, token, n in [(A, T, 0), (A, T, -1), ("0x12ab", T, 5), (A, "nope", 5), (A, T, None)]:
        with pytest.raises(ValueError):
            FillSettings.checked(account, token, n)


def test_ranges_clip_at_block_zero(spark):
    logs, _, blocks = chain(spark)
    ranged = ingest.assign_block_ranges(logops.decoded_for(logs, token=T), blocks)
    got = {r.tx_hash: (r.range_idx, r.range_from, r.range_to) for r in ranged.collect()}
    assert got["t1"] == (0, 80, 100) and got["t2"] == (0, 80, 100) and got["t3"] == (1, 59, 79)
    assert got["t9"] == (4, 0, 16)


def test_upsert_replaces_whole_rows(spark):
    existing = transfers_df(spark, [("x", "2025-05-01 00:00:00", 10), ("y", "2025-05-02 00:00:00", 20)])
    incoming = transfers_df(spark, [("y", "2025-05-03 00:00:00", 25), ("z", "2025-05-03 00:00:00", 30)])
    once = ingest.upsert_transfers(existing, incoming)
    got = {r.tx_hash: (str(r.ts.date()), int(r.gas_price)) for r in once.collect()}
    assert got == {"x": ("2025-05-01", 10), "y": ("2025-05-03", 25), "z": ("2025-05-03", 30)}
    twice = ingest.upsert_transfers(once, incoming)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    nothing = ingest.upsert_transfers(once, transfers_df(spark, []))
    assert sorted(map(tuple, nothing.collect())) == sorted(map(tuple, once.collect()))
    counts = ingest.upsert_counts(existing, incoming).first()
    assert (counts.replaced, counts.added, counts.kept) == (1, 1, 1)


def test_quarantine_reasons(spark):
    logs, _, _ = chain(spark)
    got = {r.tx_hash: r.reason for r in logops.quarantine_bad_logs(logs).collect()}
    assert got == {"u1": "topic_count", "u2": "no_topics", "u3": "bad_data", "u4": "removed"}


def test_latest_version_wins(spark):
    import datetime as dt

    early = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    late = early + dt.timedelta(hours=1)
    logs = logs_df(spark, [log_row("v", 5, 0, T, A, B, 1, ingested=early), log_row("v", 5, 0, T, A, C, 2, ingested=late),
                           log_row("v", 5, 0, T, A, C, 2, ingested=late)])
    rows = logops.decode_transfers(logs).collect()
    assert len(rows) == 1 and rows[0].to_address == C and rows[0].amount == "2"
    assert logops.decoded_for(logs, account=B).count() == 0
