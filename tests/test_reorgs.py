"""Block trees, live feeds and fund tracing against plain Python on small made-up data."""

import datetime as dt
import random

from helpers import UTC, addr, word, word_of_address
from tokenlens.functions.evm import TRANSFER_TOPIC
from tokenlens.operators import reorgs
from tokenlens.schemas import LIVE_LOGS, SEEN_BLOCKS
from tokenlens.streaming import live

START = dt.datetime(2025, 3, 1, tzinfo=UTC)
second = lambda n: START + dt.timedelta(seconds=n)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def random_blocks(rng, n):
    """(hash, parent, number, seen second) of some trees with gaps in the numbers and many ties."""
    out = []
    for i in range(n):
        if i == 0 or rng.random() < 0.02:
            out.append((f"0x{i:03}", f"0xmissing{i}", rng.randrange(9), rng.randrange(50)))
        else:
            up = out[-1] if rng.random() < 0.8 else rng.choice(out)
            out.append((f"0x{i:03}", up[0], up[2] + rng.choice([1, 1, 1, 2]), rng.randrange(50)))
    return out


def seen_df(spark, blocks):
    return spark.createDataFrame([(h, p, n, 1740787200 + n, second(s)) for h, p, n, s in blocks], SEEN_BLOCKS)


def plain_orphans(blocks):
    by_hash = {b[0]: b for b in blocks}
    up = {h: p if p in by_hash and by_hash[p][2] < n else None for h, p, n, _ in blocks}

    def path(h):
        while h is not None:
            yield h
            h = up[h]

    root = {h: list(path(h))[-1] for h in up}
    lasting = set()
    for tree in set(root.values()):
        tip = min((b for b in blocks if root[b[0]] == tree), key=lambda b: (-b[2], b[3], b[0]))
        lasting |= set(path(tip[0]))
    at = {(root[h], by_hash[h][2]): h for h in lasting}
    for h in up:
        if h not in lasting:
            way = list(path(h))
            depth = next(k for k, x in enumerate(way) if x in lasting)
            yield h, by_hash[h][2], way[depth], by_hash[way[depth]][2], depth, at.get((root[h], by_hash[h][2]))


def test_orphaned_blocks(spark):
    rng = random.Random(4)
    # A long chain, a tree whose tips tie, and a parent that isn't lower than its child.
    chain = [(f"c{i}", f"c{i - 1}", 1000 + 2 * i, i) for i in range(70)] + [("side", "c9", 1019, 1), ("side2", "side", 1021, 1)]
    ties = [("t0", "x", 1, 1), ("t1", "t0", 2, 5), ("t2", "t0", 2, 3), ("t3", "t0", 2, 3), ("flat", "t0", 1, 0)]
    blocks = random_blocks(rng, 150) + chain + ties
    got = reorgs.orphaned_blocks(seen_df(spark, blocks))
    assert rows_of(got) == sorted(plain_orphans(blocks), key=str)
    assert reorgs.orphaned_blocks(seen_df(spark, [])).collect() == []


def live_row(tx, block, index, second_, removed, amount=5, token="T", number=None, **other):
    topics = [TRANSFER_TOPIC, word_of_address(addr("a")), word_of_address(addr(tx[:8]))]
    number = int(block[1:]) if number is None else number
    return (addr(token), other.get("topics", topics), other.get("data", word(amount)), tx, block, number, index, removed, second(second_))


def random_feed(rng, n):
    """Deliveries and withdrawals of few logs at few instants, with repeats and rows that aren't transfers."""
    out = []
    for _ in range(n):
        other = rng.choice([{}, {}, {}, {"data": "0x"}, {"topics": []}, {"topics": None}])
        tx, block = f"tx{rng.randrange(12)}", f"b{rng.randrange(1, 4)}"
        out.append(live_row(tx, block, rng.randrange(2), rng.randrange(6), rng.random() < 0.4, **other))
    return out + rng.sample(out, n // 5)


def usable(row):
    return row[1] is not None and len(row[1]) == 3 and row[2] != "0x"


def decoded(row):
    return row[5], row[0], "0x" + row[1][1][26:], "0x" + row[1][2][26:], str(int(row[2], 16))


def plain_logs(rows):
    """(standing, newest rows, all rows) per log."""
    logs = {}
    for r in rows:
        logs.setdefault((r[3], r[4], r[6]), []).append(r)
    for key, own in logs.items():
        newest = [r for r in own if r[8] == max(x[8] for x in own)]
        yield key, not any(r[7] for r in newest), newest, own


def plain_standing(rows):
    return sorted((*key, *decoded(next(r for r in newest if usable(r)))) for key, stands, newest, _ in plain_logs(rows) if stands and any(map(usable, newest)))


def test_standing_transfers(spark):
    rows = random_feed(random.Random(8), 250)
    states = reorgs.newest_state(spark.createDataFrame(rows, LIVE_LOGS))
    assert sorted(map(tuple, reorgs.standing_transfers(states).collect())) == plain_standing(rows)


def test_reorged_block_report(spark):
    rows = random_feed(random.Random(3), 120)
    logs = list(plain_logs(rows))
    expect = []
    for (tx, block, index), stands, _, own in logs:
        places = [(own2[0][5], k[1]) for k, s, _, own2 in logs if s and k[0] == tx and k[1] != block]
        shaped = [r for r in own if usable(r)]
        if not stands and shaped and places:
            number, to = max(places)
            expect.append((block, tx, index, *decoded(shaped[0]), to, number))
    got = reorgs.reorged_block_report(spark.createDataFrame(rows, LIVE_LOGS))
    assert expect and rows_of(got) == sorted(expect, key=str)


def test_confirmed_transfers(spark):
    rng = random.Random(6)
    blocks = random_blocks(rng, 60)
    feed = [live_row(f"tx{i % 30}", b[0], 0, rng.randrange(40), False, number=b[2]) for i, b in enumerate(rng.sample(blocks, 45))]
    feed += [live_row("tx99", "unknown", 0, 3, False, number=1), feed[0]]
    logs = spark.createDataFrame(feed, LIVE_LOGS)
    by_hash = {b[0]: b for b in blocks}
    for depth in (1, 5, 6):
        first = {}
        for h, *_, s in blocks:
            up = h
            for _ in range(depth):
                up = by_hash[up][1] if up in by_hash else None
            if up in by_hash:
                first[up] = min(s, first.get(up, s))
        expect = {
            (r[3], r[4]): (second(first[r[4]]), min(x[8] for x in feed if x[3] == r[3]), len({x[4] for x in feed if x[3] == r[3]}) > 1)
            for r in feed if r[4] in first
        }
        transfers = reorgs.standing_transfers(reorgs.newest_state(logs))
        got = reorgs.confirmed_transfers(transfers, logs, seen_df(spark, blocks), depth).collect()
        utc = lambda t: t.astimezone(UTC)
        assert {(r.tx_hash, r.block_hash): (utc(r.confirmed_at), utc(r.first_seen), r.moved) for r in got} == expect and len(got) == len(expect)


def feed_folder(spark, rows, files):
    import tempfile

    folder = tempfile.mkdtemp(prefix="feed-")
    add_files(spark, folder, rows, files)
    return folder


def add_files(spark, folder, rows, files):
    for k in range(files):
        spark.createDataFrame(rows[k::files], LIVE_LOGS).coalesce(1).write.mode("append").parquet(folder)


def test_live_stream_ends_the_same_for_any_order_and_batches(spark, tmp_path):
    rng = random.Random(12)
    rows = random_feed(rng, 120)
    for k, files in enumerate((1, 5)):
        rng.shuffle(rows)
        root = str(tmp_path / f"run{k}")
        folder = feed_folder(spark, rows[:70], files)
        live.stream_live_transfers(spark, folder, root)
        add_files(spark, folder, rows[70:], 2)
        got = live.stream_live_transfers(spark, folder, root)
        assert sorted(map(tuple, got.collect())) == plain_standing(rows)
        before = live.live_tables(spark, root)[1].current_version()
        assert sorted(map(tuple, live.stream_live_transfers(spark, folder, root).collect())) == plain_standing(rows)
        assert live.live_tables(spark, root)[1].current_version() == before


def test_live_stream_resumes_after_a_failed_batch(spark, tmp_path, monkeypatch):
    import pytest

    rows = [live_row("t1", "b1", 0, 1, False), live_row("t2", "b2", 0, 1, False)]
    later = [live_row("t1", "b1", 0, 2, True)]
    folder, root = feed_folder(spark, rows, 1), str(tmp_path / "live")
    live.stream_live_transfers(spark, folder, root)
    add_files(spark, folder, later, 1)
    with monkeypatch.context() as m:
        # The states are written, the transfers are not.
        m.setattr(live, "standing_transfers", lambda states: 1 / 0)
        with pytest.raises(Exception):
            live.stream_live_transfers(spark, folder, root)
    assert [r.tx_hash for r in live.live_tables(spark, root)[1].read().orderBy("tx_hash").collect()] == ["t1", "t2"]
    assert [r.tx_hash for r in live.stream_live_transfers(spark, folder, root).collect()] == ["t2"]


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    import glob

    far = live.PART_BLOCKS * 3
    folder, root = feed_folder(spark, [live_row("t1", "b1", 0, 1, False), live_row("t2", "b2", 0, 1, False, number=far)], 1), str(tmp_path / "live")
    live.stream_live_transfers(spark, folder, root)
    files = set(glob.glob(f"{root}/*/v=*/part=*/*.parquet"))
    add_files(spark, folder, [live_row("t2", "b2", 0, 2, True, number=far)], 1)
    assert [r.tx_hash for r in live.stream_live_transfers(spark, folder, root).collect()] == ["t1"]
    new = set(glob.glob(f"{root}/*/v=*/part=*/*.parquet")) - files
    assert new and all("part=3/" in f for f in new)
