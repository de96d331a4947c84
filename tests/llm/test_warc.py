import glob
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from tokenlens.llm import warc

SCHEMA = "page_id long, url string, html string, digest string, size int, first int"


def sample(rng):
    shared = ["é" * 50, "é" * 49 + "x", "copy " * 300]
    rows = [(i, f"http://h/{i}", rng.choice([*shared, "x" * rng.randrange(5000), f"{i}\r\n\r\n"])) for i in rng.sample(range(999), 150)]
    return rows + [rows[3], (-5, None, None), (1000, "http://h/a\r\nWARC-Type: x", ""), (None, "u", shared[2]), (None, "u", "only\r\n\r\nhere" * 20)]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None:
            first[html] = min(page, first.get(html, page))
    for page, _, html in rows:
        data = (html or "").encode()
        later = len(data) >= 100 and html in first and page != first[html]
        yield page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if later else "response", first[html] if later else None


@pytest.fixture
def archive(spark, tmp_path):
    rows = sample(random.Random(2))
    pages = spark.createDataFrame([(*r, "d", 1, 2) for r in rows], SCHEMA).repartition(3)
    return rows, pages, str(tmp_path / "bundles")


def test_every_page_comes_back(spark, archive):
    rows, pages, folder = archive
    got = warc.archived_pages(spark, pages, folder)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected(rows), key=str)


def test_single_records_and_payloads(archive):
    rows, pages, folder = archive
    index = warc.write_archive(pages, folder)
    html = {f"<urn:page:{p}>": h for p, _, h in rows if p is not None}
    records = {r.record_id: r for r in warc.read_records(index, folder).collect()}
    for name, text in html.items():
        r = records[name]
        kept = records[r.refers_to] if r.refers_to else r
        assert bytes(kept.payload).decode() == (text or "") and (r.payload is None) == (r.record_type == "revisit")
    one = rows[7][0]
    assert [r.record_id for r in warc.read_records(index.where(F.col("record_id") == f"<urn:page:{one}>"), folder).collect()] == [f"<urn:page:{one}>"]


def test_bundles_are_plain_zstandard_files(archive):
    rows, pages, folder = archive
    warc.write_archive(pages, folder)
    types = []
    for path in glob.glob(f"{folder}/*.warc.zst"):
        with open(path, "rb") as f:
            data = f.read()
        with open(path, "rb") as f:
            whole = zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read()
        frames, _, mark = struct.unpack("<IBI", data[-9:])
        sizes = list(struct.iter_unpack("<II", data[-9 - 8 * frames : -9]))
        assert mark == 0x8F92EAB1 and sum(s[1] for s in sizes) == len(whole)
        assert sum(s[0] for s in sizes) + 8 + 8 * frames + 9 == len(data)
        while whole:
            head, rest = whole.split(b"\r\n\r\n", 1)
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            types.append(fields["WARC-Type"])
            size = int(fields["Content-Length"])
            assert rest[size : size + 4] == b"\r\n\r\n"
            whole = rest[size + 4 :]
    assert len(types) == len(rows) and set(types) == {"response", "revisit"}


def test_frames_stay_small(tmp_path):
    bundle = warc.BundleWriter(f"file://{tmp_path}")
    records = [bytes([65 + i]) * (warc.FRAME // 3) for i in range(10)]
    places = [bundle.add(r) for r in records]
    bundle.close()
    reader = warc.BundleReader(f"file://{tmp_path}", bundle.name)
    assert [reader.frame(f)[at : at + n] for f, at, n in places] == records and places[-1][0] == 2


def test_no_pages(spark, tmp_path):
    assert warc.archived_pages(spark, spark.createDataFrame([], SCHEMA), str(tmp_path / "none")).collect() == []
