import random
from decimal import Decimal

from pyspark.sql import functions as F

from tokenlens.functions import bignum, evm, exact
from tokenlens.operators.quality import parse_amount_text


def test_amount_decoding_matches_python_integers(spark):
    rng = random.Random(7)
    values = [0, 1, 2**64 - 1, 2**64, 2**120 - 1, 2**120, 2**255, 2**256 - 1]
    values += [rng.getrandbits(rng.randint(1, 256)) for _ in range(500)]
    rows = [(("0x" + format(v, "064x").upper()) if i % 2 else ("0x" + format(v, "064x")), str(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "data string, expect string")
    bad = df.where(evm.decode_amount("data") != F.col("expect"))
    assert bad.count() == 0


def test_utc_text_and_date_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    df = spark.createDataFrame([(1748659247,), (1741487400,), (1762075800,)], "e long").select(F.timestamp_seconds("e").alias("ts"))
    got = df.select(exact.utc_iso_text("ts").alias("t"), exact.utc_date("ts").cast("string").alias("d")).collect()
    assert [(r.t, r.d) for r in got] == [
        ("2025-05-31T02:40:47.000Z", "2025-05-31"),
        ("2025-03-09T02:30:00.000Z", "2025-03-09"),
        ("2025-11-02T09:30:00.000Z", "2025-11-02"),
    ]


def test_exact_half_up_rounding(spark):
    rows = [(Decimal(10**20), 1), (Decimal(5), 2), (Decimal(202), 201), (Decimal(201), 200), (Decimal(202), 200)]
    df = spark.createDataFrame(rows, "s decimal(38,0), n long")
    got = df.select(
        exact.round_half_up_ratio("s", "n").alias("i"), exact.round_half_up_ratio("s", "n", 2).alias("c")
    ).collect()
    assert [r.i for r in got] == [Decimal(10**20), Decimal(3), Decimal(1), Decimal(1), Decimal(1)]
    # 202/201 is 1.00497..., 201/200 is exactly 1.005 and rounds up.
    assert [r.c for r in got] == [Decimal(10**20), Decimal("2.50"), Decimal("1.00"), Decimal("1.01"), Decimal("1.01")]


def test_wide_sums_and_differences_are_exact(spark):
    amounts = [2**256 - 1, 2**256 - 1, 5, 0, 10**40 + 3]
    df = spark.createDataFrame([(str(a), i % 2 == 0) for i, a in enumerate(amounts)], "a string, inbound boolean")
    agg = df.agg(
        *bignum.limb_sums(F.col("a"), "t"),
        *bignum.limb_sums(F.col("a"), "i", F.col("inbound")),
        *bignum.limb_sums(F.col("a"), "o", ~F.col("inbound")),
        bignum.max_amount(F.col("a")).alias("mx"),
    )
    diff = [(F.col(f"i{k}") - F.col(f"o{k}")).cast("decimal(38,0)") for k in range(bignum.LIMBS)]
    row = agg.select(
        bignum.limbs_to_text(bignum.limb_columns("t")).alias("total"),
        bignum.limbs_to_text(diff).alias("net"),
        bignum.limbs_to_text([(-c).cast("decimal(38,0)") for c in diff]).alias("neg"),
        "mx",
    ).first()
    inbound = sum(a for i, a in enumerate(amounts) if i % 2 == 0)
    outbound = sum(a for i, a in enumerate(amounts) if i % 2 == 1)
    assert row.total == str(sum(amounts))
    assert row.net == str(inbound - outbound)
    assert row.neg == str(outbound - inbound)
    assert row.mx == str(2**256 - 1)


def test_amount_text_parsing_rejects_junk(spark):
    # Made-up amount texts, some deliberately malformed.
    texts = ["007", "0", "", "12a", "-5", "12\n", "1.5", str(2**256 - 1), str(2**256), "9" * 39]
    df = spark.createDataFrame([(f"h{i}", t) for i, t in enumerate(texts)], "tx_hash string, amount string")
    got = {r.tx_hash: r for r in parse_amount_text(df).collect()}
    assert (got["h0"].canonical, got["h0"].digits, got["h0"].amount_value) == ("7", 1, Decimal(7))
    assert got["h1"].canonical == "0" and got["h1"].fits_uint256
    for junk in ("h2", "h3", "h4", "h5", "h6"):
        assert not got[junk].is_digits and got[junk].amount_value is None and not got[junk].fits_uint256
    assert got["h7"].fits_uint256 and got["h7"].amount_value is None
    assert not got["h8"].fits_uint256
    assert got["h9"].digits == 39 and got["h9"].amount_value is None


def test_packed_hex_is_short_and_comes_back(spark):
    texts = ["0x" + "0a" * 20, "0x" + "0A" * 20, "0x" + "0a" * 20 + "\n", "0x", "", "a" * 20, "\0" * 20, "ä", None]
    packed = evm.pack_hex(F.col("t"), 40)
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed.alias("p"), evm.unpack_hex(packed, 40).alias("u")).collect()
    assert [r.u for r in rows] == texts and len(rows[0].p) == 20
    assert len({r.p and bytes(r.p) for r in rows}) == len(texts)
