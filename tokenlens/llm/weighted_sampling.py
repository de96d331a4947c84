"""Document fingerprints by bin-wise consistent weighted sampling.

The terms of a text are its distinct words, weighted by their counts. Each term draws two gamma
values and a uniform one from its hash alone; together with its weight they give it a value
(Ioffe 2010). Terms are dealt into bins by their hash, and the term with the least value is the
sample of its bin. Two texts agree in a bin with a probability equal to the generalised Jaccard
similarity of their weighted terms: the sum of the lesser weights over that of the greater ones.
One draw per term serves all bins, so the work doesn't grow with the length of the signature.
The share of equal bins is unbiased only if all terms weigh the same. A word's weight is
therefore cut into parts of `PART`, each a term of its own, of which two texts share as many as
the lesser weight fills.

All steps are Spark expressions. Texts are shuffled once, to stand beside their neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Samples per text.
BINS = 64
#: Most occurrences of a word that share a term.
PART = 1
#: Rows per range of ids, and the most ranges.
RANGE_ROWS, MOST_RANGES = 2000, 4096
#: Hexadecimal digits that name a sample.
DIGITS = 6
EMPTY = "-" * DIGITS


def word_codes(text: Column) -> Column:
    """The sorted hashes of a text's words, repeated ones included."""
    for blank in "\t\n\x0b\x0c\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    words = F.array_remove(F.split(text, " "), "")
    return F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))


def with_terms(rows: DataFrame, codes: str) -> DataFrame:
    """Rows (term, weight) for each distinct code in the sorted array, `PART` at most in each.

    An array without codes gives one row of nulls.
    """
    new = lambda i: (i == 0) | (F.get(codes, i) != F.get(codes, i - 1))
    size = F.size(codes)
    starts = F.filter(F.when(size > 0, F.sequence(F.lit(0), size - 1)), new)
    others = [c for c in rows.columns if c != codes]
    found = rows.select(*others, codes, starts.alias("starts"))
    found = found.select(*others, codes, "starts", F.posexplode_outer("starts").alias("k", "start"))
    weight = F.coalesce(F.get("starts", F.col("k") + 1), F.size(codes)) - F.col("start")
    found = found.select(*others, F.get(codes, "start").alias("code"), weight.alias("count"))
    parts = F.explode_outer(F.sequence(F.lit(0), F.floor((F.col("count") - 1) / PART).cast("int"))).alias("part")
    weight = F.least(F.col("count") - PART * F.col("part"), F.lit(PART))
    return found.select(*others, "code", "count", parts).select(
        *others, F.when(F.col("code").isNotNull(), F.xxhash64("code", "part")).alias("term"), weight.alias("weight")
    )


def drawn(term: Column, weight: Column) -> Column:
    """A term's value as a long that sorts like it; its lowest bits name the term and its level."""
    first, second = F.xxhash64(term, F.lit(1)), F.xxhash64(term, F.lit(2))
    uniform = lambda x, shift, bits: (F.shiftrightunsigned(x, shift).bitwiseAND((1 << bits) - 1) + 0.5) / float(1 << bits)
    # The sum of two exponentials is a gamma value of shape 2.
    r = -F.log(uniform(first, 0, 20) * uniform(first, 20, 20))
    beta = uniform(first, 40, 24)
    log_c = F.log(-F.log(uniform(second, 0, 20) * uniform(second, 20, 20)))
    level = F.floor(F.log(weight.cast("double")) / r + beta)
    value = log_c - r * (level - beta + 1)
    name = F.shiftrightunsigned(F.xxhash64(term, level), 64 - 4 * DIGITS)
    return F.shiftleft(F.floor(value * float(1 << 31)), 4 * DIGITS) + name


def fingerprint(samples: list[Column]) -> Column:
    """The names of the samples in hexadecimal, one after the other."""
    name = lambda s: F.lower(F.lpad(F.hex(s.bitwiseAND((1 << 4 * DIGITS) - 1)), DIGITS, "0"))
    return F.concat(*[F.coalesce(name(s), F.lit(EMPTY)) for s in samples])


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples among the bins that either text fills; 1 for two empty texts."""
    part = lambda x, k: F.substring(x, 1 + DIGITS * k, F.lit(DIGITS))
    number = lambda test: F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), test))
    used = number(lambda k: (part(a, k) != EMPTY) | (part(b, k) != EMPTY))
    same = number(lambda k: (part(a, k) == part(b, k)) & (part(a, k) != EMPTY))
    return F.when(used == 0, 1.0).otherwise(same / used)


def beside_next(docs: DataFrame) -> DataFrame:
    """Rows in ranges of ids, each range with the row that follows it: (range, follows, doc_id, text).

    `follows` marks that extra row. The order is that of descending doc_id, nulls last, then of
    the text's hash; the first row follows the last.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = min(MOST_RANGES, rows.count() // RANGE_ROWS + 1)
    shares = [k / ranges for k in range(1, ranges)]
    cuts = rows.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] if shares else []
    bounds = F.array(*[F.lit(x) for x in sorted(set(cuts or []), reverse=True)]).cast("array<long>")
    place = F.when(F.col("doc_id").isNull(), F.size(bounds)).otherwise(F.size(F.filter(bounds, lambda b: b > F.col("doc_id"))))
    rows = rows.withColumn("range", place)

    # The first id of each range; the rows that have it also follow the range before.
    heads = rows.groupBy("range").agg(F.max("doc_id").alias("head")).collect()
    heads = sorted((r["range"], r["head"]) for r in heads)
    before = [(r, head, heads[k - 1][0]) for k, (r, head) in enumerate(heads)]
    table = docs.sparkSession.createDataFrame(before, "range int, head long, before int")
    is_head = F.col("doc_id").eqNullSafe(F.col("head"))
    placed = rows.join(F.broadcast(table), "range")
    own = F.struct(F.col("range"), F.lit(False).alias("follows"))
    extra = F.struct(F.col("before").alias("range"), F.lit(True).alias("follows"))
    ranges_of = F.explode(F.when(is_head, F.array(own, extra)).otherwise(F.array(own))).alias("at")
    return placed.select("doc_id", "text", ranges_of).select("at.*", "doc_id", "text")


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of `docs` (doc_id, text, ...) and of an edited version of it.

    The edit replaces the last third of the characters with as many from the start of the next
    document, in descending order of doc_id (after the last comes the first). Returns doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: how
    alike the text is to its edit and to the next document, from 0 to 1.

    A null text counts as empty; the fingerprint of a text without words has no samples, and two
    such texts have a likeness of 1. Null ids come last; equal ids are ordered by the text's
    hash. Repeated rows each get a row. Other columns are ignored. A single row is its own next
    document. An empty table gives no rows.
    """
    order = Window.partitionBy("range").orderBy("follows", F.desc_nulls_last("doc_id"), F.xxhash64("text"))
    rows = beside_next(docs).select("*", F.row_number().over(order).alias("pos"), F.lead("text").over(order).alias("next"))
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3)), F.substring("next", F.lit(1), F.floor(n / 3)))
    rows = rows.withColumn("edited", F.when(~F.col("follows"), edited))
    each = rows.select(
        "range", "pos", "follows", "doc_id", n.cast("long").alias("n_chars"), F.sha2(F.encode("edited", "UTF-8"), 256).alias("sha"),
        F.posexplode(F.array("text", "edited")).alias("version", "body"),
    )
    keys = ["range", "pos", "version", "follows", "doc_id", "n_chars", "sha"]
    terms = with_terms(each.select(*keys, word_codes(F.col("body")).alias("codes")), "codes")
    values = terms.select(*keys, F.pmod("term", F.lit(BINS)).alias("bin"), drawn(F.col("term"), F.col("weight")).alias("value"))
    samples = [F.min(F.when(F.col("bin") == k, F.col("value"))).alias(f"s{k}") for k in range(BINS)]
    others = [F.max(c).alias(c) for c in ("follows", "doc_id", "n_chars")]
    signed = values.groupBy("range", "pos", "version", "sha").agg(*others, *samples)
    signed = signed.select(*keys, fingerprint([F.col(f"s{k}") for k in range(BINS)]).alias("print"))

    along = Window.partitionBy("range").orderBy("pos", "version")
    paired = signed.select("*", F.lead("print").over(along).alias("edited"), F.lead("print", 2).over(along).alias("next"))
    return paired.where("version = 0 and not follows").select(
        "doc_id", "n_chars", F.col("sha").alias("edited_sha256"), F.col("print").alias("fingerprint"),
        F.col("edited").alias("edited_fingerprint"), likeness(F.col("print"), F.col("edited")).alias("near_edited"),
        likeness(F.col("print"), F.col("next")).alias("near_next"),
    )
