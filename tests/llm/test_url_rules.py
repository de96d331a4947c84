from pyspark.sql import functions as F

from tokenlens.llm.url_rules import judge_pages

RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
]


def canonical(to):
    return f'<html><head><link href="{to}" rel="canonical"></head><body></body>'


def test_own_rules_and_aliases(spark):
    rows = [
        (1, "http://WWW.Example.com/en/1", None, "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        (2, "https://a.example.com/en/1?x", None, "a.example.com", "/en/1", "example.com/en/", "block"),
        (3, "https://example.com?x/en/", None, "example.com", "", None, "allow"),
        (4, "https://b.net/es/9", "", "b.net", "/es/9", "net/es/", "block"),
        # Aliases of a blocked page, one link and two links away, and one through a redirect.
        (5, "https://one.org/5", canonical("https://b.net/es/9/"), "one.org", "/5", None, "block"),
        (6, "https://two.org/6", canonical("http://one.org/5#top"), "two.org", "/6", None, "block"),
        (7, "https://c.org/7/?utm_source=x&ref=y", "", "c.org", "/7/", None, "block"),
        (8, "https://c.org/7", '<meta http-equiv=refresh content="0; url=http://b.net/es/unseen">', "c.org", "/7", None, "block"),
        # An allowed alias outweighs a blocked one, but not a page's own rule.
        (9, "https://d.org/9", canonical("https://d.com/9"), "d.org", "/9", None, "allow"),
        (10, "https://d.net/es/9", canonical("https://d.com/9"), "d.net", "/es/9", "net/es/", "block"),
        (11, "https://d.org/relative", canonical("/9"), "d.org", "/relative", None, "allow"),
        (12, None, canonical("https://b.net/es/9"), "", "", None, "allow"),
        (13, "no address", canonical("https://b.net/es/9"), "", "", None, "allow"),
        (None, "https://c.org/7", None, "c.org", "/7", None, "block"),
        (14, "x://h#://b.net/es/", None, "h", "", None, "allow"),
    ]
    rows.append(rows[4])
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    got = judge_pages(pages.withColumn("host", F.lit("other")), RULES).collect()
    want = [(r[0], *r[3:]) for r in rows]
    # The address without `://` keeps its text as url, but no alias reaches it.
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert judge_pages(pages.limit(0), RULES).collect() == []


def test_relative_and_escaped_targets(spark):
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    rows = [
        (1, "https://b.net/es/new.html", None), (2, "https://a.org/x/old", refresh.format("new.html")), (3, "https://a.org/x/new.html", canonical("https://b.net/es/1")),
        (4, "https://a.org/y/z", refresh.format("../x/old")), (5, "https://a.org/q", refresh.format("?p=2")), (6, "https://a.org/q?p=2", canonical("https://b.net/es/2")),
        (7, "https://a.org/r", canonical("https://a.org/s?a=1&amp;b=2")), (8, "https://a.org/s?a=1&b=2", canonical("https://b.net/es/3")),
        (9, "https://a.org/t", canonical("http://[bad/")), (10, "https://a.org/x/other", None),
    ]
    got = judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(1, 9)) and len(got) == 10
