"""URL filtering in which a verdict also reaches a page's aliases.

Pages are aliases when one redirects to the other, names it as its canonical address, or
differs from it only in scheme, fragment, tracking parameters or a trailing slash. The
connected components of these edges share block decisions; an allowed address in a component
takes precedence over blocked ones.
"""

from __future__ import annotations

import html
from collections.abc import Iterator, Sequence
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tokenlens.llm.components import connected_components
from tokenlens.sources.sinks import checkpointed

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What follows the first `://`: the host, then the path.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
#: Query parameters that don't change the page.
TRACKING = r"(?i)(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&#]*(?:&|(?=#|$))"


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null or an address without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without scheme, fragment, tracking parameters and trailing slash."""
    query = F.regexp_extract(F.regexp_replace(url, TRACKING, ""), r"\?([^#]*[^#&])", 1)
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"), query)


def resolved(links: DataFrame) -> DataFrame:
    """`links` (url, to) with each target as a full address: character references decoded, relative to its page.

    Targets that give no address are left out.
    """

    def target(url: str, to: str) -> str | None:
        try:
            return urljoin(url, html.unescape(to))
        except ValueError:  # such as an unclosed [ in the host
            return None

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            url, to = (batch.column(c).to_pylist() for c in ("url", "to"))
            yield pa.record_batch({"url": batch.column("url"), "to": pa.array(map(target, url, to), pa.string())})

    return links.mapInArrow(resolve, "url string, to string").where("to like '%://%'")


def ruled(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(url, rule, verdict) of the distinct `urls` (url, host, path) that some rule fits.

    A rule (verdict, host, path) fits its host and all subdomains where the path starts with
    the rule's. The longest rule wins, and of equally long ones an allowing rule.
    """
    table = urls.sparkSession.createDataFrame(list(rules), "verdict string, rule_host string, rule_path string")
    labels = F.split("host", r"\.")
    parts = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), ".")
    )
    fits = urls.withColumn("rule_host", F.explode(parts)).join(table, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of `pages` (page_id, url, html, ...).

    `verdict` is that of the page's own rule. A page without one is allowed if an alias is
    allowed by a rule, else blocked if an alias is blocked, else allowed. An alias counts also
    when the table has no page of that address.

    A null url, or one without `://`, has an empty host and path, fits no rule and has no
    alias. A null html has no links. Repeated rows each get a row. Other columns are ignored.
    An empty table gives no rows.
    """
    url = F.col("url")
    rows = pages.select("page_id", url, host_of(url).alias("host"), path_of(url).alias("path"))
    head = F.substring_index("html", "<body", 1)
    targets = F.array(F.regexp_extract(head, CANONICAL, 1), F.regexp_extract(head, REFRESH, 1))
    linked = pages.select(url, F.explode(targets).alias("to")).where("url is not null and to <> ''")
    linked = checkpointed(resolved(linked).distinct())

    addresses = pages.select("url").union(linked.select("to")).where("url like '%://%'").distinct()
    addresses = checkpointed(addresses.select("url", host_of(url).alias("host"), path_of(url).alias("path")))
    own = checkpointed(ruled(addresses, rules))

    node = F.xxhash64(plain_address(url))
    edges = linked.select(node.alias("a"), F.xxhash64(plain_address(F.col("to"))).alias("b"))
    groups = connected_components(edges)
    nodes = addresses.select("url", node.alias("node")).join(groups, "node", "left")
    nodes = nodes.select("url", F.coalesce("component", "node").alias("component"))
    # 'allow' sorts before 'block', so the least verdict of a component gives way to allowing.
    spread = nodes.join(own, "url").groupBy("component").agg(F.min("verdict").alias("spread"))
    judged = nodes.join(spread, "component", "left").join(own, "url", "left").select("url", "rule", "verdict", "spread")
    return rows.join(judged, "url", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict")
    )
