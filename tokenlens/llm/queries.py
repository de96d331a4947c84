"""The corpus jobs over a folder of Parquet tables, with production settings.

Every function takes a session and the folder that holds `documents`, `labels`, `pages` and
`benchmark`, and works on the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenlens.llm import (
    bloom_lm, collocations, cotraining, jaccard_join, licences, mixing, tiling, url_rules, warc,
    weighted_sampling,
)
from tokenlens.sources.sinks import new_location

#: Verdict, host and path of the rules that pages are judged by.
PAGE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def is_good() -> Column:
    """A labelled document worth keeping: of good quality and not toxic."""
    return (F.col("quality") == 1) & (F.col("toxic") == 0)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, and whether to keep it."""
    docs = table(spark, tables_dir, "documents")
    model = cotraining.fit_documents(docs, table(spark, tables_dir, "labels"), is_good())
    return cotraining.score_documents(docs, model).select("doc_id", "score", "keep")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents; one in ten is held out of the model."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return bloom_lm.score_documents(table(spark, tables_dir, "documents"), held_out)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of one and a half times the corpus takes of each document."""
    mixed = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each."""
    return weighted_sampling.fingerprint_documents(table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge_pages(table(spark, tables_dir, "pages"), PAGE_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, whole or reordered, with the matching runs."""
    return tiling.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents state."""
    return licences.scan_licences(table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return jaccard_join.link_documents(table(spark, tables_dir, "documents"), size=3, percent=90)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to a web archive and read back from it."""
    return warc.archived_pages(spark, table(spark, tables_dir, "pages"), new_location(spark, "archives"))


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most fixed phrases of each language among those found 100 times or more."""
    return collocations.find_collocations(table(spark, tables_dir, "documents"))
