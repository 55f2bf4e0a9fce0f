"""Results of the text operators over whole tables, by folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsflow.llm.decontamination import contamination
from dnsflow.llm.domain_scores import domain_scores
from dnsflow.llm.host_reputation import UrlRule, judge_urls, path_of
from dnsflow.llm.near_duplicates import near_duplicate_groups
from dnsflow.llm.personal_data import CHECKED, personal_spans
from dnsflow.llm.quality_classifier import quality_scores
from dnsflow.llm.quality_votes import quality_verdicts
from dnsflow.llm.source_mixing import Targets, mixed_sample
from dnsflow.llm.token_counts import token_counts
from dnsflow.llm.toxicity import fit_severity, toxicity

URL_RULES = [
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
]
TOPIC_TERMS = {"software": ["License", "token =", "password="], "tabular": [" | "]}
MIXTURE: Targets = {
    "source": {"src0": 0.3},
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.17, "es": 0.11},
    "topic": {"software": 0.05, "tabular": 0.03},
}
KEPT_SHARE = 0.8


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every page's URL.

    A page is bad if the labels call the document named in its URL poor or toxic.
    """
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    labels = _table(spark, sf_dir, "labels").groupBy("doc_id").agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") > 0)).alias("bad"))
    named = F.regexp_extract(path_of(F.col("url")), "/([0-9]{1,18})", 1).try_cast("long")
    return judge_urls(pages.withColumn("doc_id", named).join(labels, "doc_id", "left"), URL_RULES)


def target_likeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much more every document reads like good, clean documents than like all."""
    good = _table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return domain_scores(_table(spark, sf_dir, "documents"), good)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which one of it is kept."""
    return near_duplicate_groups(_table(spark, sf_dir, "documents"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document in the vocabulary that ``TOKENIZER_DIR`` holds."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(_table(spark, sf_dir, "documents"), model)


def benchmark_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items, and a digest of these items' ids."""
    found = contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected severity of toxic text in every document."""
    docs = _table(spark, sf_dir, "documents")
    return toxicity(docs, fit_severity(docs, _table(spark, sf_dir, "labels")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and the verdict of the quality rules."""
    return quality_verdicts(_table(spark, sf_dir, "documents"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The chance of every document to enter the training mixture, and whether it does."""
    return mixed_sample(_table(spark, sf_dir, "documents"), TOPIC_TERMS, MIXTURE, KEPT_SHARE)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("checked", lambda x: x["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of checked kinds, their digest, and all spans."""
    found = personal_spans(_table(spark, sf_dir, "documents"))
    counts = [_number_of(kind).alias(f"n_{kind}") for kind in CHECKED]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("checked")), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))


def learned_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chance of every document to be good, as learned from four fifths of the documents labelled so."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    trusted = _table(spark, sf_dir, "labels").where((F.col("quality") == 1) & ~held_out)
    found = quality_scores(_table(spark, sf_dir, "documents"), trusted)
    return found.select("doc_id", held_out.alias("held_out"), "score", F.col("good").cast("int").alias("predicted"))
