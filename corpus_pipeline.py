"""From raw documents to a training mixture, in five stages.

Every stage reads what the one before it wrote.  Results go to the session's
checkpoint folder, so a stage that fails is repeated from its input alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dnsflow.llm.decontamination import without_benchmark_text
from dnsflow.llm.near_duplicates import without_near_duplicates
from dnsflow.llm.personal_data import without_personal_data
from dnsflow.llm.queries import KEPT_SHARE, MIXTURE, TOPIC_TERMS
from dnsflow.llm.source_mixing import with_mixture
from dnsflow.llm.tables import saved
from dnsflow.llm.toxicity import fit_severity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic text, as learned from the labels."""
    return without_toxic(docs, fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items out; drop documents that mostly consist of them."""
    return without_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put placeholders for personal data."""
    return without_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources, languages and topics."""
    return with_mixture(docs, TOPIC_TERMS, MIXTURE, KEPT_SHARE)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", cut_benchmark_text),
    ("personal_data", mask_personal_data),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
