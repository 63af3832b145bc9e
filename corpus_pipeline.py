"""Prepares a training corpus from the documents table in five stages.

Each stage takes the documents that the one before it kept, and its result is stored as Parquet in
the shared folder before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarledger.llm.benchmark_leaks import drop_leaks
from solarledger.llm.common import read
from solarledger.llm.language_id import keep_identified
from solarledger.llm.near_duplicates import drop_near_duplicates
from solarledger.llm.repeated_lines import drop_repeated_lines
from solarledger.llm.source_mix import mixed_documents
from solarledger.sources.storage import materialize


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose main language is recognised."""
    return keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with lines that several of them share left in one only."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    return drop_leaks(docs, read(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix, with how many times each is repeated."""
    return mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `base_dir`."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
