"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it left, as a table with the columns of
``documents``, and returns what it leaves; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.language_id import keep_languages
from tessera.llm.mixing import take_mix
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import default_tokenizer, pack
from tessera.llm.quality_rules import keep_good_documents
from tessera.session import read_table, run_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, their host's included."""
    return keep_good_documents(docs)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents mostly in one of the languages that the corpus is labelled with."""
    return keep_languages(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the target mixture of sources, repeated where a source is short."""
    return take_mix(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of equal length."""
    return pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", quality),
    ("language identification", language),
    ("near duplicates", near_duplicates),
    ("source mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
