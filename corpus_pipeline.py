"""From raw documents to packed training sequences.

Each stage reads what the one before has kept, as Parquet in the session's
shared folder: toxic documents go, then exact copies, then near copies, and the
rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendhouse.llm.exact_dedup import drop_duplicates
from trendhouse.llm.ngram_join import drop_similar
from trendhouse.llm.packing import byte_tokens, pack
from trendhouse.llm.tables import documents, stored
from trendhouse.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the labels in ``sf_dir``, does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that links of 0.8 or more on five-word n-grams hold together."""
    return drop_similar(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return pack(docs, byte_tokens("text"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
