"""Readers of landed files on storage: delimited video records and JSON documents.

They produce the same shapes as the landed-record tables (every field as
text plus ``source_file``, ``load_timestamp`` and ``field_count``, or
``raw_json`` plus lineage), so the typing and rejection rules of
:mod:`trendhouse.sources.records` and :mod:`trendhouse.sources.documents`
apply unchanged to files, batches and streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import CSV_COLUMNS

CORRUPT = "_corrupt_record"
RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CSV_COLUMNS]
                             + [T.StructField(CORRUPT, T.StringType())])


def _lineage(df: DataFrame, load_ts: dt.datetime | None) -> DataFrame:
    ts = F.current_timestamp() if load_ts is None else F.lit(load_ts).cast("timestamp")
    return df.withColumn("source_file", F.col("_metadata.file_path")).withColumn("load_timestamp", ts)


def csv_reader(spark: SparkSession, sep: str = ",", glob: str = "*videos.csv.gz", streaming: bool = False):
    """A reader of delimited record files bound by position to the 16 fields.

    One header line is skipped; fields may be quoted with doubled quotes inside.
    Records with too few or too many fields are kept, flagged as corrupt.
    """
    base = spark.readStream if streaming else spark.read
    return (base.format("csv").schema(RECORD_SCHEMA).option("header", True).option("sep", sep)
            .option("multiLine", True).option("escape", '"').option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
            .option("pathGlobFilter", glob).option("recursiveFileLookup", True))


def as_records(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Read rows in landed-record shape; a corrupt record gets no field count, so it is rejected."""
    return _lineage(df, load_ts).select(
        *CSV_COLUMNS, "source_file", "load_timestamp",
        F.when(F.col(CORRUPT).isNull(), F.lit(16)).cast("int").alias("field_count"))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", glob: str = "*videos.csv.gz",
                   load_ts: dt.datetime | None = None) -> DataFrame:
    """Landed delimited record files under ``path`` as landed-record rows."""
    return as_records(csv_reader(spark, sep, glob).load(path), load_ts)


def document_reader(spark: SparkSession, glob: str = "*_category_id.json.gz", streaming: bool = False):
    """A reader of whole JSON files, one row of text per file."""
    base = spark.readStream if streaming else spark.read
    return (base.format("text").option("wholetext", True).option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True))


def as_documents(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    return _lineage(df.withColumnRenamed("value", "raw_json"), load_ts).select("raw_json", "source_file",
                                                                             "load_timestamp")


def read_json_files(spark: SparkSession, path: str, glob: str = "*_category_id.json.gz",
                    load_ts: dt.datetime | None = None) -> DataFrame:
    """Landed JSON files under ``path`` as ``raw_json`` rows with lineage."""
    return as_documents(document_reader(spark, glob).load(path), load_ts)


def list_files(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Files under ``path`` matching ``glob``, as rows of path, size and modification time.

    File contents are never read: only the listing columns are selected, and
    the binary-file source prunes the content column.
    """
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
            .load(path).select("path", F.col("length").alias("size_bytes"),
                               F.col("modificationTime").alias("modified_at")))
