"""Load of landed category JSON files as semi-structured documents.

Each file's text is parsed once into a ``variant``. A file that does not
parse (truncated, empty) is rejected whole. A top-level array is split into
one document per element, keeping its position; any other value is one
document at position 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORY_FILE_SUFFIX = "_category_id.json.gz"


def parse_documents(files: DataFrame, text_col: str = "raw_json") -> DataFrame:
    """Files with their text parsed; ``doc_root`` is NULL when unparseable."""
    return files.select(
        F.try_parse_json(F.col(text_col)).alias("doc_root"),
        F.col("source_file"),
        F.col("load_timestamp"),
    )


def split_documents(parsed: DataFrame) -> DataFrame:
    """One row per document of parsed files, with position and item count."""
    as_array = F.try_variant_get(F.col("doc_root"), "$", "array<variant>")
    docs = (parsed.where(F.col("doc_root").isNotNull())
            .select("source_file", "load_timestamp",
                    F.posexplode(F.coalesce(as_array, F.array(F.col("doc_root")))).alias("doc_index", "doc")))
    items = F.try_variant_get(F.col("doc"), "$.items", "array<variant>")
    return docs.select(
        F.col("doc"),
        F.col("source_file"),
        F.col("load_timestamp"),
        F.col("doc_index").cast("int").alias("doc_index"),
        F.array_size(items).cast("int").alias("item_count"),
    )


def load_category_documents(files: DataFrame, suffix: str = CATEGORY_FILE_SUFFIX) -> DataFrame:
    """Documents of matching category files; re-landed files load again."""
    matching = files.where(F.col("source_file").endswith(suffix))
    return split_documents(parse_documents(matching))


def rejected_category_files(files: DataFrame, suffix: str = CATEGORY_FILE_SUFFIX) -> DataFrame:
    """Matching files whose text is not JSON, kept whole, with a reason: ``empty`` or ``malformed``."""
    matching = files.where(F.col("source_file").endswith(suffix))
    return (matching.withColumn("doc_root", F.try_parse_json(F.col("raw_json")))
            .where(F.col("doc_root").isNull())
            .select("source_file", "load_timestamp",
                    F.when(F.col("raw_json").rlike(r"^[ \t\n\r]*\z"), "empty").otherwise("malformed").alias("reason"), "raw_json"))
