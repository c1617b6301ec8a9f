"""Continuous loading of landed files into the raw tables with Structured Streaming.

The source is any streaming DataFrame of landed rows: record-shaped rows
(16 text fields, ``source_file``, ``load_timestamp``, ``field_count``) for
video files, or ``raw_json`` rows for category files. Files readers for CSV
and JSON on storage produce those shapes (see
:mod:`trendhouse.sources.files`); parquet batches of landed rows do too.

Each micro-batch, in ``foreachBatch``:

* keeps files whose path the loader takes, and of each path only its
  earliest landing; paths already in the registry from an earlier batch are
  skipped, so a file that lands again is never reloaded;
* appends accepted rows to the raw table and rejected ones to quarantine;
* records the loaded paths in the registry.

All three outputs are written into the batch's own partition, replacing it
if the batch is replayed after a failure, and the registry lookup ignores
the batch's own partition, so a replay gives the same rows. Progress lives in
the stream checkpoint; a restart resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.warehouse import Warehouse
from ..schemas import RAW_CATEGORY_COLUMNS, RAW_VIDEO_COLUMNS
from ..sources.documents import CATEGORY_FILE_SUFFIX, parse_documents, split_documents
from ..sources.landing import LANDING
from ..sources.records import VIDEO_FILE_SUFFIX, type_records

REGISTRY_SCHEMA = "source_file string, load_timestamp timestamp, batch_id bigint"


class LandedFileLoader:
    """Loads each landed path once, from its first landing, batch by batch."""

    def __init__(self, wh: Warehouse, kind: str, listing: DataFrame | Callable[[], DataFrame] | None = None):
        """``listing`` (``path``, ``landed_at``) names every landing, including
        ones that brought no rows; a function that returns it is called for each
        batch. Rows that arrive count as landings too."""
        if kind not in ("videos", "categories"):
            raise ValueError("kind must be 'videos' or 'categories'")
        self.wh, self.kind, self.listing = wh, kind, listing
        self.suffix = VIDEO_FILE_SUFFIX if kind == "videos" else CATEGORY_FILE_SUFFIX
        self.raw = "raw_videos" if kind == "videos" else "raw_categories"
        self.rejects = "raw_rejected_videos" if kind == "videos" else "raw_rejected_categories"
        self.registry_name = f"loaded_{kind}_files"

    def registry(self, before_batch: int | None = None) -> DataFrame:
        spark = self.wh.spark
        if not self.wh.exists(self.registry_name):
            return spark.createDataFrame([], REGISTRY_SCHEMA)
        reg = spark.read.schema(REGISTRY_SCHEMA).parquet(self.wh.path(self.registry_name))
        return reg if before_batch is None else reg.where(F.col("batch_id") < before_batch)

    def first_landings(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Earliest landing of each path not loaded by an earlier batch, where
        that landing's rows are in this batch."""
        seen = self.registry(batch_id).select("source_file")
        if self.listing is None:
            landings = rows.select(*LANDING)
        else:
            listing = self.listing() if callable(self.listing) else self.listing
            landings = listing.select(F.col("path").alias("source_file"), F.col("landed_at").alias("load_timestamp"))
            landings = landings.unionByName(rows.select(*LANDING))  # files can land after they were listed
        first = (landings.where(F.col("source_file").endswith(self.suffix))
                 .groupBy("source_file").agg(F.min("load_timestamp").alias("load_timestamp"))
                 .join(seen, "source_file", "left_anti"))
        return first.join(rows.select(*LANDING).distinct(), LANDING, "left_semi")

    def load_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of landed rows (the ``foreachBatch`` body)."""
        rows = rows.persist()
        try:
            chosen = self.first_landings(rows, batch_id).persist()
            picked = rows.join(chosen, LANDING, "left_semi")
            bid = F.lit(batch_id).cast("bigint").alias("batch_id")
            if self.kind == "videos":
                typed = type_records(picked)
                good = typed.where(F.col("reject_reason").isNull()).select(*RAW_VIDEO_COLUMNS, bid)
                bad = typed.where(F.col("reject_reason").isNotNull()).select("*", bid)
            else:
                parsed = parse_documents(picked)
                good = split_documents(parsed).select(*RAW_CATEGORY_COLUMNS, bid)
                bad = (parsed.where(F.col("doc_root").isNull())
                       .select(*LANDING, F.lit("unparseable").alias("reject_reason"), bid))
            self.wh.write(self.raw, good, "DATA_INGESTION", f"STREAM_{self.raw.upper()}",
                          partition_by="batch_id", dynamic=True)
            self.wh.write(self.rejects, bad, "DATA_INGESTION", f"STREAM_{self.rejects.upper()}",
                          partition_by="batch_id", dynamic=True)
            self.wh.write(self.registry_name, chosen.select(*LANDING, bid), "DATA_INGESTION",
                          f"STREAM_{self.registry_name.upper()}", partition_by="batch_id", dynamic=True)
            self.wh.log.flush()
            chosen.unpersist()
        finally:
            rows.unpersist()

    def start(self, stream: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        """Run the loader over ``stream``; ``available_now`` drains what has landed and stops."""
        writer = stream.writeStream.foreachBatch(self.load_batch).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def table(self) -> DataFrame:
        """The raw table as loaded so far, without the batch column."""
        return self.wh.read(self.raw).drop("batch_id")
