"""Reads what was appended to a table since a consumer last read it.

A file stream follows the table's folder. Its checkpoint knows which files were
read, so rows come back exactly once whenever they were appended, also with a
load time that others have passed. What the stream finds is kept until the
consumer has committed it: if it stops before, the next read returns the same
rows again, together with newer ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .warehouse import Warehouse, path_exists, stored_parts, touch


class TableConsumer:
    """One reader of ``table``, known by its name across restarts. Rows must be appended, never rewritten."""

    def __init__(self, wh: Warehouse, consumer: str, table: str, schema: T.StructType):
        self.wh, self.table, self.schema = wh, table, schema
        self.root = wh.path("consumers", f"{consumer}-{table}")
        self.found = f"{self.root}/found"
        self.marks = f"{self.root}/marks"

    def _numbers(self, folder: str, name: str) -> list[int]:
        if not path_exists(self.wh.spark, folder):
            return []
        return [int(x) for x in stored_parts(self.wh.spark, folder, name)]

    def _keep(self, rows: DataFrame, epoch_id: int) -> None:
        (rows.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(self.found))

    def read(self) -> DataFrame:
        """All rows appended since the last commit."""
        spark = self.wh.spark
        query = (spark.readStream.schema(self.schema).parquet(self.wh.path(self.table)).writeStream.foreachBatch(self._keep)
                 .option("checkpointLocation", f"{self.root}/offsets").trigger(availableNow=True).start())
        query.awaitTermination()
        if not path_exists(spark, self.found):
            return spark.createDataFrame([], self.schema)
        done = max(self._numbers(self.marks, "consumed"), default=-1)
        fields = [*self.schema.fields, T.StructField("epoch", T.IntegerType())]
        return spark.read.schema(T.StructType(fields)).parquet(self.found).where(F.col("epoch") > done).drop("epoch")

    def commit(self) -> None:
        """Never return again what :meth:`read` has returned."""
        epochs = self._numbers(self.found, "epoch") if path_exists(self.wh.spark, self.found) else []
        if epochs:
            touch(self.wh.spark, f"{self.marks}/consumed={max(epochs)}")
