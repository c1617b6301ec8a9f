"""The incremental refresh driven by Structured Streaming over the raw tables.

The stream of raw category documents is drained first, then the stream of raw
video rows. Each micro-batch is one refresh batch, whatever load windows its
rows are of, named by stream and epoch. A micro-batch that Spark hands over
again after a failure therefore ends the same, and rows that come late for
their window are merged as if they had been there in time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..plans.refresh import StarRefresh


class StreamingStarRefresh:
    """``foreachBatch`` bodies and the two streaming queries of a refresh."""

    def __init__(self, refresh: StarRefresh):
        self.refresh = refresh

    def category_batch(self, df: DataFrame, epoch_id: int) -> None:
        self.refresh.apply(f"categories-{epoch_id}", None, df)

    def video_batch(self, df: DataFrame, epoch_id: int) -> None:
        self.refresh.apply(f"videos-{epoch_id}", df, None)

    def run(self, categories: DataFrame, videos: DataFrame, checkpoint_root: str) -> None:
        """Drain the category stream, then the video stream (``availableNow`` triggers)."""
        for stream, body, name in ((categories, self.category_batch, "categories"),
                                   (videos, self.video_batch, "videos")):
            query = (stream.writeStream.foreachBatch(body)
                     .option("checkpointLocation", f"{checkpoint_root}/{name}")
                     .trigger(availableNow=True).start())
            query.awaitTermination()
