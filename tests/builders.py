"""Small landed inputs built by the tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from trendhouse.schemas import CATEGORY_DOCS, CSV_COLUMNS, TRENDING_ROWS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def record(video_id="v1", trending_date="17.14.11", title="T", channel_title="C", category_id="2",
           publish_time="2017-11-12T10:00:00.000Z", tags="x", views="10", likes="1", dislikes="1",
           comment_count="1", thumbnail_link="t.jpg", comments_disabled="False", ratings_disabled="False",
           video_error_or_removed="False", description="d", source_file="US/US_videos.csv.gz",
           load_timestamp="2021-01-01T12:00:00", field_count=16) -> tuple:
    fields = dict(video_id=video_id, trending_date=trending_date, title=title, channel_title=channel_title,
                  category_id=category_id, publish_time=publish_time, tags=tags, views=views, likes=likes,
                  dislikes=dislikes, comment_count=comment_count, thumbnail_link=thumbnail_link,
                  comments_disabled=comments_disabled, ratings_disabled=ratings_disabled,
                  video_error_or_removed=video_error_or_removed, description=description)
    return tuple(fields[c] for c in CSV_COLUMNS) + (source_file, ts(load_timestamp), field_count)


def records_frame(spark, rows):
    return spark.createDataFrame(rows, TRENDING_ROWS)


def category_doc(items: dict[int, tuple[str, bool, str]], source_file="US/US_category_id.json.gz",
                 load_timestamp="2021-01-01T12:00:00") -> tuple:
    body = {"kind": "list", "items": [
        {"id": str(i), "etag": etag, "snippet": {"title": name, "assignable": flag, "channelId": "c0"}}
        for i, (name, flag, etag) in items.items()]}
    return (json.dumps(body), source_file, ts(load_timestamp))


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, CATEGORY_DOCS)
