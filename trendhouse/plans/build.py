"""Full build into a warehouse: every layer written, logged and read back.

Each layer is read back from storage before the next is built, so a lost
executor recomputes at most one layer, and every table is built once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.cleanse import clean_videos, flatten_categories
from ..operators.dimensions import DEFAULT_CALENDAR_DAYS, build_dim_category, build_dim_date, build_dim_video, build_fact
from ..schemas import RAW_VIDEO_COLUMNS
from ..session import cut_lineage
from ..sources.documents import load_category_documents, rejected_category_files
from ..sources.records import taken, type_records
from .star import Star
from .warehouse import Warehouse

BUILD_TABLES = ["raw_videos", "raw_categories", "staging_videos", "staging_categories",
                "dim_date", "dim_category", "dim_video", "fact_video_stats"]


def load_raw_videos(wh: Warehouse, records: DataFrame, version: str | None = None) -> int:
    """Accepted records to the raw videos table, rejected ones to quarantine.

    Records are typed once and stored; both outputs split that result.
    """
    typed = cut_lineage(type_records(taken(records)), near="video_id")
    ok = F.col("reject_reason").isNull()
    wh.write("raw_rejected_videos", typed.where(~ok), "DATA_INGESTION", "QUARANTINE_VIDEO_RECORDS", version)
    return wh.write("raw_videos", typed.where(ok).select(*RAW_VIDEO_COLUMNS), "DATA_INGESTION",
                    "LOAD_VIDEO_RECORDS", version)


def load_raw_categories(wh: Warehouse, files: DataFrame, version: str | None = None) -> int:
    """Parsed documents to the raw categories table, unparseable files to quarantine."""
    wh.write("raw_rejected_categories", rejected_category_files(files), "DATA_INGESTION", "QUARANTINE_CATEGORY_FILES",
             version)
    return wh.write("raw_categories", load_category_documents(files), "DATA_INGESTION", "LOAD_CATEGORY_DOCUMENTS", version)


def build_into(wh: Warehouse, records: DataFrame, files: DataFrame, days: int = DEFAULT_CALENDAR_DAYS,
               as_of: dt.date | str | None = None, current: str = "all", version: str | None = None) -> dict[str, int]:
    """Rebuild all eight tables of ``wh`` from landed inputs; returns their row counts.

    Rerunning replaces every table with the same contents. With ``version``,
    the tables are written beside those of other versions.
    """
    def write(name: str, df: DataFrame) -> None:
        counts[name] = wh.write(name, df, step=f"CREATE_{name.upper()}", version=version)

    counts = {"raw_videos": load_raw_videos(wh, records, version), "raw_categories": load_raw_categories(wh, files, version)}
    write("staging_videos", clean_videos(wh.read("raw_videos", version)))
    write("staging_categories", flatten_categories(wh.read("raw_categories", version)))
    staging = wh.read("staging_videos", version)
    write("dim_date", build_dim_date(staging, days, as_of))
    write("dim_category", build_dim_category(wh.read("staging_categories", version), current))
    write("dim_video", build_dim_video(staging, current))
    write("fact_video_stats", build_fact(staging, wh.read("dim_date", version)))
    return counts


def stored_star(wh: Warehouse, version: str | None = None) -> Star:
    """The star as stored in ``wh``."""
    return Star(**{name: wh.read(name, version) for name in BUILD_TABLES})
