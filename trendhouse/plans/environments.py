"""Environments: one warehouse per DEV, TEST or PROD, and its published report views.

Each deployment writes its tables as a new version and then records it as the
one in use. So readers never see half a deployment, and one that fails changes
nothing. Earlier versions stay until their folders are removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import reports
from .build import BUILD_TABLES, build_into, stored_star
from .warehouse import Warehouse, utc_now

ENVIRONMENTS = ("DEV", "TEST", "PROD")
DEPLOYMENTS = "version string, deployed_at timestamp"


def check_env(env: str) -> str:
    if env not in ENVIRONMENTS:
        raise ValueError(f"environment must be one of {ENVIRONMENTS}, not {env!r}")
    return env


def deployed_version(wh: Warehouse) -> str | None:
    """The version that the latest deployment of ``wh`` wrote; None if it was never deployed."""
    if not wh.exists("deployments"):
        return None
    return wh.spark.read.schema(DEPLOYMENTS).parquet(wh.path("deployments")).agg(F.max_by("version", "deployed_at")).head()[0]


def publish_views(wh: Warehouse) -> dict[str, DataFrame]:
    """Register the seven reports as SQL views over ``wh``'s stored tables only.

    The views are session temporary views named as the reports are known
    (``TOP_VIDEOS_BY_CATEGORY`` and so on); publishing another environment
    repoints them.
    """
    star = stored_star(wh, deployed_version(wh))
    views = {}
    for name, report in reports.REPORT_VIEWS.items():
        df = report(star)
        df.createOrReplaceTempView(name)
        views[name] = wh.spark.table(name)
    return views


def deploy(wh: Warehouse, records: DataFrame, files: DataFrame) -> list[tuple[str, str, str, int]]:
    """Full build of ``wh``'s layers, then its views; each step logged.

    Returns ``(env, object_name, object_type, row_count)`` per table and view.
    A second deployment replaces tables and views and returns the same rows.
    """
    now = utc_now()
    version = f"{now:%Y%m%d%H%M%S%f}"
    counts = build_into(wh, records, files, version=version)
    wh.write("deployments", wh.spark.createDataFrame([(version, now)], DEPLOYMENTS), "DEPLOYMENT", "SWITCH_TABLES", mode="append")
    out = [(wh.env, name, "TABLE", counts[name]) for name in BUILD_TABLES]
    for name, view in publish_views(wh).items():
        started = dt.datetime.now(dt.timezone.utc)
        n = view.count()
        wh.log.step("DEPLOYMENT", f"PUBLISH_{name}", "SUCCESS", n, started)
        out.append((wh.env, name, "VIEW", n))
    wh.log.flush()
    return out
