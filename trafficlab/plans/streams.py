"""Streaming jobs: each runs its stream over the tables found so far and returns the result.

Every call uses a fresh work folder under the checkpoint root for its
checkpoint and result, runs the stream until all arrived files are processed
(``availableNow``) and returns the published result as a batch DataFrame.
Pass ``root`` to keep state across calls: a second call with the same root
resumes from the saved checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from trafficlab.session import path_exists, work_path
from trafficlab.sources.tables import read_table
from trafficlab.streaming import jobs

SESSIONS = T.StructType([T.StructField("site", T.StringType()), T.StructField("user_id", T.LongType()),
                         T.StructField("first_ms", T.LongType()), T.StructField("last_ms", T.LongType()),
                         T.StructField("requests", T.LongType())])


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_path(spark, name)


def ingest_landing_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed access feed; returns the appended access table."""
    root = _root(spark, "ingest_access", root)
    paths = jobs.IngestPaths(f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    jobs.ingest_landed_feed(jobs.table_stream(spark, data_dir, "landing_lines"), "access", paths)
    return jobs.read_ingested(spark, paths.table, "access")


def ingest_user_log_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the landed user feed; returns the appended user-log table."""
    root = _root(spark, "ingest_user", root)
    paths = jobs.IngestPaths(f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint")
    jobs.ingest_landed_feed(jobs.table_stream(spark, data_dir, "landing_lines"), "user", paths)
    return jobs.read_ingested(spark, paths.table, "user")


def _counts(spark: SparkSession, stream: DataFrame, root: str, keys: list[str]) -> DataFrame:
    jobs.publish_updates(stream, f"{root}/result", f"{root}/checkpoint", keys)
    if not path_exists(spark, f"{root}/result"):
        return spark.createDataFrame([], stream.schema)
    return jobs.read_latest(spark, f"{root}/result", keys)


def stream_site_pv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running page views per site."""
    stream = jobs.site_pv_stream(jobs.table_stream(spark, data_dir, "access_log"))
    return _counts(spark, stream, _root(spark, "stream_site_pv", root), ["site"])


def stream_site_uv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running exact count of distinct addresses per site."""
    stream = jobs.site_uv_stream(jobs.table_stream(spark, data_dir, "access_log"))
    return _counts(spark, stream, _root(spark, "stream_site_uv", root), ["site"])


def stream_page_uv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running identified visitors per page."""
    stream = jobs.page_uv_stream(jobs.table_stream(spark, data_dir, "user_log"))
    return _counts(spark, stream, _root(spark, "stream_page_uv", root), ["page_id"])


def stream_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running token counts."""
    stream = jobs.word_count_stream(jobs.table_stream(spark, data_dir, "text_lines"))
    return _counts(spark, stream, _root(spark, "stream_word_count", root), ["word"])


def stream_site_top_regions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The current top three regions per site, republished after each batch."""
    stream = jobs.region_visits_stream(jobs.table_stream(spark, data_dir, "access_log"))
    root = _root(spark, "stream_site_top_regions", root)
    jobs.publish_complete(stream, f"{root}/result", f"{root}/checkpoint", jobs.rank_regions)
    if not path_exists(spark, f"{root}/result"):
        return jobs.rank_regions(spark.createDataFrame([], stream.schema))
    return jobs.read_newest(spark, f"{root}/result")


def stream_click_categories(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clicks joined with the catalog as they stream in; returns the appended result."""
    root = _root(spark, "stream_click_categories", root)
    joined = jobs.click_categories_stream(jobs.table_stream(spark, data_dir, "product_clicks"),
                                          read_table(spark, data_dir, "product_catalog"))
    jobs.append_to_files(joined, f"{root}/result", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/result").select("uid", "pid", "ppid", "cid")


def stream_windowed_site_pv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ten-minute windows of views per site, open ones included; rows over an hour late are dropped."""
    counts = jobs.windowed_site_pv_stream(jobs.table_stream(spark, data_dir, "access_log"))
    return _counts(spark, counts, _root(spark, "stream_windowed_site_pv", root),
                   ["site", "window_start", "window_end"])


def stream_site_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Visit sessions closed so far, split at 30-minute pauses, as the access log streams in."""
    root = _root(spark, "stream_site_sessions", root)
    closed = jobs.sessions_stream(jobs.table_stream(spark, data_dir, "access_log"))
    jobs.append_to_files(closed, f"{root}/result", f"{root}/checkpoint")
    return spark.read.schema(SESSIONS).parquet(f"{root}/result")
