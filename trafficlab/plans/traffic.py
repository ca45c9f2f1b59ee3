"""Traffic jobs: each takes a session and the data folder and returns a DataFrame.

Jobs with ``logs`` can read raw log files in place of the stored table: every
field by its position, lines that do not fit left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.operators import aggregates, rows, sessions, traffic
from trafficlab.sources import logfiles
from trafficlab.sources.tables import read_table


def _access(spark: SparkSession, data_dir: str | None, logs: str | None = None) -> DataFrame:
    """The access log: the table of ``data_dir``, or the tab-separated text files under ``logs``."""
    return logfiles.read_access_log_files(spark, logs) if logs else read_table(spark, data_dir, "access_log")


def _user_log(spark: SparkSession, data_dir: str | None, logs: str | None = None) -> DataFrame:
    """The user log: the table of ``data_dir``, or the space-separated text files under ``logs``."""
    return logfiles.read_user_log_files(spark, logs) if logs else read_table(spark, data_dir, "user_log")


def site_pv(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """Page views per site."""
    return traffic.site_pv(_access(spark, data_dir, logs))


def site_daily_views(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """``View`` rows per log date and site."""
    return traffic.site_daily_views(_access(spark, data_dir, logs))


def site_uv(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """Distinct client addresses per site."""
    return traffic.site_uv(_access(spark, data_dir, logs))


def site_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views, distinct addresses and distinct users per site."""
    return traffic.site_pv_uv(_access(spark, data_dir))


def daily_site_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct addresses per log date and site."""
    return traffic.daily_site_pv_uv(_access(spark, data_dir))


def hourly_site_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per site and hour of request time."""
    return traffic.hourly_site_pv(_access(spark, data_dir))


def site_action_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per site and action."""
    return traffic.site_action_mix(_access(spark, data_dir))


def site_region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per site and region."""
    return traffic.site_region_visits(_access(spark, data_dir))


def site_top_regions(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """The three most visited regions of every site."""
    return traffic.site_top_regions(_access(spark, data_dir, logs))


def site_bottom_regions(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """The three least visited regions of every site."""
    return traffic.site_bottom_regions(_access(spark, data_dir, logs))


def site_region_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with a map from each of its (non-null) regions to its visits."""
    return aggregates.frequency_map(_access(spark, data_dir), "site", "region", "visits")


def daily_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses new to each site, per log date."""
    return traffic.daily_new_visitors(_access(spark, data_dir))


def site_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of identified users per site, split at 30-minute pauses, with their mean size and length."""
    return sessions.sessions_per_site(_access(spark, data_dir))


def region_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views and distinct users per region."""
    return traffic.region_pv_uv(_access(spark, data_dir))


def top_sites_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited sites of every region."""
    return traffic.top_sites_per_region(_access(spark, data_dir))


def shared_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses used by two or more users."""
    return traffic.shared_ips(_access(spark, data_dir))


def crawler_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic of every site without crawlers, and the crawlers' share apart."""
    return traffic.crawler_traffic(_access(spark, data_dir))


def dedup_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The access log without exact repeats."""
    return rows.dedup(_access(spark, data_dir))


def repeated_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct access-log row."""
    return rows.repeated_rows(_access(spark, data_dir))


def late_access_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under a later date than their request time."""
    return rows.late_rows(_access(spark, data_dir))


def take_first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first twenty requests in time order."""
    return rows.first_rows(_access(spark, data_dir), rows.ACCESS_TIME_ORDER, 20)


def first_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest request."""
    return rows.first_row(_access(spark, data_dir), rows.ACCESS_TIME_ORDER)


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access-log row with a unique 64-bit id."""
    return rows.with_unique_ids(_access(spark, data_dir))


def known_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-log rows of identified visitors."""
    return traffic.known_user_log(_user_log(spark, data_dir))


def page_uv(spark: SparkSession, data_dir: str | None = None, logs: str | None = None) -> DataFrame:
    """Distinct identified visitors per page."""
    return traffic.page_uv(_user_log(spark, data_dir, logs))


def page_view_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per page."""
    return traffic.page_view_count(_user_log(spark, data_dir))


def page_pv_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and identified visitors per page."""
    return traffic.page_pv_uv(_user_log(spark, data_dir))


def daily_page_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified visitors per log date and page."""
    return traffic.daily_page_uv(_user_log(spark, data_dir))


def channel_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per channel and action."""
    return traffic.channel_action_counts(_user_log(spark, data_dir))


def top_pages_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three pages with most identified visitors per channel."""
    return traffic.top_pages_per_channel(_user_log(spark, data_dir))
