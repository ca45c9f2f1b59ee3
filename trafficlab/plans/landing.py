"""Landing jobs: parse and validate newly landed log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.operators import ingest, traffic
from trafficlab.session import saved, work_path
from trafficlab.sources import landing
from trafficlab.sources.logfiles import read_log_lines
from trafficlab.sources.tables import read_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def _landed(spark: SparkSession, data_dir: str, feed: str, name: str, table_root: str | None,
            quarantine_root: str | None) -> DataFrame:
    """Parse one feed once, append its rows to both tables, and return the valid ones."""
    checked = saved(landing.checked_feed(_landing(spark, data_dir), feed), f"{name}_lines")
    table_root = table_root or work_path(spark, name)
    ingest.append_checked(spark, checked, feed, table_root, quarantine_root or table_root.rstrip("/") + "_quarantine")
    return landing.valid_rows(checked, feed)


def read_access_log(spark: SparkSession, data_dir: str, table_root: str | None = None,
                    quarantine_root: str | None = None) -> DataFrame:
    """Typed access-log rows from the landed access feed, one per line key.

    New valid rows are appended to ``table_root`` and rejected lines to
    ``quarantine_root`` (see ``operators.ingest``), by default in the work folder.
    """
    return _landed(spark, data_dir, "access", "access_log", table_root, quarantine_root)


def read_user_log(spark: SparkSession, data_dir: str, table_root: str | None = None,
                  quarantine_root: str | None = None) -> DataFrame:
    """Typed user-log rows from the landed user feed, one per line key.

    New valid rows are appended to ``table_root`` and rejected lines to
    ``quarantine_root``, by default in the work folder.
    """
    return _landed(spark, data_dir, "user", "user_log", table_root, quarantine_root)


def invalid_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected landed lines per feed, file and reason."""
    return landing.invalid_lines_report(_landing(spark, data_dir))


def traffic_report_from_logs(spark: SparkSession, data_dir: str | None = None, logs: str | None = None,
                             quarantine_root: str | None = None) -> DataFrame:
    """Page views, unique addresses and leading region per log date and site, from raw access-log lines.

    ``logs`` is a folder of tab-separated log files; without it the lines are
    the landed ones of ``data_dir``.  Lines are parsed once.  Invalid ones are
    appended to ``quarantine_root``, by default in the work folder.
    """
    if logs:
        checked = saved(landing.check_access_lines(read_log_lines(spark, logs)), "report_lines")
        rejected = checked.where("reason IS NOT NULL").select("file_name", "value", "reason")
    else:
        checked = saved(landing.checked_feed(_landing(spark, data_dir), "access"), "report_lines")
        rejected = landing.rejected_lines(checked)
    rejected.write.mode("append").parquet(quarantine_root or work_path(spark, "report_quarantine"))
    return traffic.daily_traffic_report(checked.where("reason IS NULL"))
