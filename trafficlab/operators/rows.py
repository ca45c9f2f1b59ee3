"""Whole-row operations on logs: repeats, late rows, first rows, row ids.

Whole-row comparisons treat two nulls as equal, as ``GROUP BY`` and
``DISTINCT`` do.  ``dedup`` and ``repeated_rows`` are aggregates with a
map-side combine, so a row repeated a million times crosses the shuffle once
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlab.operators.ranking import top_k


def dedup(df: DataFrame) -> DataFrame:
    """One copy of every distinct row."""
    return df.distinct()


DISTINCT_ACCESS_ROWS_SQL = """
SELECT DISTINCT * FROM access_log
"""


def repeated_rows(df: DataFrame, count_col: str = "n") -> DataFrame:
    """Every distinct row with the number of times it occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


ACCESS_ROW_OCCURRENCES_SQL = """
SELECT ip, region, event_date, ts_ms, user_id, site, action, count(*) AS n
FROM access_log GROUP BY ALL
"""


def late_rows(access: DataFrame) -> DataFrame:
    """Rows filed under a later date than the UTC date of their ``ts_ms``.

    ``lag_days`` is the number of days between the two (at least 1).
    """
    # UTC calendar day of ts_ms, independent of the session time zone.
    event_day = F.date_from_unix_date(F.floor(F.col("ts_ms") / 86_400_000).cast("int"))
    lag = F.datediff("event_date", event_day)
    return (access.withColumn("lag_days", lag)
                  .where(F.col("lag_days") > 0))


LATE_ACCESS_ROWS_SQL = """
SELECT *, CAST(event_date - CAST(make_timestamp(ts_ms * 1000) AS DATE) AS INTEGER) AS lag_days
FROM access_log
WHERE event_date > CAST(make_timestamp(ts_ms * 1000) AS DATE)
"""

# Total order of take_first_rows / first_request.
ACCESS_TIME_ORDER = ["ts_ms", "user_id", "ip", "site", "action", "region", "event_date"]


def first_rows(df: DataFrame, order: Sequence[str], n: int = 20, pos_col: str = "pos") -> DataFrame:
    """The first ``n`` rows in ``order`` (ascending, nulls first), with place from 1."""
    cols = [F.col(c).asc_nulls_first() for c in order]
    return top_k(df, cols, n, pos_col).select(pos_col, *df.columns)


FIRST_TWENTY_REQUESTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts_ms NULLS FIRST, user_id NULLS FIRST, ip NULLS FIRST,
       site NULLS FIRST, action NULLS FIRST, region NULLS FIRST, event_date NULLS FIRST) AS INTEGER) AS pos, *
FROM access_log
ORDER BY ts_ms NULLS FIRST, user_id NULLS FIRST, ip NULLS FIRST, site NULLS FIRST,
         action NULLS FIRST, region NULLS FIRST, event_date NULLS FIRST
LIMIT 20
"""


def first_row(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The first row in ``order``; an empty result (not an error) for no input."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(1)


EARLIEST_REQUEST_SQL = """
SELECT * FROM access_log
ORDER BY ts_ms NULLS FIRST, user_id NULLS FIRST, ip NULLS FIRST, site NULLS FIRST,
         action NULLS FIRST, region NULLS FIRST, event_date NULLS FIRST
LIMIT 1
"""


def with_unique_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Add a unique, non-negative 64-bit id to every row without any shuffle.

    The id is (partition index << 33) + position in partition, so it has gaps
    but needs no global ordering pass.
    """
    return df.select(F.monotonically_increasing_id().alias(id_col), *df.columns)
