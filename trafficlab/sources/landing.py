"""Parsing and validating landed log lines.

Landed files arrive as raw lines ``(file_name, line_no, feed, value)``.  Two
feeds exist:

* ``access``: 7 tab-separated fields ``ip, region, event_date, ts_ms,
  user_id, site, action``;
* ``user``: 6 fields separated by single spaces ``event_date, ts_ms, user_id,
  page_id, channel, action``.

A line is checked once, in column expressions (no Python per row).  The first
failing rule gives its reason, in this order: ``empty`` (nothing left after
removing a byte-order mark and a carriage return), ``fields`` (wrong number of
fields), ``date`` (not a valid ``yyyy-MM-dd``), ``number`` (a required integer
is not a plain decimal that fits 64 bits), ``text`` (a required text field is
empty).  Valid lines become typed rows; invalid ones go to a quarantine output
with their text and reason.  A file delivered twice repeats its lines with
identical content, so lines are reduced to one per ``(file_name, line_no)``
before they are parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlab.functions.text import split_exact, strip_line_marks

KEY = ["file_name", "line_no"]

ACCESS_FIELDS = ["ip", "region", "event_date", "ts_ms", "user_id", "site", "action"]
USER_FIELDS = ["event_date", "ts_ms", "user_id", "page_id", "channel", "action"]

_DATE_RE = "\\A[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_INT_RE = "\\A[0-9]+\\z"


def _date(text: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text, null when it is not a valid date."""
    return F.when(text.rlike(_DATE_RE), text.try_cast("date"))


def _long(text: Column) -> Column:
    """The value of a plain decimal text (digits only), null if it does not fit 64 bits."""
    return F.when(text.rlike(_INT_RE), text.try_cast("bigint"))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, failed in reversed(checks):
        expr = F.when(failed, F.lit(reason)).otherwise(expr)
    return expr


def _split_once(lines: DataFrame, separator: str) -> DataFrame:
    """Add the stripped line ``_tl_v`` and its fields ``_tl_p``, computed once per line."""
    stripped = lines.select("*", strip_line_marks("value").alias("_tl_v"))
    return stripped.select("*", split_exact("_tl_v", separator).alias("_tl_p"))


def check_access_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed access fields and ``reason`` (null for a valid line)."""
    parted = _split_once(lines, "\t")
    v, parts = F.col("_tl_v"), F.col("_tl_p")
    f = [F.get(parts, i) for i in range(7)]
    event_date, ts_ms, uid_text = _date(f[2]), _long(f[3]), f[4]
    user_id = _long(uid_text)
    uid_ok = uid_text.isin("", "null") | user_id.isNotNull()
    reason = _first_reason([
        ("empty", v == ""),
        ("fields", F.size(parts) != 7),
        ("date", event_date.isNull()),
        ("number", ts_ms.isNull() | ~uid_ok),
        ("text", (f[0] == "") | (f[5] == "") | (f[6] == "")),
    ])
    return parted.select(
        *lines.columns,
        f[0].alias("ip"),
        F.when(f[1] != "", f[1]).alias("region"),
        event_date.alias("event_date"),
        ts_ms.alias("ts_ms"),
        user_id.alias("user_id"),
        f[5].alias("site"),
        f[6].alias("action"),
        reason.alias("reason"))


def check_user_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed user-log fields and ``reason`` (null for a valid line)."""
    parted = _split_once(lines, " ")
    v, parts = F.col("_tl_v"), F.col("_tl_p")
    f = [F.get(parts, i) for i in range(6)]
    event_date, ts_ms = _date(f[0]), _long(f[1])
    any_empty = F.exists(parts, lambda x: x == "")
    reason = _first_reason([
        ("empty", v == ""),
        ("fields", F.size(parts) != 6),
        ("date", event_date.isNull()),
        ("number", ts_ms.isNull()),
        ("text", any_empty),
    ])
    return parted.select(
        *lines.columns,
        event_date.alias("event_date"),
        ts_ms.alias("ts_ms"),
        f[2].alias("user_id"),
        f[3].alias("page_id"),
        f[4].alias("channel"),
        f[5].alias("action"),
        reason.alias("reason"))


_CHECKS = {"access": (check_access_lines, ACCESS_FIELDS),
           "user": (check_user_lines, USER_FIELDS)}


def landed_lines(landing: DataFrame, feed: str) -> DataFrame:
    """The distinct lines of one feed.

    Copies of a line share ``(file_name, line_no)`` and text, so ``distinct``
    keeps one per line key.  It is a hash aggregate with a map-side combine,
    and every line is parsed once, after the copies are gone.
    """
    return landing.where(F.col("feed") == feed).select(*KEY, "value").distinct()


def checked_feed(landing: DataFrame, feed: str) -> DataFrame:
    """Every distinct line of one feed with its parsed fields, and the ``reason`` if it is invalid."""
    return _CHECKS[feed][0](landed_lines(landing, feed))


def valid_rows(checked: DataFrame, feed: str) -> DataFrame:
    """The typed rows of checked lines: ``file_name, line_no`` and the feed's fields."""
    return checked.where(F.col("reason").isNull()).select(*KEY, *_CHECKS[feed][1])


def rejected_lines(checked: DataFrame) -> DataFrame:
    """The invalid ones of checked lines: ``file_name, line_no, value, reason``."""
    return checked.where(F.col("reason").isNotNull()).select(*KEY, "value", "reason")


def parse_feed(landing: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined lines) of one feed, one row per line key."""
    checked = checked_feed(landing, feed)
    return valid_rows(checked, feed), rejected_lines(checked)


def read_access_log(landing: DataFrame) -> DataFrame:
    """Valid access lines as typed rows (see ``parse_feed``)."""
    return parse_feed(landing, "access")[0]


def read_user_log(landing: DataFrame) -> DataFrame:
    """Valid user-log lines as typed rows (see ``parse_feed``)."""
    return parse_feed(landing, "user")[0]


def invalid_lines_report(landing: DataFrame) -> DataFrame:
    """Rejected distinct lines per feed, file and reason."""
    reports = []
    for feed in _CHECKS:
        rejected = parse_feed(landing, feed)[1]
        reports.append(rejected.groupBy("file_name", "reason")
                               .agg(F.count(F.lit(1)).alias("n"))
                               .select(F.lit(feed).alias("feed"), "file_name", "reason", "n"))
    return reports[0].unionByName(reports[1])


def file_date(file_name: Column | str) -> Column:
    """The date in the third path segment of a landed file name, e.g. ``a/b/2026-03-02/x``."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_timestamp(F.get(F.split(c, "/"), 2), F.lit("yyyy-MM-dd")).cast("date")


_STRIPPED_SQL = ("regexp_replace(regexp_replace(value, '^\\x{FEFF}', ''), '\\r$', '')")

PARSED_ACCESS_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, {_STRIPPED_SQL} AS v FROM landing_lines WHERE feed = 'access'),
f AS (SELECT file_name, line_no, v, string_split(v, chr(9)) AS p FROM l)
SELECT file_name, line_no, p[1] AS ip, NULLIF(p[2], '') AS region, CAST(p[3] AS DATE) AS event_date,
       CAST(p[4] AS BIGINT) AS ts_ms,
       CASE WHEN p[5] IN ('', 'null') THEN NULL ELSE CAST(p[5] AS BIGINT) END AS user_id,
       p[6] AS site, p[7] AS action
FROM f
WHERE v <> '' AND len(p) = 7
  AND regexp_full_match(p[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[3] AS DATE) IS NOT NULL
  AND regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL
  AND (p[5] IN ('', 'null') OR (regexp_full_match(p[5], '[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL))
  AND p[1] <> '' AND p[6] <> '' AND p[7] <> ''
"""

DAILY_REPORT_FROM_LINES_SQL = f"""
WITH a AS ({PARSED_ACCESS_LINES_SQL}),
r AS (SELECT event_date, site, region, row_number() OVER (PARTITION BY event_date, site ORDER BY count(*) DESC, region) AS place
      FROM a WHERE region IS NOT NULL GROUP BY event_date, site, region)
SELECT a.event_date, a.site, count(*) AS pv, count(DISTINCT ip) AS uv, any_value(r.region) AS top_region
FROM a LEFT JOIN r ON a.event_date = r.event_date AND a.site = r.site AND r.place = 1
GROUP BY a.event_date, a.site
"""

PARSED_USER_LINES_SQL = f"""
WITH l AS (SELECT DISTINCT file_name, line_no, {_STRIPPED_SQL} AS v FROM landing_lines WHERE feed = 'user'),
f AS (SELECT file_name, line_no, v, string_split(v, ' ') AS p FROM l)
SELECT file_name, line_no, CAST(p[1] AS DATE) AS event_date, CAST(p[2] AS BIGINT) AS ts_ms,
       p[3] AS user_id, p[4] AS page_id, p[5] AS channel, p[6] AS action
FROM f
WHERE v <> '' AND len(p) = 6
  AND regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[1] AS DATE) IS NOT NULL
  AND regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
  AND NOT list_contains(p, '')
"""

REJECTED_LINES_PER_FILE_SQL = f"""
WITH l AS (SELECT DISTINCT feed, file_name, line_no, {_STRIPPED_SQL} AS v FROM landing_lines),
a AS (SELECT feed, file_name, line_no, v, string_split(v, chr(9)) AS p FROM l WHERE feed = 'access'),
u AS (SELECT feed, file_name, line_no, v, string_split(v, ' ') AS p FROM l WHERE feed = 'user'),
ra AS (SELECT feed, file_name, CASE
         WHEN v = '' THEN 'empty'
         WHEN len(p) <> 7 THEN 'fields'
         WHEN NOT (regexp_full_match(p[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[3] AS DATE) IS NOT NULL) THEN 'date'
         WHEN NOT (regexp_full_match(p[4], '[0-9]+') AND TRY_CAST(p[4] AS BIGINT) IS NOT NULL)
           OR NOT (p[5] IN ('', 'null') OR (regexp_full_match(p[5], '[0-9]+') AND TRY_CAST(p[5] AS BIGINT) IS NOT NULL)) THEN 'number'
         WHEN p[1] = '' OR p[6] = '' OR p[7] = '' THEN 'text' END AS reason FROM a),
ru AS (SELECT feed, file_name, CASE
         WHEN v = '' THEN 'empty'
         WHEN len(p) <> 6 THEN 'fields'
         WHEN NOT (regexp_full_match(p[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(p[1] AS DATE) IS NOT NULL) THEN 'date'
         WHEN NOT (regexp_full_match(p[2], '[0-9]+') AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL) THEN 'number'
         WHEN list_contains(p, '') THEN 'text' END AS reason FROM u)
SELECT feed, file_name, reason, count(*) AS n FROM (SELECT * FROM ra UNION ALL SELECT * FROM ru)
WHERE reason IS NOT NULL GROUP BY feed, file_name, reason
"""
