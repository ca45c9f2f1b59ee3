"""Declared schemas of the web-traffic tables and a reader for them.

Each table is stored as Parquet under a data folder, one ``<name>.parquet``
per table.  Reading with a declared schema (instead of inferring it) keeps the
column types stable across deliveries and lets Spark prune columns and push
filters straight into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LOG = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("site", T.StringType()),
    T.StructField("action", T.StringType()),
])

USER_LOG = T.StructType([
    T.StructField("event_date", T.DateType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("action", T.StringType()),
])

LANDING_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("value", T.StringType()),
])

PRODUCT_CLICKS = T.StructType([
    T.StructField("uid", T.StringType()),
    T.StructField("pid", T.StringType()),
    T.StructField("click_ts", T.TimestampType()),
])

PRODUCT_CATALOG = T.StructType([
    T.StructField("ppid", T.StringType()),
    T.StructField("cid", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

CLASS_SCORES = T.StructType([
    T.StructField("grp", T.StringType()),
    T.StructField("score_text", T.StringType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "access_log": ACCESS_LOG,
    "user_log": USER_LOG,
    "landing_lines": LANDING_LINES,
    "product_clicks": PRODUCT_CLICKS,
    "product_catalog": PRODUCT_CATALOG,
    "class_scores": CLASS_SCORES,
    "text_lines": TEXT_LINES,
}

ACCESS_COLUMNS = [f.name for f in ACCESS_LOG.fields]
USER_COLUMNS = [f.name for f in USER_LOG.fields]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Tables without a declared schema are read with the schema stored in the
    Parquet footer.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
