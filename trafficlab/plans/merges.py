"""Tables kept current by loads that may come in any order and more than once.

Both are plain Parquet folders, partitioned by what a load replaces:

* daily site stats by log date: loading a date writes its partition anew and
  leaves every other date as it is (Spark's dynamic partition overwrite);
* catalog versions by delivery: a repeated delivery replaces itself.  A
  product's current category is the latest of its versions, taken when reading,
  so neither the order of deliveries nor repeats matter, and writers of
  different deliveries never touch each other's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlab.operators import attribution, traffic
from trafficlab.session import work_path
from trafficlab.sources.tables import PRODUCT_CATALOG, read_table

DELIVERY = "delivery"
DAILY_STATS = "site string, pv long, uv long, event_date date"


def _replace_partitions(rows: DataFrame, root: str, by: str) -> None:
    """Write ``rows``, replacing only the partitions of ``by`` that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(root)


def deliver_catalog(versions: DataFrame, root: str) -> None:
    """Store catalog versions under their ``delivery``; one that is there already is replaced."""
    _replace_partitions(versions.select("ppid", "cid", "updated_at", DELIVERY), root, DELIVERY)


def current_categories(spark: SparkSession, root: str) -> DataFrame:
    """One row per product of all deliveries: its latest version."""
    return attribution.latest_category(spark.read.schema(PRODUCT_CATALOG).parquet(root))


def catalog_current_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current category of every product, from a table that takes the catalog's days as deliveries."""
    root = root or work_path(spark, "catalog_versions")
    catalog = read_table(spark, data_dir, "product_catalog")
    deliver_catalog(catalog.withColumn(DELIVERY, F.to_date("updated_at")), root)
    return current_categories(spark, root)


def load_daily_stats(access: DataFrame, root: str) -> None:
    """Replace the stats of every log date that ``access`` has rows of."""
    _replace_partitions(traffic.daily_site_pv_uv(access), root, "event_date")


def daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """The stats of all dates loaded so far."""
    return spark.read.schema(DAILY_STATS).parquet(root).select("event_date", "site", "pv", "uv")


def site_daily_stats_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily page views and addresses per site, loaded into a table that a repeated load does not change."""
    root = root or work_path(spark, "site_daily_stats")
    load_daily_stats(read_table(spark, data_dir, "access_log"), root)
    return daily_stats(spark, root)
