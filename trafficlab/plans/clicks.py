"""Click-attribution jobs over ``product_clicks`` and ``product_catalog``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlab.operators import attribution as A
from trafficlab.operators import profiles, recommend, related
from trafficlab.session import work_path
from trafficlab.sources.files import read_lines, split_lines
from trafficlab.sources.tables import read_table

CLICK_FILE = T.StructType([T.StructField("uid", T.StringType()), T.StructField("pid", T.StringType())])
CATALOG_FILE = T.StructType([T.StructField("ppid", T.StringType()), T.StructField("cid", T.StringType())])


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, data_dir, "product_clicks"),
            read_table(spark, data_dir, "product_catalog"))


def clicked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category of every click on a catalogued product (inner join)."""
    return A.clicked_categories(*_inputs(spark, data_dir))


def clicks_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL inner join with a non-null category."""
    return A.clicks_with_category(spark, *_inputs(spark, data_dir))


def clicks_with_cached_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SQL join against a catalog cached as a named table."""
    return A.clicks_with_cached_catalog(spark, *_inputs(spark, data_dir))


def clicks_on_known_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks on catalogued products, never multiplied by versions."""
    return A.clicks_on_known_products(*_inputs(spark, data_dir))


def click_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click on a known product with its current category."""
    return A.click_category_lookup(*_inputs(spark, data_dir))


def latest_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current category of every product."""
    return A.latest_category(read_table(spark, data_dir, "product_catalog"))


def clicks_left_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left outer join of clicks with the catalog."""
    return A.clicks_left_catalog(*_inputs(spark, data_dir))


def catalog_right_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row with its clicks (right outer join)."""
    return A.catalog_right_clicks(*_inputs(spark, data_dir))


def clicks_full_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of clicks and catalog."""
    return A.clicks_full_catalog(*_inputs(spark, data_dir))


def cogroup_clicks_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product id, the clicking users and the catalog categories."""
    return A.cogroup_clicks_catalog(*_inputs(spark, data_dir))


def category_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and users per current category."""
    return A.category_click_counts(*_inputs(spark, data_dir))


def top_clicked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most clicked categories."""
    return A.top_clicked_categories(*_inputs(spark, data_dir))


def top_categories_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's three most clicked categories."""
    return A.top_categories_per_user(*_inputs(spark, data_dir))


def user_categories_from_files(spark: SparkSession, clicks: str, catalog: str,
                               quarantine_root: str | None = None) -> DataFrame:
    """The product categories that each user clicked, from two comma-separated files without header.

    ``clicks`` has lines ``uid,pid`` and ``catalog`` lines ``ppid,cid``; either
    may be a folder.  Malformed lines are appended to ``quarantine_root``, by
    default in the work folder, with the name of their input.
    """
    inputs, quarantine = [], quarantine_root or work_path(spark, "user_categories_quarantine")
    for name, path, schema in (("clicks", clicks, CLICK_FILE), ("catalog", catalog, CATALOG_FILE)):
        rows, malformed = split_lines(read_lines(spark, path), schema)
        malformed.select(F.lit(name).alias("input"), "value").write.mode("append").parquet(quarantine)
        inputs.append(rows)
    return A.user_categories(*inputs)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten catalog products to suggest to each user, learned from the clicks before the log's last day.

    The last day is kept out, so that the suggestions can be compared with what
    users did next.
    """
    clicks, catalog = _inputs(spark, data_dir)
    last_day = clicks.select(F.date_trunc("day", F.max("click_ts"))).first()[0]
    return recommend.recommend_products(clicks.where(F.col("click_ts") < F.lit(last_day)),
                                        catalog.select(F.col("ppid").alias("pid")))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five products most clicked by the same users."""
    return related.related_products(read_table(spark, data_dir, "product_clicks"))


def product_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product was in which category, and the clicks it drew in that time."""
    clicks, catalog = _inputs(spark, data_dir)
    return profiles.product_category_history(catalog, clicks)
