"""Jobs on how visitors move through sites and come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.operators import journeys
from trafficlab.sources.tables import read_table


def click_source_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and clicking users per site that the user requested last before the click."""
    return journeys.click_source_sites(read_table(spark, data_dir, "product_clicks"),
                                       read_table(spark, data_dir, "access_log"))


def site_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users of every site who viewed, then clicked, then bought."""
    return journeys.purchase_funnel(read_table(spark, data_dir, "access_log"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-time users by day of first visit and days since, with the share that came back."""
    return journeys.visitor_retention(read_table(spark, data_dir, "user_log"))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where identified users of the application go next from each page."""
    return journeys.page_transitions(read_table(spark, data_dir, "user_log"))
