"""Visitor jobs across the access log and the product clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlab.operators import graph, profiles, sets
from trafficlab.sources.tables import read_table


def all_user_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user id of every request and click, with its source."""
    return sets.all_sightings(read_table(spark, data_dir, "access_log"),
                              read_table(spark, data_dir, "product_clicks"))


def visitors_who_clicked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids seen both in requests and in clicks, once each."""
    return sets.visitors_who_clicked(read_table(spark, data_dir, "access_log"),
                                     read_table(spark, data_dir, "product_clicks"))


def visitors_without_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id of every request whose user never clicked a product."""
    return sets.visitors_without_clicks(read_table(spark, data_dir, "access_log"),
                                        read_table(spark, data_dir, "product_clicks"))


def shared_ip_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users linked through shared client addresses."""
    return graph.shared_address_groups(read_table(spark, data_dir, "access_log"))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity, first and last sighting, favourite site and category of every user in any log."""
    return profiles.user_profiles(*[read_table(spark, data_dir, name) for name in
                                    ("access_log", "user_log", "product_clicks", "product_catalog")])
