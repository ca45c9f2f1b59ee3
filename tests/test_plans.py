"""Physical plans keep the properties that matter at scale.

Checked on the initial adaptive plan: column pruning and pushed filters at
the scan, partial aggregation before shuffles, broadcast of the checked
dimension, group limits on both sides of the ranking shuffle, bounded global
top-k, no Python evaluation outside the user-function jobs, and no
single-partition exchange of full inputs in positional jobs.
"""

from __future__ import annotations

import re
import inspect

import pytest

from trafficlab.plans import clicks, landing, scores, text, traffic, visitors

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns_and_aggregates_partially(spark, sf0001):
    p = plan(traffic.site_pv(spark, sf0001))
    assert "ReadSchema: struct<site:string>" in p
    assert "partial_count" in p


def test_filters_reach_the_scan(spark, sf0001):
    p = plan(traffic.site_daily_views(spark, sf0001))
    assert "PushedFilters: [IsNotNull(action), EqualTo(action,View)]" in p
    p = plan(traffic.site_top_regions(spark, sf0001))
    assert "IsNotNull(region)" in p


def test_rankings_limit_groups_before_and_after_the_shuffle(spark, sf0001):
    for job in (traffic.site_top_regions, traffic.site_bottom_regions, traffic.top_sites_per_region,
                traffic.top_pages_per_channel, scores.top_scores_per_class, text.top_words_per_file,
                clicks.top_categories_per_user):
        p = plan(job(spark, sf0001))
        assert "WindowGroupLimit" in p and ", Partial" in p and ", Final" in p, job.__name__


def test_global_top_k_is_bounded(spark, sf0001):
    for job in (text.top_words, scores.top_k_scores, traffic.take_first_rows, clicks.top_clicked_categories):
        assert "TakeOrderedAndProject" in plan(job(spark, sf0001)), job.__name__


@pytest.mark.parametrize("job", [clicks.clicked_categories, clicks.clicks_with_category,
                                 clicks.clicks_on_known_products, clicks.click_category_lookup,
                                 clicks.clicks_left_catalog, clicks.category_click_counts])
def test_catalog_is_broadcast(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


LAZY_JOBS = [fn for module in (traffic, clicks, landing, scores, visitors)
             for name, fn in inspect.getmembers(module, inspect.isfunction)
             if fn.__module__ == module.__name__ and not name.startswith("_")
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
             and name not in ("shared_ip_user_groups", "clicks_with_cached_catalog", "product_recommendations")]
LAZY_JOBS += [text.word_count, text.top_words, text.tokenize_lines, text.top_words_per_file,
              text.sample_text_lines_repeatable]


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[f.__name__ for f in LAZY_JOBS])
def test_no_python_in_the_plan(spark, sf0001, job):
    p = plan(job(spark, sf0001))
    assert not any(node in p for node in PYTHON_NODES)


def test_user_function_jobs_run_python_in_batches(spark, sf0001):
    assert "MapInArrow" in plan(text.map_partitions_suffix(spark, sf0001))


@pytest.mark.parametrize("job", [text.index_text_lines, text.position_in_slice, scores.sorted_class_scores])
def test_positions_never_gather_rows_in_one_partition(spark, sf0001, job):
    lines = plan(job(spark, sf0001)).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # The only single-partition step is the running sum over one count row per partition.
    for i in singles:
        assert any("keys=[_tl_part" in line for line in lines[i + 1:i + 3])
    assert "RangePartitioning" in plan(job(spark, sf0001)) or "Scan ExistingRDD" in "\n".join(lines)


def test_sessions_order_requests_per_bucket_and_aggregate_partially(spark, sf0001):
    p = plan(traffic.site_sessions(spark, sf0001))
    assert "ReadSchema: struct<ts_ms:bigint,user_id:bigint,site:string>" in p
    # The window is partitioned by site, visitor and time bucket, never by visitor alone.
    assert re.search(r"Window \[.*\], \[_s#\d+, _v#\d+L, _b#\d+L\]", p)
    assert "partial_count" in p and "partial_sum" in p
    assert not any(node in p for node in PYTHON_NODES)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_outer_and_anti_joins_scan_each_table_once(spark, sf0001, threshold):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        for job in (visitors.visitors_without_clicks, clicks.clicks_left_catalog):
            assert plan(job(spark, sf0001)).count("FileScan") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_null_keys_are_spread_over_tasks(spark):
    from pyspark.sql import functions as F
    from trafficlab.operators.joins import spread_nulls
    rows = spark.range(0, 9_000, 1, 3).select(F.when(F.col("id") % 3 == 0, F.col("id")).alias("k"))
    dealt = rows.withColumn("part", spread_nulls("k")).where("k IS NULL").repartition(8, "k", "part")
    assert max(r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()) < 1_500
