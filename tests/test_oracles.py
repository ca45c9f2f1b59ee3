"""Every job that SQL can state, compared with DuckDB over the same Parquet tables.

Runs on sf0.01 and on ``odd``, a small copy of the tables with nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from oracle import assert_same
from trafficlab.operators import (attribution, journeys, layout, profiles, related, rows, scores, sessions, sets, traffic,
                                  words)
from trafficlab.plans import clicks as C
from trafficlab.plans import journeys as J
from trafficlab.plans import landing as L
from trafficlab.plans import layout as LY
from trafficlab.plans import logfiles as LF
from trafficlab.plans import merges as M
from trafficlab.plans import scores as S
from trafficlab.plans import text as X
from trafficlab.plans import traffic as T
from trafficlab.plans import visitors as V
from trafficlab.sources import landing, logfiles

CASES = [
    (T.site_pv, traffic.PAGE_VIEWS_PER_SITE_SQL),
    (T.site_daily_views, traffic.DAILY_VIEWS_PER_SITE_SQL),
    (T.site_uv, traffic.UNIQUE_ADDRESSES_PER_SITE_SQL),
    (T.site_pv_uv, traffic.SITE_VIEWS_AND_VISITORS_SQL),
    (T.daily_site_pv_uv, traffic.DAILY_SITE_VIEWS_AND_ADDRESSES_SQL),
    (T.hourly_site_pv, traffic.HOURLY_VIEWS_PER_SITE_SQL),
    (T.site_action_mix, traffic.REQUESTS_PER_SITE_AND_ACTION_SQL),
    (T.site_region_visits, traffic.VISITS_PER_SITE_AND_REGION_SQL),
    (T.site_top_regions, traffic.TOP_REGIONS_PER_SITE_SQL),
    (T.site_bottom_regions, traffic.BOTTOM_REGIONS_PER_SITE_SQL),
    (T.region_pv_uv, traffic.REGION_VIEWS_AND_USERS_SQL),
    (T.daily_new_visitors, traffic.DAILY_NEW_VISITORS_SQL),
    (T.site_sessions, sessions.SESSIONS_PER_SITE_SQL),
    (T.top_sites_per_region, traffic.TOP_SITES_PER_REGION_SQL),
    (T.shared_ips, traffic.SHARED_ADDRESSES_SQL),
    (T.dedup_access_log, rows.DISTINCT_ACCESS_ROWS_SQL),
    (T.repeated_log_rows, rows.ACCESS_ROW_OCCURRENCES_SQL),
    (T.late_access_rows, rows.LATE_ACCESS_ROWS_SQL),
    (T.take_first_rows, rows.FIRST_TWENTY_REQUESTS_SQL),
    (T.first_request, rows.EARLIEST_REQUEST_SQL),
    (T.known_user_log, traffic.KNOWN_USER_ROWS_SQL),
    (T.page_uv, traffic.UNIQUE_VISITORS_PER_PAGE_SQL),
    (T.page_view_count, traffic.VIEWS_PER_PAGE_SQL),
    (T.page_pv_uv, traffic.PAGE_VIEWS_AND_VISITORS_SQL),
    (T.daily_page_uv, traffic.DAILY_VISITORS_PER_PAGE_SQL),
    (T.channel_action_counts, traffic.EVENTS_PER_CHANNEL_AND_ACTION_SQL),
    (T.top_pages_per_channel, traffic.TOP_PAGES_PER_CHANNEL_SQL),
    (C.clicked_categories, attribution.CLICKED_CATEGORIES_SQL),
    (C.clicks_with_category, attribution.CLICKS_WITH_CATEGORY_SQL),
    (C.clicks_with_cached_catalog, attribution.CLICKS_WITH_CATEGORY_SQL),
    (C.clicks_on_known_products, attribution.CLICKS_ON_KNOWN_PRODUCTS_SQL),
    (C.click_category_lookup, attribution.CLICK_CURRENT_CATEGORY_SQL),
    (C.latest_product_category, attribution.CURRENT_CATEGORY_PER_PRODUCT_SQL),
    (C.clicks_left_catalog, attribution.CLICKS_LEFT_JOIN_CATALOG_SQL),
    (C.catalog_right_clicks, attribution.CATALOG_RIGHT_JOIN_CLICKS_SQL),
    (C.clicks_full_catalog, attribution.CLICKS_FULL_JOIN_CATALOG_SQL),
    (C.cogroup_clicks_catalog, attribution.COGROUP_CLICKS_CATALOG_SQL),
    (C.category_click_counts, attribution.CLICKS_AND_USERS_PER_CATEGORY_SQL),
    (C.top_clicked_categories, attribution.TOP_TEN_CATEGORIES_SQL),
    (C.top_categories_per_user, attribution.TOP_CATEGORIES_PER_USER_SQL),
    (J.click_source_sites, journeys.CLICK_SOURCE_SITES_SQL),
    (J.site_purchase_funnel, journeys.PURCHASE_FUNNEL_SQL),
    (J.visitor_retention, journeys.VISITOR_RETENTION_SQL),
    (J.page_transitions, journeys.PAGE_TRANSITIONS_SQL),
    (T.crawler_traffic, traffic.CRAWLER_TRAFFIC_SQL),
    (V.user_profiles, profiles.USER_PROFILES_SQL),
    (C.product_category_history, profiles.PRODUCT_CATEGORY_HISTORY_SQL),
    (C.related_products, related.RELATED_PRODUCTS_SQL),
    (L.read_access_log, landing.PARSED_ACCESS_LINES_SQL),
    (L.read_user_log, landing.PARSED_USER_LINES_SQL),
    (L.invalid_lines_report, landing.REJECTED_LINES_PER_FILE_SQL),
    (S.parse_class_scores, scores.VALID_SCORES_SQL),
    (S.top_scores_per_class, scores.TOP_THREE_SCORES_PER_CLASS_SQL),
    (S.top_k_scores, scores.TOP_TEN_SCORES_SQL),
    (S.sorted_class_scores, scores.SORTED_SCORES_SQL),
    (S.class_score_lists, scores.SCORE_LISTS_SQL),
    (X.word_count, words.WORD_COUNTS_SQL),
    (X.top_words, words.TOP_THREE_WORDS_SQL),
    (X.tokenize_lines, words.TOKENS_WITH_PLACES_SQL),
    (X.top_words_per_file, words.TOP_WORDS_PER_FILE_SQL),
    (X.map_partitions_suffix, words.VALUES_WITH_SUFFIX_SQL),
    (X.sample_text_lines_repeatable, X.REPEATABLE_LINE_SAMPLE_SQL),
    (X.index_text_lines, X.LINE_INDEX_SQL),
    (X.position_in_slice, X.LINE_SLICES_SQL),
    (X.slice_heads, X.SLICE_HEADS_SQL),
    (X.slice_labels, X.SLICE_LABELS_SQL),
    (V.all_user_sightings, sets.ALL_SIGHTINGS_SQL),
    (V.visitors_who_clicked, sets.VISITORS_WHO_CLICKED_SQL),
    (V.visitors_without_clicks, sets.VISITORS_WITHOUT_CLICKS_SQL),
    (LY.partition_by_site, layout.ACCESS_ROWS_SQL),
    (LY.resize_partitions, layout.ACCESS_ROWS_SQL),
    (LY.checkpoint_table, layout.ACCESS_ROWS_SQL),
    (LY.observed_row_count, layout.OBSERVED_ROW_COUNT_SQL),
    (LF.write_access_log, logfiles.WRITABLE_ACCESS_ROWS_SQL),
    (M.catalog_current_merge, attribution.CURRENT_CATEGORY_PER_PRODUCT_SQL),
    (M.site_daily_stats_merge, traffic.DAILY_SITE_VIEWS_AND_ADDRESSES_SQL),
]

IDS = [f"{fn.__module__.rsplit('.', 1)[-1]}.{fn.__name__}" for fn, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_sf001(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_duckdb_odd(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)
