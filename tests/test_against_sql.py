"""Every job with reference SQL is compared with DuckDB over the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from cellar.plans import (
    cell_lookups,
    cell_mutations,
    cell_reads,
    cell_tables,
    cell_writes,
    counters,
    customers,
    lineage,
    payment_loads,
    payments,
    scores,
    shops,
    sites,
    words,
)
from cellar.streaming import jobs as streams

from conftest import assert_same_rows, duck

CASES = [
    (payments.shop_daily_payments, payments.SHOP_DAILY_PAYMENTS_SQL),
    (payments.dedup_payments, payments.DEDUP_PAYMENTS_SQL),
    (payments.ingest_payment_lines, payments.INGEST_PAYMENT_LINES_SQL),
    (payments.shop_daily_distinct_users, payments.SHOP_DAILY_DISTINCT_USERS_SQL),
    (payments.top_shops_per_day, payments.TOP_SHOPS_PER_DAY_SQL),
    (payments.shop_payment_summary, payments.SHOP_PAYMENT_SUMMARY_SQL),
    (payments.shop_weekly_payments, payments.SHOP_WEEKLY_PAYMENTS_SQL),
    (payments.payment_rollup, payments.PAYMENT_ROLLUP_SQL),
    (payments.shop_hourly_profile, payments.SHOP_HOURLY_PROFILE_SQL),
    (payments.repeat_customers_per_shop, payments.REPEAT_CUSTOMERS_PER_SHOP_SQL),
    (payments.user_shop_visits, payments.USER_SHOP_VISITS_SQL),
    (payments.late_payment_report, payments.LATE_PAYMENT_REPORT_SQL),
    (payments.shop_day_anomalies, payments.SHOP_DAY_ANOMALIES_SQL),
    (payments.payment_sessions, payments.PAYMENT_SESSIONS_SQL),
    (payments.shop_sliding_hourly_counts, payments.SHOP_SLIDING_HOURLY_COUNTS_SQL),
    (payment_loads.payment_daily_load, payment_loads.PAYMENT_DAILY_LOAD_SQL),
    (shops.shop_retention_cohorts, shops.SHOP_RETENTION_COHORTS_SQL),
    (customers.shop_affinity, customers.SHOP_AFFINITY_SQL),
    (words.word_search_index, words.WORD_SEARCH_INDEX_SQL),
    (words.word_collocations, words.WORD_COLLOCATIONS_SQL),
    (words.word_count, words.WORD_COUNT_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_file_frequency, words.WORD_FILE_FREQUENCY_SQL),
    (scores.mean_score_by_name, scores.MEAN_SCORE_BY_NAME_SQL),
    (scores.score_sort, scores.SCORE_SORT_SQL),
    (scores.ingest_score_lines, scores.INGEST_SCORE_LINES_SQL),
    (scores.score_stats_by_name, scores.SCORE_STATS_BY_NAME_SQL),
    (scores.top_scores_per_name, scores.TOP_SCORES_PER_NAME_SQL),
    (lineage.grandparent_pairs, lineage.GRANDPARENT_PAIRS_SQL),
    (lineage.great_grandparent_pairs, lineage.GREAT_GRANDPARENT_PAIRS_SQL),
    (lineage.ingest_edge_lines, lineage.INGEST_EDGE_LINES_SQL),
    (lineage.family_roots, lineage.FAMILY_ROOTS_SQL),
    (lineage.parent_fan_out, lineage.PARENT_FAN_OUT_SQL),
    (sites.factory_address_join, sites.FACTORY_ADDRESS_JOIN_SQL),
    (sites.split_site_lines, sites.SPLIT_SITE_LINES_SQL),
    (sites.factories_without_address, sites.FACTORIES_WITHOUT_ADDRESS_SQL),
    (sites.factories_per_address, sites.FACTORIES_PER_ADDRESS_SQL),
    (cell_reads.row_key_regex, cell_reads.ROW_KEY_REGEX_SQL),
    (cell_reads.row_key_compare, cell_reads.ROW_KEY_COMPARE_SQL),
    (cell_reads.row_key_substring, cell_reads.ROW_KEY_SUBSTRING_SQL),
    (cell_reads.family_compare, cell_reads.FAMILY_COMPARE_SQL),
    (cell_reads.qualifier_compare, cell_reads.QUALIFIER_COMPARE_SQL),
    (cell_reads.value_compare, cell_reads.VALUE_COMPARE_SQL),
    (cell_reads.column_value_filter_query, cell_reads.COLUMN_VALUE_FILTER_SQL),
    (cell_reads.column_value_filter_if_missing, cell_reads.COLUMN_VALUE_FILTER_IF_MISSING_SQL),
    (cell_reads.row_key_prefix, cell_reads.ROW_KEY_PREFIX_SQL),
    (cell_reads.inclusive_stop, cell_reads.INCLUSIVE_STOP_SQL),
    (cell_reads.scan_columns_query, cell_reads.SCAN_COLUMNS_SQL),
    (cell_reads.filtered_scan, cell_reads.FILTERED_SCAN_SQL),
    (cell_reads.keys_only, cell_reads.KEYS_ONLY_SQL),
    (cell_reads.page_rows_query, cell_reads.PAGE_ROWS_SQL),
    (cell_reads.skip_rows_query, cell_reads.SKIP_ROWS_SQL),
    (cell_reads.while_match_query, cell_reads.WHILE_MATCH_SQL),
    (cell_reads.filter_list_and, cell_reads.FILTER_LIST_AND_SQL),
    (cell_reads.filter_list_or, cell_reads.FILTER_LIST_OR_SQL),
    (cell_reads.filter_list_nested, cell_reads.FILTER_LIST_NESTED_SQL),
    (cell_reads.cell_column_profile, cell_reads.CELL_COLUMN_PROFILE_SQL),
    (cell_reads.pivot_roster_rows, cell_reads.PIVOT_ROSTER_ROWS_SQL),
    (cell_tables.create_cell_tables, cell_tables.CREATE_CELL_TABLES_SQL),
    (cell_tables.drop_cell_table, cell_tables.DROP_CELL_TABLE_SQL),
    (cell_tables.load_cell_snapshot, cell_tables.LOAD_CELL_SNAPSHOT_SQL),
    (cell_lookups.export_cells, cell_lookups.EXPORT_CELLS_SQL),
    (cell_lookups.multi_get, cell_lookups.MULTI_GET_SQL),
    (cell_lookups.multi_get_columns, cell_lookups.MULTI_GET_COLUMNS_SQL),
    (cell_writes.upsert_cells, cell_writes.UPSERT_CELLS_SQL),
    (cell_writes.upsert_changes, cell_writes.UPSERT_CHANGES_SQL),
    (cell_writes.put_request_rejects, cell_writes.PUT_REQUEST_REJECTS_SQL),
    (cell_mutations.apply_cell_mutations, cell_mutations.APPLY_CELL_MUTATIONS_SQL),
    (cell_mutations.cell_row_versions, cell_mutations.CELL_ROW_VERSIONS_SQL),
    (counters.increment_counter, counters.INCREMENT_COUNTER_SQL),
    (counters.increment_counters_multi, counters.INCREMENT_COUNTERS_MULTI_SQL),
    (counters.read_counters, counters.READ_COUNTERS_SQL),
    (counters.counter_state, counters.COUNTER_STATE_SQL),
    (counters.payments_to_daily_counters, counters.PAYMENTS_TO_DAILY_COUNTERS_SQL),
    (streams.stream_shop_daily_payments, payments.SHOP_DAILY_PAYMENTS_SQL),
    (streams.stream_word_count, words.WORD_COUNT_SQL),
    (streams.stream_upsert_cells, cell_writes.UPSERT_CELLS_SQL),
    (streams.stream_counter_increments, counters.COUNTER_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f.__name__ for f, _ in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables), duck(tables, sql), rel=1e-6)
