"""Each job with reference SQL equals DuckDB's answer over the same tables,
on the sf0.01 tables and on the small copy with nulls, repeats and repeated
keys."""

import pytest

from compare import compare, duckdb_rows
from quarry.plans import connections as conn
from quarry.plans import events, feed, installs, people, recommender, text

CASES = [
    (conn.conn_names_schema, conn.NAMES_SCHEMA_SQL),
    (conn.conn_scaler_save_load, conn.SCALER_SAVE_LOAD_SQL),
    (conn.conn_centroid_distances, conn.CENTROID_DISTANCES_SQL),
    (conn.conn_protocol_one_hot, conn.PROTOCOL_ONE_HOT_SQL),
    (conn.conn_corr_matrix, conn.CORR_MATRIX_SQL),
    (conn.conn_dct, conn.DCT_SQL),
    (text.bio_ngrams, text.BIO_NGRAMS_SQL),
    (conn.conn_label_counts, conn.LABEL_COUNTS_SQL),
    (conn.conn_cardinality, conn.CARDINALITY_SQL),
    (conn.conn_daily_partitions, conn.DAILY_PARTITIONS_SQL),
    (conn.conn_vector_assemble, conn.VECTOR_ASSEMBLE_SQL),
    (conn.conn_standard_scale, conn.STANDARD_SCALE_SQL),
    (conn.conn_scale_from_stats, conn.SCALE_FROM_STATS_SQL),
    (conn.conn_min_max_scale, conn.MIN_MAX_SCALE_SQL),
    (conn.conn_max_abs_scale, conn.MAX_ABS_SCALE_SQL),
    (conn.conn_normalize, conn.NORMALIZE_SQL),
    (conn.conn_elementwise_product, conn.ELEMENTWISE_PRODUCT_SQL),
    (conn.conn_polynomial, conn.POLYNOMIAL_SQL),
    (conn.conn_interaction, conn.INTERACTION_SQL),
    (conn.conn_matrix_project, conn.MATRIX_PROJECT_SQL),
    (conn.conn_vector_slice, conn.VECTOR_SLICE_SQL),
    (conn.conn_binarize_serror, conn.BINARIZE_SERROR_SQL),
    (conn.conn_service_index, conn.SERVICE_INDEX_SQL),
    (conn.conn_sql_stage, conn.SQL_STAGE_SQL),
    (conn.conn_column_summary, conn.COLUMN_SUMMARY_SQL),
    (conn.conn_corr_pair, conn.CORR_PAIR_SQL),
    (installs.app_catalog_current, installs.APP_CATALOG_CURRENT_SQL),
    (installs.device_app_pairs, installs.DEVICE_APP_PAIRS_SQL),
    (installs.app_install_rate, installs.APP_INSTALL_RATE_SQL),
    (installs.app_top_installs, installs.APP_TOP_INSTALLS_SQL),
    (installs.sample_screen_group_size, installs.SAMPLE_SCREEN_GROUP_SIZE_SQL),
    (recommender.feature_log_parse, recommender.FEATURE_LOG_PARSE_SQL),
    (recommender.feature_dictionary, recommender.FEATURE_DICTIONARY_SQL),
    (recommender.feature_multi_hot, recommender.FEATURE_MULTI_HOT_SQL),
    (recommender.recommender_training_lines, recommender.RECOMMENDER_TRAINING_LINES_SQL),
    (events.events_hourly_windows, events.EVENTS_HOURLY_WINDOWS_SQL),
    (people.people_age_next_year, people.PEOPLE_AGE_NEXT_YEAR_SQL),
    (people.people_age_counts, people.PEOPLE_AGE_COUNTS_SQL),
    (people.people_row_maps, people.PEOPLE_ROW_MAPS_SQL),
    (people.people_locations, people.PEOPLE_LOCATIONS_SQL),
    (people.bio_first_last_word, people.BIO_FIRST_LAST_WORD_SQL),
    (people.person_salary_buckets, people.PERSON_SALARY_BUCKETS_SQL),
    (people.people_salary_average, people.PEOPLE_SALARY_AVERAGE_SQL),
    (people.people_salary_average_typed, people.PEOPLE_SALARY_AVERAGE_SQL),
    (people.people_global_view, people.PEOPLE_GLOBAL_VIEW_SQL),
    (people.people_partitioned_by_color, people.PEOPLE_PARTITIONED_BY_COLOR_SQL),
    (people.people_bucketed_table, people.PEOPLE_BUCKETED_TABLE_SQL),
    (people.jdbc_round_trip, people.JDBC_ROUND_TRIP_SQL),
    (people.kv_small_keys_formatted, people.KV_SMALL_KEYS_FORMATTED_SQL),
    (people.kv_join_records, people.KV_JOIN_RECORDS_SQL),
    (people.hive_managed_copy, people.HIVE_MANAGED_COPY_SQL),
    (text.bio_token_counts, text.BIO_TOKEN_COUNTS_SQL),
    (text.bio_tfidf, text.BIO_TFIDF_SQL),
    (feed.feed_decode_dedup, feed.FEED_DECODE_DEDUP_SQL),
    (feed.feed_word_events, feed.FEED_WORD_EVENTS_SQL),
    (people.people_locations_udf, people.PEOPLE_LOCATIONS_SQL),
    (people.people_typed, people.PEOPLE_TYPED_SQL),
    (text.bio_token_counts_udf, text.BIO_TOKEN_COUNTS_UDF_SQL),
    (conn.conn_scale_from_stats_udf, conn.SCALE_FROM_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    df = job(spark, base)
    cols, expected = duckdb_rows(base, sql)
    assert df.columns == cols
    diff = compare(df.collect(), expected)
    assert diff is None, diff


def test_ordered_outputs(spark, sf001):
    rows = conn.conn_label_counts(spark, sf001).collect()
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts)
    ages = [r["age"] for r in people.people_age_counts(spark, sf001).collect()]
    assert ages[0] is None and ages[1:] == sorted(ages[1:])
    keys = [r["key"] for r in people.kv_small_keys_formatted(spark, sf001).collect()]
    assert keys == sorted(keys)
