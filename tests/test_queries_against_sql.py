"""Tests that every query expressible in SQL matches its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from rimewatch.partitioning.heavy import GROUP_ROWS_SETTING
from rimewatch.queries import (
    baselines,
    baselines_sql,
    ingest,
    ingest_sql,
    operations,
    operations_sql,
    outliers,
    outliers_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    trends,
    trends_sql,
)
from rimewatch.runtime import session_settings
from tests.comparing import assert_same_rows, run_sql

REFERENCE_SQL = {
    ingest.load_reading_files: ingest_sql.LOADED_READINGS,
    ingest.load_label_files: ingest_sql.LOADED_LABELS,
    ingest.file_load_audit: ingest_sql.FILE_AUDIT,
    ingest.merge_file_backfill: ingest_sql.BACKFILLED_HISTORY,
    quality.load_summary: quality_sql.LOAD_SUMMARY,
    quality.duplicate_timestamp_groups: quality_sql.DUPLICATE_GROUPS,
    quality.keep_first_readings: quality_sql.FIRST_READINGS,
    quality.missing_cells: quality_sql.MISSING_CELLS,
    quality.dropout_episodes: quality_sql.DROPOUTS,
    quality.flatline_episodes: quality_sql.FLATLINES,
    quality.reporting_gaps: quality_sql.REPORTING_GAPS,
    quality.daily_quality_scorecard: quality_sql.DAILY_SCORECARD,
    quality.out_of_range_readings: quality_sql.LIMIT_BREACHES,
    outliers.rolling_mean_std: outliers_sql.ROLLING_MEAN_STD,
    outliers.rolling_zscores: outliers_sql.ROLLING_ZSCORES,
    outliers.preceding_zscore_spikes: outliers_sql.SPIKES,
    outliers.two_hour_zscores: outliers_sql.TWO_HOUR_ZSCORES,
    outliers.reading_deltas: outliers_sql.DELTAS,
    outliers.jump_outliers: outliers_sql.JUMPS,
    outliers.robust_value_outliers: outliers_sql.ROBUST_OUTLIERS,
    outliers.door_context_outliers: outliers_sql.DOOR_CONTEXT_OUTLIERS,
    outliers.time_of_day_outliers: outliers_sql.TIME_OF_DAY_OUTLIERS,
    baselines.baseline_stats: baselines_sql.BASELINE_STATS,
    baselines.hour_of_day_profile: baselines_sql.HOUR_OF_DAY_PROFILE,
    baselines.channel_median_mad: baselines_sql.MEDIAN_MAD,
    baselines.clipped_baselines: baselines_sql.CLIPPED_BASELINES,
    baselines.door_correlation: baselines_sql.DOOR_CORRELATION,
    baselines.resample_hourly: baselines_sql.HOURLY_MEANS,
    baselines.interpolated_grid: baselines_sql.INTERPOLATED_GRID,
    trends.drift_scores: trends_sql.DRIFT_SCORES,
    trends.sustained_drift_episodes: trends_sql.SUSTAINED_DRIFTS,
    trends.daily_drift_rates: trends_sql.DAILY_DRIFT_RATES,
    trends.compressor_cycle_period: trends_sql.CYCLE_PERIODS,
    trends.classical_decomposition: trends_sql.CLASSICAL_DECOMPOSITION,
    scoring.attach_labels: scoring_sql.LABELLED_READINGS,
    scoring.label_coverage: scoring_sql.LABEL_COVERAGE,
    scoring.confusion_matrix: scoring_sql.CONFUSION_MATRIX,
    scoring.class_report: scoring_sql.CLASS_REPORT,
    scoring.facility_detection_metrics: scoring_sql.FACILITY_METRICS,
    scoring.recall_by_type: scoring_sql.RECALL_BY_TYPE,
    scoring.false_positives: scoring_sql.FALSE_POSITIVES,
    scoring.overlay_points: scoring_sql.OVERLAY_POINTS,
    scoring.fault_detection_delay: scoring_sql.DETECTION_DELAYS,
    scoring.detector_comparison: scoring_sql.DETECTOR_COMPARISON,
    scoring.detector_catches_by_type: scoring_sql.CATCHES_BY_TYPE,
    scoring.drift_threshold_sweep: scoring_sql.DRIFT_THRESHOLD_SWEEP,
    scoring.zscore_window_sweep: scoring_sql.ZSCORE_WINDOW_SWEEP,
    operations.anomaly_intervals: operations_sql.ANOMALY_INTERVALS,
    operations.door_open_episodes: operations_sql.DOOR_OPENINGS,
    operations.temperature_excursions: operations_sql.TEMPERATURE_EXCURSIONS,
    operations.facility_daily_report: operations_sql.FACILITY_DAILY_REPORT,
    operations.facility_wide_events: operations_sql.FACILITY_WIDE_EVENTS,
    operations.maintenance_attention_list: operations_sql.ATTENTION_LIST,
    operations.anomaly_service_followup: operations_sql.SERVICE_FOLLOWUP,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@contextmanager
def side_by_side(
    request, fixture_name: str, spark, data_dir: str, settings: dict[str, str]
):
    """Run the selected tests' queries concurrently, as one query on tiny tables leaves cores idle."""

    def run_query(query):
        session = spark.newSession()
        with session_settings(session, settings):
            return query(session, data_dir).toArrow()

    selected_tests = (
        test for test in request.session.items if fixture_name in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in queries}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def sample_results(request, spark, small_dir):
    with side_by_side(request, "sample_results", spark, small_dir, {}) as futures:
        yield futures


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    tiny_groups_conf = {GROUP_ROWS_SETTING: "150"}
    with side_by_side(
        request, "odd_results", spark, odd_dir, tiny_groups_conf
    ) as futures:
        yield futures


@parametrize_queries
def test_query_matches_sql_on_sample_data(sample_results, small_dir, query):
    assert_same_rows(
        sample_results[query].result(), run_sql(REFERENCE_SQL[query], small_dir)
    )


@parametrize_queries
def test_query_matches_sql_on_edge_cases_with_skewed_series(
    odd_results, odd_dir, query
):
    expected = run_sql(REFERENCE_SQL[query], odd_dir)
    assert len(expected) > 0
    assert_same_rows(odd_results[query].result(), expected)
