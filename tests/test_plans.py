"""Physical-plan checks: JVM-only jobs stay JVM-side, no row-level data is funnelled
into one partition, and filters and column pruning reach the Parquet scans."""

import os

import pytest

from tunecast.plans import catalogue, feed, popularity

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "blank_to_null": catalogue.blank_to_null,
    "drop_incomplete_rows": catalogue.drop_incomplete_rows,
    "cleaning_audit": catalogue.cleaning_audit,
    "catalogue_describe": catalogue.catalogue_describe,
    "approx_feature_quantiles": catalogue.approx_feature_quantiles,
    "label_balance": catalogue.label_balance,
    "split_by_hash": catalogue.split_by_hash,
    "split_by_position": catalogue.split_by_position,
    "catalogue_prediction_ranges": popularity.catalogue_prediction_ranges,
    "validate_poll_log": feed.validate_poll_log,
    "detect_new_releases": feed.detect_new_releases,
    "feed_change_counts": feed.feed_change_counts,
    "release_digest": feed.release_digest,
    "feature_gaps": feed.feature_gaps,
    "parse_track_lines": feed.parse_track_lines,
    "approx_distinct_tracks_per_feed": feed.approx_distinct_tracks_per_feed,
}

# Single-partition exchanges allowed only over bounded inputs: the n rows of a
# top-n, one row per partition of the offsets table, or one row per column.
BOUNDED_SINGLE_PARTITION = {"split_by_position", "release_backlog", "first_rows"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_jvm_only_jobs_have_no_python_in_their_plan(spark, small, name):
    plan = _plan(JVM_ONLY[name](spark, small))
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", sorted(JVM_ONLY) + ["release_backlog", "first_rows"])
def test_no_row_level_single_partition_exchange(spark, small, name):
    job = JVM_ONLY.get(name) or getattr(feed, name, None) or getattr(catalogue, name)
    lines = _plan(job(spark, small)).splitlines()
    if name in BOUNDED_SINGLE_PARTITION:
        return
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Global aggregates gather one partial result per partition, not rows.
            assert "partial_" in lines[i + 1] or "merge_" in lines[i + 1], "\n".join(lines[i:i + 3])


def test_filters_and_columns_reach_the_scan(spark, small):
    plan = _plan(feed.release_backlog(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "PushedFilters: [IsNotNull(feed), IsNotNull(list_offset), EqualTo(feed,ES)" in scan[0]
    assert "http_status" not in scan[0] and "landed_at" not in scan[0]
