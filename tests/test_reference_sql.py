"""Every job that plain SQL can state is compared, row for row, with its reference SQL."""

import os

import pytest

from tests.util import duck, rows
from tunecast.plans import catalogue, catalogue_sql, feed, feed_sql
from tunecast.streaming import jobs as streams

CASES = {
    "catalogue_shape": (catalogue.catalogue_shape, catalogue_sql.CATALOGUE_SHAPE),
    "blank_to_null": (catalogue.blank_to_null, catalogue_sql.BLANK_TO_NULL),
    "cast_catalogue_columns": (catalogue.cast_catalogue_columns, catalogue_sql.CAST_CATALOGUE_COLUMNS),
    "drop_incomplete_rows": (catalogue.drop_incomplete_rows, catalogue_sql.DROP_INCOMPLETE_ROWS),
    "drop_duplicate_rows": (catalogue.drop_duplicate_rows, catalogue_sql.DROP_DUPLICATE_ROWS),
    "numeric_columns": (catalogue.numeric_columns, catalogue_sql.NUMERIC_COLUMNS),
    "cleaning_audit": (catalogue.cleaning_audit, catalogue_sql.CLEANING_AUDIT),
    "catalogue_csv_roundtrip": (catalogue.catalogue_csv_roundtrip, catalogue_sql.CATALOGUE_CSV_ROUNDTRIP),
    "build_model_table": (catalogue.build_model_table, catalogue_sql.BUILD_MODEL_TABLE),
    "model_table_positional_read": (catalogue.model_table_positional_read, catalogue_sql.MODEL_TABLE_POSITIONAL_READ),
    "correlation_matrix": (catalogue.correlation_matrix, catalogue_sql.CORRELATION_MATRIX),
    "rank_features": (catalogue.rank_features, catalogue_sql.RANK_FEATURES),
    "select_top_features": (catalogue.select_top_features, catalogue_sql.SELECT_TOP_FEATURES),
    "catalogue_describe": (catalogue.catalogue_describe, catalogue_sql.CATALOGUE_DESCRIBE),
    "label_balance": (catalogue.label_balance, catalogue_sql.LABEL_BALANCE),
    "first_rows": (catalogue.first_rows, catalogue_sql.FIRST_ROWS),
    "split_by_position": (catalogue.split_by_position, catalogue_sql.SPLIT_BY_POSITION),
    "split_by_hash": (catalogue.split_by_hash, catalogue_sql.SPLIT_BY_HASH),
    "binarize_popularity": (catalogue.binarize_popularity, catalogue_sql.BINARIZE_POPULARITY),
    "assemble_features": (catalogue.assemble_features, catalogue_sql.ASSEMBLE_FEATURES),
    "validate_poll_log": (feed.validate_poll_log, feed_sql.VALIDATE_POLL_LOG),
    "unwrap_listing_albums": (feed.unwrap_listing_albums, feed_sql.UNWRAP_LISTING_ALBUMS),
    "detect_new_releases": (feed.detect_new_releases, feed_sql.DETECT_NEW_RELEASES),
    "feed_change_counts": (feed.feed_change_counts, feed_sql.FEED_CHANGE_COUNTS),
    "album_returns": (feed.album_returns, feed_sql.ALBUM_RETURNS),
    "release_backlog": (feed.release_backlog, feed_sql.RELEASE_BACKLOG),
    "release_year": (feed.release_year, feed_sql.RELEASE_YEAR),
    "expand_album_tracks": (feed.expand_album_tracks, feed_sql.EXPAND_ALBUM_TRACKS),
    "attach_audio_features": (feed.attach_audio_features, feed_sql.ATTACH_AUDIO_FEATURES),
    "replace_delimiter": (feed.replace_delimiter, feed_sql.REPLACE_DELIMITER),
    "strip_non_ascii": (feed.strip_non_ascii, feed_sql.STRIP_NON_ASCII),
    "feature_gaps": (feed.feature_gaps, feed_sql.FEATURE_GAPS),
    "release_feed_tracks": (feed.release_feed_tracks, feed_sql.RELEASE_FEED_TRACKS),
    "release_digest": (feed.release_digest, feed_sql.RELEASE_DIGEST),
    "parse_track_lines": (feed.parse_track_lines, feed_sql.PARSE_TRACK_LINES),
    "detect_new_releases_stream": (streams.detect_new_releases_stream, feed_sql.DETECT_NEW_RELEASES_STREAM),
    "feed_change_counts_stream": (streams.feed_change_counts_stream, feed_sql.FEED_CHANGE_COUNTS_STREAM),
    "line_stream_error_counts": (streams.line_stream_error_counts, feed_sql.LINE_STREAM_ERROR_COUNTS),
    "conflicting_catalogue_ids": (catalogue.conflicting_catalogue_ids, catalogue_sql.CONFLICTING_CATALOGUE_IDS),
    "release_fetch_latency": (feed.release_fetch_latency, feed_sql.RELEASE_FETCH_LATENCY),
    "release_analysis_latency": (feed.release_analysis_latency, feed_sql.RELEASE_ANALYSIS_LATENCY),
    "market_overlap": (feed.market_overlap, feed_sql.MARKET_OVERLAP),
    "release_event_corrections": (feed.release_event_corrections, feed_sql.RELEASE_EVENT_CORRECTIONS),
}

# Jobs also checked on the small tables full of nulls, repeats and repeated keys.
ODD = ("blank_to_null", "cast_catalogue_columns", "drop_duplicate_rows", "split_by_position", "detect_new_releases",
       "feed_change_counts", "release_feed_tracks", "release_digest", "parse_track_lines",
       "detect_new_releases_stream", "correlation_matrix", "catalogue_csv_roundtrip", "release_analysis_latency",
       "line_stream_error_counts", "release_fetch_latency", "feed_change_counts_stream", "conflicting_catalogue_ids",
       "market_overlap", "release_event_corrections")


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_dir, name):
    job, sql = CASES[name]
    expected = rows(duck(sf_dir).execute(sql).fetchall())
    got = rows(job(spark, sf_dir).collect())
    assert got == expected


@pytest.mark.parametrize("name", ODD)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert rows(job(spark, odd).collect()) == rows(duck(odd).execute(sql).fetchall())
