"""Feed reports against independent DuckDB SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from agrispark.plans import feeds, feeds_sql, sensor, sensor_sql, streams
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (feeds.farm_feed_lines, feeds_sql.FARM_FEED_LINES_SQL),
    (feeds.parse_farm_lines, feeds_sql.PARSE_FARM_LINES_SQL),
    (feeds.farm_ingest_rejects, feeds_sql.FARM_INGEST_REJECTS_SQL),
    (feeds.parse_soil_lines, feeds_sql.PARSE_SOIL_LINES_SQL),
    (feeds.soil_null_audit, feeds_sql.SOIL_NULL_AUDIT_SQL),
    (feeds.top_soil_by_fertilizer_from_feed, feeds_sql.TOP_SOIL_FROM_FEED_SQL),
    (feeds.climate_band_summary, feeds_sql.CLIMATE_BAND_SUMMARY_SQL),
    (streams.ingest_farm_stream, feeds_sql.INGEST_FARM_SQL),
    (streams.soil_running_summary, feeds_sql.SOIL_RUNNING_SUMMARY_SQL),
    (streams.ingest_soil_stream, feeds_sql.INGEST_SOIL_SQL),
    (streams.ingest_climate_stream, feeds_sql.INGEST_CLIMATE_SQL),
    (feeds.farm_feed_replays, feeds_sql.FARM_FEED_REPLAYS_SQL),
    (sensor.sensor_repeated_readings, sensor_sql.REPEATED_READINGS_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), duck_for(data_dir), sql, rel=1e-9, abs_tol=1e-12)
