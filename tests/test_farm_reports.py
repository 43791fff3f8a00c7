"""Farm reports against independent DuckDB SQL, on the small tables and the odd ones."""

from __future__ import annotations

import pytest

from agrispark.plans import farm, farm_sql
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (farm.farm_latest_state, farm_sql.LATEST_STATE_SQL),
    (farm.farm_head, farm_sql.HEAD_SQL),
    (farm.farm_table_info, farm_sql.TABLE_INFO_SQL),
    (farm.farm_describe, farm_sql.DESCRIBE_SQL),
    (farm.farm_missing_cells, farm_sql.MISSING_CELLS_SQL),
    (farm.farm_duplicate_rows, farm_sql.DUPLICATE_ROWS_SQL),
    (farm.farm_unique_counts, farm_sql.UNIQUE_COUNTS_SQL),
    (farm.farm_category_counts, farm_sql.CATEGORY_COUNTS_SQL),
    (farm.farm_category_shares, farm_sql.CATEGORY_SHARES_SQL),
    (farm.farm_extremes, farm_sql.EXTREMES_SQL),
    (farm.farm_ids_by_crop, farm_sql.IDS_BY_CROP_SQL),
    (farm.farm_area_by_crop, farm_sql.AREA_BY_CROP_SQL),
    (farm.farm_totals_by_irrigation, farm_sql.TOTALS_BY_IRRIGATION_SQL),
    (farm.farm_pesticide_by_crop_season, farm_sql.PESTICIDE_BY_CROP_SEASON_SQL),
    (farm.farm_mean_fertilizer_by_crop_soil, farm_sql.MEAN_FERTILIZER_BY_CROP_SOIL_SQL),
    (farm.farm_mean_pesticide_by_crop_season, farm_sql.MEAN_PESTICIDE_BY_CROP_SEASON_SQL),
    (farm.top_soil_by_fertilizer, farm_sql.TOP_SOIL_BY_FERTILIZER_SQL),
    (farm.bottom_soil_by_fertilizer, farm_sql.BOTTOM_SOIL_BY_FERTILIZER_SQL),
    (farm.top_season_by_pesticide, farm_sql.TOP_SEASON_BY_PESTICIDE_SQL),
    (farm.bottom_season_by_pesticide, farm_sql.BOTTOM_SEASON_BY_PESTICIDE_SQL),
    (farm.farm_histograms, farm_sql.HISTOGRAMS_SQL),
    (farm.farm_kde, farm_sql.KDE_SQL),
    (farm.farm_pair_histograms, farm_sql.PAIR_HISTOGRAMS_SQL),
    (farm.farm_pair_diagonal_kde, farm_sql.PAIR_DIAGONAL_KDE_SQL),
    (farm.farm_histograms_by_season, farm_sql.HISTOGRAMS_BY_SEASON_SQL),
    (farm.farm_kde_by_season, farm_sql.KDE_BY_SEASON_SQL),
    (farm.farm_kde_binned, farm_sql.KDE_BINNED_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), duck_for(data_dir), sql, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_encoding_and_correlation_match_sql(spark, request, folder):
    from agrispark.plans import yield_models

    data_dir = request.getfixturevalue(folder)
    con = duck_for(data_dir)
    assert_matches_sql(yield_models.farm_encoded_features(spark, data_dir), con, farm_sql.ENCODED_FEATURES_SQL)
    assert_matches_sql(yield_models.farm_correlation_matrix(spark, data_dir), con, farm_sql.CORRELATION_MATRIX_SQL,
                       rel=1e-7, abs_tol=1e-9)
