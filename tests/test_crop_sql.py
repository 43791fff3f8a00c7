"""Soil sheet reports against independent DuckDB SQL on the small and odd tables."""

from __future__ import annotations

import pytest

from agrispark.plans import crops, crops_sql
from tests.conftest import assert_matches_sql, duck_for

CASES = [
    (crops.read_soil_sheet, crops_sql.READ_SHEET_SQL),
    (crops.clean_soil_samples, crops_sql.CLEAN_SQL),
    (crops.remove_soil_outliers, crops_sql.OUTLIERS_SQL),
    (crops.soil_iqr_fences, crops_sql.IQR_FENCES_SQL),
    (crops.soil_describe, crops_sql.SOIL_DESCRIBE_SQL),
    (crops.soil_table_info, crops_sql.SOIL_TABLE_INFO_SQL),
    (crops.soil_histograms, crops_sql.SOIL_HISTOGRAMS_SQL),
    (crops.crop_label_counts, crops_sql.LABEL_COUNTS_SQL),
    (crops.crop_label_encoding, crops_sql.LABEL_ENCODING_SQL),
    (crops.soil_feature_scaling, crops_sql.SOIL_FEATURE_SCALING_SQL),
]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_report_matches_sql(spark, request, folder, query, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, data_dir), duck_for(data_dir), sql, rel=1e-7, abs_tol=1e-9)
