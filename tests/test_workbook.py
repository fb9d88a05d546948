"""Resolving workbook tabs and listing the workbook."""

from __future__ import annotations

import pytest

from sweetledger.errors import DataSourceError
from sweetledger.plans.exports import workbook_catalog
from sweetledger.sources.workbook import Workbook


def test_missing_tab_raises_data_source_error(spark, tmp_path):
    wb = Workbook(spark, str(tmp_path))
    with pytest.raises(DataSourceError, match="recipe_lines"):
        wb.table("recipe_lines")
    assert wb.try_table("recipe_lines") is None


def test_catalog_lists_the_tabs_that_resolve(spark, data_dir, tmp_path):
    for name in ("products", "monthly_goals"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {r["table_name"]: r for r in workbook_catalog(spark, str(tmp_path)).collect()}
    assert set(rows) == {"products", "monthly_goals"}
    assert rows["products"]["position"] == 2 and rows["monthly_goals"]["position"] == 8
    assert rows["monthly_goals"]["row_count"] == 39 and rows["monthly_goals"]["column_count"] == 2


def test_empty_folder_lists_nothing(spark, tmp_path):
    assert workbook_catalog(spark, str(tmp_path)).count() == 0
