"""One job over workbooks stored in different ways, and over a source of the test's own."""

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader

from sweetledger.errors import DataSourceError
from sweetledger.plans import costs
from sweetledger.sources import FolderTables, TableSource, Workbook, write_table

SCHEMA = "row_no long, recipe string, ingredient string, qty string, unit_price string"
# Made-up lines with everything that a file format may lose.
ROWS = [
    (1, "Bolo, de \"mel\"", "a\nb", "2", "1.50"),
    (2, "", "", " 1 ", "2"),
    (3, None, None, "1", "1"),
    (4, "Torta\r\nfria \\", '"', "1", None),
    (5, " Bolo ", "é\t", "", "3"),
    (6, "Bolo, de \"mel\"", "\\N", "0.5", "1e1"),
    (7, "null", "''", "1", "07.10"),
]


class Rows(DataSourceReader):
    def read(self, partition):
        yield from ROWS


class Sheet(DataSource):
    @classmethod
    def name(cls):
        return "test_sheet"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return Rows()


class Sheets(TableSource):
    def load(self, spark, name):
        if name != "recipe_lines":
            raise KeyError(name)
        return spark.read.format("test_sheet").load()


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("workbook"))
    lines = spark.createDataFrame(ROWS, SCHEMA).repartition(2)
    for fmt in ("parquet", "csv", "json"):
        write_table(lines, folder, "recipe_lines", fmt)
    spark.dataSource.register(Sheet)
    return {fmt: FolderTables(folder, fmt) for fmt in ("parquet", "csv", "json")} | {"sheet": Sheets()}


def test_every_source_gives_the_same_cells(spark, sources):
    for source in sources.values():
        table = Workbook(spark, source).table("recipe_lines")
        assert table.schema.simpleString() == spark.createDataFrame([], SCHEMA).schema.simpleString()
        assert sorted(map(tuple, table.collect())) == ROWS


def test_the_cost_job_runs_unchanged_on_each(spark, sources):
    found = {}
    for row in costs.recipe_costs_by_source(spark, sources).collect():
        found.setdefault(row.source, set()).add(tuple(row)[1:])
    assert set(found) == set(sources)
    assert all(rows == found["parquet"] for rows in found.values())
    by_recipe = {r[0]: (r[1] and float(r[1]), *r[2:]) for r in found["sheet"]}
    assert by_recipe == {"Bolo, de \"mel\"": (8, 2, 0, 1), "": (2, 1, 0, 2), "Torta\r\nfria \\": (None, 1, 1, 4), " Bolo ": (None, 1, 1, 5), "null": (7.1, 1, 0, 7)}


def test_every_failure_to_load_is_one_error(spark, sources, tmp_path):
    (tmp_path / "recipe_lines.csv").write_text("row_no,recipe\n1,Bolo\n")
    failing = [FolderTables(str(tmp_path), fmt) for fmt in ("parquet", "csv", "json", "no_such_format")] + [f"{tmp_path}/none", "catalog:no_such_database"]
    for source in failing:
        with pytest.raises(DataSourceError, match="recipe_lines"):
            costs.cost_per_recipe_flagged(spark, source)
    for source in sources.values():
        with pytest.raises(DataSourceError, match="billing"):
            Workbook(spark, source).table("billing")


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "product_recipes.csv").write_text('recipe,note,product_id\n"Bolo",x,7\n,"",8\n"",,9\n')
    table = Workbook(spark, str(tmp_path), "csv").table("product_recipes")
    assert sorted(map(tuple, table.collect())) == [(7, "Bolo"), (8, None), (9, "")]
