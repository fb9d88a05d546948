"""The command-line runner."""

from __future__ import annotations

from sweetledger.__main__ import main


def test_runs_a_job_and_writes_its_result(spark, data_dir, tmp_path):
    folder = f"{data_dir}/sf0.001"
    assert main(["sales_by_month", folder, str(tmp_path / "pq")]) == 0
    assert main(["recipe_cost_report", folder, str(tmp_path / "csv"), "--format", "csv"]) == 0
    months = spark.read.parquet(str(tmp_path / "pq"))
    assert months.columns == ["month", "sales_count", "total_value", "mean_value"] and months.count() > 0
    report = spark.read.option("header", "true").csv(str(tmp_path / "csv"))
    assert report.columns == ["rank", "recipe", "cost", "cost_text"]
    assert report.filter(~report.cost_text.startswith("R$ ")).count() == 0


def test_parameters_are_typed_by_their_defaults(spark, data_dir, tmp_path):
    import datetime as dt

    from sweetledger.__main__ import parse_params
    from sweetledger.plans import catalogue, sales

    assert parse_params(sales.sales_in_date_range, ["start=2024-03-05", "end=2024-03-06"]) == {
        "start": dt.date(2024, 3, 5), "end": dt.date(2024, 3, 6)}
    assert parse_params(catalogue.filter_categories, ["selected=Trufas,Bolos"]) == {"selected": ["Trufas", "Bolos"]}
    assert parse_params(sales.sales_forecast, ["horizon=6"]) == {"horizon": 6}
    folder = f"{data_dir}/sf0.001"
    assert main(["sales_forecast", folder, str(tmp_path / "f"), "--param", "horizon=6"]) == 0
    assert spark.read.parquet(str(tmp_path / "f")).count() == 6
