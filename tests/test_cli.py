from datetime import date

import pytest

from tests.comparison import index_by_key
from tests.made_up import order, make_valid_sources, write_exports, write_tables
from tillhouse.cli import main

SOURCE_ROWS = make_valid_sources(
    [order(f"order-{n}", f"2024-0{n}-01") for n in range(1, 7)]
)


@pytest.fixture(autouse=True)
def running_session(spark):
    """Ensure CLI commands reuse the test SparkSession instead of starting their own."""


def test_build_then_query_with_sql(spark, tmp_path, capsys):
    lake_dir, result_dir, sql_file = (
        tmp_path / name for name in ("lake", "answer", "question.sql")
    )
    assert (
        main(["build", write_exports(tmp_path / "exports", SOURCE_ROWS), str(lake_dir)])
        == 0
    )
    assert "processed_partitions" in capsys.readouterr().out

    sql_file.write_text(
        "SELECT sum(price) FROM fact_orders JOIN order_items USING (order_id)\n"
        "WHERE purchase_month > :month;\n"
    )
    options = ["--parameter", "month=4", "--save", str(result_dir)]
    assert main(["sql", str(lake_dir), str(sql_file), *options]) == 0
    assert spark.read.parquet(str(result_dir)).first()[0] == 20

    assert main(["register", str(lake_dir), "--database", "from_shell"]) == 0
    assert spark.table("from_shell.fact_orders").count() == 6
    assert main(["star", str(lake_dir), "--database", "from_shell"]) == 0
    assert [
        spark.table(f"from_shell.{name}").count() for name in ("fact_sales", "dim_date")
    ] == [6, 153]
    assert (
        main(
            [
                "experiment",
                f"{lake_dir}/gold/fact_orders",
                f"{lake_dir}/test",
                "--name",
                "shade",
            ]
        )
        == 0
    )
    assert "shade" in capsys.readouterr().out


def test_reports_require_only_gold_layer(spark, tmp_path, capsys):
    lake_dir = str(tmp_path / "lake")
    data_dir = write_tables(tmp_path / "data", SOURCE_ROWS)
    date_args = ["--start", "2024-02-01", "--end", "2024-03-01"]
    assert main(["dashboard", lake_dir]) == 1
    assert "the build must run first" in capsys.readouterr().err
    for table in ("fact_orders", "daily_sales_kpis"):
        assert main(["query", table, data_dir, "--set", f"output_dir={lake_dir}"]) == 0
    assert [layer_dir.name for layer_dir in (tmp_path / "lake").iterdir()] == ["gold"]

    assert (
        main(["dashboard", lake_dir, *date_args, "--save", f"{tmp_path}/panels"]) == 0
    )
    panels = index_by_key(
        spark.read.parquet(f"{tmp_path}/panels").filter("metric = 'revenue'"),
        "panel",
        "item",
    )
    revenue = {key: row["value"] for key, row in panels.items()}
    assert revenue == {
        ("cards", "total"): 24,
        ("trend", "2024-02-01"): 12,
        ("trend", "2024-03-01"): 12,
    }

    assert (
        main(
            [
                "measures",
                lake_dir,
                *date_args[:2],
                "--by",
                "customer_state",
                "--save",
                f"{tmp_path}/measures",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/measures").first()[:3] == ("QB", 60, 5)
    assert main(["extract", lake_dir, f"{tmp_path}/extract"]) == 0
    assert spark.read.csv(f"{tmp_path}/extract", header=True).count() == 6


def test_query_accepts_date_range(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", SOURCE_ROWS)
    date_args = ["--set", "start=2024-02-01", "--set", "end=2024-03-15"]
    for name in ("daily_trend", "period_kpis"):
        assert (
            main(["query", name, data_dir, *date_args, "--save", f"{tmp_path}/{name}"])
            == 0
        )
    trend = index_by_key(spark.read.parquet(f"{tmp_path}/daily_trend"), "order_date")
    assert sorted(trend) == [date(2024, 2, 1), date(2024, 3, 1)]
    assert spark.read.parquet(f"{tmp_path}/period_kpis").select(
        "period", "orders"
    ).collect() == [("chosen", 2)]


def test_missing_source_file_prints_error_and_exits_nonzero(tmp_path, capsys):
    exports_dir = write_exports(tmp_path / "exports", SOURCE_ROWS)
    assert (
        main(
            [
                "build",
                exports_dir,
                str(tmp_path / "lake"),
                "--file-name",
                "sellers=shops.csv",
            ]
        )
        == 1
    )
    assert "shops.csv" in capsys.readouterr().err


def test_query_runs_by_name_with_typed_arguments(tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        {"landed_files": [{"source_name": "sellers", "landed_at": "2024-01-01"}]},
    )
    assert (
        main(["query", "source_freshness", data_dir, "--set", "as_of=2024-01-02T12:30"])
        == 0
    )
    assert "36.5" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path, capsys):
    items_df = spark.read.parquet(
        f"{write_tables(tmp_path, SOURCE_ROWS)}/order_items.parquet"
    )
    items_df.write.parquet(str(tmp_path / "feed"))
    assert (
        main(
            [
                "stream",
                "seller-totals",
                str(tmp_path / "feed"),
                str(tmp_path / "totals"),
            ]
        )
        == 0
    )
    assert "60.00" in capsys.readouterr().out
