"""End-to-end tests for batch job outputs, write order and failure handling."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_records,
    index_by_key,
    collect_records,
    sql_records,
)
from tests.made_up import (
    utc_timestamp,
    make_order_change,
    make_dataframe,
    order,
    make_valid_sources,
    make_source_dataframes,
    write_exports,
    write_tables,
)
from tillhouse.errors import (
    DataError,
    EmptyArmError,
    MissingColumnsError,
    MissingSourcesError,
    QualityGateError,
)
from tillhouse.operators.columns import (
    INGESTED_AT,
    TRANSFORMED_AT,
    cast_money_to_double,
    add_audit_timestamp,
    union_all,
)
from tillhouse.plans import (
    experiments,
    incremental,
    lakehouse,
    refresh,
    serving,
    silver,
)
from tillhouse.plans.lake import (
    BRONZE,
    DAILY_MART,
    FACT,
    GOLD,
    GOLD_TABLES,
    SILVER,
    Lake,
)
from tillhouse.queries.sql_text import load_sql
from tillhouse.session import overridden
from tillhouse.sources import filesystem
from tillhouse.sources.schemas import ORDER_CHANGES, ORDER_FACT

ORDER_ROWS = [
    order("jan", "2024-01-10"),
    order("feb", "2024-02-10"),
    order("undated", None),
    *[order(f"mar-{n}", "2024-03-10") for n in range(8)],
    order("jan", "2024-01-10"),
]


@pytest.fixture
def exports(tmp_path):
    return write_exports(tmp_path / "exports", make_valid_sources(ORDER_ROWS))


@pytest.fixture
def bad_exports(tmp_path):
    return write_exports(
        tmp_path / "bad", make_valid_sources(ORDER_ROWS[:2]) | {"customers": []}
    )


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def get_file_mtimes(path):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(path).rglob("*")
        if file.is_file()
    }


def read_json(path):
    return json.loads(Path(path).read_text())


def stop(*args):
    raise OSError("stopped")


def assert_gold_is_built_from(lake, source_rows, output_dir):
    data_dir = write_tables(output_dir, source_rows)
    for table_name in GOLD_TABLES:
        actual_df = (
            lake.read_fact().select(*ORDER_FACT.columns)
            if table_name == FACT
            else lake.read(GOLD, table_name)
        )
        assert_same_records(
            collect_records(cast_money_to_double(actual_df)),
            sql_records(data_dir, load_sql(table_name)),
        )


def test_build_overwrites_all_layers_and_writes_state_last(
    spark, exports, lake, tmp_path
):
    previous_exports = write_exports(
        tmp_path / "earlier", make_valid_sources([order("gone", "2020-05-05")])
    )
    lakehouse.build_lakehouse(spark, previous_exports, lake.root, bucketed=False)
    report_path = tmp_path / "report.json"
    lakehouse.build_lakehouse(spark, exports, lake.root, str(report_path))

    assert_gold_is_built_from(
        lake, make_valid_sources(ORDER_ROWS), tmp_path / "expected"
    )
    inventory = index_by_key(serving.build_inventory(lake), "layer", "table_name")
    assert [
        inventory[layer, "shop_orders"]["row_count"] for layer in (BRONZE, SILVER)
    ] == [12, 11]
    timestamp_dfs = [
        df.select(INGESTED_AT)
        for df in serving.read_existing_tables(lake, SILVER).values()
    ]
    timestamp_dfs.append(
        lake.read(GOLD, FACT).select(F.col(TRANSFORMED_AT).alias(INGESTED_AT))
    )
    assert union_all(timestamp_dfs).distinct().count() == 1

    assert read_json(report_path)["status"] == "PASS"
    assert read_json(lake.state_path)["processed_partitions"] == [
        "2024-01",
        "2024-02",
        "2024-03",
    ]
    gold_mtimes = get_file_mtimes(lake.path(GOLD)).values()
    assert report_path.stat().st_mtime_ns < min(gold_mtimes)
    assert max(gold_mtimes) < Path(lake.state_path).stat().st_mtime_ns


def test_missing_exports_fail_build_before_any_write(spark, lake, tmp_path):
    partial_exports = write_exports(tmp_path / "partial", {"shop_orders": ORDER_ROWS})
    with pytest.raises(MissingSourcesError) as exc_info:
        lakehouse.build_lakehouse(spark, partial_exports, lake.root)
    assert len(exc_info.value.paths) == 7
    assert not Path(lake.root).exists()


def test_quality_gate_failure_leaves_gold_and_state_unchanged(
    spark, exports, bad_exports, lake
):
    lakehouse.build_lakehouse(spark, exports, lake.root)
    snapshot = get_file_mtimes(lake.path(GOLD)), read_json(lake.state_path)
    with pytest.raises(QualityGateError, match="missing_customer_rate"):
        lakehouse.build_lakehouse(spark, bad_exports, lake.root)
    assert (get_file_mtimes(lake.path(GOLD)), read_json(lake.state_path)) == snapshot
    assert read_json(lake.report_path)["status"] == "FAIL"


def test_failed_gold_build_restarts_from_silver(
    spark, exports, lake, tmp_path, monkeypatch
):
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(lakehouse, "customer_rfm", stop)
        lakehouse.build_lakehouse(spark, exports, lake.root)
    assert not Path(lake.state_path).exists()
    lakehouse.rebuild_gold(spark, lake.root)
    assert_gold_is_built_from(
        lake, make_valid_sources(ORDER_ROWS), tmp_path / "expected"
    )
    assert len(read_json(lake.state_path)["processed_partitions"]) == 3


def test_rebuild_gold_rejects_partially_overwritten_silver(
    spark, exports, bad_exports, lake, monkeypatch
):
    lakehouse.build_lakehouse(spark, exports, lake.root)
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(silver, "replace_bucketed", stop)
        lakehouse.build_lakehouse(spark, bad_exports, lake.root)
    with pytest.raises(DataError, match="different builds"):
        lakehouse.rebuild_gold(spark, lake.root)


def test_rebuild_gold_accepts_mixed_or_missing_audit_timestamps(spark, lake, tmp_path):
    sources = make_source_dataframes(spark, **make_valid_sources(ORDER_ROWS[:-1]))
    for table_name, ingested_at in {
        "payments": "2025-01-08",
        "reviews": "2025-01-01",
    }.items():
        sources[table_name] = add_audit_timestamp(
            sources[table_name], INGESTED_AT, utc_timestamp(ingested_at)
        )
    lake.replace_all(SILVER, sources)
    lakehouse.rebuild_gold(spark, lake.root)
    assert_gold_is_built_from(
        lake, make_valid_sources(ORDER_ROWS), tmp_path / "expected"
    )


def test_build_keeps_malformed_records_and_counts_unparseable_values(
    spark, lake, tmp_path
):
    # Inject malformed values: a decimal comma, an exponent, a time without a date and an unescaped quote.
    source_rows = make_valid_sources(
        [
            order("a", "2024-01-10 09:00:00.123456", order_approved_at="10:30:00"),
            order("b"),
        ]
    )
    for payment, raw_value in zip(source_rows["payments"], ["12,50", "1e3"]):
        payment["payment_value"] = raw_value
    exports = write_exports(tmp_path / "exports", source_rows)
    header = "review_id,order_id,review_score,review_comment_message,title\n"
    reviews = [
        '0,a,5,"two\nlines",5" nail\n',
        *(f"{n},a,5,fine,\n" for n in range(1, 200)),
    ]
    Path(exports, "reviews.csv").write_text(header + "".join(reviews))
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lakehouse.build_lakehouse(spark, exports, lake.root)

    assert lake.read(SILVER, "reviews").count() == 200
    assert set(spark.read.parquet(lake.rejects_path).collect()) == {
        ("payments", "payment_value", 2),
        ("shop_orders", "order_approved_at", 1),
    }
    fact_row = index_by_key(lake.read_fact(), "order_id")["a"]
    assert (
        fact_row["order_purchase_timestamp"].microsecond,
        fact_row["order_approved_at"],
    ) == (123456, None)


def test_compact_build_keeps_duplicates_and_overwrites_tables(
    spark, exports, bad_exports, lake
):
    lakehouse.build_compact(spark, exports, lake.root, "compact")
    assert spark.table(f"compact.{FACT}").count() == 12
    lakehouse.build_compact(spark, bad_exports, lake.root, "compact")
    assert spark.table(f"compact.{DAILY_MART}").count() == 2
    assert [
        row.order_id
        for row in serving.read_latest_partition(spark, f"compact.{FACT}").collect()
    ] == ["feb"]


def test_incremental_change_feed_matches_full_build(spark, exports, lake, tmp_path):
    lakehouse.build_lakehouse(spark, exports, lake.root)
    march_partition = lake.path(GOLD, FACT, "purchase_year=2024", "purchase_month=3")
    mtimes_before = get_file_mtimes(march_partition)
    changes = [
        make_order_change(1, {"order_id": "jan"}, "delete"),
        make_order_change(2, order("undated", "2024-02-10")),
        make_order_change(3, order("feb", "2024-04-01")),
        make_order_change(4, order("feb", "2024-05-01")),
    ]
    for change_count in (3, 4):
        incremental.apply_change_feed(
            lake, make_dataframe(spark, ORDER_CHANGES, changes[:change_count])
        )

    current_orders = [
        order("undated", "2024-02-10"),
        order("feb", "2024-05-01"),
        *ORDER_ROWS[3:-1],
    ]
    assert_gold_is_built_from(
        lake,
        make_valid_sources(ORDER_ROWS) | {"shop_orders": current_orders},
        tmp_path / "now",
    )
    assert get_file_mtimes(march_partition) == mtimes_before
    assert read_json(lake.state_path)["processed_partitions"] == [
        "2024-02",
        "2024-03",
        "2024-05",
    ]


def test_change_feed_enforces_quality_gate_and_writes_state_only_on_success(
    spark, exports, lake, monkeypatch
):
    lakehouse.build_lakehouse(spark, exports, lake.root)
    mtimes_before = get_file_mtimes(lake.path(GOLD))
    state_before = read_json(lake.state_path)
    missing_customer_df = make_dataframe(
        spark, ORDER_CHANGES, [make_order_change(1, order("new"))]
    )
    with pytest.raises(QualityGateError, match="missing_customer_rate"):
        incremental.apply_change_feed(lake, missing_customer_df)
    assert get_file_mtimes(lake.path(GOLD)) == mtimes_before

    monkeypatch.setattr(incremental, "customer_rfm", stop)
    with pytest.raises(OSError, match="stopped"):
        incremental.apply_change_feed(lake, missing_customer_df, gated=False)
    assert lake.read_fact().count() == 12
    assert read_json(lake.state_path) == state_before


def test_restate_recovers_from_write_and_move_failures(spark, lake, monkeypatch):
    lake.replace(GOLD, DAILY_MART, spark.range(9))
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        lake.restate(
            GOLD,
            DAILY_MART,
            lambda df: df.filter("assert_true(id < 8, 'stopped') IS NULL"),
        )
    assert lake.read(GOLD, DAILY_MART).count() == 9

    move_side_effects = [filesystem.move, stop]
    with monkeypatch.context() as patched, pytest.raises(OSError, match="stopped"):
        patched.setattr(
            filesystem, "move", lambda *args: move_side_effects.pop(0)(*args)
        )
        lake.restate(GOLD, DAILY_MART, lambda df: df.filter("id < 5"))
    lake.restate(GOLD, DAILY_MART, lambda df: df.filter("id < 5"))
    assert lake.read(GOLD, DAILY_MART).count() == 5


def write_fact_table(spark, lake, order_count):
    rows = [
        {"order_id": f"order-{n}", "payment_value": 100, "purchase_year": 2024}
        for n in range(order_count)
    ]
    lake.replace_fact(make_dataframe(spark, ORDER_FACT, rows))
    return lake.path(GOLD, FACT)


def test_experiment_job_writes_assignments_metrics_and_result(spark, lake):
    output_dir = Path(lake.experiment_dir)
    result_df = experiments.run_order_experiment(
        spark, write_fact_table(spark, lake, 400), str(output_dir)
    )
    saved_result = read_json(output_dir / experiments.RESULT)
    assert collect_records(result_df) == [saved_result]
    assert "synthetic" in saved_result["data_note"]
    assert spark.read.parquet(str(output_dir / experiments.ASSIGNMENTS)).count() == 400
    metrics_df = spark.read.csv(
        str(output_dir / experiments.METRICS), header=True, inferSchema=True
    )
    assert collect_records(metrics_df) == [saved_result["primary_metric"]]


def test_experiment_job_rejects_empty_arm_and_missing_columns(spark, lake):
    with pytest.raises(EmptyArmError):
        experiments.run_order_experiment(
            spark, write_fact_table(spark, lake, 1), lake.experiment_dir
        )
    lake.replace(
        GOLD, "narrow", lake.read_fact().drop("payment_value", "delivery_days")
    )
    with pytest.raises(MissingColumnsError, match="delivery_days, payment_value"):
        experiments.run_order_experiment(
            spark, lake.path(GOLD, "narrow"), lake.experiment_dir
        )
    assert not Path(lake.experiment_dir).exists()


def test_refresh_retries_twice_and_resumes_without_rebuilding(
    exports, lake, monkeypatch
):
    pending_errors = [OSError("outage")] * 4

    def run_flaky_experiment(*args):
        if pending_errors:
            raise pending_errors.pop()
        return experiments.run_order_experiment(*args)

    monkeypatch.setattr(refresh, "run_order_experiment", run_flaky_experiment)
    with pytest.raises(OSError, match="outage"):
        refresh.WeeklyRefresh(exports, lake, "week").run()
    assert len(pending_errors) == 1
    mtimes_before = get_file_mtimes(lake.root)

    resumed_job = refresh.WeeklyRefresh(exports, lake, "week")
    resumed_job.run()
    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    (summary,) = resumed_job.headlines().collect()
    assert summary[:7] == ("PASS", 3, 10, 120, 1, 11, "HOLD")


def test_refresh_aborts_on_quality_gate_failure(bad_exports, lake):
    job = refresh.WeeklyRefresh(bad_exports, lake, "week")
    with pytest.raises(QualityGateError):
        job.run()
    assert not Path(lake.path(GOLD)).exists()
    assert tuple(job.headlines().first()) == ("FAIL", *[None] * 9)
