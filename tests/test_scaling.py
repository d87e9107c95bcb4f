"""Cluster-scale behavior, tested on small data with Spark's size thresholds lowered."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import (
    assert_same_records,
    index_by_key,
    collect_records,
    sql_records,
)
from tests.made_up import (
    make_order_change,
    make_dataframe,
    order,
    make_valid_sources,
    make_source_dataframes,
    write_exports,
    write_tables,
)
from tillhouse.cli import QUERIES
from tillhouse.operators import facts, history
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.fulfillment import seller_fulfillment
from tillhouse.operators.tables import ShopTables
from tillhouse.operators.tiles import with_ntiles
from tillhouse.plans import publish
from tillhouse.plans.incremental import FactDelta
from tillhouse.plans.lake import SILVER, Lake
from tillhouse.plans.lakehouse import build_lakehouse
from tillhouse.plans.silver import read_silver
from tillhouse.queries import inputs
from tillhouse.queries.sql_text import load_sql
from tillhouse.session import overridden
from tillhouse.sources.schemas import ORDER_CHANGES, SOURCES


@pytest.fixture
def as_if_large(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    with overridden(spark, settings):
        yield


def get_query_plan(rows, capsys):
    with overridden(rows.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        rows.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("size", [0, 1, 4, 5, 7, 1003])
def test_with_ntiles_matches_builtin_ntile(spark, as_if_large, size):
    rng = random.Random(size)
    values = [(f"id-{n}", rng.choice([None, 1, 1, 1, 1, n])) for n in range(size)]
    ordering = [F.col("value"), F.col("id")]
    ntiles_df = with_ntiles(
        spark.createDataFrame(values, "id string, value int"), {"tile": ordering}, 5
    )
    rows = ntiles_df.withColumn(
        "ntile", F.ntile(5).over(Window.orderBy(*ordering))
    ).collect()
    assert len(rows) == size and all(row.tile == row.ntile for row in rows)


@pytest.mark.parametrize("block_rows", [1, 40])
def test_status_periods_span_block_boundaries(spark, tmp_path, as_if_large, block_rows):
    rng, changes = random.Random(1), []
    while len(changes) < 1_500:
        state = order(
            rng.choice("aaaabbcdefg"), order_status=rng.choice(["x", "y", None])
        )
        change_type = rng.choice(["update", "update", "delete"])
        for _ in range(rng.choice([1, 1, 1, 2, 60])):
            changes.append(make_order_change(len(changes), state, change_type))
    data_dir = write_tables(tmp_path, {"order_changes": changes + changes[:50]})
    history_df = history.build_status_history(
        inputs.read_change_feed(spark, data_dir), block_rows
    )
    assert_same_records(
        collect_records(history_df),
        sql_records(data_dir, load_sql("order_status_history")),
    )


ORDER_HOT_KEYS = {"shop_orders": "order_id", "order_items": "order_id"}


def make_skewed_sources(spark, hot_keys=ORDER_HOT_KEYS, rows=30_000):
    """Build source DataFrames where a third of the rows share one value in each hot key column.

    All other columns hold the row index.
    """

    def build_table(spec):
        column_exprs = {name: F.col("id") for name in spec.columns}
        if spec.name in hot_keys:
            column_exprs[hot_keys[spec.name]] = F.greatest("id", F.lit(rows // 3))
        return conform_to_schema(
            spark.range(0, rows, 1, 24).withColumns(column_exprs).drop("id"), spec
        )

    return {name: build_table(spec) for name, spec in SOURCES.items()}


def test_skew_detection_identifies_evenly_distributed_keys(spark):
    source_dfs = make_skewed_sources(spark)
    source_dfs["reviews"] = source_dfs["reviews"].withColumn(
        "order_id", F.when(F.col("review_score") > 3_000, F.col("order_id"))
    )
    assert ShopTables(source_dfs).measured().even_keys == {
        ("shop_orders", "customer_id"),
        ("customers", "customer_id"),
        ("payments", "order_id"),
    }
    assert len(ShopTables(make_source_dataframes(spark)).measured().even_keys) == 6


@pytest.mark.parametrize(
    ("hot_keys", "fact_rows"),
    [
        (ORDER_HOT_KEYS, 30_000),
        ({"shop_orders": "customer_id"}, 30_000),
        ({"customers": "customer_id"}, 40_000),
    ],
    ids=["one_order", "one_buyer", "one_customer_record"],
)
def test_hot_key_is_split_across_tasks(spark, as_if_large, hot_keys, fact_rows):
    fact_df = facts.order_fact(
        ShopTables.deduplicated(make_skewed_sources(spark, hot_keys)).measured()
    )
    # With all columns selected, the plan ends with the rollup join; with only two, the customer join.
    for columns in (fact_df.columns, ["order_id", "customer_city"]):
        # AQE detects skew by comparing partition bytes with the median, so use a cluster-like partition count.
        with overridden(spark, {"spark.sql.shuffle.partitions": "64"}):
            result_pdf = fact_df.select(
                *columns, F.spark_partition_id().alias("task")
            ).toPandas()
        assert len(result_pdf) == fact_rows
        assert result_pdf.task.value_counts().max() < 2_500


@pytest.mark.parametrize(
    "name",
    [
        "category_performance",
        "duplicate_key_list",
        "fact_orders",
        "partition_health",
        "quarantine_rows",
        "revenue_reconciliation",
        "seller_fulfillment",
        "seller_performance",
        "stale_partitions",
    ],
)
def test_skew_aware_plans_match_reference_sql(
    spark, data_dirs, monkeypatch, as_if_large, name
):
    monkeypatch.setattr(ShopTables, "measured", lambda tables, keys=None: tables)
    actual = collect_records(QUERIES[name](spark, data_dirs["unruly"]))
    assert_same_records(actual, sql_records(data_dirs["unruly"], load_sql(name)))


def test_hot_key_on_both_join_sides_avoids_row_explosion(spark):
    # The hot order has 50,001 sellers and 50,001 versions. Seller n's deadline is epoch second n.
    tables = ShopTables(make_skewed_sources(spark, rows=150_000)).measured()
    seller = index_by_key(seller_fulfillment(tables), "seller_id")["10000"]
    assert (seller["shipments"], seller["late_handover_rate"]) == (
        50_001,
        40_000 / 50_001,
    )


def test_unskewed_join_keys_are_shuffled_once(spark, data_dirs, as_if_large, capsys):
    fact_df = inputs.fact(spark, data_dirs["sf0.001"]).drop("seller_count")
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+, \d+\)", get_query_plan(fact_df, capsys)
    )
    assert sorted(shuffle_keys) == ["customer_id"] * 2 + ["order_id"] * 4
    assert get_query_plan(fact_df, capsys).count("Exchange") == 6


def test_fact_build_from_silver_shuffles_only_orders(
    spark, tmp_path, as_if_large, monkeypatch, capsys
):
    plans = []

    def build_fact_and_capture_plan(silver):
        plans.append(get_query_plan(facts.order_fact(silver), capsys))
        return facts.order_fact(silver)

    monkeypatch.setattr(publish, "order_fact", build_fact_and_capture_plan)
    exports = write_exports(
        tmp_path / "exports", make_valid_sources([order("a"), order("b")])
    )
    tables_before = spark.catalog.listTables()
    lake = build_lakehouse(spark, exports, str(tmp_path / "the lake"))
    build_fact_and_capture_plan(read_silver(lake, facts.FACT_SOURCES))
    assert [plan.count("Exchange") for plan in plans] == [1, 1]
    assert lake.read(SILVER, "order_items").count() == 2
    assert spark.catalog.listTables() == tables_before


def test_queries_push_down_filters_and_prune_unused_inputs(spark, data_dirs, capsys):
    plan = get_query_plan(QUERIES["period_kpis"](spark, data_dirs["sf0.001"]), capsys)
    assert "EqualTo(order_status,delivered)" in plan
    assert "order_items.parquet" not in plan and "reviews.parquet" not in plan

    plan = get_query_plan(
        QUERIES["conversion_ztest"](spark, data_dirs["sf0.001"]), capsys
    )
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert scanned_columns == [
        "log_id",
        "experiment_name",
        "exposure_id",
        "variant",
        "converted",
    ]
    assert "Python" not in plan and "SortAggregate" not in plan


def test_date_range_filter_prunes_fact_partitions(spark, data_dirs, tmp_path, capsys):
    stored_df = Lake(spark, str(tmp_path)).replace_fact(
        inputs.fact(spark, data_dirs["sf0.001"])
    )
    filtered_df = stored_df.where(
        facts.purchased_between(date(2024, 3, 15), date(2024, 4, 1))
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*2024-03-01[^]]*2024-04-01",
        get_query_plan(filtered_df, capsys),
    )


def test_incremental_update_reads_only_affected_partitions(spark, tmp_path, capsys):
    silver = ShopTables(
        make_source_dataframes(
            spark,
            **make_valid_sources(
                [order(f"o{n}", f"2024-0{n}-15") for n in range(1, 7)]
            ),
        )
    )
    lake = Lake(spark, str(tmp_path))
    lake.replace_fact(facts.order_fact(silver))
    delta = FactDelta.of(
        lake.read_fact(),
        silver,
        make_dataframe(
            spark, ORDER_CHANGES, [make_order_change(1, order("o2", "2024-03-01"))]
        ),
    )
    filters = re.search(
        r"PartitionFilters: \[[^]]*purchase_month[^]]*",
        get_query_plan(delta.rows, capsys),
    )[0]
    assert sorted(re.findall(r"2024-\d\d", filters)) == ["2024-02", "2024-03"]
    assert sorted(index_by_key(delta.rows, "order_id")) == ["o2", "o3"]


def test_adhoc_sql_builds_only_referenced_tables(spark, tmp_path):
    make_dataframe(spark, SOURCES["sellers"], [{"seller_id": "s"}] * 2).write.parquet(
        f"{tmp_path}/sellers.parquet"
    )
    (tmp_path / "question.sql").write_text("SELECT count(*) FROM Sellers")
    assert QUERIES["adhoc_sql_over_views"](
        spark, str(tmp_path), str(tmp_path / "question.sql")
    ).first() == (1,)


def test_top_n_queries_apply_limit_before_shuffle(spark, data_dirs, capsys):
    data_dir = data_dirs["sf0.001"]
    assert "TakeOrderedAndProject" in get_query_plan(
        QUERIES["top_sellers"](spark, data_dir), capsys
    )
    plan = get_query_plan(QUERIES["top_growing_sellers"](spark, data_dir), capsys)
    assert re.search(r"WindowGroupLimit .* Partial", plan)
