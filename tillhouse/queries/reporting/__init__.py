"""Reporting queries for dashboards, BI tools and analysts."""

from __future__ import annotations

from contextlib import suppress
from datetime import date
from functools import cache, partial
from importlib.resources import files
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.errors import EmptyArmError
from tillhouse.functions.orders import purchase_month_start
from tillhouse.operators import facts, measures, sales, segments, sellers, star
from tillhouse.operators.columns import cast_money_to_double, union_all
from tillhouse.operators.quality.gate import profile_partitions
from tillhouse.plans import serving
from tillhouse.plans.dashboard import serve_dashboard
from tillhouse.plans.experiments import run_order_experiment
from tillhouse.plans.lake import CUSTOMER_MART, DAILY_MART, FACT, GOLD, SELLER_MART
from tillhouse.plans.star import STAR_SOURCES, publish_star
from tillhouse.queries import inputs
from tillhouse.sources.schemas import SOURCES
from tillhouse.sources.workspace import materialize

DASHBOARD_PERIODS = {
    "all": (None, None),
    "year": (date(2024, 1, 1), date(2024, 12, 31)),
    "week": (date(2024, 11, 18), date(2024, 11, 24)),
    "month": (date(2023, 2, 1), date(2023, 2, 28)),
}

SLICE_GRAINS = {
    "state_status": ("customer_state", "order_status"),
    "state": ("customer_state",),
    "status": ("order_status",),
    "total": (),
}

EXAMPLE_ANALYSIS = files(__name__) / "category_spend_by_segment.sql"


def _publish_to_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None, database: str
) -> DataFrame:
    lake = inputs.get_output_lake(spark, output_dir)
    stored_df = lake.replace_fact(inputs.fact(spark, data_dir))
    return serving.register_gold(lake, database, {FACT: stored_df})[FACT]


def reporting_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write and register the fact table, then read it from the catalog with currency types and a purchase date."""
    database = database or inputs.generate_database_name()
    return facts.reporting_fact(
        _publish_to_catalog(spark, data_dir, output_dir, database)
    )


def latest_partition_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Write and register the fact table, then profile its latest monthly partition through the catalog."""
    database = database or inputs.generate_database_name()
    _publish_to_catalog(spark, data_dir, output_dir, database)
    return cast_money_to_double(
        profile_partitions(serving.read_latest_partition(spark, f"{database}.{FACT}"))
    )


def adhoc_sql_over_views(
    spark: SparkSession, data_dir: str, sql_file: str | None = None
) -> DataFrame:
    """Run an ad hoc SQL file against the silver and gold tables, building only those it references."""

    def load_source(table: str) -> DataFrame:
        return inputs.distinct(spark, data_dir, [table])[table]

    # Leave the fact table unmaterialized so Spark can prune the sources of unused columns.
    get_fact = cache(partial(inputs.fact, spark, data_dir))
    view_builders = {
        **{table: partial(load_source, table) for table in SOURCES},
        FACT: get_fact,
        DAILY_MART: lambda: sales.daily_sales_kpis(get_fact()),
        SELLER_MART: partial(inputs.seller_mart, spark, data_dir),
        CUSTOMER_MART: lambda: segments.customer_rfm(get_fact()),
    }
    statement = (Path(sql_file) if sql_file else EXAMPLE_ANALYSIS).read_text(
        encoding="utf-8"
    )
    return cast_money_to_double(serving.run_sql(spark, view_builders, statement))


def kpi_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the daily KPIs as a date-ordered CSV extract for BI tools and read it back."""
    path = inputs.get_output_lake(spark, output_dir).path("extracts", DAILY_MART)
    daily_df = sales.daily_sales_kpis(inputs.fact(spark, data_dir))
    return cast_money_to_double(serving.export_kpis(daily_df, path))


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Compute dashboard KPIs (orders, revenue, order value, on-time rate) for a date range or the default periods."""
    daily_df = sales.daily_sales_kpis(inputs.fact(spark, data_dir, using=["payments"]))
    return cast_money_to_double(
        sales.period_kpis(
            daily_df, {"chosen": (start, end)} if start or end else DASHBOARD_PERIODS
        )
    )


def daily_trend(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return revenue, review score and delivery time for each day with sales, ordered by date."""
    daily_df = sales.daily_sales_kpis(
        inputs.fact(spark, data_dir, using=["payments", "reviews"])
    )
    return cast_money_to_double(sales.daily_trend(daily_df, (start, end)))


def dashboard_from_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish two marts and the experiment, then serve all-time and single-quarter dashboards from only those files."""
    lake = inputs.get_output_lake(spark, output_dir)
    fact_df = lake.replace_fact(inputs.fact(spark, data_dir))
    lake.replace_all(
        GOLD,
        {
            DAILY_MART: sales.daily_sales_kpis(fact_df),
            SELLER_MART: inputs.seller_mart(spark, data_dir),
        },
    )
    with suppress(EmptyArmError):
        run_order_experiment(spark, lake.path(GOLD, FACT), lake.experiment_dir)
    periods = {"all": (None, None), "quarter": (date(2024, 7, 1), date(2024, 9, 30))}
    return union_all(
        serve_dashboard(spark, lake.path(GOLD), *date_range).select(
            F.lit(period).alias("period"), "*"
        )
        for period, date_range in periods.items()
    )


def star_schema_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the star schema and aggregate sales by month, seller state, category and segment."""
    fact_columns = (
        "order_id",
        "customer_unique_id",
        "order_status",
        "order_purchase_timestamp",
        "payment_value",
    )
    fact_df = materialize(
        inputs.fact(spark, data_dir, using=["payments"]).select(
            *fact_columns, *facts.FACT_PARTITIONS
        ),
        "fact",
    )
    lake = inputs.get_output_lake(spark, output_dir)
    silver_tables = inputs.distinct(spark, data_dir, STAR_SOURCES)
    star_tables = publish_star(
        lake, silver_tables, fact_df, database or inputs.generate_database_name()
    )
    return cast_money_to_double(star.aggregate_sales_by_dimensions(star_tables))


def calendar_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and delivered orders for every calendar day, so charts include days without orders."""
    fact_df = inputs.fact(spark, data_dir, using=["payments", "reviews"])
    return cast_money_to_double(sales.calendar_daily_trend(fact_df))


def sellers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full seller mart, sorted by item revenue in descending order."""
    # Materialize first: a global sort reads its input twice, to sample range boundaries and then to shuffle.
    seller_mart_df = materialize(inputs.seller_mart(spark, data_dir), "seller-mart")
    return cast_money_to_double(sellers.sort_sellers_by_revenue(seller_mart_df))


def top_sellers(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the top `count` sellers by item revenue."""
    return cast_money_to_double(
        sellers.top_sellers(inputs.seller_mart(spark, data_dir), count)
    )


def business_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine business measures per purchase month, across all order statuses."""
    by_month = [purchase_month_start().alias("month_start")]
    return cast_money_to_double(
        measures.evaluate_measures(inputs.fact(spark, data_dir), by_month)
    )


def sliced_measures(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Compute the business measures for a date range by customer state and order status, with subtotals."""
    fact_df = inputs.fact(spark, data_dir).filter(facts.purchased_between(start, end))
    return cast_money_to_double(measures.measures_with_subtotals(fact_df, SLICE_GRAINS))


def revenue_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and month-over-month growth, overall and per customer state."""
    grains = {"total": (), "state": ("customer_state",)}
    fact_df = inputs.fact(spark, data_dir, using=["payments"])
    return cast_money_to_double(measures.revenue_month_over_month(fact_df, grains))
