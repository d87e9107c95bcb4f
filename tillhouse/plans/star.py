"""Write the star schema to the gold layer and register it in the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators import star
from tillhouse.operators.facts import FACT_PARTITIONS
from tillhouse.operators.performance import get_product_categories
from tillhouse.operators.segments import customer_rfm
from tillhouse.operators.tables import ShopTables
from tillhouse.plans.lake import GOLD, Lake
from tillhouse.plans.serving import register_gold
from tillhouse.sources.parquet import rebalance_for_write, overwrite_table

STAR_SOURCES = ("order_items", "sellers", "products", "category_translation")


def publish_star(
    lake: Lake, silver: ShopTables, fact: DataFrame, database: str
) -> dict[str, DataFrame]:
    """Rebuild the sales fact and its four dimensions from a stored order fact and `STAR_SOURCES`.

    The five tables are registered only after all writes finish, then read back from the catalog and returned.
    """
    sales = rebalance_for_write(
        star.build_sales_fact(fact, silver["order_items"]), FACT_PARTITIONS
    )
    sales = overwrite_table(sales, lake.path(GOLD, star.SALES), FACT_PARTITIONS)
    dimension_sources = {
        star.SELLERS: (silver.frames["sellers"], "seller_state"),
        star.PRODUCTS: (get_product_categories(silver), "category"),
        star.CUSTOMERS: (customer_rfm(fact), "segment"),
    }
    dimensions = {
        name: star.build_dimension(name, *source, sales)
        for name, source in dimension_sources.items()
    }
    stored_dimensions = lake.replace_all(
        GOLD, {**dimensions, star.DATES: star.build_date_dimension(fact)}
    )
    return register_gold(lake, database, {star.SALES: sales, **stored_dimensions})
