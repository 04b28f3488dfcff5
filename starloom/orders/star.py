"""Star schema for the orders table. Only the schema definition is specific to orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.plans.build import attach_members, build_star
from starloom.plans.layout import Dimension, Star
from starloom.runtime.scratch import output_folder
from starloom.sources.tables import read_table, write_tables

CUSTOMER = Dimension(
    "dim_customer", "id_customer", keys=("o_custkey",), attributes=("o_orderpriority",)
)
STATE = Dimension("dim_state", "id_state", keys=("o_orderstatus", "o_orderpriority"))
DAY = Dimension(
    "dim_day",
    "id_day",
    keys=("order_day",),
    derived={
        "order_year": "bigint(year(order_day))",
        "order_month": "bigint(month(order_day))",
    },
    null_is_member=False,
)
ORDERS_STAR = Star(
    dimensions=(CUSTOMER, STATE, DAY),
    fact_name="fact_orders",
    fact_columns=("o_orderkey", "id_customer", "id_state", "id_day", "o_totalprice"),
)


def orders_to_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write three dimensions and a fact table; return each order with its dimension attributes."""
    orders = read_table(spark, data_dir, "orders")
    orders = orders.withColumn("order_day", col("o_orderdate").cast("date"))
    tables = build_star(orders, ORDERS_STAR, order="o_orderkey")
    stored_tables = write_tables(
        spark, tables, output_folder(spark, output_dir, "orders-star")
    )
    return attach_members(
        stored_tables[ORDERS_STAR.fact_name], [CUSTOMER, DAY], stored_tables
    ).select(
        "o_orderkey",
        *ORDERS_STAR.id_columns,
        col("o_orderpriority").alias("first_priority"),
        *DAY.derived,
        "o_totalprice",
    )
