"""Carrier reports: fleet size, fleet growth and ranking by vehicle transfers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    map_from_entries,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    zeroifnull,
)

from starloom.history.vehicles import vehicle_transfer_flows
from starloom.operators.dedup import get_top_n_per_group
from starloom.operators.graphs import page_rank
from starloom.operators.joins import join_lookup, null_safe_join
from starloom.operators.snapshots import build_snapshot_calendar
from starloom.registry.cleaning import read_clean
from starloom.runtime.scratch import materialize

MARKET_KEYS = ["fecha_corte", "servicio"]
HOLDING_KEYS = ["ruc", "placa", "fecha_corte"]


def rank_carriers(df: DataFrame, top: int) -> DataFrame:
    """Return the `top` carriers per market by distinct plate count, breaking ties by tax ID.

    share and concentration (the Herfindahl index) are computed over all carriers in the market.
    """
    n_vehicles = col("n_vehicles")
    fleet_sizes = materialize(
        df.dropna(subset=HOLDING_KEYS)
        .groupBy(*MARKET_KEYS, "ruc")
        .agg(count_distinct("placa").alias("n_vehicles"))
    )
    market_totals = fleet_sizes.groupBy(*MARKET_KEYS).agg(
        F.sum(n_vehicles).alias("total"), F.sum(n_vehicles**2).alias("squares")
    )
    top_df = get_top_n_per_group(
        fleet_sizes, MARKET_KEYS, [n_vehicles.desc(), "ruc"], top, "place"
    )
    return null_safe_join(top_df, market_totals, MARKET_KEYS).select(
        *MARKET_KEYS,
        "place",
        "ruc",
        "n_vehicles",
        (n_vehicles / col("total")).alias("share"),
        (col("squares") / col("total") ** 2).alias("concentration"),
    )


def top_carriers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Report the largest carriers per snapshot and service, with market share and concentration."""
    return rank_carriers(read_clean(spark, data_dir, *HOLDING_KEYS, "servicio"), top)


def fleet_growth(df: DataFrame) -> DataFrame:
    """Compute each carrier's fleet size, gains and losses per snapshot since it first appeared."""
    df = df.dropna(subset=HOLDING_KEYS)
    calendar = materialize(build_snapshot_calendar(df, "fecha_corte"))
    snapshot = col("snapshot_no")
    # Both collected arrays below are bounded: at most one entry per snapshot.
    counts = (
        join_lookup(df, calendar, ["fecha_corte"])
        .groupBy("ruc", "placa", "last_snapshot_no")
        .agg(sort_array(collect_set(snapshot)).alias("listed"))
        .select("*", posexplode("listed").alias("index", "snapshot_no"))
        .groupBy("ruc", "snapshot_no", "last_snapshot_no")
        .agg(
            count("*").alias("n_listed"),
            count_if(get("listed", col("index") - 1) == snapshot - 1).alias("n_kept"),
        )
    )
    map_entry = struct(snapshot, struct("n_listed", "n_kept"))
    timelines = counts.groupBy("ruc").agg(
        map_from_entries(collect_list(map_entry)).alias("counts"),
        sequence(F.min(snapshot), F.max("last_snapshot_no")).alias("snapshots"),
    )

    def get_count(name: str, snapshot_no: Column) -> Column:
        return zeroifnull(try_element_at("counts", snapshot_no)[name])

    growth_df = timelines.withColumn("snapshot_no", explode("snapshots")).select(
        "ruc",
        "snapshot_no",
        get_count("n_listed", snapshot).alias("n_vehicles"),
        (get_count("n_listed", snapshot) - get_count("n_kept", snapshot)).alias(
            "n_gained"
        ),
        (get_count("n_listed", snapshot - 1) - get_count("n_kept", snapshot)).alias(
            "n_lost"
        ),
    )
    return join_lookup(growth_df, calendar, ["snapshot_no"]).select(
        "ruc", "fecha_corte", "n_vehicles", "n_gained", "n_lost"
    )


def carrier_fleet_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's fleet size and the vehicles gained and lost between snapshots."""
    return fleet_growth(read_clean(spark, data_dir, *HOLDING_KEYS))


def carrier_transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score carriers by weighted PageRank over the vehicle transfer graph."""
    edges = vehicle_transfer_flows(spark, data_dir).select(
        "from_ruc", "to_ruc", "n_transfers"
    )
    ranks = page_rank(edges.toDF("source", "target", "weight"), iterations)
    return ranks.toDF("ruc", "score", "n_in", "n_out")
