"""Company entity resolution across tax IDs and name variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from starloom.functions.text import name_key
from starloom.operators.graphs import cluster_by_shared_values
from starloom.operators.joins import Lookup, attach, join_lookup
from starloom.operators.similarity import find_similar_pairs
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import ROW_ID
from starloom.runtime.scratch import materialize

NAME_PAIR = ["name_a", "name_b"]


def get_canonical_names(df: DataFrame) -> DataFrame:
    """Return the most frequent name for each tax ID, breaking ties by first occurrence."""
    has_name = isnotnull("razon_social")
    sort_key = when(has_name, struct(-col("n"), ROW_ID))
    return (
        df.dropna(subset="ruc")
        .groupBy("ruc", "razon_social")
        .agg(count("*").alias("n"), F.min(ROW_ID).alias(ROW_ID))
        .groupBy("ruc")
        .agg(
            min_by("razon_social", sort_key).alias("master_name"),
            F.max(when(has_name, col("n")).otherwise(0)).alias("master_rows"),
            count_if(has_name).alias("n_spellings"),
            F.sum("n").alias("n_rows"),
        )
    )


def company_master_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one canonical name per tax ID for reporting across spelling variants."""
    return get_canonical_names(read_registry(spark, data_dir))


def find_similar_names(df: DataFrame) -> DataFrame:
    """Find all name pairs with an edit distance of 1 or 2, and flag those that share a tax ID."""
    name_tax_ids = materialize(
        df.select(col("razon_social").alias("name"), "ruc").distinct()
    )
    pairs = materialize(
        find_similar_pairs(name_tax_ids, "name").toDF(*NAME_PAIR, "distance")
    )
    same_ruc_pairs = _find_pairs_sharing_tax_id(
        pairs, name_tax_ids.dropna()
    ).withColumn("same_ruc", lit(True))
    return pairs.join(same_ruc_pairs, NAME_PAIR, "left").fillna({"same_ruc": False})


def _find_pairs_sharing_tax_id(pairs: DataFrame, name_tax_ids: DataFrame) -> DataFrame:
    """Find pairs that share a tax ID, joining on the less frequent name first to limit fan-out."""
    name_counts = name_tax_ids.groupBy("name").count()
    pairs_with_counts = attach(
        pairs,
        [Lookup(name_counts.toDF(name, f"n_{name}"), [name]) for name in NAME_PAIR],
    )
    a_is_rarer = col("n_name_a") <= col("n_name_b")
    by_rarer_name = pairs_with_counts.select(
        *NAME_PAIR,
        when(a_is_rarer, col("name_a")).otherwise(col("name_b")).alias("name"),
        when(a_is_rarer, col("name_b")).otherwise(col("name_a")).alias("other"),
    )
    return (
        join_lookup(name_tax_ids, by_rarer_name, ["name"])
        .join(name_tax_ids.toDF("other", "ruc"), ["other", "ruc"], "left_semi")
        .select(*NAME_PAIR)
        .distinct()
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate company names as candidates for merging dimension members."""
    return find_similar_names(read_registry(spark, data_dir))


def cluster_companies(df: DataFrame) -> DataFrame:
    """Cluster tax IDs that share a name, ignoring case, accents and punctuation."""
    spellings = df.dropna(subset="ruc").select("ruc", "razon_social").distinct()
    edges = materialize(
        spellings.select("ruc", name_key(col("razon_social")).alias("key"))
    )
    # Tax IDs that share a key belong to one cluster, so count each key only for its smallest ID.
    min_ruc_by_key = edges.dropna().groupBy("key").agg(F.min("ruc").alias("ruc"))
    clusters = materialize(
        cluster_by_shared_values(edges, "ruc", "key", "cluster_ruc", "n_rucs")
    )
    name_counts = (
        clusters.join(min_ruc_by_key.groupBy("ruc").count(), "ruc")
        .groupBy("cluster_ruc")
        .agg(F.sum("count").alias("n_names"))
    )
    return join_lookup(clusters, name_counts, ["cluster_ruc"]).fillna({"n_names": 0})


def company_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tax IDs by shared name to detect mistyped IDs and re-registered companies."""
    return cluster_companies(read_registry(spark, data_dir))
