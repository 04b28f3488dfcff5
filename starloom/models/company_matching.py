"""Unsupervised entity resolution for members of the company dimension.

Implements the record-linkage model of Fellegi and Sunter (1969). Spark generates candidate pairs,
assigns agreement levels for tax id, name and fleet, and counts the pairs per agreement pattern.
Expectation-maximisation on those few counts then estimates the weight of each level.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    levenshtein,
    lit,
    nullif,
    pmod,
    regexp_replace,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.functions.text import name_key
from starloom.functions.values import is_identifier
from starloom.operators.columns import union_all
from starloom.operators.joins import Lookup, attach, join_lookup
from starloom.operators.numbering import add_surrogate_key
from starloom.operators.similarity import find_similar_pairs
from starloom.plans.stored import get_existing_ids, read_non_placeholder_members
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import COMPANY
from starloom.runtime.scratch import materialize
from starloom.sources.tables import create_small_df

COMPARISON_COLUMNS = ("tax_id_agreement", "name_agreement", "fleet_agreement")
AGREEMENT_LEVELS = ("different", "close", "same")
# Priors over the agreement levels, as pseudo-counts of pairs.
MATCH_PRIOR = (1.0, 2.0, 7.0)
NON_MATCH_PRIOR = (8.0, 1.5, 0.5)
EM_STEPS = 100


def build_company_members(raw: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Number each distinct (tax id, name) in the registry or dimension by descending row count."""
    registry_counts = raw.groupBy(*COMPANY.keys).agg(count("*").alias("n_rows"))
    members = (
        union_all([registry_counts, get_existing_ids(dimension_df, COMPANY)])
        .groupBy(*COMPANY.keys)
        .agg(
            zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.min("id_empresa").alias("id_empresa"),
        )
        .withColumns(
            {
                "digits": nullif(regexp_replace("ruc", r"\A[^1-9]+|\D", ""), lit("")),
                "key": name_key(col("razon_social")),
                "standing": struct((-col("n_rows")).alias("rank"), *COMPANY.keys),
            }
        )
    )
    return add_surrogate_key(members, "member", "standing").drop("standing")


def generate_candidate_pairs(raw: DataFrame, members: DataFrame) -> DataFrame:
    """Return member pairs a < b with a similar tax id or name or a shared plate, and fleet sizes.

    Members that share a blocking key are paired only with the block's most frequent member.
    This yields the same groups with a linear number of pairs. n_shared_vehicles counts all the
    plates listed by both members.
    """
    member_plates = materialize(
        join_lookup(
            raw.where(is_identifier("placa")).select(*COMPANY.keys, "placa").distinct(),
            members.select(*COMPANY.keys, "member"),
            COMPANY.keys,
            spread_by="placa",
        ).select("member", "placa")
    )
    member_by_key = members.dropna(subset="key").groupBy("key").agg(F.min("member"))
    name_lookups = [
        Lookup(member_by_key.toDF(f"text_{side}", side), [f"text_{side}"])
        for side in "ab"
    ]
    similar_name_pairs = attach(
        materialize(find_similar_pairs(members, "key")), name_lookups
    ).select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    pairs = materialize(
        union_all(
            [
                _pair_with_most_frequent(members, "digits"),
                _pair_with_most_frequent(members, "key"),
                _pair_with_most_frequent(member_plates, "placa"),
                similar_name_pairs,
                _sample_random_pairs(members),
            ]
        )
        .select("a", "b")
        .distinct()
    )
    member_details = members.join(
        member_plates.groupBy("member").count(), "member", "left"
    ).select(
        "member",
        struct(*COMPANY.columns, "digits", "key", col("count").alias("n_vehicles")),
    )
    company_lookups = [
        Lookup(member_details.toDF(side, f"firm_{side}"), [side]) for side in "ab"
    ]
    pairs = materialize(attach(pairs, company_lookups, spread_by=F.hash("a", "b")))
    pairs_with_counts = pairs.join(
        _count_shared_vehicles(pairs, member_plates), ["a", "b"], "left"
    )
    return pairs_with_counts.fillna({"n_shared_vehicles": 0})


def _count_shared_vehicles(pairs: DataFrame, member_plates: DataFrame) -> DataFrame:
    """Count each pair's shared plates, joining from the smaller fleet to limit join fan-out."""
    a_is_smaller = zeroifnull("firm_a.n_vehicles") < zeroifnull("firm_b.n_vehicles")
    smaller_member = when(a_is_smaller, col("a")).otherwise(col("b"))
    probe_df = pairs.select("a", "b", smaller_member.alias("member"))
    return (
        join_lookup(probe_df, member_plates, ["member"], spread_by=F.hash("a", "b"))
        .withColumn("member", col("a") + col("b") - col("member"))
        .join(member_plates, ["member", "placa"])
        .groupBy("a", "b")
        .agg(count("*").alias("n_shared_vehicles"))
    )


def _pair_with_most_frequent(df: DataFrame, blocking_key: str) -> DataFrame:
    block_members = df.select(blocking_key, col("member").alias("b")).dropna()
    most_frequent = block_members.groupBy(blocking_key).agg(F.min("b").alias("a"))
    return join_lookup(block_members, most_frequent, [blocking_key]).where(
        col("a") < col("b")
    )


def _sample_random_pairs(members: DataFrame) -> DataFrame:
    """Sample one pseudo-random partner per member to give the model examples of non-matches."""
    member = col("member")
    partner = pmod(xxhash64(member), member - 1) + 1
    return members.where(member > 1).select(partner.alias("a"), member.alias("b"))


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """Return both members of each pair and the `COMPARISON_COLUMNS`, null where data is missing."""
    a, b = col("firm_a"), col("firm_b")

    def edit_distance_agreement(field: str, max_distance: int) -> Column:
        edits = levenshtein(a[field], b[field], max_distance)
        return (
            when(edits == 0, "same")
            .when(edits > 0, "close")
            .when(edits < 0, "different")
        )

    n_shared = col("n_shared_vehicles")
    has_majority_overlap = 2 * n_shared > least(a["n_vehicles"], b["n_vehicles"])
    fleet_agreement = (
        when(has_majority_overlap, "same")
        .when(n_shared > 0, "close")
        .otherwise("different")
    )
    both_have_vehicles = a["n_vehicles"].isNotNull() & b["n_vehicles"].isNotNull()
    return pairs.select(
        *[b[name].alias(name) for name in COMPANY.columns],
        *[a[name].alias(f"into_{name}") for name in COMPANY.columns],
        edit_distance_agreement("digits", 1).alias("tax_id_agreement"),
        edit_distance_agreement("key", 2).alias("name_agreement"),
        when(both_have_vehicles, fleet_agreement).alias("fleet_agreement"),
        n_shared,
    )


def estimate_match_probabilities(
    patterns: list[tuple], counts: list[int]
) -> list[float]:
    """Estimate the match probability of each agreement pattern by expectation-maximisation."""
    shape = (len(patterns), len(COMPARISON_COLUMNS), len(AGREEMENT_LEVELS))
    one_hot = np.array(
        [
            [[observed == level for level in AGREEMENT_LEVELS] for observed in p]
            for p in patterns
        ]
    ).reshape(shape)
    weights = np.array(counts, dtype=float)

    def likelihood(pair_counts: np.ndarray, prior: tuple[float, ...]) -> np.ndarray:
        level_counts = np.einsum("p,peg->eg", pair_counts, one_hot) + prior
        log_rates = np.log(level_counts / level_counts.sum(axis=1, keepdims=True))
        return (pair_counts.sum() + 1) * np.exp(
            np.einsum("peg,eg->p", one_hot, log_rates)
        )

    matches = non_matches = np.zeros_like(weights)
    for _ in range(EM_STEPS):
        match_likelihood = likelihood(matches, MATCH_PRIOR)
        non_match_likelihood = likelihood(non_matches, NON_MATCH_PRIOR)
        probability = match_likelihood / (match_likelihood + non_match_likelihood)
        matches = weights * probability
        non_matches = weights * (1 - probability)
    return probability.tolist()


def propose_merges(
    raw: DataFrame, dimension_df: DataFrame, min_confidence: float = 0.5
) -> DataFrame:
    """Return each member to merge, its more frequent target, agreement levels and a confidence."""
    pairs = materialize(
        compare_pairs(
            generate_candidate_pairs(raw, build_company_members(raw, dimension_df))
        )
    )
    # Safe to collect: three comparisons, each with three levels or null, give at most 64 patterns.
    pattern_counts = sorted(
        pairs.groupBy(*COMPARISON_COLUMNS).count().collect(), key=str
    )
    patterns = [row[:-1] for row in pattern_counts]
    counts = [row[-1] for row in pattern_counts]
    confidence_df = create_small_df(
        raw.sparkSession,
        [
            (*pattern, p)
            for pattern, p in zip(
                patterns, estimate_match_probabilities(patterns, counts)
            )
        ],
        ", ".join(
            [*[f"{name} string" for name in COMPARISON_COLUMNS], "confidence double"]
        ),
    )
    return join_lookup(pairs, confidence_df, COMPARISON_COLUMNS).where(
        col("confidence") >= min_confidence
    )


def company_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose merges among the company members in the registry and the stored dimension.

    id_empresa and into_id_empresa are null for members that are not yet in the warehouse.
    """
    dimension_df = read_non_placeholder_members(spark, data_dir, COMPANY)
    return propose_merges(read_registry(spark, data_dir), dimension_df)
