"""Near-duplicate document detection using LSH banding and exact verification.

Every candidate pair that shares a bucket is covered without enumerating the pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each member of a bucket is verified against the bucket's hub, its most central member. This
   linear pass connects most of a duplicate group, even a very large one.
3. Documents with the same hub form a hub group. If a group still spans several connected
   components, its members are compared pairwise in tiles, using matrix products. Only each set's
   symmetric difference with the hub is needed, since the common shingles cancel out. Members that
   provably cannot reach the threshold, such as unrelated texts with the same boilerplate, are
   pruned first.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    size,
    struct,
    when,
)

from starloom.llm.arrays import (
    flatten_lists,
    to_numpy,
    offsets_to_row_indices,
    run_start_mask,
)
from starloom.llm.components import (
    local_connected_components,
    find_connected_components,
)
from starloom.llm.execution import make_arrow_udf, materialize_with_cleanup
from starloom.llm.rows import select_texts_by_id, filter_by_ids
from starloom.llm.sketching import SKETCH_TYPE, Sketcher
from starloom.llm.tiles import compare_in_tiles
from starloom.operators.joins import Lookup, attach, join_lookup

SHINGLES_PER_BLOCK = 500_000
COLUMNS_PER_PRODUCT = 2048


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_size: int = 1000,
) -> DataFrame:
    """Group documents by linking shingle sets with a Jaccard similarity of at least `threshold`.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest id in its connected
    component) and kept (whether doc_id equals component_id). Links are verified on the full sets
    with integer arithmetic, so a pair exactly at the threshold is linked. LSH misses such a pair
    with a probability of about `miss_rate`, and more similar pairs far less often. Each tile
    compares about `block_size` by `block_size` documents.

    Null or blank texts have no shingles and are never linked. Rows with a null id are dropped, and
    rows are deduplicated by id, keeping the maximum text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = docs.sparkSession
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    sketcher = Sketcher.for_threshold(threshold, miss_rate, shingle_words)
    texts = (
        select_texts_by_id(docs).select(col("doc_id").alias("id"), "text").fillna("")
    )
    sketch = make_arrow_udf(spark, sketcher.sketch, SKETCH_TYPE)("text")
    sketches = materialize_with_cleanup(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    distinct_sets = materialize_with_cleanup(
        sketches.where(col("n_shingles") > 0)
        .groupBy("fingerprint", "buckets")
        .agg(F.min("id").alias("id"), count("*").alias("n_copies"))
    )

    hub_edges = materialize_with_cleanup(_build_hub_edges(distinct_sets))
    candidate_ids = hub_edges.select(
        explode(F.array("id", "hub")).alias("id")
    ).distinct()
    shingles = make_arrow_udf(spark, sketcher.shingles, "array<long>")("text")
    shingle_sets = materialize_with_cleanup(
        filter_by_ids(texts, candidate_ids).select("id", shingles.alias("shingles"))
    )
    hub_comparisons = materialize_with_cleanup(
        _compare_with_hubs(hub_edges, shingle_sets, ratio)
    )
    components = find_connected_components(
        hub_comparisons.where("is_linked").select("id", "hub").toDF("a", "b")
    )
    extra_edges = _find_edges_within_hub_groups(
        hub_comparisons, components, ratio, block_size
    )
    components = find_connected_components(components.toDF("a", "b").union(extra_edges))

    representatives = distinct_sets.where("n_copies > 1").select(
        "fingerprint", col("id").alias("first")
    )
    doc_to_representative = join_lookup(
        sketches.drop("buckets"), representatives, ["fingerprint"], "id"
    ).select(
        col("id").alias("doc_id"), "n_shingles", coalesce("first", "id").alias("id")
    )
    component_id = coalesce("component", "id")
    return join_lookup(
        doc_to_representative, components, ["id"], spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def _build_hub_edges(distinct_sets: DataFrame) -> DataFrame:
    """Return the distinct (id, hub) edges across all buckets.

    A bucket's hub is the member whose shared buckets have the largest total size.
    """
    entries = distinct_sets.select("id", explode("buckets").alias("bucket"))
    shared_buckets = materialize_with_cleanup(
        entries.groupBy("bucket").agg(count("*").alias("size")).where("size > 1")
    )
    members = materialize_with_cleanup(
        join_lookup(entries, shared_buckets, ["bucket"], spread_by="id")
        .where(col("size").isNotNull())
        .select(
            "id", "bucket", F.sum("size").over(Window.partitionBy("id")).alias("mates")
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.max(struct("mates", "id"))["id"].alias("hub"), count("*").alias("size")
    )
    with_hubs = attach(
        members,
        [Lookup(materialize_with_cleanup(hubs), ["bucket"], frequency="size")],
        "id",
    )
    return with_hubs.where(col("id") != col("hub")).select("id", "hub").distinct()


def _similarity_margin(total_shingles, difference_size, ratio: Fraction):
    """Return a margin that is non-negative if and only if Jaccard similarity is at least `ratio`.

    Takes the sum of the two set sizes and the size of their symmetric difference.
    """
    denominator = ratio.denominator
    numerator = ratio.numerator
    return (denominator - numerator) * total_shingles - (
        denominator + numerator
    ) * difference_size


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")


def _compare_with_hubs(
    hub_edges: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Compare each document's shingle set with its hub's.

    Returns id, hub, n_shingles, is_linked and difference (the symmetric difference of the sets).
    """
    pairs = join_lookup(
        materialize_with_cleanup(hub_edges.join(shingle_sets, "id")),
        shingle_sets.toDF("hub", "hub_shingles"),
        ["hub"],
        "id",
    )
    difference = concat(
        array_except("shingles", "hub_shingles"),
        array_except("hub_shingles", "shingles"),
    )
    total_shingles = _array_size("shingles") + _array_size("hub_shingles")
    return pairs.withColumn("difference", difference).select(
        "id",
        "hub",
        _array_size("shingles").alias("n_shingles"),
        (
            _similarity_margin(total_shingles, _array_size("difference"), ratio) >= 0
        ).alias("is_linked"),
        "difference",
    )


def _find_edges_within_hub_groups(
    hub_comparisons: DataFrame, components: DataFrame, ratio: Fraction, block_size: int
) -> DataFrame:
    """Return edges (a, b) between components connected by a similar pair within a hub group.

    Every such pair has a member outside the group's largest component, and also a member whose
    contribution to the similarity margin is non-negative (`has_leeway`). The smaller of those two
    subsets is compared against the whole group.
    """
    with_components = hub_comparisons.join(components, "id", "left").select(
        "id",
        "hub",
        "n_shingles",
        "difference",
        coalesce("component", "id").alias("component"),
    )
    members = materialize_with_cleanup(
        _prune_candidates(with_components, hub_comparisons, ratio, block_size)
    )
    component_stats = members.groupBy("hub", "component").agg(
        count("*").alias("size"),
        count_if("has_leeway").alias("n_with_leeway"),
        F.sum(_array_size("difference")).alias("n_differing"),
    )
    hub_groups = (
        component_stats.groupBy("hub")
        .agg(
            F.max(struct("size", "component")).alias("largest"),
            *[
                F.sum(name).alias(name)
                for name in ("size", "n_with_leeway", "n_differing")
            ],
        )
        .withColumn("n_outside", col("size") - col("largest.size"))
        .withColumn("n_leading", least("n_outside", "n_with_leeway"))
        .where(col("n_leading") > 0)
    )
    n_blocks = greatest(
        col("size") / block_size, col("n_differing") / SHINGLES_PER_BLOCK
    )
    tile_plans = hub_groups.select(
        "hub",
        "size",
        when(col("n_leading") == col("n_outside"), col("largest.component")).alias(
            "main"
        ),
        ceil(n_blocks * col("n_leading") / col("size")).alias("left_blocks"),
        ceil(n_blocks).alias("right_blocks"),
    )
    candidates = (
        attach(
            members,
            [Lookup(materialize_with_cleanup(tile_plans), ["hub"], frequency="size")],
            spread_by="id",
        )
        .where(col("left_blocks").isNotNull())
        .withColumnRenamed("hub", "cell")
    )
    probes = candidates.where(coalesce(col("component") != col("main"), "has_leeway"))
    return compare_in_tiles(
        probes, candidates, partial(_find_edges_in_tile, ratio), "a long, b long"
    )


def _prune_candidates(
    members: DataFrame, hub_comparisons: DataFrame, ratio: Fraction, block_size: int
) -> DataFrame:
    """Drop members that cannot reach the threshold, and add `has_leeway`.

    Only hub groups larger than `block_size` are pruned. If just one member differs from the hub in
    a shingle, it also differs from every other member in that shingle, which bounds its similarity.
    """
    group_sizes = hub_comparisons.groupBy("hub").agg(count("*").alias("size"))
    large_groups = group_sizes.where(col("size") > block_size).select("hub")
    unique_difference_counts = (
        filter_by_ids(hub_comparisons, large_groups)
        .select("hub", "id", explode("difference").alias("shingle"))
        .groupBy("hub", "shingle")
        .agg(count("*").alias("n_members"), F.min("id").alias("id"))
        .where(col("n_members") == 1)
        .groupBy("hub", "id")
        .agg(count("*").alias("n_private"))
    )
    n_shingles = col("n_shingles")
    n_unique_differences = coalesce("n_private", lit(0))
    # Upper bound on the size of any set that can meet the threshold with this one.
    max_match_size = ceil(n_shingles * ratio.denominator / ratio.numerator)
    return (
        members.join(unique_difference_counts, ["hub", "id"], "left")
        .where(
            _similarity_margin(n_shingles + max_match_size, n_unique_differences, ratio)
            >= 0
        )
        .withColumn(
            "has_leeway",
            _similarity_margin(n_shingles, n_unique_differences, ratio) >= 0,
        )
        .drop("n_private")
    )


def _find_edges_in_tile(ratio: Fraction, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return edges merging the components linked by similar pairs, at most one per component."""
    total_shingles = np.add.outer(
        to_numpy(left["n_shingles"]), to_numpy(right["n_shingles"])
    )
    left_rows, right_rows = np.nonzero(
        _similarity_margin(
            total_shingles, _symmetric_difference_sizes(left, right), ratio
        )
        >= 0
    )
    labels = np.concatenate([to_numpy(left["component"]), to_numpy(right["component"])])
    components, inverse = np.unique(labels, return_inverse=True)
    roots = local_connected_components(
        inverse[left_rows], inverse[len(left) + right_rows], len(components)
    )
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table({"a": components[non_roots], "b": components[roots[non_roots]]})


def _symmetric_difference_sizes(left: pa.Table, right: pa.Table) -> np.ndarray:
    """Return the matrix of pairwise symmetric difference sizes between shingle sets.

    Entries are only valid for pairs of distinct documents.
    """
    members = pa.concat_tables(
        side.select(["id", "difference"]) for side in (left, right)
    )
    shingles, offsets = flatten_lists(members["difference"])
    rows = offsets_to_row_indices(offsets)
    lengths = np.diff(offsets)
    order = np.argsort(shingles)
    shingles, rows = shingles[order], rows[order]
    # Only shingles in which at least two documents differ from the hub need an indicator column.
    doc_ids = to_numpy(members["id"])[rows]
    shared_shingles = np.unique(
        shingles[~run_start_mask(shingles) & run_start_mask(doc_ids)]
    )
    difference_sizes = np.add.outer(lengths[: len(left)], lengths[len(left) :])
    for start in range(0, len(shared_shingles), COLUMNS_PER_PRODUCT):
        columns = shared_shingles[start : start + COLUMNS_PER_PRODUCT]
        batch_slice = slice(
            shingles.searchsorted(columns[0]),
            shingles.searchsorted(columns[-1], "right"),
        )
        column_indices = columns.searchsorted(shingles[batch_slice])
        is_shared = columns[column_indices] == shingles[batch_slice]
        indicators = np.zeros((len(members), len(columns)), np.float32)
        indicators[rows[batch_slice][is_shared], column_indices[is_shared]] = 1
        difference_sizes -= 2 * (
            indicators[: len(left)] @ indicators[len(left) :].T
        ).astype(np.int64)
    return difference_sizes
