"""Exact similarity self-join on strings within Levenshtein distance 2, without a cross join.

Split the shorter string of a pair into segments. Two edits affect at most two segments, so the
rest also appear in the other string, and only the substring between the two can shift, by one
position. Each string therefore gets a blocking key for every way of masking two segments, and only
strings in the same block are compared. Strings that share most of their characters
("TRANSPORTES ... S.A.C.") produce oversized blocks. These are split recursively on the masked
characters, until they are small or so few characters remain that their strings are similar anyway.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from starloom.functions.values import all_of
from starloom.operators.columns import union_all
from starloom.operators.joins import Lookup, attach, join_lookup
from starloom.runtime.scratch import materialize, materialize_with_metrics
from starloom.runtime.sizing import repartition_if_small

MAX_EDITS = 2
SEGMENTS = 6
# The indices of the two masked segments, and the shift of the substring between them.
SEGMENT_MASKS = [
    (first, second, shift)
    for first, second in combinations(range(SEGMENTS), 2)
    for shift in ((0,) if second == first + 1 else (-1, 0, 1))
]


def find_similar_pairs(
    df: DataFrame, text_column: str, block_size: int = 32
) -> DataFrame:
    """Find all pairs of distinct values in `text_column` with an edit distance of 1 or 2.

    Returns text_a, text_b and distance, with text_a < text_b. An edit inserts, deletes or replaces
    one code point. `block_size` affects performance only.
    """
    texts = df.select(col(text_column).alias("text")).dropna().distinct()
    texts = materialize(texts.select(monotonically_increasing_id().alias("id"), "text"))
    # `surplus` is how much longer the string is than its candidate matches. An entry is an `anchor`
    # while it represents the shorter string of a pair: zero surplus and no shift.
    entries = (
        repartition_if_small(texts, "text")
        .withColumn("surplus", explode(sequence(lit(0), lit(MAX_EDITS))))
        .withColumns(
            {"block": lit(0), "rest": col("text"), "anchor": col("surplus") == 0}
        )
    )
    final_entries, has_oversized_blocks = [], True
    while has_oversized_blocks:
        entries = _mask_segment_pairs(entries)
        blocks, metrics = materialize_with_metrics(
            _find_candidate_blocks(entries, block_size), any_crowded=bool_or("crowded")
        )
        has_oversized_blocks = metrics["any_crowded"]
        candidates = join_lookup(
            entries.drop("blank_1", "blank_2"), blocks, ["block"], spread_by="id"
        )
        candidates = materialize(candidates.dropna(subset="crowded").distinct())
        final_entries.append(candidates.where(~col("crowded")))
        entries = repartition_if_small(candidates.where("crowded"), "id")
    return _compare_candidates(union_all(final_entries), texts)


def _mask_segment_pairs(entries: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per mask, setting `rest` to the masked characters."""
    masks_sql = ", ".join(
        f"struct({first}, {second}, {shift})" for first, second, shift in SEGMENT_MASKS
    )
    rest = col("rest")
    surplus = col("surplus")
    shift = col("shift")
    first = col("first")
    second = col("second")
    length = col("length")

    def get_offset(segment: Column) -> Column:
        return (segment * length / SEGMENTS).cast("int")

    def substring(start: Column, end: Column) -> Column:
        return rest.substr(start + 1, end - start)

    start_1 = get_offset(first)
    end_1 = get_offset(first + 1) + shift
    start_2 = get_offset(second) + shift
    end_2 = get_offset(second + 1) + surplus
    unmasked = [
        substring(lit(0), start_1),
        substring(end_1, start_2),
        substring(end_2, length + surplus),
    ]
    masked_1 = substring(start_1, end_1)
    masked_2 = substring(start_2, end_2)
    masked = concat(masked_1, masked_2)
    is_adjacent = second == first + 1
    has_one_edit_each = F.abs(surplus - shift) <= 1
    return (
        entries.withColumn("length", F.length(rest) - surplus)
        .where(length >= 0)
        .select(
            "*", inline(expr(f"array({masks_sql})")).alias("first", "second", "shift")
        )
        .where(
            (is_adjacent | has_one_edit_each) & (start_1 <= end_1) & (start_2 <= end_2)
        )
        .select(
            "id",
            "surplus",
            xxhash64("block", length, first, second, *unmasked).alias("block"),
            masked.alias("rest"),
            xxhash64(when(first == SEGMENTS - 2, masked).otherwise(masked_1)).alias(
                "blank_1"
            ),
            xxhash64(when(is_adjacent, masked).otherwise(masked_2)).alias("blank_2"),
            (col("anchor") & (shift == 0)).alias("anchor"),
        )
    )


def _find_candidate_blocks(entries: DataFrame, block_size: int) -> DataFrame:
    """Return the blocks that may contain a pair no other block finds, flagging oversized ones.

    A pair that differs in only one segment is covered by the mask of that segment and the next
    (or of the last two), so a block with a constant `blank_1` or `blank_2` is redundant. Pruning
    these removes single-string blocks and avoids splitting a long common substring many ways.
    """
    variation_checks = [F.min(name) != F.max(name) for name in ("blank_1", "blank_2")]
    is_splittable = col("anchor") & (F.length("rest") > MAX_EDITS)
    return (
        entries.groupBy("block")
        .agg(
            all_of([bool_or("anchor"), *variation_checks]).alias("promising"),
            (count_if(is_splittable) > block_size).alias("crowded"),
        )
        .where("promising")
        .drop("promising")
    )


def _compare_candidates(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Join entries to their block's anchors; filter by edit distance on masked, then full, text."""
    anchors = entries.where("anchor").select(
        "block", col("id").alias("shorter"), col("rest").alias("shorter_rest")
    )
    # Equal-length strings match in both directions; keep only one ordering.
    is_ordered = (col("surplus") > 0) | (col("shorter") < col("id"))
    pairs = materialize(
        anchors.join(entries, "block")
        .where(is_ordered & (levenshtein("shorter_rest", "rest", MAX_EDITS) >= 0))
        .select(least("shorter", "id").alias("a"), greatest("shorter", "id").alias("b"))
        .distinct()
    )
    text_lookups = [Lookup(texts.toDF(side, f"of_{side}"), [side]) for side in "ab"]
    return (
        attach(pairs, text_lookups, spread_by=F.hash("a", "b"))
        .select(
            least("of_a", "of_b").alias("text_a"),
            greatest("of_a", "of_b").alias("text_b"),
        )
        .withColumn("distance", levenshtein("text_a", "text_b", MAX_EDITS))
        .where(col("distance") > 0)
    )
