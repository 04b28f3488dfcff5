import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, least, lit

from starloom.llm import rows
from starloom.llm.components import find_connected_components
from starloom.llm.execution import materialize_with_cleanup, materialize_result
from starloom.llm.tiles import compare_in_tiles
from starloom.llm.words import CharacterClass, WordCache, Words, count_character_classes
from starloom.sources.tables import create_small_df
from tests.llm.corpus import make_docs_df, reference_components
from tests.support import assert_rows


def test_splits_words_on_ascii_whitespace_only():
    words = Words.of(pa.array([" b  a\tb\n", "", "\v\f\r", "x\u00a0y"]))
    assert words.distinct.take(words.codes).to_pylist() == ["b", "a", "b", "x\u00a0y"]
    assert words.counts.tolist() == [3, 0, 0, 1]


def test_counts_characters_by_class():
    (counts,) = count_character_classes(pa.array(["Éa7,!#€字"]))
    assert dict(zip(CharacterClass, counts)) == {
        CharacterClass.SMALL: 2,
        CharacterClass.CAPITAL: 1,
        CharacterClass.DIGIT: 1,
        CharacterClass.PUNCTUATION: 1,
        CharacterClass.EXCLAMATION: 1,
        CharacterClass.SYMBOL: 2,
    }


def test_word_cache_evicts_rare_words_and_returns_correct_values():
    cache_misses = []

    def tracked_upper(words):
        cache_misses.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(tracked_upper, max_bytes=1000)
    for batch in range(30):
        words = ["the", *(f"rare{batch}x{i}" for i in range(10))]
        assert cache.values_of(pa.array(words)).to_pylist() == [
            word.upper() for word in words
        ]
    cache.values_of(pa.array(["rare20x9"]))
    assert (cache_misses.count("the"), cache_misses.count("rare20x9")) == (1, 2)


def test_deduplicate_by_id_keeps_row_with_max_text(spark):
    docs_df = make_docs_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    deduplicated_df = rows.deduplicate_by_id(
        docs_df.withColumn("odd.`name", lit(1)), "doc_id", "text"
    )
    assert deduplicated_df.columns == [*docs_df.columns, "odd.`name"]
    assert_rows(deduplicated_df.select("doc_id", "text"), [(1, "b"), (2, None)])


@pytest.mark.parametrize("limit, is_broadcast", [(5, True), (4, False)])
def test_exclude_ids_broadcasts_only_within_limit(
    spark, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_IDS", limit)
    filtered_df = rows.exclude_ids(spark.range(7), spark.range(5))
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast
    assert_rows(filtered_df, [(5,), (6,)])


def test_stratified_sample_is_capped_per_group_and_independent_of_partitioning(spark):
    strata_df = spark.range(3000).withColumn(
        "kind", least(col("id") / 4, lit(1)).cast("int")
    )
    sample_df, repartitioned_sample_df = (
        rows.stratified_sample(input_df, "id", 20, "kind", {0: 4, 1: 2996})
        for input_df in (strata_df, strata_df.repartition(5))
    )
    assert_rows(sample_df.groupBy("kind").count(), [(0, 4), (1, 20)])
    assert_rows(repartitioned_sample_df, sample_df.collect())


@pytest.mark.parametrize("max_edges_in_task", [40, 10_000])
def test_connected_components_are_independent_of_task_edge_limit(
    spark, max_edges_in_task
):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000 + n, rng.randrange(1100, 1300)) for n in range(90)),
    ]
    components_df = find_connected_components(
        create_small_df(spark, edges, "a long, b long"), max_edges_in_task
    )
    assert_rows(
        components_df,
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )


def test_compares_all_pairs_of_large_cell_in_small_tiles(spark):
    def get_tile_sizes(left, right):
        return pa.table({"n_left": [len(left)], "n_right": [len(right)]})

    tiling_columns = {"cell": lit(7), "left_blocks": lit(4), "right_blocks": lit(5)}
    members_df = spark.range(1000).withColumns(tiling_columns)
    tile_sizes = np.array(
        compare_in_tiles(
            members_df, members_df, get_tile_sizes, "n_left long, n_right long"
        ).collect()
    )
    assert tile_sizes.prod(axis=1).sum() == 1000 * 1000
    assert tile_sizes.max() < 300


def test_materialized_result_is_readable_after_intermediate_cleanup(spark):
    intermediate_files = []

    def build_doubled_df():
        numbers_df = materialize_with_cleanup(spark.range(3))
        intermediate_files.extend(
            Path(urlparse(file).path) for file in numbers_df.inputFiles()
        )
        return numbers_df.select((2 * col("id")).alias("double"))

    assert_rows(materialize_result(spark, build_doubled_df), [(0,), (2,), (4,)])
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
