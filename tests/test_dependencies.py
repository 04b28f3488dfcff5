"""Tests for functional dependency checks, using synthetic rows."""

import re
from unittest.mock import patch

from starloom.quality.profiling import check_dependencies
from starloom.runtime.session import temporary_settings
from starloom.sources.tables import create_small_df
from tests.support import assert_rows, get_physical_plan
from tests.tables import NAN

SCHEMA = "position bigint, plate string, year double, owner string, name string"
PAIRS = [("plate", "year"), ("plate", "owner"), ("owner", "name"), ("owner", "plate")]
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def test_counts_account_for_nulls_empty_strings_and_duplicates(spark, as_if_large):
    rows = [
        (1, "A", None, "x", None),
        (2, "A", NAN, "y", ""),
        (3, "A", 2020.0, "x", "X"),
        (3, "A", 2020.0, "x", "X"),
        (4, "A", None, "x", "X"),
        (5, "", 0.0, None, "X"),
        (6, "", -0.0, "", None),
        (7, None, 1.0, "y", None),
        (8, None, None, None, None),
    ]
    expected_counts = [(2, 1, 2, 2), (2, 2, 2, 2), (3, 2, 2, 4), (3, 1, 2, 1)]
    result_df = check_dependencies(
        create_small_df(spark, rows, SCHEMA), PAIRS, "position"
    )
    assert_rows(
        result_df, [(*pair, *counts) for pair, counts in zip(PAIRS, expected_counts)]
    )


def test_empty_table_returns_zero_counts(spark):
    result_df = check_dependencies(
        create_small_df(spark, [], SCHEMA), PAIRS, "position"
    )
    assert_rows(result_df, [(*pair, 0, 0, 0, 0) for pair in PAIRS])


def test_aggregates_rows_before_exploding_into_pairs(spark):
    df = create_small_df(spark, [(1, "A", 2020.0, "x", "X")], SCHEMA)
    with patch("starloom.quality.profiling.materialize", lambda counts_df: counts_df):
        plan = get_physical_plan(check_dependencies(df, PAIRS, "position"))
    operators = re.findall(
        r"^\(\d+\) (HashAggregate|Exchange|Generate)", plan, re.MULTILINE
    )
    assert operators[:8] == 2 * [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Generate",
    ]


def test_uses_small_input_splits_unless_set_in_session_config(spark):
    df = create_small_df(spark, [], SCHEMA)
    split_sizes = []

    def record_split_size(counts_df):
        split_sizes.append(spark.conf.get(SPLIT_SIZE))
        return counts_df

    with patch("starloom.quality.profiling.materialize", record_split_size):
        with temporary_settings(spark, {SPLIT_SIZE: "1g"}):
            check_dependencies(df, PAIRS, "position")
        check_dependencies(df, PAIRS, "position")
    assert split_sizes == ["1g", "32m"] and spark.conf.get(SPLIT_SIZE, None) is None
