import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from starloom.operators.columns import (
    MissingColumnsError,
    conform_columns,
    rename_columns,
    select_columns,
)
from starloom.operators.dedup import (
    get_first_per_key,
    get_last_per_key,
    get_unambiguous_rows,
)
from starloom.operators.joins import (
    Lookup,
    attach,
    find_hot_keys,
    join_with_suffix,
    join_lookup,
    lookup_composite_key,
    lookup_key,
    semi_join,
    anti_join,
)
from starloom.operators.numbering import add_running_total, add_surrogate_key
from starloom.operators.quantiles import grouped_median
from starloom.sources.tables import position_in_file, create_small_df, write_table
from tests.support import assert_rows


def test_rename_columns_is_case_sensitive_and_ignores_missing_columns(spark):
    df = create_small_df(spark, [], "tipo_servicio int, `FECHA DE CORTE` int")
    new_names = {"TIPO_SERVICIO": "SERVICIO", "FECHA DE CORTE": "FECHA_CORTE", "X": "Y"}
    assert rename_columns(df, new_names).columns == ["tipo_servicio", "FECHA_CORTE"]


def test_select_columns_reports_all_missing_columns(spark):
    df = create_small_df(spark, [], "a int, `b.c` int")
    assert select_columns(df, ["b.c", "a"]).columns == ["b.c", "a"]
    with pytest.raises(MissingColumnsError) as exc_info:
        select_columns(df, ["A", "b.c", "d"])
    assert exc_info.value.names == ("A", "d")


def test_conform_columns_warns_on_missing_optional_columns(spark, caplog):
    df = create_small_df(spark, [], "other int, largo int, placa int")
    assert conform_columns(df, ["placa"], ["largo", "alto"]).columns == [
        "placa",
        "largo",
    ]
    assert "alto" in caplog.text


def test_first_and_last_per_key_preserve_entire_rows(spark):
    data = [(None, 2, "b", None), (None, 1, None, "x"), ("k", 3, "c", "z")]
    df = create_small_df(spark, data, "key string, position int, a string, b string")
    assert_rows(
        get_first_per_key(df, ["key"], ["a", "b"], "position"), [data[1], data[2]]
    )
    assert_rows(
        get_last_per_key(df, ["key"], ["a", "b"], ["position"]), [data[0], data[2]]
    )


def test_get_unambiguous_rows_deduplicates_and_drops_conflicting_keys(spark):
    data = [(1, None), (1, None), (2, None), (2, ""), (3, "x")]
    df = create_small_df(spark, data, "id int, name string")
    assert_rows(get_unambiguous_rows(df, "id"), [(1, None), (3, "x")])


def test_surrogate_keys_are_consecutive_across_range_partitions(spark, as_if_large):
    positions = [
        -(2**63),
        *range(1000),
        *[10**power for power in range(4, 19)],
        2**63 - 1,
    ]
    df = create_small_df(
        spark, [(p,) for p in positions], "position bigint"
    ).repartition(5)
    result_df = add_surrogate_key(df, "id", "position", after=2**40)
    assert len(result_df.inputFiles()) > 1
    assert_rows(result_df, [(p, key) for key, p in enumerate(positions, 2**40 + 1)])


def test_running_totals_continue_across_range_partitions(spark, as_if_large):
    sizes = {None: 300, "a": 1, "b": 500, "c": 2, "d": 40}
    data = [(group, n, n % 7) for group, size in sizes.items() for n in range(size)]
    df = create_small_df(
        spark, data, "group string, position int, amount int"
    ).repartition(3)
    totals = [
        t for size in sizes.values() for t in accumulate(n % 7 for n in range(size))
    ]
    result_df = add_running_total(df, "total", col("amount"), ["group"], ["position"])
    assert_rows(result_df, [(*row, total) for row, total in zip(data, totals)])


def test_medians_are_exact(spark, as_if_large):
    randint = random.Random(1).randint
    data = [
        (g, randint(0, 30) / 4, randint(1, 3))
        for g in range(30)
        for _ in range(1 + g % 6 * g)
    ]
    values_by_group = defaultdict(list)
    for group, value, n in data:
        values_by_group[group] += [value] * n
    counts_df = create_small_df(spark, data, "group int, value double, n int")
    expected = [
        (group, statistics.median(values)) for group, values in values_by_group.items()
    ]
    assert_rows(grouped_median(counts_df, ["group"], "value", "n", "median"), expected)


def test_composite_key_lookup_is_null_safe(spark):
    df = create_small_df(
        spark, [(None, 0.0), ("", -0.0), ("", None)], "a string, b double"
    )
    lookup_df = create_small_df(
        spark, [(1, None, 0.0), (2, "", 0.0)], "id int, a string, b double"
    )
    result_df = lookup_composite_key(df, lookup_df, ["a", "b"], "id")
    assert_rows(result_df, [(None, 0.0, 1), ("", 0.0, 2), ("", None, None)])


def test_join_adds_suffix_to_duplicate_column_names(spark):
    df = create_small_df(spark, [("P1", "VOLVO")], "placa string, marca string")
    lookup_df = create_small_df(
        spark, [("P1", "HINO", 7)], "placa string, marca string, id int"
    )
    joined_df = join_with_suffix(df, lookup_df, ["placa"])
    assert joined_df.first().asDict() == {
        "placa": "P1",
        "marca": "VOLVO",
        "marca_y": "HINO",
        "id": 7,
    }


def test_semi_and_anti_joins_are_complementary(spark, as_if_large):
    df = create_small_df(spark, [(None,), (None,), (1,), (2,)], "key int")
    lookup_df = create_small_df(spark, [(None,), (2,), (3,)], "key int")
    assert_rows(semi_join(df, lookup_df, ["key"]), [(None,), (None,), (2,)])
    assert_rows(anti_join(df, lookup_df, ["key"]), [(1,)])


@pytest.mark.parametrize("hot_key", [None, 5])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(
    spark, as_if_large, hot_key
):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).cast("int")
    df = spark.range(30_000, numPartitions=32).select(key.alias("key"))
    lookup_df = spark.range(-1, 30_000).select(nullif("id", lit(-1)).alias("key"), "id")
    assert len(find_hot_keys(df, [Lookup(lookup_df, ["key"])])[0]) == 1

    joined_rows = (
        join_lookup(df, lookup_df, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(joined_rows) == 30_000
    assert all(row.id == (-1 if row.key is None else row.key) for row in joined_rows)
    assert max(Counter(row.task for row in joined_rows).values()) < 30_000 / 5


def test_duplicates_in_single_file_are_salted_by_row_position(
    spark, as_if_large, tmp_path
):
    duplicates_df = spark.range(10_000, numPartitions=1).select(lit(5).alias("key"))
    df = write_table(duplicates_df, str(tmp_path), "copies")
    lookup_df = create_small_df(spark, [(5, "five")], "key int, name string")
    joined_df = attach(df, [Lookup(lookup_df, ["key"])], spread_by=position_in_file())
    assert_rows(joined_df, [(5, "five")] * 10_000)
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values())
        < 10_000 / 4
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda df, lookup_df: join_lookup(df, lookup_df, ["key"], spread_by="id"),
        lambda df, lookup_df: lookup_key(
            df, lookup_df, "key", "member", spread_by="id"
        ),
        lambda df, lookup_df: lookup_composite_key(
            df, lookup_df, ["key"], "member", spread_by="id"
        ),
        lambda df, lookup_df: join_with_suffix(df, lookup_df, ["key"], spread_by="id"),
    ],
)
def test_joins_salt_hot_key_from_single_file(spark, as_if_large, tmp_path, join):
    skewed_df = spark.range(30_000, numPartitions=1).withColumn(
        "key", greatest("id", lit(10_000))
    )
    lookup_df = spark.range(30_000).select(
        col("id").alias("key"), col("id").alias("member")
    )
    joined_df = join(write_table(skewed_df, str(tmp_path), "rows"), lookup_df)
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(spark_partition_id())
        .agg(count("member"))
        .collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000
