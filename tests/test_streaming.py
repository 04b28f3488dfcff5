"""Tests for streaming jobs with multiple micro-batches, out-of-order data and mid-batch failures."""

import re
from datetime import date, datetime
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, input_file_name, lit, xxhash64

from starloom.operators.blocks import in_blocks, in_hash_buckets
from starloom.operators.joins import Lookup
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import FACT, STAR, raw_schema
from starloom.runtime.session import default_state_partitions, temporary_settings
from starloom.sources.tables import read_tables
from starloom.sql_checks import load_expected_sql, expand_includes
from starloom.streaming import (
    stream_current_vehicles,
    stream_star_load,
    stream_warehouse_lookup,
)
from starloom.streaming.backfill import read_registry_stream
from starloom.streaming.batch_table import BatchTable
from starloom.streaming.loaders import StarLoad, WarehouseLookup
from starloom.streaming.monitors import (
    ArrivalAudit,
    CurrentVehicles,
    DistinctPermits,
    DoubleListings,
)
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    plans_on_the_way_to,
    rows_of,
    shuffled_on_the_way_to,
    crash_before_commit,
)
from tests.tables import NAN, make_registry_rows, save_tables

MARCH, JUNE = date(2023, 3, 31), date(2023, 6, 30)


class StreamingJobHarness:
    """Writes registry rows to a landing directory and runs a new job instance on available data."""

    def __init__(self, spark, folder, job_type):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type

    def job(self):
        return self.job_type(self.spark, str(self.folder / "job"))

    def send(self, *rows: dict):
        landing_dir = str(self.folder / "landing")
        data_dir = save_tables(
            self.folder / "input", registry=make_registry_rows(*rows)
        )
        input_df = read_registry(self.spark, data_dir)
        if rows:
            input_df.write.mode("append").parquet(landing_dir)
        self.job().start(
            read_registry_stream(self.spark, landing_dir)
        ).awaitTermination()
        return self.job().read()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda job_type, name="feed": StreamingJobHarness(
        spark, tmp_path / name, job_type
    )


def make_registry_row(row_id: int, ruc: str, cutoff: date, **overrides) -> dict:
    return {
        "row_id": row_id,
        "placa": "A1",
        "ruc": ruc,
        "fecha_de_corte": str(cutoff),
        **overrides,
    }


def test_permits_are_deduplicated_across_batches(feed):
    harness = feed(DistinctPermits)
    assert harness.send({"fecha_resolucion": "20230115"}, {}, {}).count() == 2
    assert (
        harness.send({"fecha_resolucion": "2023-01-15"}, {}, {"ruc": ""}).count() == 3
    )


def test_late_row_with_older_cutoff_does_not_overwrite_current_record(feed):
    harness = feed(CurrentVehicles)
    harness.send(make_registry_row(1, "new", JUNE))
    result_df = harness.send(make_registry_row(2, "old", MARCH, combustible="GNV"))
    assert_rows(result_df, [("A1", 1, JUNE, "new", None, None, MARCH, 2)])


def test_alert_is_emitted_immediately_and_updated_by_late_data(feed):
    harness = feed(DoubleListings)
    days = {day: {"received_at": datetime(2023, 7, day)} for day in range(1, 5)}
    assert harness.send(
        make_registry_row(1, "b", JUNE, **days[2]),
        make_registry_row(2, "b", JUNE, **days[3]),
    ).isEmpty()
    initial_alerts_df = harness.send(make_registry_row(3, "a", JUNE, **days[4]))
    assert_rows(initial_alerts_df, [("A1", JUNE, ["a", "b"], datetime(2023, 7, 4))])
    updated_alerts_df = harness.send(make_registry_row(4, "a", JUNE, **days[1]))
    assert_rows(updated_alerts_df, [("A1", JUNE, ["a", "b"], datetime(2023, 7, 2))])


def test_late_arriving_first_row_updates_attributes_but_keeps_surrogate_keys(feed):
    harness = feed(StarLoad)
    harness.send(
        {"row_id": 5, "placa": "A", "marca": "late"}, {"row_id": 6, "placa": "B"}
    )
    result_df = harness.send(
        {"row_id": 1, "placa": "C"}, {"row_id": 2, "placa": "A", "marca": "early"}
    )
    assert_rows(
        result_df.select("row_id", "id_vehiculo", "marca"),
        [(5, 1, "early"), (6, 2, None), (1, 3, None), (2, 1, "early")],
    )


FIRST_BATCH = [
    make_registry_row(3, "a", JUNE),
    make_registry_row(4, "a", MARCH, combustible="GNV"),
]
SECOND_BATCH = [
    make_registry_row(1, "b", JUNE, marca="early"),
    make_registry_row(2, "a", MARCH, placa="B2"),
]


@pytest.mark.parametrize(
    ("job_type", "last_table"),
    [
        (ArrivalAudit, "job/table"),
        (CurrentVehicles, "job/table"),
        (DistinctPermits, "job/table"),
        (DoubleListings, "job/table"),
        (StarLoad, FACT),
    ],
)
def test_recovers_from_crashes_before_and_after_batch_write(feed, job_type, last_table):
    class CrashAfterWriteJob(job_type):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            raise RuntimeError("stopped before the checkpoint")

    feed(job_type).send(*FIRST_BATCH)
    with crash_before_commit(last_table), pytest.raises(StreamingQueryException):
        feed(job_type).send(*SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        feed(CrashAfterWriteJob).send()
    feed(job_type).send()
    third_batch = [{**row, "row_id": row["row_id"] + 10} for row in SECOND_BATCH]
    recovered_df = feed(job_type).send(*third_batch)

    baseline = feed(job_type, "calm")
    for rows in (FIRST_BATCH, SECOND_BATCH, third_batch):
        baseline.send(*rows)
    assert_rows(recovered_df, rows_of(baseline.job().read()))


def count_state_partitions(harness: StreamingJobHarness) -> int:
    return len(list(harness.folder.glob("job/checkpoint/state/0/[0-9]*")))


@pytest.mark.parametrize("job_type", [DistinctPermits, CurrentVehicles, ArrivalAudit])
def test_state_partitions_are_capped_when_shuffle_partitions_are_high(
    spark, feed, job_type
):
    harness = feed(job_type)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        result_df = harness.send(make_registry_row(1, "a", JUNE))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
        assert count_state_partitions(harness) == default_state_partitions(spark) <= 400
    assert result_df.count() == 1


def test_state_partition_count_is_preserved_on_restart(feed):
    feed(partial(DistinctPermits, state_partitions=3)).send(*FIRST_BATCH)
    resumed = feed(DistinctPermits)
    assert resumed.send(*FIRST_BATCH, *SECOND_BATCH).count() == 3
    assert count_state_partitions(resumed) == 3


def test_streaming_star_load_matches_batch_values_with_contiguous_ids(
    spark, odd_dir, as_if_large
):
    result_df = stream_star_load(spark, odd_dir)
    expected_sql = (
        f"SELECT * EXCLUDE ({', '.join(STAR.id_columns)}) FROM ${{registry_to_star}}"
    )
    assert_matches_sql(
        result_df.drop("row_id", *STAR.id_columns),
        expand_includes(expected_sql),
        odd_dir,
    )
    for dimension in STAR.dimensions:
        members = rows_of(
            result_df.select(dimension.id_column, *dimension.keys).distinct()
        )
        members_with_ids = [
            row for row in members if dimension.null_is_member or row != (None, None)
        ]
        assert sorted(row[0] for row in members_with_ids) == list(
            range(1, len(members_with_ids) + 1)
        )
        assert len({row[1:] for row in members}) == len(members)


def test_fact_load_does_not_shuffle_batch_rows(spark, feed, as_if_large):
    with shuffled_on_the_way_to(FACT) as shuffled_columns:
        result_df = feed(StarLoad).send(*FIRST_BATCH, *SECOND_BATCH)
    assert "placa" in shuffled_columns and shuffled_columns.isdisjoint(
        ["row_id", "permiso_oper", "razon_social"]
    )
    assert_rows(
        result_df.select("row_id", "id_empresa", "id_vehiculo", "marca"),
        [(1, 1, 1, "early"), (2, 2, 2, None), (3, 2, 1, "early"), (4, 2, 1, "early")],
    )
    assert not spark.catalog.listTables(pattern="blocks_*")


def test_fact_load_scans_batch_once_and_skips_hot_key_detection(
    spark, as_if_large, tmp_path
):
    raw_df = read_registry(
        spark,
        save_tables(tmp_path / "input", registry=make_registry_rows(*FIRST_BATCH)),
    )
    with (
        plans_on_the_way_to(FACT) as plans,
        patch("starloom.operators.joins.frequent_values") as mock_frequent_values,
    ):
        StarLoad(spark, str(tmp_path / "job")).write_batch(raw_df, 0)
    assert [len(re.findall(r"\) Scan parquet \S*blocks_", plan)) for plan in plans] == [
        1
    ]
    mock_frequent_values.assert_not_called()


def test_ids_resolve_in_every_block_with_null_empty_and_duplicate_keys(
    spark, as_if_large, tmp_path
):
    rows = make_registry_rows(
        {"marca": "early", "alto": -0.0},
        {"placa": "", "ruc": "a", "alto": NAN},
        {"placa": "A", "razon_social": "a", "alto": 0.0, "combustible": "GNV"},
        {"marca": "late", "ruc": "a"},
        {"placa": "", "marca": "late", "combustible": ""},
    )
    data_dir = save_tables(tmp_path / "input", registry=[*rows, rows[1], rows[2]])
    raw_df = read_registry(spark, data_dir)
    job = StarLoad(spark, str(tmp_path / "job"))
    with patch("starloom.operators.blocks.BLOCK_BITS", 1):
        for batch_id, predicate in enumerate(
            ["row_id > 10", "row_id < 10", "row_id = 10"]
        ):
            job.write_batch(raw_df.where(predicate), batch_id)
    id_columns = [
        "id_empresa",
        "id_vehiculo",
        "id_caracteristicas_tecnicas",
        "id_combustible",
    ]
    unique_rows = [
        (10, 3, 3, 2, None, "early"),
        (40, 1, 3, 1, None, "early"),
        (50, 3, 1, 1, 2, None),
    ]
    duplicated_rows = [(20, 1, 1, 1, None, None), (30, 2, 2, 2, 1, None)]
    assert_rows(
        job.read().select("row_id", *id_columns, "marca"),
        unique_rows + 2 * duplicated_rows,
    )


def test_dimension_members_are_deduplicated_within_batch(spark, feed):
    harness = feed(StarLoad)
    assert harness.send(*SECOND_BATCH, *SECOND_BATCH).count() == 4
    stored_df = spark.read.parquet(f"{harness.folder}/job/dim_vehiculo")
    assert_rows(stored_df.select("placa", "marca"), [("A1", "early"), ("B2", None)])


def test_batches_are_compacted_and_replays_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in range(50):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        if batch_id == 15:
            with crash_before_commit("15.1"), pytest.raises(SimulatedCrash):
                table.append_batch(batch_df, batch_id)
        table.append_batch(batch_df, batch_id, {"last_id": batch_id})
    for replayed_batch_id in (3, 47, 49):
        table.append_batch(spark.range(5), replayed_batch_id)
    expected = [(i,) for i in range(50)]
    assert len(table.loads()) == 8 and table.last_note()["last_id"] == 49
    assert_rows(table.read(), expected)
    assert_rows(spark.read.parquet(str(tmp_path)).drop("load"), expected)


def test_ids_stay_contiguous_after_batch_compaction(spark, tmp_path):
    rows = make_registry_rows(*({"placa": f"P{min(i, 17 - i)}"} for i in range(10)))
    raw_df = read_registry(spark, save_tables(tmp_path / "input", registry=rows))
    job = StarLoad(spark, str(tmp_path / "job"))
    for batch_id in [*range(8), 7, 8, 9]:
        job.write_batch(raw_df.where(col("row_id") == 10 * (batch_id + 1)), batch_id)
    expected = [(10 * i, min(i, 9)) for i in range(1, 11)]
    assert_rows(job.read().select("row_id", "id_vehiculo"), expected)
    assert len(list(tmp_path.glob("job/dim_vehiculo/load=*"))) == 3


def test_multi_file_registry_is_streamed_in_place(spark, odd_dir, tmp_path):
    raw_df = read_registry(spark, odd_dir)
    raw_df.write.partitionBy("src_file").parquet(f"{tmp_path}/registry.parquet")
    files_per_batch = len(list(tmp_path.glob("registry.parquet/*/*.parquet"))) // 3
    result_df = stream_current_vehicles(
        spark, str(tmp_path), f"{tmp_path}/job", files_per_batch=files_per_batch
    )
    assert_matches_sql(result_df, load_expected_sql("stream_current_vehicles"), odd_dir)
    assert len(list(tmp_path.glob("job/table/load=*"))) >= 3
    assert not (tmp_path / "job" / "landing").exists()


def test_lookup_partitions_by_pending_flag_and_is_idempotent(
    spark, small_dir, tmp_path
):
    first_run_rows = rows_of(stream_warehouse_lookup(spark, small_dir, str(tmp_path)))
    partitions = {path.name for path in tmp_path.glob("table/load=*/pending=*")}
    assert partitions == {"pending=false", "pending=true"}
    assert_rows(
        stream_warehouse_lookup(spark, small_dir, str(tmp_path)), first_run_rows
    )


def test_large_dimension_lookup_shuffles_only_join_keys(
    spark, odd_dir, as_if_large, tmp_path
):
    with shuffled_on_the_way_to("/table") as shuffled_columns:
        result_df = stream_warehouse_lookup(spark, odd_dir, str(tmp_path))
    assert "placa" in shuffled_columns and shuffled_columns.isdisjoint(
        ["row_id", "src_file", "n_chasis"]
    )
    assert_matches_sql(result_df, load_expected_sql("stream_warehouse_lookup"), odd_dir)
    input_df = read_registry(spark, odd_dir).select(*raw_schema().names)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/table").select(*input_df.columns),
        rows_of(input_df),
    )


def check_edge_case_key_lookup(spark, folder) -> list[str]:
    """Verify a batch of null, empty, unknown and duplicate keys; return each shuffle's columns."""
    rows = make_registry_rows(
        {},
        {"ruc": "a", "placa": "", "combustible": "GNV"},
        {"razon_social": "a", "placa": "A1"},
        {"ruc": "", "placa": "B2", "combustible": ""},
    )
    plates = [None, "", "A1"] * 2
    dimensions = {
        "dim_empresa": [{"id_empresa": 1}, {"id_empresa": 2, "ruc": "a"}],
        "dim_vehiculo": [
            {"id_vehiculo": i, "placa": plate} for i, plate in enumerate(plates)
        ],
        "dim_combustible": [
            {"id_combustible": 1},
            {"id_combustible": 2, "combustible": "GNV"},
        ],
    }
    data_dir = save_tables(folder / "input", registry=rows * 2, **dimensions)
    job = WarehouseLookup(
        spark, str(folder / "job"), read_tables(spark, data_dir, list(dimensions))
    )
    with (
        plans_on_the_way_to("/table") as plans,
        patch("starloom.operators.blocks.BLOCK_BITS", 1),
    ):
        job.write_batch(read_registry(spark, data_dir), 0)
    resolved = [(10, 1, 0, None, False), (20, 2, 1, 2, False)]
    pending = [(30, None, 2, None, True), (40, None, None, None, True)]
    result_df = job.read().select(
        "row_id", "id_empresa", "id_vehiculo", "id_combustible", "pending"
    )
    assert_rows(result_df, 2 * (resolved + pending))
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])


def test_lookup_shuffles_only_members_referenced_by_batch_blocks(
    spark, as_if_large, tmp_path
):
    shuffles = check_edge_case_key_lookup(spark, tmp_path)
    assert all("_block#" in columns for columns in shuffles)
    assert sum("razon_social#" in columns for columns in shuffles) == 1
    assert not spark.catalog.listTables(pattern="members_*|blocks_*")


def test_lookup_bucket_count_scales_beyond_shuffle_partitions(spark, as_if_large):
    with patch("starloom.operators.blocks.BYTES_PER_BUCKET", 800):
        lookup = in_hash_buckets(Lookup(spark.range(3000), ["id"]))
    bucket_sizes = [
        count
        for _, count in lookup.members.groupBy(input_file_name()).count().collect()
    ]
    assert sum(bucket_sizes) == 3000 and max(bucket_sizes) < 150


def test_lookup_handles_hash_collisions(spark, as_if_large, tmp_path):
    with patch("starloom.operators.blocks.key_hash", lambda keys: xxhash64(*keys) % 2):
        check_edge_case_key_lookup(spark, tmp_path)


def test_block_lookup_handles_mismatched_join_key_types(spark, as_if_large):
    members_df = spark.range(2).select(
        col("id").cast("int"), lit("found").alias("verdict")
    )
    lookup = in_hash_buckets(Lookup(members_df, ["id"]))
    with in_blocks(spark.range(1, 3)) as blocks:
        assert_rows(blocks.attach([lookup]), [(1, "found"), (2, None)])
