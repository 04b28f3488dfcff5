"""Tests for the persisted output and idempotency of the warehouse jobs."""

from datetime import date, datetime
from pathlib import Path

import pytest

from starloom.plans.stored import get_valid_members
from starloom.quality import quarantine_implausible_rows
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import FACT, STAR, TIME, warehouse_schemas
from starloom.registry.star import build_registry_star
from starloom.sources.folder_tables import FolderWarehouse, VersionedTable
from starloom.sources.tables import read_table
from starloom.sql_checks import load_expected_sql
from starloom.warehouse import (
    adopt_orphan_ids,
    archive_old_periods,
    incremental_star_load,
    upsert_vehicle_dimension,
    warehouse_append_report,
    warehouse_broken_references,
    warehouse_compaction,
    warehouse_flatten,
)
from starloom.warehouse.archive import RegistryArchive
from starloom.warehouse.loads import (
    control_totals,
    copy_warehouse,
    load_registry_once,
    merge_registry,
)
from starloom.warehouse.upkeep import read_warehouse
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows,
    rows_of,
    run_sql,
    crash_before_commit,
)
from tests.tables import INF, make_registry_rows, save_tables

TABLE_STATEMENTS = {
    "dim_empresa": "company_dimension",
    "dim_vehiculo": "vehicle_dimension",
    "dim_caracteristicas_tecnicas": "specifications_dimension",
    "dim_combustible": "fuel_dimension",
    "dim_tiempo": "time_dimension",
    "hecho_vehiculo_carga": "permit_fact",
}


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_append_report_has_row_counts_for_every_table(spark, odd_dir):
    expected = []
    for load_order, (name, query_name) in enumerate(TABLE_STATEMENTS.items(), 1):
        input_count = run_sql(load_expected_sql(query_name), odd_dir).num_rows
        status, loaded_count = (
            ("failed", 0) if name == "dim_vehiculo" else ("loaded", input_count)
        )
        final_count = run_sql(f"SELECT * FROM {name}", odd_dir).num_rows + loaded_count
        error = None if loaded_count else "null is not allowed in placa"
        expected.append(
            (load_order, name, status, input_count, loaded_count, final_count, error)
        )
    assert_rows(warehouse_append_report(spark, odd_dir), expected)


@pytest.mark.parametrize("stop_at", [TIME.name, FACT])
def test_restarted_load_matches_uninterrupted_load(spark, odd_dir, tmp_path, stop_at):
    raw_df = read_registry(spark, odd_dir)
    warehouse = FolderWarehouse(spark, str(tmp_path)).create(warehouse_schemas())
    with crash_before_commit(stop_at), pytest.raises(SimulatedCrash):
        load_registry_once(raw_df, warehouse, "first")
    assert warehouse.read(stop_at).isEmpty()
    mtimes_after_crash = get_file_mtimes(tmp_path)

    attempt_by_table = load_registry_once(raw_df, warehouse, "first")
    mtimes_after_restart = get_file_mtimes(tmp_path)
    assert attempt_by_table == {
        name: 2 if name in (stop_at, FACT) else 1 for name in STAR.table_names
    }
    assert mtimes_after_crash.items() <= mtimes_after_restart.items()
    for name, expected_df in build_registry_star(raw_df).items():
        assert_rows(warehouse.read(name), rows_of(expected_df))

    assert load_registry_once(raw_df, warehouse, "first") == attempt_by_table
    assert get_file_mtimes(tmp_path) == mtimes_after_restart


def test_control_totals_stay_exact_beyond_64_bits(spark, tmp_path):
    warehouse = FolderWarehouse(spark, str(tmp_path)).create(warehouse_schemas())
    warehouse.append(TIME.name, spark.range(2**62, 2**62 + 3).toDF(TIME.id_column))
    assert_rows(
        control_totals(warehouse, {TIME.name: 1}), [(TIME.name, 1, 3, 3, 3 * 2**62 + 3)]
    )


def test_copying_warehouse_onto_itself_raises(spark, tmp_path):
    data_dir = save_tables(tmp_path)
    with pytest.raises(ValueError, match="onto itself"):
        incremental_star_load(spark, data_dir, f"file://{data_dir}/")


def test_incremental_load_preserves_existing_rows_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    with crash_before_commit(f"{FACT}.parquet/load=run"), pytest.raises(SimulatedCrash):
        incremental_star_load(spark, odd_dir, str(tmp_path))
    appended_df = incremental_star_load(spark, odd_dir, str(tmp_path))
    assert appended_df.count() == read_registry(spark, odd_dir).count()

    before = read_warehouse(spark, odd_dir)
    after = read_warehouse(spark, str(tmp_path))
    assert_rows(
        after[FACT].exceptAll(before[FACT]),
        rows_of(appended_df.select(*STAR.fact_columns)),
    )
    for dimension in STAR.dimensions:
        assert before[dimension.name].exceptAll(after[dimension.name]).isEmpty()
        valid_members_df = get_valid_members(after[dimension.name], dimension)
        facts_with_id_df = appended_df.dropna(subset=dimension.id_column)
        assert facts_with_id_df.join(
            valid_members_df, dimension.id_column, "left_anti"
        ).isEmpty()

    assert incremental_star_load(spark, odd_dir, str(tmp_path)).isEmpty()
    for name, df in read_warehouse(spark, str(tmp_path)).items():
        assert df.count() == after[name].count()


def test_merge_loads_only_new_source_files(spark, tmp_path):
    rows = make_registry_rows(
        {"placa": "A", "marca": "first"},
        {"placa": "B", "marca": "new", "src_file": "b.xlsx"},
        {"placa": "A", "marca": "later", "src_file": "b.xlsx"},
    )
    raw_df = read_registry(spark, save_tables(tmp_path / "input", registry=rows))
    warehouse = FolderWarehouse(spark, str(tmp_path / "warehouse")).create(
        warehouse_schemas()
    )
    merge_registry(raw_df.where("src_file = 'a.xlsx'"), warehouse)
    appended_df = merge_registry(raw_df.drop("alto"), warehouse)
    assert_rows(
        appended_df.select("row_id", "id_vehiculo", "n_new_members"),
        [(20, 2, 1), (30, 1, 0)],
    )
    members_df = warehouse.read("dim_vehiculo").select("id_vehiculo", "marca")
    assert_rows(members_df, [(1, "first"), (2, "new")])


def test_vehicle_dimension_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_run_df = upsert_vehicle_dimension(spark, odd_dir, str(tmp_path)).drop(
        "action"
    )
    assert_rows(VersionedTable(spark, str(tmp_path)).read(), rows_of(first_run_df))
    second_run_df = upsert_vehicle_dimension(spark, odd_dir, str(tmp_path))
    assert_rows(
        second_run_df, [(*row, "unchanged") for row in rows_of(first_run_df.distinct())]
    )


def test_compaction_preserves_natural_keys_and_is_idempotent(spark, odd_dir, tmp_path):
    first_dir = str(tmp_path / "once")
    second_dir = str(tmp_path / "twice")
    assert (
        not warehouse_compaction(spark, odd_dir, first_dir)
        .where("n_repointed > 0")
        .isEmpty()
    )
    keys = [key for dimension in STAR.dimensions for key in dimension.keys]
    original_df = warehouse_flatten(spark, odd_dir).select(*keys)
    assert_rows(warehouse_flatten(spark, first_dir).select(*keys), rows_of(original_df))

    assert (
        warehouse_compaction(spark, first_dir, second_dir)
        .where("n_repointed > 0")
        .isEmpty()
    )
    assert not read_table(spark, first_dir, "id_map").isEmpty()
    assert read_table(spark, second_dir, "id_map").isEmpty()
    for name in STAR.table_names:
        assert_rows(
            read_table(spark, second_dir, name),
            rows_of(read_table(spark, first_dir, name)),
        )


def test_placeholder_members_resolve_all_orphan_foreign_keys(spark, odd_dir, tmp_path):
    assert not adopt_orphan_ids(spark, odd_dir, str(tmp_path)).isEmpty()
    ambiguous_df = warehouse_broken_references(spark, odd_dir).where(
        "problem = 'ambiguous'"
    )
    assert_rows(
        warehouse_broken_references(spark, str(tmp_path)), rows_of(ambiguous_df)
    )
    assert adopt_orphan_ids(spark, odd_dir, str(tmp_path)).isEmpty()


def test_placeholders_survive_compaction_and_never_match_new_rows(spark, tmp_path):
    foreign_keys = dict.fromkeys(STAR.id_columns, 1)
    data_dir = save_tables(
        tmp_path / "input",
        dim_vehiculo=[{"id_vehiculo": 9, "marca": "VOLVO"}],
        hecho_vehiculo_carga=[
            foreign_keys | {"id_vehiculo": vehicle_id} for vehicle_id in (1, 2, 9)
        ],
        registry=make_registry_rows({"marca": "no plate, company, size or date"}),
    )
    repaired_dir, compacted_dir, merged_dir = (
        str(tmp_path / name) for name in ("adopted", "compacted", "merged")
    )
    adopt_orphan_ids(spark, data_dir, repaired_dir)
    fact_df = warehouse_compaction(spark, repaired_dir, compacted_dir)
    assert_rows(fact_df.select("id_vehiculo", "n_repointed"), [(1, 0), (2, 0), (9, 0)])

    warehouse = copy_warehouse(spark, compacted_dir, merged_dir)
    appended_df = merge_registry(read_registry(spark, data_dir), warehouse)
    assert_rows(appended_df, [(10, 2, 2, 9, 2, None, None, 3)])
    members_df = warehouse.read("dim_vehiculo").select("id_vehiculo", "marca")
    assert_rows(members_df, [(1, None), (2, None), (9, "VOLVO")])


@pytest.mark.parametrize("is_stopped", [False, True])
def test_redelivered_file_replaces_its_rows_in_all_month_partitions(
    spark, tmp_path, is_stopped
):
    redelivery = {"received_at": datetime(2023, 9, 1)}
    rows = make_registry_rows(
        {"fecha_de_corte": "20230331"},
        {"fecha_de_corte": "20230630"},
        {"fecha_de_corte": "20230331", "src_file": "A.xlsx"},
        {"fecha_de_corte": "20221231", "src_file": "A.xlsx"},
        {"fecha_de_corte": "20230331", **redelivery},
        {"fecha_de_corte": "junk", **redelivery},
    )
    input_df = read_clean(spark, save_tables(tmp_path / "input", registry=rows))
    original_df = input_df.where("row_id <= 40")
    redelivered_df = input_df.where("row_id > 40")
    archive = RegistryArchive(spark, f"{tmp_path}/a b", n_buckets=1)
    table_dir = tmp_path / "a b" / "rows"
    assert archive.load(original_df) == 2
    unaffected_mtimes = get_file_mtimes(table_dir / "anio=2022")
    if is_stopped:
        with crash_before_commit("a b/rows/anio=2023"), pytest.raises(SimulatedCrash):
            archive.load(redelivered_df)
    assert [archive.load(redelivered_df), archive.load(original_df)] == [
        0 if is_stopped else 1,
        0,
    ]

    expected = [(30, 2023, 3), (40, 2022, 12), (50, 2023, 3), (60, None, None)]
    assert_rows(
        spark.read.parquet(str(table_dir)).select("row_id", "anio", "mes"), expected
    )
    assert_rows(archive.read().select("row_id", "anio", "mes"), expected)
    assert (
        unaffected_mtimes
        and get_file_mtimes(table_dir / "anio=2022") == unaffected_mtimes
    )


def test_archiving_copies_before_deleting_and_is_idempotent(spark, small_dir, tmp_path):
    root = str(tmp_path)
    expected_sql = load_expected_sql("archive_old_periods")
    with crash_before_commit("old/live"), pytest.raises(SimulatedCrash):
        archive_old_periods(spark, small_dir, root)
    assert not read_table(spark, f"{root}/archive", FACT).isEmpty()
    fact_count = read_table(spark, small_dir, FACT).count()
    assert read_table(spark, f"{root}/live", FACT).count() == fact_count

    assert_matches_sql(
        archive_old_periods(spark, small_dir, root), expected_sql, small_dir
    )
    mtimes_after_archive = get_file_mtimes(tmp_path)
    assert_matches_sql(
        archive_old_periods(spark, small_dir, root), expected_sql, small_dir
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_archive


def test_incremental_archiving_matches_single_run(spark, small_dir, tmp_path):
    for folder, month in (("steps", 4), ("steps", 10), ("once", 10)):
        archive_old_periods(
            spark, small_dir, f"{tmp_path}/{folder}", date(2022, month, 1)
        )
    for tier in ("live", "archive"):
        incremental_tables, single_run_tables = (
            read_warehouse(spark, f"{tmp_path}/{run_name}/{tier}")
            for run_name in ("steps", "once")
        )
        for name in STAR.table_names:
            assert_rows(incremental_tables[name], rows_of(single_run_tables[name]))


def test_validation_accepts_or_quarantines_each_row_without_raising(spark, tmp_path):
    valid_row = {"ruc": "1", "placa": "A1"}
    rows = make_registry_rows(
        {
            **valid_row,
            "fecha_resolucion": "99991231",
            "vigencia_hasta": "88881231",
            "n_ejes": 2.0,
        },
        {**valid_row, "n_ejes": 2.5, "fecha_de_corte": ""},
        {**valid_row, "anio_fab": INF, "p_seco": 2.0, "p_bruto": 0.0},
        {"placa": "S/N", "fecha_resolucion": "20230102", "vigencia_hasta": "20230101"},
    )
    output_dir = str(tmp_path / "output")
    quarantine_implausible_rows(
        spark, save_tables(tmp_path / "input", registry=rows), output_dir
    )
    accepted_df = read_table(spark, output_dir, "accepted")
    assert_rows(
        accepted_df.select("row_id", "vigencia_hasta", "n_ejes"), [(10, None, 2)]
    )
    assert_rows(
        read_table(spark, output_dir, "quarantined").select(
            "row_id", "n_ejes", "reasons"
        ),
        [
            (20, 2.5, ["bad_date", "not_whole"]),
            (30, None, ["not_whole", "not_positive", "lighter_than_empty"]),
            (40, None, ["no_company", "no_plate", "ends_before_start"]),
        ],
    )
