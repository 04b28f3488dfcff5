"""Test reports on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from starloom import catalog, history, identity, quality, reports, warehouse
from starloom.sources.tables import read_table
from tests.support import assert_rows
from tests.tables import INF, make_registry_rows, save_tables

MARCH = date(2023, 3, 31)
JUNE = date(2023, 6, 30)
SEPTEMBER = date(2023, 9, 30)


def make_records(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def declared(database: str, month: int, table: str, *columns: tuple) -> list[dict]:
    snapshot = {"table_catalog": database, "captured_at": datetime(2023, month, 1)}
    table_info = {
        **snapshot,
        "table_schema": "public",
        "table_name": table,
        "table_type": "BASE TABLE",
    }
    column_defs = make_records("column_name data_type is_nullable", *columns)
    return [
        {**table_info, **column, "ordinal_position": i}
        for i, column in enumerate(column_defs)
    ]


@pytest.fixture
def registry(tmp_path):
    def save(column_names: str, *rows: tuple, **extra_tables) -> str:
        return save_tables(
            tmp_path / "in",
            registry=make_registry_rows(*make_records(column_names, *rows)),
            **extra_tables,
        )

    return save


@pytest.fixture
def star_dir(tmp_path):
    """Write a star schema where plate A has two ids, vehicle id 3 has conflicting rows,
    and time id 9 is missing from its dimension.
    """
    return save_tables(
        tmp_path,
        dim_tiempo=make_records(
            "id_tiempo fecha_corte anio mes", (1, MARCH, 2023, 3), (2, JUNE, 2023, 6)
        ),
        dim_empresa=make_records("id_empresa ruc", (1, "r"), (2, "s")),
        dim_vehiculo=make_records(
            "id_vehiculo placa clase",
            (1, "A", "N3"),
            (2, "A", "N3"),
            (3, "B", "O4"),
            (3, "C", "O4"),
        ),
        dim_caracteristicas_tecnicas=make_records(
            "id_caracteristicas_tecnicas carga_util p_bruto",
            (1, 10.0, 20.0),
            (2, INF, 50.0),
        ),
        dim_combustible=make_records("id_combustible combustible", (1, "GNV")),
        hecho_vehiculo_carga=make_records(
            "id_tiempo id_empresa id_vehiculo id_caracteristicas_tecnicas id_combustible",
            (1, 1, 1, 1, 1),
            (1, 2, 2, 2, 1),
            (1, 1, 3, 1, None),
            (2, 1, 1, 1, 1),
            (9, 7, 1, 7, 1),
        ),
    )


def test_rollup_counts_distinct_plates_and_separates_null_keys_from_subtotals(
    spark, star_dir
):
    assert_rows(
        reports.fleet_by_month_and_fuel(spark, star_dir),
        [
            (3, 2023, 3, "GNV", 2, 1, 2),
            (3, 2023, 3, None, 1, 0, 1),
            (3, 2023, 6, "GNV", 1, 1, 1),
            (3, None, None, "GNV", 1, 1, 0),
            (2, 2023, 3, None, 3, 1, 2),
            (2, 2023, 6, None, 1, 1, 1),
            (2, None, None, None, 1, 1, 0),
            (1, 2023, None, None, 4, 1, 2),
            (1, None, None, None, 1, 1, 0),
            (0, None, None, None, 5, 1, 2),
        ],
    )


def test_capacity_cube_sums_finite_values_from_unambiguous_dimension_rows(
    spark, star_dir
):
    result_df = reports.capacity_cube(spark, star_dir).drop("servicio")
    assert_rows(
        result_df.where(
            "rolled_up = 7 OR rolled_up IN (3, 6) AND fecha_corte = '2023-03-31'"
        ),
        [
            (MARCH, 3, "N3", None, 2, 10.0, 35.0),
            (MARCH, 3, None, None, 1, 10.0, 20.0),
            (MARCH, 6, None, "GNV", 2, 10.0, 35.0),
            (MARCH, 6, None, None, 1, 10.0, 20.0),
            (MARCH, 7, None, None, 3, 20.0, 30.0),
            (JUNE, 7, None, None, 1, 10.0, 20.0),
            (None, 7, None, None, 1, None, None),
        ],
    )


def test_market_shares_account_for_carriers_outside_top_ten(spark, registry):
    small_fleets = [(f"s{i:02}", "A", "20230331") for i in range(12)]
    large_fleet = [("z", plate, "20230331") for plate in "AABCD"]
    result_df = reports.top_carriers(
        spark, registry("ruc placa fecha_de_corte", *small_fleets, *large_fleet)
    )
    concentration = (4**2 + 12) / 16**2
    rankings = [
        (1, "z", 4, 4 / 16),
        *((n + 2, f"s{n:02}", 1, 1 / 16) for n in range(9)),
    ]
    assert_rows(
        result_df, [(MARCH, None, *ranking, concentration) for ranking in rankings]
    )


def test_fleet_growth_tracks_carrier_missing_from_a_snapshot(spark, registry):
    fleets = {
        ("r", MARCH): "AB",
        ("s", JUNE): "AA",
        ("r", SEPTEMBER): "B",
        ("s", SEPTEMBER): "CD",
    }
    rows = [
        (ruc, plate, str(day))
        for (ruc, day), plates in fleets.items()
        for plate in plates
    ]
    assert_rows(
        reports.carrier_fleet_growth(
            spark, registry("ruc placa fecha_de_corte", *rows)
        ),
        [
            ("r", MARCH, 2, 2, 0),
            ("r", JUNE, 0, 0, 2),
            ("r", SEPTEMBER, 1, 1, 0),
            ("s", JUNE, 1, 1, 0),
            ("s", SEPTEMBER, 2, 2, 1),
        ],
    )


def test_schema_drift_ignores_column_reordering(spark, tmp_path):
    moved_column = ("moved", "text", "NO")
    captured_at = datetime(2023, 2, 1)
    columns = declared(
        "db", 1, "t", moved_column, ("gone", "date", "NO"), ("id", "integer", "YES")
    )
    columns += declared(
        "db", 2, "t", ("id", "bigint", "YES"), ("new", "text", "YES"), moved_column
    )
    result_df = catalog.catalog_schema_drift(
        spark, save_tables(tmp_path, info_columns=columns * 2)
    )
    changes = [
        ("gone", "dropped", "date", "NO", None, None),
        ("id", "changed", "integer", "YES", "bigint", "YES"),
        ("new", "added", None, None, "text", "YES"),
    ]
    assert_rows(
        result_df, [("db", captured_at, "public", "t", *change) for change in changes]
    )


def test_reconciliation_compares_first_row_per_plate_with_lowest_unambiguous_id(
    spark, registry
):
    dim_rows = [
        (1, "A", None),
        (2, "B", "x"),
        (2, "B", "y"),
        (3, "B", "z"),
        (4, "D", None),
    ]
    data_dir = registry(
        "placa marca",
        *[("A", None), ("A", "later"), ("B", "x"), ("C", None), (None, "x")],
        dim_vehiculo=make_records("id_vehiculo placa marca", *dim_rows),
    )
    assert_rows(
        warehouse.reconcile_vehicles(spark, data_dir),
        [
            ("A", 10, 1, "same", []),
            ("B", 30, 3, "different", ["marca"]),
            ("C", 40, None, "only_registry", []),
            ("D", None, 4, "only_warehouse", []),
        ],
    )


def test_redelivery_changes_account_for_duplicate_rows(spark, registry):
    deliveries = {1: "AAB", 2: "ACD", 3: "DCA"}
    rows = [
        (datetime(2023, month, 1), plate)
        for month, plates in deliveries.items()
        for plate in plates
    ]
    assert_rows(
        quality.redelivery_changes(spark, registry("received_at placa", *rows)),
        [
            ("a.xlsx", datetime(2023, 2, 1), 2, 2, 2),
            ("a.xlsx", datetime(2023, 3, 1), 3, 0, 0),
        ],
    )


def test_repeated_permit_listings_produce_one_lifecycle(spark, registry):
    column_names = (
        "ruc placa fecha_resolucion fecha_de_corte vigencia_hasta motivo_habilitac"
    )
    listings = [
        (JUNE, "20250101", "later"),
        (MARCH, "88881231", "new"),
        (MARCH, "88881231", "copy"),
    ]
    rows = [("r", "A1", "20230301", str(day), *rest) for day, *rest in listings]
    assert_rows(
        history.permit_lifecycles(spark, registry(column_names, *rows)),
        [
            (
                "r",
                "A1",
                date(2023, 3, 1),
                "new",
                date(2025, 1, 1),
                True,
                MARCH,
                JUNE,
                2,
                92,
            )
        ],
    )


def test_unit_repairs_apply_only_to_unit_mismatches(spark, registry):
    data_dir = registry(
        "p_bruto largo", (18_000.0, 12.0), (18.0, 1250.0), (1e9, -300.0)
    )
    assert_rows(
        quality.unit_repairs(spark, data_dir).drop("src_file"),
        [(10, "p_bruto", 18_000.0, "kg", 18.0), (20, "largo", 1250.0, "cm", 12.5)],
    )


def test_dry_run_counts_each_rejected_row_once(spark, registry):
    columns = [
        *declared(
            "small",
            1,
            "dim_empresa",
            ("ruc", "smallint", "YES"),
            ("other", "text", "NO"),
        ),
        *declared(
            "strict",
            1,
            "dim_empresa",
            ("ruc", "numeric", "NO"),
            ("razon_social", "text", "NO"),
        ),
        *declared(
            "strict", 1, "dim_caracteristicas_tecnicas", ("alto", "bigint", "YES")
        ),
        *declared("strict", 1, "dim_combustible", ("combustible", "integer", "NO")),
        *declared("strict", 1, "DIM_TIEMPO", ("anio", "integer", "NO")),
    ]
    rows = [
        (" +32767 ", "a", 2.0),
        ("32768", "b", None),
        ("1.5", "c", None),
        ("\\N", None, None),
    ]
    data_dir = registry(
        "ruc razon_social alto", *rows, info_tables=columns, info_columns=columns
    )
    assert_rows(
        catalog.load_dry_run(spark, data_dir),
        [
            ("small", "dim_empresa", 4, 2, ["ruc"]),
            ("strict", "dim_empresa", 4, 1, ["razon_social", "ruc"]),
            ("strict", "dim_caracteristicas_tecnicas", 2, 1, ["alto"]),
            ("strict", "dim_combustible", 0, 0, []),
        ],
    )


def test_standardize_spellings_uses_most_frequent_and_is_idempotent(
    spark, registry, tmp_path
):
    rows = [
        ("a-1", "camion", "x"),
        ("A1", "CAMIÓN", None),
        ("-", "CAMIÓN", None),
        ("", None, None),
    ]
    output_dir = str(tmp_path / "out")
    result_df = identity.standardize_spellings(
        spark, registry("placa clase observaciones", *rows), output_dir
    )
    expected = [
        ("a-1", "CAMIÓN", 1),
        ("a-1", "CAMIÓN", 1),
        ("-", "CAMIÓN", 0),
        ("", None, 0),
    ]
    assert_rows(result_df.select("placa", "clase", "n_changed"), expected)
    replacements = [("placa", "A1", "a-1", 1), ("clase", "camion", "CAMIÓN", 1)]
    assert_rows(read_table(spark, output_dir, "spelling_map"), replacements)
    assert_rows(
        read_table(spark, output_dir, "registry")
        .select("row_id", "observaciones")
        .dropna(),
        [(10, "x")],
    )
    assert (
        identity.standardize_spellings(spark, output_dir)
        .where("n_changed > 0")
        .isEmpty()
    )
