"""Tests for the star schema built from seven hand-written rows, and its pre-write validation."""

import csv
from datetime import date

import pytest
from pyspark.errors import PySparkException

from starloom.operators.columns import MissingColumnsError
from starloom.plans.layout import Dimension, Star
from starloom.registry import clean_registry, registry_to_star, vehicle_dimension
from starloom.registry.cleaning import NotWholeNumberError, read_clean, read_registry
from starloom.registry.layout import (
    FACT,
    INTEGER_COLUMNS,
    MEASURES,
    SHEET_COLUMNS,
    SPECIFICATION,
    SPECIFICATIONS,
    STAR,
    warehouse_schemas,
)
from starloom.registry.star import build_registry_star
from starloom.sources.tables import read_tables
from tests.support import assert_rows
from tests.tables import make_registry_rows, save_tables

# The companies, tax IDs and plates are synthetic test data.
REGISTRY_CSV = """\
209,SUR,Z9,2015,CH1,,VOLVO,CARGA,TRACTO,DIESEL,20230115,20280115,20241231,ALTA,3,2,10,18,8,26,7,2,3
201,ANDES,A1,2018,CH2,,RANDON,CARGA,SEMI,,20230301,88881231,20241231,ALTA,3,,12,30,7,37,13,2,4
201,ANDES,Z9,2016,CH1,M1,SCANIA,CARGA,TRACTO,GNV,20230301,,20241231,TRASPASO,3,2,10,18,8,26,7,2,3
201,ANDES SAC,B2,,CH3,,RANDON,CARGA,SEMI,,20230230,20280115,20240630,,3,,12,30,7,37,13,2,4
205,,,2020,CH4,M4,HINO,PROPIO,CAMION,diesel,20240229,20290228,,ALTA,2,3,6,5,3.5,8.5,6,2.25,2.75
205,,,2021,CH5,M5,ISUZU,PROPIO,CAMION,DIESEL,20240229,20290228,,ALTA,2,3,6,5,3.5,8.5,6,2.25,2.75
209,SUR,Z9,2015,CH1,,VOLVO,CARGA,TRACTO,DIESEL,20230115,20280115,20241231,ALTA,3,2,10,18,8,26,7,2,3
"""
EXPECTED_TABLES = {
    "dim_empresa": [
        (1, "209", "SUR"),
        (2, "201", "ANDES"),
        (3, "201", "ANDES SAC"),
        (4, "205", None),
    ],
    "dim_vehiculo": [
        (1, "Z9", 2015, "CH1", None, "VOLVO", "CARGA", "TRACTO"),
        (2, "A1", 2018, "CH2", None, "RANDON", "CARGA", "SEMI"),
        (3, "B2", None, "CH3", None, "RANDON", "CARGA", "SEMI"),
        (4, None, 2020, "CH4", "M4", "HINO", "PROPIO", "CAMION"),
    ],
    "dim_caracteristicas_tecnicas": [
        (1, 2, 10, 18.0, 8.0, 26.0, 7.0, 2.0, 3.0),
        (2, None, 12, 30.0, 7.0, 37.0, 13.0, 2.0, 4.0),
        (3, 3, 6, 5.0, 3.5, 8.5, 6.0, 2.25, 2.75),
    ],
    "dim_combustible": [(1, "DIESEL"), (2, "GNV"), (3, "diesel")],
    "dim_tiempo": [
        (1, date(2023, 1, 15), date(2028, 1, 15), date(2024, 12, 31), 2024, 12),
        (2, date(2023, 3, 1), None, date(2024, 12, 31), 2024, 12),
        (3, None, date(2028, 1, 15), date(2024, 6, 30), 2024, 6),
        (4, date(2024, 2, 29), date(2029, 2, 28), None, None, None),
    ],
    "hecho_vehiculo_carga": [
        (1, 1, 1, 1, 1, "ALTA"),
        (2, 2, 2, 2, None, "ALTA"),
        (2, 2, 1, 1, 2, "TRASPASO"),
        (3, 3, 3, 2, None, None),
        (4, 4, 4, 3, 3, "ALTA"),
        (4, 4, 4, 3, 1, "ALTA"),
        (1, 1, 1, 1, 1, "ALTA"),
    ],
}


def parse_column_value(name: str, text: str):
    return float(text) if name in (*INTEGER_COLUMNS, *MEASURES) else text


@pytest.fixture(scope="module")
def sheet_dir(tmp_path_factory):
    reader = csv.DictReader(REGISTRY_CSV.splitlines(), SHEET_COLUMNS)
    rows = [
        {name: parse_column_value(name, text) for name, text in row.items() if text}
        for row in reader
    ]
    return save_tables(
        tmp_path_factory.mktemp("sheet"), registry=make_registry_rows(*rows)[::-1]
    )


def test_writes_expected_fact_and_dimension_tables(spark, sheet_dir, tmp_path, caplog):
    assert registry_to_star(spark, sheet_dir, str(tmp_path)).count() == 7
    for name, stored_df in read_tables(spark, str(tmp_path), STAR.table_names).items():
        assert stored_df.schema == warehouse_schemas()[name]
        assert_rows(stored_df, EXPECTED_TABLES[name])
    assert "id_combustible is null in 2 rows" in caplog.text
    assert "permiso_oper is null in 1 rows" in caplog.text


def test_surrogate_keys_are_independent_of_partitioning(spark, sheet_dir, as_if_large):
    for name, df in build_registry_star(
        read_registry(spark, sheet_dir).repartition(5)
    ).items():
        assert_rows(df, EXPECTED_TABLES[name])


def test_missing_specification_columns_are_omitted_from_dimension(
    spark, sheet_dir, caplog
):
    missing_columns = [name for name in SPECIFICATIONS if name != "ancho"]
    tables = build_registry_star(
        read_registry(spark, sheet_dir).drop("n_ejes", *missing_columns)
    )
    assert_rows(tables[SPECIFICATION.name], [(1, 2.0), (2, 2.25)])
    assert tables[FACT].count() == 7
    assert ", ".join(missing_columns) in caplog.text


def test_error_lists_all_missing_required_columns(spark, sheet_dir):
    raw_df = read_registry(spark, sheet_dir).drop(
        "placa", "motivo_habilitac", *SPECIFICATIONS
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        build_registry_star(raw_df)
    assert exc_info.value.names == ("placa", *SPECIFICATIONS, "permiso_oper")


def test_non_integer_value_fails_job_before_writing(spark, tmp_path):
    rows = make_registry_rows(
        {"placa": "A1"}, {"placa": "A1", "n_ejes": 2.5, "anio_fab": 0.5}
    )
    data_dir = save_tables(tmp_path / "input", registry=rows)
    with pytest.raises(NotWholeNumberError, match="anio_fab.*n_ejes"):
        registry_to_star(spark, data_dir, str(tmp_path / "star"))
    assert not (tmp_path / "star").exists()
    with pytest.raises(NotWholeNumberError, match="anio_fab.*n_ejes"):
        clean_registry(spark, data_dir)


@pytest.mark.parametrize("job", [read_clean, vehicle_dimension])
def test_non_integer_value_in_any_row_raises_instead_of_rounding(spark, tmp_path, job):
    rows = make_registry_rows(
        {"placa": "A1", "anio_fab": 2020.0}, {"placa": "A1", "anio_fab": 2020.5}
    )
    with pytest.raises(PySparkException, match="anio_fab is not a whole number"):
        job(spark, save_tables(tmp_path, registry=rows)).collect()


def test_star_schema_rejects_unreferenced_dimensions():
    with pytest.raises(ValueError, match="id_shop"):
        Star((Dimension("dim_shop", "id_shop", ("shop",)),), "sales", ("amount",))
