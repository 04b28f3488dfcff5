import pytest

from starloom.cli import EXIT_INCOMPLETE, EXIT_OK, find_jobs, main
from starloom.registry.layout import FACT
from starloom.sources.tables import read_table
from tests.workbook_files import build_registry_workbook


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.xlsx").write_bytes(
        build_registry_workbook({"PLACA": "A1", "COMBUSTIBLE": "GNV"})
    )
    return folder


def test_load_workbooks_requires_existing_warehouse(spark, landing, tmp_path):
    target = str(tmp_path / "warehouse")
    load_args = ["load-workbooks", "--input", str(landing), "--target", target]
    assert main(load_args) == EXIT_INCOMPLETE
    assert main(["create-warehouse", "--target", target]) == EXIT_OK
    assert main(load_args) == EXIT_OK
    assert read_table(spark, target, FACT).count() == 1


def test_list_schema_writes_listings(spark, small_dir, tmp_path):
    assert (
        main(["list-schema", "--source", small_dir, "--output", str(tmp_path)])
        == EXIT_OK
    )
    assert any(tmp_path.glob("listings/table_catalog=*/part-*"))


def test_run_writes_job_result_alongside_output_tables(spark, small_dir, tmp_path):
    assert (
        main(
            ["run", "orders_to_star", "--tables", small_dir, "--output", str(tmp_path)]
        )
        == 0
    )
    tables = {path.stem for path in tmp_path.iterdir()}
    assert tables == {
        "dim_customer",
        "dim_state",
        "dim_day",
        "fact_orders",
        "orders_to_star",
    }


def test_jobs_command_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == EXIT_OK
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(find_jobs())
    assert all(line.endswith(".") for line in lines)
