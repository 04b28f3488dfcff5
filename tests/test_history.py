"""Test date intervals and snapshots on hand-written rows, focusing on boundary dates."""

from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from starloom import history
from starloom.operators.intervals import find_overlaps
from starloom.sources.tables import write_table
from tests.support import assert_rows
from tests.tables import make_registry_rows, save_tables


def january(day: int) -> date:
    return date(2023, 1, day)


def make_permit(ruc: str, first: int, last: int | None, **overrides) -> dict:
    end_date = str(january(last)) if last else "88881231"
    date_fields = {"fecha_resolucion": str(january(first)), "vigencia_hasta": end_date}
    return {"placa": "A1", "ruc": ruc, **date_fields, **overrides}


def make_listing(plate: str, cutoff_day: int, ruc: str, **overrides) -> dict:
    return {
        "placa": plate,
        "fecha_de_corte": str(january(cutoff_day)),
        "ruc": ruc,
        **overrides,
    }


@pytest.fixture
def stored(tmp_path):
    return lambda *rows: save_tables(tmp_path, registry=make_registry_rows(*rows))


def test_coverage_gaps_include_only_uncovered_days_between_permits(spark, stored):
    data_dir = stored(
        make_permit("a", 1, 10),
        make_permit("b", 2, 3),
        make_permit("a", 11, 12),
        make_permit("a", 14, None),
        make_permit("a", 20, 21),
        make_permit("a", 13, 1),
    )
    gaps_df = history.permit_coverage_gaps(spark, data_dir)
    assert_rows(gaps_df, [("A1", january(13), january(13), 1)])


def test_overlapping_permits_counts_distinct_days(spark, stored):
    data_dir = stored(
        make_permit("b", 1, 5),
        make_permit("b", 3, 6),
        make_permit("b", 10, None),
        make_permit("a", 1, 11),
        make_permit("c", 7, 9),
        make_permit("d", 21, None),
    )
    assert_rows(
        history.overlapping_permits(spark, data_dir, last=january(20)),
        [
            ("A1", "a", "b", january(1), january(11), 8),
            ("A1", "a", "c", january(7), january(9), 3),
        ],
    )


def test_daily_counts_deduplicate_plates_and_zero_fill_inactive_services(spark, stored):
    data_dir = stored(
        make_permit("a", 1, 3),
        make_permit("b", 2, 3),
        make_permit("a", 3, None, placa="B2"),
        make_permit("a", 1, None, placa="S/N"),
        make_permit("a", 9, 9, tipo_servicio="LATER"),
    )
    expected = {None: [1, 2, 1], "LATER": [0, 0, 0]}
    assert_rows(
        history.permitted_vehicles_daily(spark, data_dir, january(2), january(4)),
        [
            (january(day), service, n)
            for service, counts in expected.items()
            for day, n in enumerate(counts, 2)
        ],
    )


def test_permit_due_window_includes_both_boundary_dates(spark, stored):
    end_days = {"P1": [9], "P2": [9, 10], "P3": [15], "P4": [16], "P5": [9, None]}
    cutoff = {"fecha_de_corte": str(january(10))}
    rows = [
        make_permit("a", 1, end, placa=plate, **cutoff)
        for plate in end_days
        for end in end_days[plate]
    ]
    expiry_df = history.permit_expiry_by_carrier(spark, stored(*rows), due_days=5)
    assert_rows(expiry_df, [("a", january(10), 1, 2, 1, 1, january(10))])


def test_absence_from_snapshot_records_change_without_new_version(spark, stored):
    data_dir = stored(
        make_listing("A1", 4, "b"),
        make_listing("A1", 3, "a"),
        make_listing("A1", 3, "overruled"),
        make_listing("B2", 2, "a"),
        make_listing("A1", 1, "a"),
    )
    versions_df = history.vehicle_history(spark, data_dir).where("placa = 'A1'")
    assert_rows(
        versions_df.select("version_no", "ruc", "valid_from", "valid_to", "last_seen"),
        [
            (1, "a", january(1), january(4), january(3)),
            (2, "b", january(4), None, january(4)),
        ],
    )
    assert_rows(
        history.snapshot_changes(spark, data_dir).where("placa = 'A1'").drop("placa"),
        [
            (january(2), "removed", [], "a", None),
            (january(3), "added", [], None, "a"),
            (january(4), "changed", ["ruc"], "a", "b"),
        ],
    )


def test_holder_lookup_excludes_snapshot_on_permit_date(spark, stored):
    permit_fields = {"fecha_resolucion": str(january(5))}
    data_dir = stored(
        make_listing("A1", 1, "seller"),
        make_listing("A1", 5, "buyer", **permit_fields),
        make_listing("B2", 5, "buyer", **permit_fields),
    )
    assert_rows(
        history.holder_at_permit_date(spark, data_dir).drop("ruc", "fecha_resolucion"),
        [("A1", january(1), "seller", True), ("B2", None, None, None)],
    )


def test_find_overlaps_distributes_hot_key_across_partitions(spark, tmp_path):
    columns = {
        "placa": lit("A1"),
        "first_day": lit(january(1)),
        "last_day": lit(january(9)),
    }
    intervals_df = write_table(
        spark.range(2000, numPartitions=1).withColumns(columns), str(tmp_path), "p"
    )
    counts_df = (
        find_overlaps(intervals_df, ["placa"], "id")
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.3 * sum(partition_sizes)
