"""Test model accuracy on held-out data, reproducibility, and edge-case or minimal input."""

import random
import shutil
from collections import defaultdict
from datetime import datetime
from string import ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom import models
from starloom.models.exits import predict_exit_risks
from starloom.models.imputation import classify_vehicles, estimate_payloads
from starloom.models.star_advisor import measure_dependencies, propose_star
from starloom.plans.build import build_star
from starloom.registry.cleaning import read_clean, read_registry
from starloom.registry.layout import MEASURES
from starloom.sources.tables import create_small_df, write_table
from tests.support import assert_rows, rows_of, run_sql
from tests.tables import make_registry_rows, save_tables

FIRST_ROW_PER_PLATE_SQL = """
SELECT * FROM registry WHERE placa IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY placa ORDER BY row_id) = 1
"""


def get_train_test_subsets(df):
    pdf = df.toPandas()
    return pdf[pdf.subset == "train"], pdf[pdf.subset == "test"]


def test_class_model_outperforms_majority_baseline(spark, medium_dir):
    train, test = get_train_test_subsets(
        models.predict_vehicle_class(spark, medium_dir)
    )
    assert min(len(train), len(test)) >= 100
    assert set(test.predicted) <= set(train.clase)
    assert (test.predicted != test.clase).sum() <= (
        test.clase != train.clase.mode()[0]
    ).sum() / 4


def test_payload_model_outperforms_median_baseline(spark, medium_dir):
    train, test = get_train_test_subsets(models.predict_payload(spark, medium_dir))
    baseline_error = (test.carga_util - train.carga_util.median()).abs().median()
    assert (test.carga_util - test.predicted).abs().median() <= baseline_error / 4


def test_models_handle_hundreds_of_classes(spark, tmp_path):
    # Generate synthetic classes, each with a distinct length and payload.
    rng, rows = random.Random(1), []
    payloads = [rng.uniform(1, 40) for _ in range(250)]
    for i in range(2500):
        class_id, year = i % 250, 2023 + i // 2000
        class_fields = {
            "clase": f"K{class_id}",
            "largo": 3 + class_id / 10,
            "carga_util": payloads[class_id],
        }
        record_fields = {"placa": f"P{i}", "received_at": datetime(year, 6, 1)}
        rows.append({**class_fields, **record_fields, "alto": rng.uniform(2, 4)})
    data_dir = save_tables(tmp_path, registry=make_registry_rows(*rows))

    _, test = get_train_test_subsets(models.predict_vehicle_class(spark, data_dir))
    assert len(test) == 500 and (test.predicted != test.clase).sum() <= 25
    _, test = get_train_test_subsets(models.predict_payload(spark, data_dir))
    assert (test.carga_util - test.predicted).abs().max() < 0.1


def test_payload_model_uses_vehicle_make(spark, tmp_path):
    labeled = [
        {"marca": make, "carga_util": tonnes}
        for make, tonnes in (("x", 5.0), ("y", 20.0))
    ]
    indexed_fields = enumerate(
        [*labeled * 300, {"marca": "X"}, {"marca": "y", "clase": "new"}, {"marca": "y"}]
    )
    rows = [{"placa": f"P{i}", "clase": "N3", **fields} for i, fields in indexed_fields]
    result_df = models.predict_payload(
        spark, save_tables(tmp_path, registry=make_registry_rows(*rows))
    )
    imputed = dict(
        result_df.where("subset = 'unknown'").select("placa", "predicted").collect()
    )
    assert imputed == pytest.approx({"P600": 5, "P601": 10, "P602": 20}, rel=0.05)


def test_exit_model_meets_minimum_auc(spark, medium_dir):
    _, test = get_train_test_subsets(models.predict_vehicle_exit(spark, medium_dir))
    exited = test.exited.astype(bool)
    u_statistic = test.risk.rank()[exited].sum() - exited.sum() * (exited.sum() + 1) / 2
    assert exited.sum() >= 50
    assert u_statistic / exited.sum() / (~exited).sum() >= 0.62


@pytest.mark.parametrize(
    ("model", "label", "other"),
    [(classify_vehicles, "clase", "OTHER"), (estimate_payloads, "carga_util", 99.0)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_dir, model, label, other
):
    raw_df = read_registry(spark, small_dir)
    is_held_out = F.year("received_at") >= 2024
    relabeled_df = raw_df.withColumn(
        label, when(is_held_out, other).otherwise(col(label))
    )
    expected = rows_of(model(raw_df).select("placa", "predicted"))
    assert_rows(model(relabeled_df).select("placa", "predicted"), expected)


def test_exit_risk_is_independent_of_next_snapshot(spark, small_dir):
    clean_df = read_clean(spark, small_dir)
    filtered_df = clean_df.where("fecha_corte < '2024-12-31' OR placa < 'M'")
    risk_dfs = [
        predict_exit_risks(df).where("subset = 'test'").drop("exited")
        for df in (clean_df, filtered_df)
    ]
    assert_rows(risk_dfs[0], rows_of(risk_dfs[1]))


def test_exit_labels_are_derived_from_next_snapshot_only(spark, tmp_path):
    cutoffs = {
        "A": ["20230331", "20230930"],
        "B": ["20230331", "20230630", "20230630", "junk"],
    }
    rows = [
        {"placa": plate, "fecha_de_corte": day}
        for plate in cutoffs
        for day in cutoffs[plate]
    ]
    result_df = models.predict_vehicle_exit(
        spark, save_tables(tmp_path, registry=make_registry_rows(*rows))
    )
    assert_rows(
        result_df.select("placa", "subset", "exited"),
        [
            ("A", "train", True),
            ("A", "score", None),
            ("B", "train", False),
            ("B", "test", True),
        ],
    )


def test_segments_are_compact_and_report_distance_to_centroid(spark, medium_dir):
    measures = (
        run_sql(FIRST_ROW_PER_PLATE_SQL, medium_dir)
        .to_pandas()
        .set_index("placa")[list(MEASURES)]
    )
    log_measures = np.log(
        measures[((measures > 0) & np.isfinite(measures)).all(axis=1)]
    ).sort_index()
    features = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    actual = models.specification_segments(spark, medium_dir).toPandas()
    actual = actual.set_index("placa").sort_index()
    assert actual.index.equals(features.index)

    centroids = features.groupby(actual.segment).mean()
    assert list(centroids.index) == list(range(1, 9))
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert np.allclose(
        actual.distance, distances[range(len(actual)), actual.segment - 1]
    )
    assert (distances.argmin(axis=1) + 1 == actual.segment).mean() >= 0.98
    assert (actual.distance**2).sum() <= 0.25 * (features**2).to_numpy().sum()


@pytest.fixture(scope="module")
def reshuffled_dir(spark, medium_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("reshuffled")
    raw_df = (
        read_registry(spark, medium_dir)
        .repartition(5, "marca")
        .sortWithinPartitions("n_motor")
    )
    write_table(raw_df, str(output_dir), "registry")
    shutil.copy(f"{medium_dir}/dim_empresa.parquet", output_dir)
    return str(output_dir)


@pytest.mark.parametrize("name", models.__all__)
def test_model_is_independent_of_file_layout_and_query_plan(
    spark, medium_dir, reshuffled_dir, request, name
):
    expected = rows_of(getattr(models, name)(spark, medium_dir))
    request.getfixturevalue("as_if_large")
    assert_rows(getattr(models, name)(spark, reshuffled_dir), expected)


@pytest.fixture
def single_dir(tmp_path):
    row = {
        "placa": "A1",
        "clase": "",
        "fecha_de_corte": "20230331",
        "anio_fab": 0.5,
        "n_ejes": 0.5,
    }
    return save_tables(
        tmp_path, registry=make_registry_rows(row | dict.fromkeys(MEASURES, 1e300))
    )


@pytest.mark.parametrize("folder", ["odd_dir", "single_dir"])
def test_models_return_valid_predictions_on_edge_cases(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    n_vehicles = run_sql(FIRST_ROW_PER_PLATE_SQL, data_dir).num_rows
    classes_df = models.predict_vehicle_class(spark, data_dir)
    assert classes_df.dropna(subset="predicted").count() == n_vehicles
    payloads_df = models.predict_payload(spark, data_dir)
    assert payloads_df.where("predicted > 0 AND predicted < 1000").count() == n_vehicles
    assert (
        models.predict_vehicle_exit(spark, data_dir).toPandas().risk.between(0, 1).all()
    )
    assert np.isfinite(
        models.specification_segments(spark, data_dir).toPandas().distance
    ).all()
    assert (
        models.company_match_model(spark, data_dir)
        .toPandas()
        .confidence.between(0.5, 1)
        .all()
    )
    assert models.suggest_star_layout(spark, data_dir).count() == 23


def test_predictions_are_null_without_training_data(spark, tmp_path):
    row = {
        "placa": "A1",
        "clase": "X",
        "carga_util": 1.0,
        "received_at": datetime(2024, 1, 1),
    }
    rows = make_registry_rows(row, {"placa": "B1", "carga_util": 0.0})
    data_dir = save_tables(tmp_path, registry=rows)
    unlabeled = ("B1", "unknown", None, None)
    assert_rows(
        models.predict_vehicle_class(spark, data_dir),
        [("A1", "test", "X", None), unlabeled],
    )
    assert_rows(
        models.predict_payload(spark, data_dir), [("A1", "test", 1.0, None), unlabeled]
    )


def test_company_matching_merges_duplicates_but_not_trading_partners(spark, tmp_path):
    # Generate synthetic companies with data entry errors and vehicle transfers.
    rng, rows, company_ids = random.Random(2), [], {}
    for company_id in range(150):
        ruc = str(rng.randrange(10**10, 10**11))
        name = "".join(rng.choices(ascii_uppercase, k=12))
        variants = [
            (ruc, name.lower()),
            (ruc, name[1:]),
            (ruc, name[::-1]),
            (f"0{ruc} ", name),
        ]
        variant = variants[company_id % len(variants)]
        plates = [f"P1-{company_id}-{n}" for n in range(5)] + [
            f"P1-{(company_id + 1) % 150}-0"
        ]
        rows += [{"ruc": ruc, "razon_social": name, "placa": plate} for plate in plates]
        rows += [{"ruc": variant[0], "razon_social": variant[1], "placa": plates[2]}]
        company_ids |= {(ruc, name): company_id, variant: company_id}
    ruc, name = rows[0]["ruc"], rows[0]["razon_social"] + "."
    dim_rows = [{"id_empresa": 7, "ruc": ruc, "razon_social": name}]
    company_ids[ruc, name] = 0

    data_dir = save_tables(
        tmp_path, registry=make_registry_rows(*rows), dim_empresa=dim_rows
    )
    merges = models.company_match_model(spark, data_dir).collect()
    matched_pairs = {
        (
            company_ids[merge.ruc, merge.razon_social],
            company_ids[merge.into_ruc, merge.into_razon_social],
        )
        for merge in merges
    }
    assert matched_pairs == {(company_id, company_id) for company_id in range(150)}
    assert [merge.into_ruc for merge in merges if merge.id_empresa == 7] == [ruc]


def test_shared_vehicle_count_includes_vehicles_also_held_by_larger_company(
    spark, tmp_path
):
    fleets = {
        ("11", "ACME"): range(6),
        ("11", "acme"): range(2, 9),
        ("99", "DEALER"): range(40),
    }
    rows = [
        {"ruc": ruc, "razon_social": name, "placa": f"P1-{plate}"}
        for (ruc, name), plates in fleets.items()
        for plate in plates
    ]
    result_df = models.company_match_model(
        spark, save_tables(tmp_path, registry=make_registry_rows(*rows))
    )
    assert_rows(result_df.where("into_ruc = '11'").select("n_shared_vehicles"), [(4,)])


def test_shared_vehicle_count_matches_fleet_intersection(spark, medium_dir):
    fleets = defaultdict(set)
    query = "SELECT ruc, razon_social, placa FROM registry WHERE regexp_matches(placa, '[1-9]')"
    for ruc, name, plate in rows_of(run_sql(query, medium_dir)):
        fleets[ruc, name].add(plate)
    merges = models.company_match_model(spark, medium_dir).collect()
    assert len(merges) > 100
    for merge in merges:
        source_plates = fleets[merge.ruc, merge.razon_social]
        shared_plates = source_plates & fleets[merge.into_ruc, merge.into_razon_social]
        assert merge.n_shared_vehicles == len(shared_plates)


def test_known_star_schema_is_inferred_from_noisy_data_and_builds(spark):
    rng, sales = random.Random(4), []
    for receipt in range(4000):
        shop, item = rng.randrange(60), rng.randrange(400)
        town = rng.choice([None] * 20 + ["slip"] + [f"town {shop % 7}"] * 2000)
        payment = rng.choice(["cash", "card"])
        sales.append(
            (f"r{receipt}", shop, town, item, item % 50 / 2, payment, rng.random())
        )
    sales_df = create_small_df(
        spark,
        sales,
        "receipt string, shop int, town string, item int, price double, payment string, tip double",
    )

    star = propose_star(measure_dependencies(sales_df))
    layout = {d.keys: d.attributes for d in star.dimensions}
    assert layout == {("shop",): ("town",), ("item",): ("price",), ("payment",): ()}
    assert star.fact_columns == ("id_shop", "id_item", "id_payment", "receipt", "tip")
    assert build_star(sales_df, star, "receipt")["dim_shop"].count() == 60
