"""Predict a vehicle's class and payload from its other specifications.

Each vehicle is represented by the first row for its plate. Models train only on vehicles received
before a cutoff date. Later vehicles are marked "test" and held out for evaluation.
"""

import math
from datetime import date

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    struct,
    trim,
    upper,
    when,
    zeroifnull,
)

from starloom.functions.numbers import positive_or_null
from starloom.models.features import (
    TRAINING_END,
    feature_vector,
    repartition_deterministically,
    assign_temporal_split,
)
from starloom.operators.joins import join_lookup
from starloom.operators.numbering import add_surrogate_key
from starloom.registry.cleaning import read_registry
from starloom.registry.layout import SPECIFICATIONS
from starloom.registry.units import TONNES, normalize_measure
from starloom.registry.views import vehicles
from starloom.runtime.scratch import materialize, materialize_with_metrics

CLASS_FEATURES = ("n_ejes", *SPECIFICATIONS)
PAYLOAD_FEATURES = ("n_ejes", "n_llantas", "p_seco", "largo", "ancho", "alto")
# More classes get more bins, up to this histogram size (bins x classes) per node and feature.
TALLIES_PER_FEATURE = 1 << 18
MIN_BINS = 64
# Shrinkage prior: with this many vehicles, a make's own data weighs as much as its class estimate.
MAKE_PRIOR_VEHICLES = 10


def _materialize_fleet(
    fleet: DataFrame, label_col: str, training_end: date
) -> tuple[DataFrame, int]:
    """Materialize the vehicles with a subset column and return them with the training row count."""
    fleet, metrics = materialize_with_metrics(
        fleet.withColumn("subset", assign_temporal_split(label_col, training_end)),
        n_train=count_if(col("subset") == "train"),
    )
    return fleet, metrics["n_train"]


def classify_vehicles(raw: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Fit a decision tree on axles and specifications; return placa, subset, clase and predicted."""
    vehicles_df = vehicles(raw, ["received_at", "clase", *CLASS_FEATURES])
    fleet, n_train = _materialize_fleet(vehicles_df, "clase", training_end)
    output_cols = ["placa", "subset", "clase"]
    if n_train == 0:
        return fleet.select(*output_cols, lit(None).cast("string").alias("predicted"))
    # Fill nulls with a sentinel below all valid values so the tree can split them off.
    features = [coalesce(normalize_measure(name), lit(-1.0)) for name in CLASS_FEATURES]
    fleet = fleet.withColumn("features", feature_vector(features))
    train_df = fleet.where(col("subset") == "train")
    classes = add_surrogate_key(
        train_df.select("clase").distinct(), "label", "clase", after=-1
    )
    n_classes = classes.count()
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    examples = repartition_deterministically(
        join_lookup(train_df, classes, ["clase"], "placa"), ["placa"], n_train
    )
    model = _build_decision_tree(n_classes).fit(
        examples.withMetadata("label", label_metadata)
    )
    predictions = model.transform(fleet).select(
        *output_cols, col("prediction").cast("long").alias("label")
    )
    class_names = classes.withColumnRenamed("clase", "predicted")
    return join_lookup(predictions, class_names, ["label"], spread_by="placa").drop(
        "label"
    )


def _build_decision_tree(n_classes: int) -> DecisionTreeClassifier:
    """Build a tree with depth logarithmic in `n_classes`, since entropy favours balanced splits."""
    return DecisionTreeClassifier(
        impurity="entropy",
        maxDepth=min(30, 5 + n_classes.bit_length()),
        maxBins=max(MIN_BINS, min(4 * n_classes, TALLIES_PER_FEATURE // n_classes)),
        minInstancesPerNode=2,
        seed=0,
    )


def predict_vehicle_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's class, for imputing missing values and validating recorded ones."""
    return classify_vehicles(read_registry(spark, data_dir))


def estimate_payloads(raw: DataFrame, training_end: date = TRAINING_END) -> DataFrame:
    """Fit a power law with class and make effects; return placa, subset, carga_util and predicted.

    Gross weight is excluded: it is payload plus empty weight, and is missing whenever payload is.
    """
    vehicles_df = vehicles(
        raw, ["received_at", "clase", "marca", "carga_util", *PAYLOAD_FEATURES]
    )
    payload = positive_or_null(col("carga_util"))
    normalized_payload = normalize_measure("carga_util")
    vehicles_df = vehicles_df.withColumns(
        {
            "carga_util": payload,
            "label": _clamp_log_weight(log(coalesce(normalized_payload, payload))),
            # Downweight payloads that are implausible in any unit, so they matter only if all are.
            "weight": when(normalized_payload.isNotNull(), 1.0).otherwise(1e-6),
            "all_classes": lit(True),
            **{name: upper(trim(name)) for name in ("clase", "marca")},
            **{name: log1p(normalize_measure(name)) for name in PAYLOAD_FEATURES},
        }
    )
    fleet, n_train = _materialize_fleet(vehicles_df, "carga_util", training_end)
    output_cols = ["placa", "subset", "carga_util"]
    if n_train == 0:
        return fleet.select(*output_cols, lit(None).cast("double").alias("predicted"))
    fleet = _add_power_law_estimate(
        _add_power_law_estimate(fleet, "clase", "by_class"), "all_classes", "overall"
    )
    fleet = materialize(fleet.withColumn("estimate", coalesce("by_class", "overall")))
    residual_sum = F.sum(col("weight") * (col("label") - col("estimate")))
    make_offsets = (
        fleet.where(col("subset") == "train")
        .groupBy("clase", "marca")
        .agg((residual_sum / (F.sum("weight") + MAKE_PRIOR_VEHICLES)).alias("offset"))
    )
    predicted = F.round(
        exp(_clamp_log_weight(col("estimate") + zeroifnull("offset"))), 3
    )
    with_offsets = join_lookup(
        fleet, materialize(make_offsets), ["clase", "marca"], spread_by="placa"
    )
    return with_offsets.select(*output_cols, predicted.alias("predicted"))


def _add_power_law_estimate(
    fleet: DataFrame, group_col: str, output_col: str
) -> DataFrame:
    """Add a log payload estimate: the group mean plus a regression on group-centred features.

    Coefficients are shared and group means are joined, so any number of groups is supported. The
    estimate is null where the group is null or has no training rows.
    """
    is_training_row = (col("subset") == "train") & isnotnull(group_col)
    group_means = (
        fleet.where(is_training_row)
        .groupBy(group_col)
        .agg(
            (F.sum(col("weight") * col("label")) / F.sum("weight")).alias("level"),
            struct(*[avg(name).alias(name) for name in PAYLOAD_FEATURES]).alias(
                "usual"
            ),
        )
    )
    deviations = [
        zeroifnull(col(name) - col("usual")[name]) for name in PAYLOAD_FEATURES
    ]
    centred = join_lookup(
        fleet, materialize(group_means), [group_col], spread_by="placa"
    ).withColumns(
        {"features": feature_vector(deviations), "excess": col("label") - col("level")}
    )
    regression = LinearRegression(
        labelCol="excess", weightCol="weight", solver="normal", regParam=0.001
    )
    predictions = regression.fit(centred.where(is_training_row)).transform(centred)
    return predictions.select(
        *fleet.columns, (col("level") + col("prediction")).alias(output_col)
    )


def _clamp_log_weight(log_weight: Column) -> Column:
    lower_bound = math.log(TONNES.lowest)
    upper_bound = math.log(TONNES.highest)
    return least(greatest(log_weight, lit(lower_bound)), lit(upper_bound))


def predict_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each vehicle's payload in tonnes, for imputing missing values."""
    return estimate_payloads(read_registry(spark, data_dir))
