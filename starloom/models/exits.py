"""Predict which vehicles will leave the registry."""

from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    exp,
    isnull,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from starloom.functions.numbers import is_invalid_integer
from starloom.models.features import (
    feature_vector,
    indicator,
    repartition_deterministically,
)
from starloom.operators.joins import join_lookup
from starloom.operators.snapshots import build_snapshot_calendar
from starloom.registry.cleaning import clean, read_registry
from starloom.registry.layout import ROW_ID
from starloom.registry.views import LISTING_KEYS, get_listings, vehicle_age
from starloom.runtime.scratch import materialize, materialize_with_metrics

# Bucket edges for days until permit expiry. Most vehicles exit around the expiry date.
DAYS_LEFT_EDGES = (-365, -183, -92, 0, 46, 92, 183, 365)
FEATURES = ("age", "days_left_band", "is_newcomer", "is_mistyped")
# A plate in any other format is usually a typo that does not recur in the next snapshot.
STANDARD_PLATE_PATTERN = r"\A[A-Z0-9]+-[A-Z0-9]+\z"


def build_labelled_listings(df: DataFrame) -> DataFrame:
    """Return subset, exited and point-in-time `FEATURES` for each plate and snapshot date.

    The subset is "score" for the latest snapshot, "test" for the previous one, otherwise "train".
    """
    plate_window = Window.partitionBy("placa").orderBy("fecha_corte")
    has_exited = (
        ~lead("fecha_corte").over(plate_window).eqNullSafe(col("next_snapshot"))
    )
    later_snapshots = col("last_snapshot_no") - col("snapshot_no")
    subset = when(later_snapshots == 0, "score").when(later_snapshots == 1, "test")
    days_left = datediff("vigencia_hasta", "fecha_corte")
    buckets = [
        when((days_left >= low) & (days_left < high), low)
        for low, high in pairwise(DAYS_LEFT_EDGES)
    ]
    is_new_vehicle = lag("fecha_corte").over(plate_window).isNull() & (
        col("snapshot_no") > 0
    )
    listings = get_listings(df, ["anio_fab", "vigencia_hasta"])
    calendar = build_snapshot_calendar(df.dropna(subset="placa"), "fecha_corte")
    return join_lookup(listings, calendar, ["fecha_corte"]).select(
        *LISTING_KEYS,
        subset.otherwise("train").alias("subset"),
        when(later_snapshots > 0, has_exited).alias("exited"),
        vehicle_age().alias("age"),
        coalesce(*buckets).alias("days_left_band"),
        is_new_vehicle.alias("is_newcomer"),
        (~col("placa").rlike(STANDARD_PLATE_PATTERN)).alias("is_mistyped"),
    )


def _regression_terms() -> list[Column]:
    return [
        zeroifnull("age").cast("double"),
        indicator(isnull("age")),
        indicator(col("is_newcomer")),
        indicator(col("is_mistyped")),
        *[indicator(col("days_left_band") == low) for low in DAYS_LEFT_EDGES[:-1]],
    ]


def predict_exit_risks(df: DataFrame) -> DataFrame:
    """Fit a logistic regression and return placa, fecha_corte, subset, exited and risk.

    The features have low cardinality, so listings are pre-aggregated by feature values and label
    in one pass, and the training iterations read only those counts.
    """
    listings = materialize(build_labelled_listings(df))
    output_cols = [*LISTING_KEYS, "subset", "exited"]
    examples, metrics = materialize_with_metrics(
        listings.where(col("subset") == "train").groupBy(*FEATURES, "exited").count(),
        n_examples=count("*"),
        n_rows=zeroifnull(F.sum("count")),
        n_exits=zeroifnull(F.sum(when(col("exited"), col("count")))),
    )
    if metrics["n_exits"] in (0, metrics["n_rows"]):
        base_rate = (metrics["n_exits"] + 1) / (metrics["n_rows"] + 2)
        return listings.select(*output_cols, lit(base_rate).alias("risk"))
    examples = repartition_deterministically(
        examples, [*FEATURES, "exited"], metrics["n_examples"]
    ).withColumns(
        {
            "features": feature_vector(_regression_terms()),
            "label": indicator(col("exited")),
        }
    )
    model = LogisticRegression(weightCol="count", regParam=0.001, maxIter=50).fit(
        examples
    )
    coefficients = model.coefficients.toArray().tolist()
    log_odds = model.intercept + sum(
        coef * term for coef, term in zip(coefficients, _regression_terms())
    )
    return listings.select(
        *output_cols, F.round(1 / (1 + exp(-log_odds)), 6).alias("risk")
    )


def predict_vehicle_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listed vehicle is absent from the next snapshot."""
    year = col("anio_fab")
    valid_year = when(~is_invalid_integer(year, "double"), year)
    raw = read_registry(spark, data_dir).withColumn("anio_fab", valid_year)
    return predict_exit_risks(
        clean(raw, ROW_ID, *LISTING_KEYS, "anio_fab", "vigencia_hasta")
    )
