"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from the labelled data, so it covers the same languages. Computing features
on the documents that the lexicon was learned from would leak their labels and overfit the trees.
The sample is therefore split into folds, and each fold's features use an out-of-fold lexicon.
The trees are trained on all folds but one, which is held out for calibration.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    inline,
    lit,
    log,
    row_number,
    when,
    xxhash64,
)

from starloom.llm.execution import (
    make_arrow_udf,
    sanitise_text,
    materialize_with_cleanup,
)
from starloom.llm.rows import bounded_sample, select_texts_by_id, join_sample_texts
from starloom.llm.toxicity_features import (
    EVIDENCE_TIERS,
    MAX_MENTIONS,
    Featuriser,
    term_mentions,
)
from starloom.operators.columns import union_all
from starloom.runtime.parallel import map_in_parallel
from starloom.runtime.scratch import scratch_scope
from starloom.sources.tables import create_small_df

N_FOLDS, CALIBRATION_FOLD = 4, 3
FOLDS = range(N_FOLDS)
# A term is toxic if at least this fraction of its mentions are in toxic texts.
MIN_PRECISION = 0.6
MIN_LEAF_SIZE = 8
ROWS_PER_TRAINING_TASK = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Without trees, every score is `base_rate`, the sample's toxic fraction."""

    base_rate: float
    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and `score`, the probability that the whole text is toxic, for every row.

        Null texts are scored as empty strings. Does not trigger a shuffle.
        """
        if self.trees is None:
            return docs.select("doc_id", lit(self.base_rate).alias("score"))
        features_df = docs.select("doc_id", _features(docs, self.lexicon))
        scored = self.calibration.transform(_with_raw_score(self.trees, features_df))
        return scored.select("doc_id", "score")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 12_000,
    lexicon_size: int = 20_000,
    n_trees: int = 25,
) -> ToxicityModel:
    """Fit a model on at most `sample_size` documents that `labels` marks as `toxic` 0 or 1.

    The lexicon holds the top `lexicon_size` terms by evidence. Other label values and null ids are
    ignored. Duplicate ids or texts count once, as toxic if any of their labels is toxic. Unless
    both classes are present, every score is the sample's toxic fraction, or 0 if it is empty.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        sample = materialize_with_cleanup(
            _sample_stratified_folds(docs, labels, sample_size)
        )
        n_texts, n_toxic = sample.agg(F.count("*"), count_if(col("toxic") == 1)).first()
        base_rate = n_toxic / max(1, n_texts)
        if n_toxic in (0, n_texts):
            return ToxicityModel(base_rate, {})
        term_counts = materialize_with_cleanup(_count_terms(sample))
        *fold_lexicons, lexicon = map_in_parallel(
            spark,
            lambda fold: _lexicon(term_counts, fold, base_rate, lexicon_size),
            [*FOLDS, None],
        )
        features_df = union_all(
            sample.where(col("fold") == fold).withColumn(
                "features", _features(sample, fold_lexicon)
            )
            for fold, fold_lexicon in enumerate(fold_lexicons)
        )
        features_df = materialize_with_cleanup(features_df.drop("text")).coalesce(
            1 + n_texts // ROWS_PER_TRAINING_TASK
        )
        is_calibration = col("fold") == CALIBRATION_FOLD
        classifier = _build_gbt_classifier(n_trees, min(n_toxic, n_texts - n_toxic))
        trees = classifier.fit(
            features_df.where(~is_calibration).sortWithinPartitions("doc_id")
        )
        calibration = _fit_calibration(
            _with_raw_score(trees, features_df.where(is_calibration))
        )
        return ToxicityModel(base_rate, lexicon, trees, calibration)


def _build_gbt_classifier(n_trees: int, minority_class_size: int) -> GBTClassifier:
    """Build a GBT with a minimum leaf size to resist label noise, capped by minority class size."""
    leaf_size = min(MIN_LEAF_SIZE, 1 + minority_class_size // 5)
    return GBTClassifier(
        labelCol="toxic",
        maxIter=n_trees,
        maxDepth=3,
        maxBins=128,
        minInstancesPerNode=leaf_size,
        stepSize=0.2,
        seed=0,
    )


def _sample_stratified_folds(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample and deduplicate labelled texts, then assign them to folds stratified by class."""
    texts = select_texts_by_id(docs)
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .where(col("toxic").isin(0, 1))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    rank_in_class = row_number().over(
        Window.partitionBy("toxic").orderBy(xxhash64("doc_id"))
    )
    sample = (
        join_sample_texts(
            texts,
            bounded_sample(
                materialize_with_cleanup(valid_labels), "doc_id", sample_size
            ),
        )
        .groupBy(xxhash64(sanitise_text("text")))
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .select("doc_id", "toxic", ((rank_in_class - 1) % N_FOLDS).alias("fold"))
    )
    return join_sample_texts(texts, sample)


def _count_terms(sample: DataFrame) -> DataFrame:
    """Count total and toxic mentions per fold for terms that recur across toxic texts."""
    result_type = "array<struct<term: string, mentions: long>>"
    terms = make_arrow_udf(sample.sparkSession, term_mentions, result_type)(
        sanitise_text("text")
    )
    aggregations = []
    for fold in FOLDS:
        fold_mentions = when(col("fold") == fold, col("mentions")).otherwise(0)
        aggregations.append(F.sum(fold_mentions).alias(f"all_{fold}"))
        aggregations.append(F.sum(fold_mentions * col("toxic")).alias(f"toxic_{fold}"))
    return (
        sample.select("fold", "toxic", inline(terms))
        .groupBy("term")
        .agg(*aggregations)
        .where(sum(col(f"toxic_{fold}") for fold in FOLDS) > MAX_MENTIONS)
    )


def _lexicon(
    term_counts: DataFrame, held_out_fold: int | None, base_rate: float, size: int
) -> dict:
    """Map top terms to their evidence: the log-likelihood ratio of their toxic rate vs. the base rate."""
    n_all, n_toxic = (
        sum(col(f"{prefix}_{fold}") for fold in FOLDS if fold != held_out_fold)
        for prefix in ("all", "toxic")
    )

    def log_likelihood_ratio(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (n_all * rate))).otherwise(0.0)

    evidence = log_likelihood_ratio(n_toxic, base_rate) + log_likelihood_ratio(
        n_all - n_toxic, 1 - base_rate
    )
    ranked_terms = (
        term_counts.where(n_toxic > max(MIN_PRECISION, base_rate) * n_all)
        .select("term", evidence.alias("evidence"))
        .where(col("evidence") >= EVIDENCE_TIERS[0])
        .orderBy(desc("evidence"), "term")
    )
    return dict(ranked_terms.take(size))


def _features(docs: DataFrame, lexicon: Mapping[str, float]) -> Column:
    features_udf = make_arrow_udf(
        docs.sparkSession, Featuriser(lexicon).features, "array<double>"
    )
    return array_to_vector(features_udf(sanitise_text("text"))).alias("features")


def _with_raw_score(trees: GBTClassificationModel, features_df: DataFrame) -> DataFrame:
    raw_score = vector_to_array(col("probability"))[1].alias("raw_score")
    return trees.transform(features_df).select(
        *features_df.drop("features").columns, raw_score
    )


def _fit_calibration(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression, adding endpoints so a single-class fold cannot flatten it."""
    endpoints = create_small_df(
        holdout_df.sparkSession, [(0.0, 0), (1.0, 1)], "raw_score double, toxic int"
    )
    regression = IsotonicRegression(
        featuresCol="raw_score", labelCol="toxic", predictionCol="score"
    )
    return regression.fit(holdout_df.select("raw_score", "toxic").union(endpoints))
