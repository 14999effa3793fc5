"""Logistic regression, random forest and boosted rain classifiers, fitted on all training rows."""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, exp, lit, xxhash64

from garoa.functions.weather import RAIN_THRESHOLD
from garoa.models import binned_trees, newton
from garoa.models.preparation import FeatureStatistics, TrainingSet
from garoa.models.saved_trees import to_mllib_model
from garoa.operators.metrics import with_decision
from garoa.operators.ordering import rank_report
from garoa.schemas import DOUBLE, LABEL, TEXT, build_schema
from garoa.session import materialize, run_concurrently, create_small_df

SEED = 42
LOGISTIC_SETTINGS = {"maxIter": 1000, "tol": 1e-7}
FOREST_SETTINGS = {"numTrees": 150, "maxDepth": 6, "minInstancesPerNode": 4}
BOOSTING_SETTINGS = {"maxIter": 120, "maxDepth": 4, "stepSize": 0.04}
TOP_FEATURES = 15

# MLlib's trainers need a few hundred bytes per row. Above this row count, use ``binned_trees``.
_MLLIB_TREE_ROWS = 1_000_000
# Likewise, above this row count, fit logistic regression with ``newton``.
_MLLIB_LOGISTIC_ROWS = 1_000_000
# (min, max) rows per task. A fit runs one job per tree level, so tasks must justify their startup
# cost yet fit in memory. A forest trains all its trees at once; boosting trains one at a time.
_FOREST_TASK_ROWS = (2_000, 250_000)
_BOOSTING_TASK_ROWS = (20_000, 1_000_000)
# At this task count, tasks grow from the minimum to the maximum size before more are added.
_SMALL_FIT_TASKS = 8
# Label metadata that declares two classes to MLlib, even if the training data contains only one.
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# Principal components below this explained variance ratio are treated as rounding noise.
_NO_VARIANCE = 1e-12


@dataclass(frozen=True, kw_only=True)
class RainModel(ABC):
    """A fitted classifier with the feature statistics and threshold needed to score gold rows."""

    features: tuple[FeatureStatistics, ...]
    threshold: float = RAIN_THRESHOLD

    def score(self, gold: DataFrame) -> DataFrame:
        """Add the ``probability`` of rain tomorrow and the published forecast derived from it."""
        return with_decision(self._with_probability(gold), self.threshold)

    @abstractmethod
    def _with_probability(self, gold: DataFrame) -> DataFrame: ...

    def _by_feature(self, values: Iterable[float]) -> list[tuple[str, float]]:
        names = [feature.name for feature in self.features]
        return list(zip(names, values, strict=True))


@dataclass(frozen=True, kw_only=True)
class LogisticModel(RainModel):
    """A logistic regression on the standardised features."""

    weights: tuple[float, ...]
    intercept: float

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return each feature's coefficient and the intercept."""
        terms = [*self._by_feature(self.weights), ("intercept", self.intercept)]
        return create_small_df(
            spark, terms, build_schema(term=TEXT, coefficient=DOUBLE)
        )

    def _with_probability(self, gold: DataFrame) -> DataFrame:
        terms = [
            feature.standardised() * weight
            for feature, weight in zip(self.features, self.weights)
        ]
        log_odds = sum(terms, lit(self.intercept))
        return gold.withColumn("probability", 1 / (1 + exp(-log_odds)))


@dataclass(frozen=True, kw_only=True)
class TreeModel(RainModel):
    """A random forest or gradient-boosted ensemble on the imputed, unscaled features."""

    classifier: RandomForestClassificationModel | GBTClassificationModel

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's importance as its share of the split gain."""
        importances = self._by_feature(
            self.classifier.featureImportances.toArray().tolist()
        )
        return create_small_df(
            spark, importances, build_schema(feature=TEXT, importance=DOUBLE)
        )

    def ranked_features(self, spark: SparkSession) -> DataFrame:
        """Rank features by descending importance into ``position``, breaking ties by name."""
        return rank_report(self.importances(spark), [desc("importance"), "feature"])

    def top_features(self, spark: SparkSession, count: int = TOP_FEATURES) -> DataFrame:
        """Return the top ``count`` rows of :meth:`ranked_features`, with ``position`` first."""
        top_df = self.ranked_features(spark).filter(col("position") <= count)
        return top_df.select("position", "feature", "importance")

    def _with_probability(self, gold: DataFrame) -> DataFrame:
        disabled_outputs = {
            self.classifier.rawPredictionCol: "",
            self.classifier.predictionCol: "",
        }
        input_df = gold.withColumn(
            "features", _assemble_vector(feature.filled() for feature in self.features)
        )
        scored_df = self.classifier.transform(input_df, disabled_outputs).drop(
            "features"
        )
        return scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )


def fit_logistic(training: TrainingSet) -> LogisticModel:
    """Fit a logistic regression minimising total log loss plus half the weights' squared L2 norm.

    Lags and sums of the same measure are nearly collinear, which costs the solver several times as
    many passes over the data. The MLlib fit therefore runs on the principal components: rotation
    preserves both loss and penalty, and the optimal weight of a zero-variance component is 0.
    """
    if not training.has_both_labels:
        raise ValueError("logistic regression needs both rainy and dry training rows")
    if training.row_count > _MLLIB_LOGISTIC_ROWS:
        return _fit_logistic_newton(training)
    standardised = _assemble_vector(
        feature.standardised() for feature in training.features
    )
    examples = training.rows.select(_label(), standardised.alias("standardised"))

    pca = PCA(k=len(training.features), inputCol="standardised", outputCol="axes")
    pca_model = pca.fit(examples)
    rank = max(int((pca_model.explainedVariance.toArray() > _NO_VARIANCE).sum()), 1)
    slicer = VectorSlicer(
        inputCol="axes", outputCol="features", indices=list(range(rank))
    )
    # MLlib averages the loss over the rows, so divide the penalty by the row count too.
    lr_model = LogisticRegression(
        **LOGISTIC_SETTINGS, regParam=1 / training.row_count, standardization=False
    ).fit(slicer.transform(pca_model.transform(examples)))

    weights = pca_model.pc.toArray()[:, :rank] @ lr_model.coefficients.toArray()
    return LogisticModel(
        features=training.features,
        weights=tuple(weights.tolist()),
        intercept=lr_model.intercept,
    )


def fit_forest(training: TrainingSet, **settings: float) -> TreeModel:
    """Fit a random forest; ``settings`` override ``FOREST_SETTINGS``."""
    if _should_use_binned_trees(training, FOREST_SETTINGS, settings):
        return _fit_binned_forest(training, FOREST_SETTINGS | settings)
    estimator = RandomForestClassifier(
        **(FOREST_SETTINGS | settings),
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=SEED,
    )
    forest = estimator.fit(_tree_examples(training, *_FOREST_TASK_ROWS))
    return TreeModel(features=training.features, classifier=forest)


def fit_boosted(training: TrainingSet, **settings: float) -> TreeModel:
    """Fit gradient-boosted trees with log loss; ``settings`` override ``BOOSTING_SETTINGS``."""
    return fit_boosted_variants(training, [settings])[0]


def fit_boosted_variants(
    training: TrainingSet, variants: Sequence[dict[str, float]]
) -> list[TreeModel]:
    """Fit one :func:`fit_boosted` model per settings variant, concurrently on the same examples."""
    if variants and all(
        _should_use_binned_trees(training, BOOSTING_SETTINGS, settings)
        for settings in variants
    ):
        return _fit_binned_boosted(
            training, [BOOSTING_SETTINGS | settings for settings in variants]
        )
    examples = _tree_examples(training, *_BOOSTING_TASK_ROWS)

    def fit_variant(settings: dict[str, float]) -> TreeModel:
        estimator = GBTClassifier(
            **(BOOSTING_SETTINGS | settings), lossType="logistic", seed=SEED
        )
        return TreeModel(features=training.features, classifier=estimator.fit(examples))

    return run_concurrently(examples.sparkSession, fit_variant, variants)


def _fit_logistic_newton(training: TrainingSet) -> LogisticModel:
    standardised = (
        feature.standardised().alias(feature.name) for feature in training.features
    )
    examples = training.rows.select(LABEL, *standardised)
    coefficients = newton.fit_logistic_weights(
        examples, training.row_count, training.rain_rows
    )
    intercept, *weights = coefficients.tolist()
    return LogisticModel(
        features=training.features, weights=tuple(weights), intercept=intercept
    )


def _should_use_binned_trees(
    training: TrainingSet, defaults: dict, settings: dict[str, float]
) -> bool:
    """Return True for large tables, unless extra settings or very deep trees require MLlib."""
    is_shallow = (defaults | settings)["maxDepth"] <= binned_trees.MAX_DEPTH
    is_large = training.row_count > _MLLIB_TREE_ROWS
    return is_large and is_shallow and settings.keys() <= defaults.keys()


def _fit_binned_forest(training: TrainingSet, settings: dict) -> TreeModel:
    examples = _select_unscaled_examples(training)
    spark = training.rows.sparkSession
    edges = binned_trees.compute_bin_edges(examples, training.row_count)
    trees = binned_trees.grow_forest(
        examples, training.row_count, edges, settings, SEED
    )
    settings = settings | {"featureSubsetStrategy": "sqrt", "seed": SEED}
    forest = to_mllib_model(
        spark, RandomForestClassificationModel, trees, edges, settings
    )
    return TreeModel(features=training.features, classifier=forest)


def _fit_binned_boosted(
    training: TrainingSet, variants: Sequence[dict]
) -> list[TreeModel]:
    examples = _select_unscaled_examples(training)
    spark = training.rows.sparkSession
    edges = binned_trees.compute_bin_edges(examples, training.row_count)
    ensembles = binned_trees.grow_boosted(examples, training.row_count, edges, variants)
    models = (
        to_mllib_model(
            spark, GBTClassificationModel, trees, edges, settings | {"seed": SEED}
        )
        for trees, settings in zip(ensembles, variants)
    )
    return [TreeModel(features=training.features, classifier=model) for model in models]


def _select_unscaled_examples(training: TrainingSet) -> DataFrame:
    imputed = (feature.filled().alias(feature.name) for feature in training.features)
    return training.rows.select(_fingerprint(training), LABEL, *imputed)


def _fingerprint(training: TrainingSet) -> Column:
    return xxhash64(*sorted(training.rows.columns)).alias("fingerprint")


def _assemble_vector(values: Iterable[Column]) -> Column:
    return array_to_vector(array(*values))


def _label() -> Column:
    return col(LABEL).cast("double").alias("label", metadata=_TWO_CLASSES)


def _tree_examples(
    training: TrainingSet, min_task_rows: int, max_task_rows: int
) -> DataFrame:
    """Return checkpointed training examples, deterministically partitioned and sorted by row hash.

    MLlib samples by partition and row position. Without a deterministic layout, the same seed
    would produce a different model if the file layout or cluster size changed, or if an executor
    was lost during the hundreds of jobs in a fit.
    """
    if not training.row_count:
        raise ValueError("there are no training rows")
    num_partitions = max(
        min(_SMALL_FIT_TASKS, math.ceil(training.row_count / min_task_rows)),
        math.ceil(training.row_count / max_task_rows),
    )
    # Hash the whole gold row, including load order, so duplicates do not cause partition skew.
    fingerprint = _fingerprint(training)
    imputed = _assemble_vector(feature.filled() for feature in training.features).alias(
        "features"
    )
    partitioned_df = training.rows.select(fingerprint, _label(), imputed).repartition(
        num_partitions, "fingerprint"
    )
    return materialize(
        partitioned_df.sortWithinPartitions("fingerprint").drop("fingerprint")
    )
