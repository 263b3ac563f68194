"""Growth model: six ratios, scaled without centring, predicting the next-year growth label."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.training import financial_ratios
from ledgerlens.schema import RATIO_FIELDS
from ledgerlens.workspace import has_files

SEED = 42
TEST_SHARE = 0.2
NUM_TREES = 50
MAX_DEPTH = 5


def feature_vectors(training: DataFrame, features: Sequence[str] = RATIO_FIELDS) -> DataFrame:
    """ticker, year, label and ``features``, the ratios as an array in model input order."""
    return training.select(
        "ticker", "year", "label", F.array(*[F.col(c) for c in features]).alias("features")
    )


def feature_scales(training: DataFrame, features: Sequence[str] = RATIO_FIELDS) -> list[float]:
    """Sample standard deviation of each feature over all rows: one aggregate, six numbers."""
    row = training.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    return [float(row[c]) if row[c] is not None else 0.0 for c in features]


def feature_scale_table(
    training: DataFrame, features: Sequence[str] = RATIO_FIELDS
) -> DataFrame:
    """One row per feature: position, name and scale."""
    scales = feature_scales(training, features)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("scale", T.DoubleType()),
        ]
    )
    rows = [(i, f, s) for i, (f, s) in enumerate(zip(features, scales))]
    return training.sparkSession.createDataFrame(rows, schema)


def scaled_features(
    training: DataFrame,
    features: Sequence[str] = RATIO_FIELDS,
    scales: Sequence[float] | None = None,
) -> DataFrame:
    """Each feature divided by its scale, no mean subtracted; a zero scale gives 0.0."""
    scales = list(scales) if scales is not None else feature_scales(training, features)
    scaled = [
        (F.col(c) / F.lit(s)) if s != 0.0 else F.lit(0.0)
        for c, s in zip(features, scales)
    ]
    return training.select("ticker", "year", "label", F.array(*scaled).alias("features"))


def split_side(seed: int = SEED, test_share: float = TEST_SHARE) -> F.Column:
    """``train`` or ``test`` per row, from a seeded hash of (ticker, year).

    Unlike a random number stream, the hash depends only on the key and the seed, so the split
    is the same whatever the partitioning, file layout or retry of a task.
    """
    bucket = F.pmod(F.xxhash64(F.col("ticker"), F.col("year"), F.lit(seed)), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(test_share * 1_000_000)), F.lit("test")).otherwise(
        F.lit("train")
    )


def train_test_split(
    scaled: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE, method: str = "hash"
) -> DataFrame:
    """Every row once with its ``side``.

    ``method="hash"`` (the default) decides by a seeded hash of (ticker, year) and is the same
    under any layout; ``method="random"`` draws a seeded uniform number per row, which, like
    ``randomSplit``, repeats only for the same partitioning and row order.
    """
    if method == "random":
        side = F.when(F.rand(seed) < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))
    elif method == "hash":
        side = split_side(seed, test_share)
    else:
        raise ValueError(f"unknown split method {method!r}")
    return scaled.withColumn("side", side)


def _as_vectors(df: DataFrame, n_features: int) -> DataFrame:
    cols = [F.col("features")[i].alias(f"_f{i}") for i in range(n_features)]
    flat = df.select("*", *cols)
    assembler = VectorAssembler(
        inputCols=[f"_f{i}" for i in range(n_features)], outputCol="features_vec"
    )
    return assembler.transform(flat).drop(*[f"_f{i}" for i in range(n_features)])


def train_forest(
    train: DataFrame,
    n_features: int = len(RATIO_FIELDS),
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    """Binary random forest: Gini impurity, bootstrap samples, automatic feature subsets."""
    forest = RandomForestClassifier(
        featuresCol="features_vec",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        impurity="gini",
        bootstrap=True,
        featureSubsetStrategy="auto",
        seed=seed,
    )
    return forest.fit(_as_vectors(train, n_features))


def predict(
    model: RandomForestClassificationModel, rows: DataFrame, n_features: int = len(RATIO_FIELDS)
) -> DataFrame:
    """ticker, year, label, ``prediction`` and ``probability`` = [p0, p1]."""
    out = model.transform(_as_vectors(rows, n_features))
    return out.select(
        "ticker",
        "year",
        "label",
        "prediction",
        vector_to_array("probability").alias("probability"),
    )


class GrowthModel:
    """A forest with the feature scales it was fitted on, so that new reports are scaled alike.

    ``forest`` is None where all training labels were equal; then ``label`` is always predicted.
    """

    def __init__(self, scales: Sequence[float], forest: RandomForestClassificationModel | None, label: float):
        self.scales, self.forest, self.label = list(scales), forest, label

    @classmethod
    def fit(cls, training: DataFrame, **settings) -> GrowthModel:
        """Fit on all rows of a training set; ``settings`` are those of ``train_forest``."""
        ends = training.agg(F.min("label").alias("least"), F.max("label").alias("greatest")).first()
        if ends.least is None:
            raise ValueError("there are no labelled reports to learn from")
        scales = feature_scales(training)
        forest = None
        if ends.least != ends.greatest:
            forest = train_forest(scaled_features(training, scales=scales), **settings)
        return cls(scales, forest, ends.greatest)

    def save(self, path: str) -> None:
        """Write the model to ``path``, a folder that doesn't exist yet."""
        rows = SparkSession.active().createDataFrame([(self.scales, self.label)], "scales array<double>, label double")
        rows.coalesce(1).write.parquet(f"{path}/scales")
        if self.forest:
            self.forest.save(f"{path}/forest")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GrowthModel:
        saved = spark.read.parquet(f"{path}/scales").first()
        forest = f"{path}/forest"
        found = RandomForestClassificationModel.load(forest) if has_files(spark, forest) else None
        return cls(saved.scales, found, saved.label)

    def predict(self, rows: DataFrame) -> DataFrame:
        """ticker, year, label, ``prediction`` and ``growth_probability`` of rows with the six ratios."""
        scaled = scaled_features(rows, scales=self.scales)
        if self.forest is None:
            probability = F.lit(self.label)
        else:
            scaled, probability = predict(self.forest, scaled), F.col("probability")[1]
        return scaled.select("ticker", "year", "label", probability.alias("growth_probability")).withColumn(
            "prediction", F.when(F.col("growth_probability") > 0.5, 1.0).otherwise(0.0)
        )


def newest_features(reports: DataFrame, features: Sequence[str] = RATIO_FIELDS) -> DataFrame:
    """The ratios of each company's newest report, whose next price is still unknown.

    Companies with an undefined ratio are left out. ``label`` is NULL, as in no training row.
    """
    newest = financial_ratios(reports).groupBy("ticker").agg(
        F.max_by(F.struct("year", *features), "year").alias("r")
    ).select("ticker", "r.*", F.lit(None).cast("double").alias("label"))
    defined = [F.col(c).isNotNull() & ~F.isnan(c) for c in features]
    return newest.where(functools.reduce(Column.__and__, defined))


def backtest(labelled: DataFrame, at_once: int = 4) -> list[tuple[int, int, int, float, float]]:
    """Test the model year by year, each time with what was known by then.

    ``labelled`` has training rows with ``next_year``, the year of the report that gave the label. The
    model for a year learns from rows whose ``next_year`` is no later, and predicts the rows of that
    year. Returns year, train rows, test rows, accuracy and the accuracy of always predicting the more
    common training label (0.0 on a tie). Years without training rows are left out. ``at_once`` models
    are fitted side by side, for each is a small job.
    """

    def fold(year: int) -> tuple[int, int, int, float, float] | None:
        train, test = labelled.where(F.col("next_year") <= year), labelled.where(F.col("year") == year)
        counts = train.agg(F.count("*").alias("n"), F.sum("label").alias("grown")).first()
        if not counts.n:
            return None
        common = 1.0 if 2 * counts.grown > counts.n else 0.0
        hits = GrowthModel.fit(train).predict(test).agg(
            F.count("*").alias("n"), F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("label") == common).cast("double")).alias("baseline"),
        ).first()
        return year, counts.n, hits.n, hits.accuracy, hits.baseline

    years = sorted(r.year for r in labelled.select("year").distinct().collect())
    with ThreadPoolExecutor(at_once) as pool:
        runs = [pool.submit(inheritable_thread_target(labelled.sparkSession)(fold), year) for year in years]
        return [found for run in runs if (found := run.result())]


def first_predictions(predictions: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` predictions by ticker and year."""
    return predictions.orderBy("ticker", "year").limit(n)


def accuracy(predictions: DataFrame) -> float:
    """Share of rows whose prediction equals the label."""
    evaluator = MulticlassClassificationEvaluator(
        labelCol="label", predictionCol="prediction", metricName="accuracy"
    )
    return float(evaluator.evaluate(predictions))


def feature_importances(
    model: RandomForestClassificationModel, features: Sequence[str] = RATIO_FIELDS
) -> list[tuple[int, str, float]]:
    """(position, feature, importance) per input feature, in input order."""
    values = model.featureImportances.toArray()
    return [(i, f, float(values[i])) for i, f in enumerate(features)]


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per side of a ``train_test_split`` result."""
    return split.groupBy("side").agg(F.count(F.lit(1)).alias("rows"))
