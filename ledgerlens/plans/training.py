"""Jobs that build the training set from the report log and fit the growth model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import ml, scoring, training
from ledgerlens.plans.reports import current_reports
from ledgerlens.schema import RATIO_FIELDS
from ledgerlens.sources.report_files import read_training_set, write_training_set
from ledgerlens.workspace import ensure_checkpoint_dir, run_dir, stored

def financial_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Six ratios of every current report, missing amounts as zero."""
    return training.financial_ratios(current_reports(spark, folder)).select(
        "ticker", "year", *RATIO_FIELDS
    )


def growth_labels(spark: SparkSession, folder: str, consecutive: bool = False) -> DataFrame:
    """Next-report price, return and growth label of every current report."""
    base = training.fill_missing(
        current_reports(spark, folder).select("ticker", "year", "close_price"), ["close_price"]
    )
    return training.growth_labels(base, consecutive).select(
        "ticker", "year", "close_price", "next_year_price", "yearly_return", "label"
    )


def growth_labels_consecutive(spark: SparkSession, folder: str) -> DataFrame:
    """Growth labels that look ahead only to the following year."""
    return growth_labels(spark, folder, consecutive=True)


def lookahead_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Labels whose look-ahead crosses a missing year."""
    base = training.fill_missing(
        current_reports(spark, folder).select("ticker", "year", "close_price"), ["close_price"]
    )
    return training.lookahead_gaps(training.growth_labels(base))


def training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The 22-column training set, not yet written."""
    return training.build_training_set(current_reports(spark, folder))


def training_set_build(
    spark: SparkSession, folder: str, target: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Build the training set from the whole log, replace the Parquet output at ``target``
    (a fresh folder under the shared folder when not given), write the rejected reports beside
    it, show a five-row preview, and return the written set read back. ``messages``, such as
    ``read_topic`` gives, take the place of the folder's log."""
    target = target or run_dir(spark, "training_set")
    reports = current_reports(spark, folder, messages)
    write_training_set(training.build_training_set(reports), f"{target}/training")
    training.training_rejects(reports).write.mode("overwrite").parquet(f"{target}/rejects")
    written = read_training_set(spark, f"{target}/training")
    training.training_preview(written).show(truncate=False)
    return written


def training_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports the training set drops, with the reason."""
    return training.training_rejects(current_reports(spark, folder))


def training_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five training rows by ticker and year."""
    return training.training_preview(training_set(spark, folder))


def label_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows and positive labels per year."""
    return training.label_counts(training_set(spark, folder))


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The six ratios of each training row as the model's feature array."""
    return ml.feature_vectors(training_set(spark, folder))


def feature_scale_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Sample standard deviation of each feature over the whole training set."""
    return ml.feature_scale_table(training_set(spark, folder))


def scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Features divided by their scales, without centring."""
    return ml.scaled_features(training_set(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each training row with its side, ``train`` or ``test``; scaling doesn't bear on the side."""
    return ml.train_test_split(training_set(spark, folder)).select(
        "ticker", "year", "label", "side"
    )


def _fitted(spark: SparkSession, folder: str):
    """Write the training set to Parquet, read it back, scale, split and fit the forest."""
    target = run_dir(spark, "training_set")
    write_training_set(training_set(spark, folder), target)
    rows = read_training_set(spark, target)
    ensure_checkpoint_dir(spark)
    split = ml.train_test_split(ml.scaled_features(rows)).checkpoint(eager=True)
    train = split.where(F.col("side") == "train")
    test = split.where(F.col("side") == "test")
    model = ml.train_forest(train)
    return model, train, test


def forest_fit_evaluate(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the 50-tree forest; return split sizes and test accuracy, and print them with the
    first predictions and the feature importances."""
    model, train, test = _fitted(spark, folder)
    predictions = ml.predict(model, test)
    train_rows, test_rows = train.count(), test.count()
    acc = ml.accuracy(predictions) if test_rows else 0.0
    print(f"train rows: {train_rows}, test rows: {test_rows}")
    print(f"test accuracy: {100 * acc:.2f}%")
    ml.first_predictions(predictions).show(truncate=False)
    for position, feature, importance in ml.feature_importances(model):
        print(f"importance {position} {feature}: {importance:.4f}")
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("accuracy", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(train_rows, test_rows, acc)], schema)


def forest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted label and class probabilities of each held-out row."""
    model, _, test = _fitted(spark, folder)
    return ml.predict(model, test)


def growth_forecast(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Forecast from each company's newest report whether its share price will grow by the next.

    The model learns from all labelled reports and is saved in ``target`` (a fresh folder under the
    shared folder when not given). The forecast comes from the saved model.
    """
    target = target or run_dir(spark, "growth_model")
    reports = current_reports(spark, folder)
    ml.GrowthModel.fit(training.build_training_set(reports)).save(target)
    forecast = ml.GrowthModel.load(spark, target).predict(ml.newest_features(reports))
    return forecast.select("ticker", "year", "growth_probability", "prediction")


def forest_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy of the growth model for each year, had it been fitted on what was known by then."""
    rows = training.split_training_rows(training.labelled_reports(current_reports(spark, folder)))
    rows = rows.where("reject_reason IS NULL").select("ticker", "year", "next_year", "label", *RATIO_FIELDS)
    return spark.createDataFrame(
        ml.backtest(stored(rows, "labelled_reports")),
        "year int, train_rows long, test_rows long, accuracy double, baseline double",
    )


def predictions_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five held-out predictions by ticker and year."""
    return ml.first_predictions(forest_predictions(spark, folder))


def zone_growth_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year and health zone, how many companies' prices grew by the next report."""
    reports = current_reports(spark, folder)
    prices = training.fill_missing(reports.select("ticker", "year", "close_price"), ["close_price"])
    return training.zone_growth(training.growth_labels(prices), scoring.z_scores(reports))


def feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each of the six ratios in the fitted forest."""
    model, _, _ = _fitted(spark, folder)
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("feature", T.StringType()),
            T.StructField("importance", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(ml.feature_importances(model), schema)
