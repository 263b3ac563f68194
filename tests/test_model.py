"""Laws of the training set, the split and the fitted forest."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from ledgerlens.operators import ml, training
from ledgerlens.plans import reports as report_jobs
from ledgerlens.plans import training as training_jobs
from ledgerlens.schema import RATIO_FIELDS


def test_training_set_and_rejects_cover_current_reports(spark, sf001):
    current = report_jobs.current_reports(spark, sf001)
    kept = training.build_training_set(current).select("ticker", "year")
    rejected = training.training_rejects(current).select("ticker", "year")
    assert kept.count() + rejected.count() == current.count()
    assert kept.unionByName(rejected).distinct().count() == current.count()


def test_split_is_complete_and_near_eighty_twenty(spark, sf001):
    split = training_jobs.train_test_split(spark, sf001)
    n = split.count()
    assert split.select("ticker", "year").distinct().count() == n
    tests = split.where(F.col("side") == "test").count()
    assert abs(tests - 0.2 * n) <= 3 * math.sqrt(0.16 * n) + 1
    again = training_jobs.train_test_split(spark, sf001)
    assert sorted(split.collect()) == sorted(again.collect())


def test_scaled_features_divide_by_sample_deviation(spark, sf001):
    rows = training_jobs.training_set(spark, sf001)
    scales = ml.feature_scales(rows)
    raw = {(r.ticker, r.year): r.features for r in ml.feature_vectors(rows).collect()}
    for r in ml.scaled_features(rows, scales=scales).collect():
        for i, s in enumerate(scales):
            expected = 0.0 if s == 0 else raw[(r.ticker, r.year)][i] / s
            assert r.features[i] == expected


def test_forest_laws(spark, sf001):
    model, train, test = training_jobs._fitted(spark, sf001)
    predictions = ml.predict(model, test).collect()
    assert len(predictions) == test.count()
    for p in predictions:
        p0, p1 = p.probability
        assert 0.0 <= p0 <= 1.0 and 0.0 <= p1 <= 1.0
        assert abs(p0 + p1 - 1.0) < 1e-9
        assert p.prediction == (1.0 if p1 > p0 else 0.0)
    labels = [p.label for p in predictions]
    majority = max(labels.count(0.0), labels.count(1.0)) / len(labels)
    hits = sum(p.prediction == p.label for p in predictions) / len(predictions)
    assert hits >= majority - 0.02
    importances = [v for _, _, v in ml.feature_importances(model)]
    assert all(v >= 0 for v in importances)
    assert abs(sum(importances) - 1.0) < 1e-9


def test_fit_evaluate_counts(spark, sf001):
    (row,) = training_jobs.forest_fit_evaluate(spark, sf001).collect()
    total = training_jobs.training_set(spark, sf001).count()
    assert row.train_rows + row.test_rows == total
    assert 0.0 <= row.accuracy <= 1.0


def test_a_saved_model_gives_the_same_forecast(spark, sf001, tmp_path):
    target = str(tmp_path / "model")
    found = {r.ticker: r for r in training_jobs.growth_forecast(spark, sf001, target).collect()}
    reports = report_jobs.current_reports(spark, sf001)
    newest = {}
    for r in training.financial_ratios(reports).collect():
        newest[r.ticker] = max(newest.get(r.ticker, r), r, key=lambda x: x.year)
    expected = {t for t, r in newest.items() if all(r[name] is not None for name in RATIO_FIELDS)}
    assert found.keys() == expected
    again = ml.GrowthModel.load(spark.newSession(), target).predict(ml.newest_features(reports))
    for r in again.collect():
        own = found[r.ticker]
        assert (own.year, own.growth_probability) == (newest[r.ticker].year, r.growth_probability)
        assert 0 <= r.growth_probability <= 1 and own.prediction == float(r.growth_probability > 0.5)


def _labelled(spark, rows):
    """Made-up training rows (ticker, year, next_year, label) whose ratios all equal the label."""
    ratios = {name: F.col("label") * (i + 1) + F.col("year") / 1e6 for i, name in enumerate(RATIO_FIELDS)}
    return spark.createDataFrame(rows, "ticker string, year int, next_year int, label double").withColumns(ratios)


def test_no_later_label_shapes_a_backtested_model(spark):
    """Up to 2012 a ratio goes with growth, and later against it: a model that saw more would be wrong."""
    rows = [
        (f"T{i}", year, year + (2 if i == 0 else 1), float(i % 3 == 0)) for year in range(2010, 2014) for i in range(30)
    ]
    table = _labelled(spark, rows)
    table = table.withColumns({n: F.when(F.col("year") > 2012, -F.col(n)).otherwise(F.col(n)) for n in RATIO_FIELDS})
    found = {year: rest for year, *rest in ml.backtest(table)}
    assert {year: rest[:2] for year, rest in found.items()} == {2011: [29, 30], 2012: [59, 30], 2013: [89, 30]}
    assert found[2011][2] == found[2012][2] == 1.0 and found[2013][2] < 1.0
    assert all(rest[3] == 20 / 30 for rest in found.values())
    later = table.withColumn("label", F.when(F.col("next_year") > 2012, 1 - F.col("label")).otherwise(F.col("label")))
    model = lambda rows: ml.GrowthModel.fit(rows.where("next_year <= 2012")).predict(table.where("year = 2012"))
    assert sorted(model(table).collect()) == sorted(model(later).collect())


def test_equal_labels_are_predicted_as_they_are(spark, tmp_path):
    rows = _labelled(spark, [("A", 2010, 2011, 1.0), ("B", 2010, 2011, 1.0), ("A", 2011, 2012, 0.0)])
    assert ml.backtest(rows) == [(2011, 2, 1, 0.0, 0.0), ]
    model = ml.GrowthModel.fit(rows.where("year = 2010"))
    model.save(str(tmp_path / "model"))
    again = ml.GrowthModel.load(spark, str(tmp_path / "model")).predict(rows)
    assert {r.growth_probability for r in again.collect()} == {1.0}
