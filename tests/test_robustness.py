"""Odd values and failures that must neither stop a job nor lose reports."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.dates import iso_date_or_null
from ledgerlens.operators import peers
from ledgerlens.operators.reports import bad_messages
from ledgerlens.plans import assembly, training
from ledgerlens.schema import REPORT_SCHEMA
from ledgerlens.sources.messages import decode_reports, encode_reports
from ledgerlens.streaming import live
from ledgerlens.workspace import ensure_checkpoint_dir, run_dir


def log_of(spark, *values):
    rows = [(v.encode(), 0, i) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long").withColumn(
        "timestamp", F.lit("2020-01-01").cast("timestamp")
    )


def test_only_a_bare_nan_is_a_number_and_only_one_object_is_a_report(spark):
    log = log_of(
        spark,
        '{"ticker": "A", "year": 2020, "ebit": "NaN", "net_income": NaN}',
        "{'ticker': 'A', 'year': 2020}",
        '{"ticker": "A", "year": 2020} trailing',
        '{"ticker": "A", "year": 2020} {"ticker": "B"}',
        '{"ticker": "A{}", "year": 2020, "ebit": 1.5}',
    )
    rows = decode_reports(log).orderBy("offset").collect()
    assert [x.ticker for x in rows] == ["A", None, None, None, "A{}"]
    assert rows[0].ebit is None and rows[0].net_income != rows[0].net_income
    assert rows[4].ebit == 1.5
    assert {x.offset: x.reason for x in bad_messages(log).collect()} == dict.fromkeys((1, 2, 3), "unparsable")


def test_line_separators_survive_encoding(spark):
    blank = {f.name: None for f in REPORT_SCHEMA.fields}
    row = blank | {"ticker": "A \n\"B", "year": 2020, "report_date": "x\u0085y"}
    reports = spark.createDataFrame([tuple(row.values())], REPORT_SCHEMA)
    log = encode_reports(reports).select("value", F.lit(0).alias("partition"), F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp"))
    back = decode_reports(log).first()
    assert (back.ticker, back.report_date) == (row["ticker"], row["report_date"])


def test_an_extreme_score_leaves_other_years_exact(spark):
    rows = [("A", 2020, 1e30), ("B", 2020, 2.0), ("A", 2021, 1.0), ("B", 2021, 2.0), ("C", 2021, None)]
    scored = spark.createDataFrame(rows, "ticker string, year int, Z_Score double")
    stats = {x.year: x for x in peers.peer_stats(scored).collect()}
    assert (stats[2021].reports, stats[2021].scored) == (3, 2)
    assert (stats[2021].Yearly_Avg_Z, stats[2021].Yearly_StdDev) == (1.5, 0.71)
    assert stats[2020].Yearly_Avg_Z == pytest.approx(5e29)


def test_extreme_scores_give_the_same_exact_mean_in_any_order(spark):
    scores = [3e16, 1.05, -3e16, 1.05, 7e40, -7e40]
    rows = [(i, score, i % 2) for i, order in enumerate(itertools.permutations(scores, 6)) if i % 50 == 0 for score in order]
    scored = spark.createDataFrame(rows, "year int, Z_Score double, part int").repartition(3)
    stats = peers.peer_stats(scored)
    assert {x.Yearly_Avg_Z for x in stats.collect()} == {0.35}
    assert stats.select("Yearly_StdDev").distinct().count() == 1
    by_part = peers.merge_moments(peers.peer_moments(scored, ["year", "part"]))
    assert sorted(peers.stats_of_moments(by_part).collect()) == sorted(stats.collect())


def test_dates_end_with_their_last_digit(spark):
    rows = spark.createDataFrame([("2020-12-31",), ("2020-12-31\n",), ("2020-02-30",), (None,)], "text string")
    found = rows.select(iso_date_or_null(F.col("text")).alias("date")).collect()
    assert [x.date is not None for x in found] == [True, False, False, False]


def test_many_missing_scores_share_the_rank_after_the_last(spark):
    rows = [(f"N{i}", 2020, None) for i in range(500)] + [("A", 2020, 3.0), ("B", 2020, 1.0), ("C", 2020, 3.0), ("D", 2021, None)]
    scored = spark.createDataFrame(rows, "ticker string, year int, Z_Score double")
    ranks = {x.ticker: x.Rank for x in peers.peer_ranks(scored).collect()}
    assert len(ranks) == len(rows)
    assert [ranks[x] for x in "ABCD"] == [1, 3, 1, 1]
    assert {ranks[f"N{i}"] for i in range(500)} == {4}


def test_a_failed_read_stops_the_batch_and_a_restart_completes_the_store(spark, monkeypatch):
    ensure_checkpoint_dir(spark)
    make = lambda *tickers: spark.createDataFrame([(t, 2020, 1.0) for t in tickers], "ticker string, year int, ebit double")
    store = run_dir(spark, "test_store")
    live.merge_into_store(make("A", "B", "C"), store)

    def broken(*_):
        raise OSError("made-up storage failure")

    with monkeypatch.context() as patch:
        patch.setattr(live, "has_table", broken)
        with pytest.raises(OSError):
            live.merge_into_store(make("D"), store)
    live.merge_into_store(make("D"), store)
    stored = spark.read.parquet(store)
    assert sorted(x.ticker for x in stored.collect()) == ["A", "B", "C", "D"]
    assert len(stored.inputFiles()) <= live.BUCKETS


def test_prints_of_other_companies_are_left_out_before_any_aggregation(spark, sf0001):
    plan = assembly.watchlist_reports(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    prints = plan[plan.rindex("Aggregate", 0, plan.index("trade_ts")) :]
    assert "LeftSemi" in prints


def test_training_set_from_given_messages(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/report_messages.parquet")
    own = training.training_set_build(spark, "/nowhere", messages=log)
    assert own.count() == training.training_set_build(spark, sf0001).count()
