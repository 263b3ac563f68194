"""Jobs without a SQL statement: exact round trips and brute-force recomputation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.operators import reports as report_ops
from ledgerlens.plans import assembly, reports, training
from ledgerlens.schema import RATIO_FIELDS, REPORT_FIELDS, REPORT_SCHEMA
from ledgerlens.sources.messages import decode_reports, read_message_table
from ledgerlens.sources.report_files import read_reports_csv, stream_reports_csv, write_reports_csv


def _norm(row):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)


def _rows(df):
    return sorted((_norm(tuple(r[c] for c in REPORT_FIELDS)) for r in df.collect()), key=str)


def test_published_messages_decode_to_the_reports(spark, sf001, tmp_path):
    target = str(tmp_path / "log")
    published = assembly.report_publish(spark, sf001, target=target)
    log = spark.read.parquet(target)
    assert log.count() == published.count()
    assert log.select("topic", "partition", "offset").distinct().count() == log.count()
    assert log.where(F.col("key") != F.encode(F.lit(""), "UTF-8")).count() == log.count()
    assert _rows(decode_reports(log, keep=[])) == _rows(published)
    # Publishing again appends identical messages; readers still see each report once.
    assembly.report_publish(spark, sf001, target=target)
    again = spark.read.parquet(target)
    assert again.count() == 2 * published.count()
    assert again.select("topic", "partition", "offset").distinct().count() == again.count()


def test_a_second_run_publishes_nothing(spark, sf001, tmp_path):
    target = str(tmp_path / "log")
    log = read_message_table(spark, sf001)
    first = assembly.changed_report_publish(spark, sf001, target=target)
    known = {(r.ticker, r.year): r for r in reports.latest_reports(spark, sf001).collect()}
    newest = {}
    for r in assembly.assembled_reports(spark, sf001).collect():
        newest[r.ticker, r.year] = max(newest.get((r.ticker, r.year), r), r, key=lambda x: x.report_date)

    def equal(a, b):
        if not isinstance(a, float) or not isinstance(b, float) or math.isnan(a) or math.isnan(b):
            return a == b or a != a and b != b
        return math.isclose(a, b, rel_tol=1e-9)

    expected = {
        key: "changed" if key in known else "new" for key, r in newest.items()
        if key not in known or not all(equal(r[f], known[key][f]) for f in REPORT_FIELDS)
    }
    assert {(r.ticker, r.year): r.change for r in first.collect()} == expected
    published = spark.read.parquet(target)
    assert published.count() == len(expected)
    again = assembly.changed_report_publish(spark, sf001, target=str(tmp_path / "more"), log=log.union(published))
    assert again.count() == 0


def test_encoded_reports_decode_to_latest_reports(spark, sf001):
    encoded = reports.encoded_reports(spark, sf001)
    latest = reports.latest_reports(spark, sf001)
    decoded = decode_reports(encoded, keep=[])
    assert _rows(decoded) == _rows(latest)
    messages = encoded.select(
        "key", "value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    again = report_ops.latest_reports(decode_reports(messages))
    assert _rows(again) == _rows(latest)


def test_scale_factors_equal_sample_deviation(spark, sf001):
    rows = training.training_set(spark, sf001).select(*RATIO_FIELDS).toPandas()
    table = {r.feature: (r.position, r.scale) for r in training.feature_scale_factors(spark, sf001).collect()}
    for i, name in enumerate(RATIO_FIELDS):
        position, scale = table[name]
        assert position == i
        assert math.isclose(scale, float(np.std(rows[name].to_numpy(), ddof=1)), rel_tol=1e-9)


def test_label_counts_add_up(spark, sf001):
    counts = training.label_counts_by_year(spark, sf001).collect()
    total = training.training_set(spark, sf001)
    assert sum(r.rows for r in counts) == total.count()
    assert sum(r.positives for r in counts) == total.where("label = 1.0").count()


def test_snapshots_end_with_the_board(spark, sf001):
    from ledgerlens.plans import streaming

    snaps = streaming.leaderboard_snapshots(spark, sf001)
    last = snaps.agg(F.max("batch_id")).first()[0]
    final = snaps.where(F.col("batch_id") == last).drop("batch_id")
    board = reports.leaderboard_batch(spark, sf001)
    cols = board.columns
    assert sorted(tuple(r[c] for c in cols) for r in final.collect()) == sorted(
        tuple(r[c] for c in cols) for r in board.collect()
    )


def test_published_board_reads_back(spark, sf001, tmp_path):
    from ledgerlens.sources.report_files import publish_board

    board = reports.leaderboard_batch(spark, sf001)
    publish_board(board, str(tmp_path / "board"))
    back = spark.read.parquet(str(tmp_path / "board"))
    assert sorted(back.collect()) == sorted(board.collect())


def test_command_line_writes_a_job_result(spark, sf0001, tmp_path):
    from ledgerlens.__main__ import jobs, main

    assert {"leaderboard_batch", "assembled_reports", "live_leaderboard"} <= set(jobs())
    out = str(tmp_path / "board")
    main(["leaderboard_batch", sf0001, "--output", out])
    written = spark.read.parquet(out)
    assert written.count() == reports.leaderboard_batch(spark, sf0001).count()


def test_csv_reports_come_back_unchanged_and_bad_records_are_set_aside(spark, tmp_path):
    """Made-up tickers that look like CSV syntax, and records of the wrong shape beside them."""
    tickers = [" AAA ", 'B"B', "C,C", "D\nD", "E\r\nE", '"', '""', "\\", '\\"', "F\\", "NaN", "null", "#G", "\tH\t", "é", "AAA", "AAA"]
    amounts = [None, math.nan, 0.1, -1e300, 1 / 3, math.inf, 5e-324, 0.0, 1e15, None, 2.0, 3.5]
    rows = [(t, 2000 + i if i else None, None if i % 2 else "x\ny", *amounts) for i, t in enumerate(tickers)]
    target = str(tmp_path / "csv")
    write_reports_csv(spark.createDataFrame(rows, REPORT_SCHEMA).repartition(3), target)
    bad = ["oops", "A,q,2020-12-31" + ",1.0" * 12, "A,2020", "A,2020,2020-12-31" + ",1.0" * 13]
    header = ",".join(REPORT_FIELDS)
    (tmp_path / "csv" / "other.csv").write_text("\n".join([header, *bad, "Z,2021," + "," * 12]) + "\n")
    rows.append(("Z", 2021, *[None] * 13))

    expected = sorted((_norm(x) for x in rows), key=str)
    assert _rows(read_reports_csv(spark, target)) == expected
    assert read_reports_csv(spark, target).count() == len(expected)
    with_bad = read_reports_csv(spark, target, bad_records=True)
    aside = with_bad.where("bad_record IS NOT NULL")
    assert sorted(x.bad_record for x in aside.collect()) == sorted(bad)
    assert all(x[name] is None for x in aside.collect() for name in REPORT_FIELDS)
    query = stream_reports_csv(spark, target, bad_records=True).writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).start(str(tmp_path / "streamed"))
    query.awaitTermination()
    streamed = spark.read.parquet(str(tmp_path / "streamed"))
    assert _rows(streamed.where("bad_record IS NULL")) == expected
    assert sorted(x.bad_record for x in streamed.where("bad_record IS NOT NULL").collect()) == sorted(bad)
