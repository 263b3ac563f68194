"""Live jobs: after any batching, restart or replay, the published results equal the batch jobs."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import peers, prices, reports, scoring
from ledgerlens.schema import LEADERBOARD_FIELDS, REPORT_SCHEMA
from ledgerlens.sources.messages import (
    decode_reports,
    encode_reports,
    read_message_table,
    stream_message_folder,
)
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.live import LiveOutputs, start_live, start_scored_stream
from ledgerlens.streaming.prices import LivePrices, start_live_prices

DRAIN = {"availableNow": True}


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _split_log(spark, folder, target, parts):
    """Write the log as ``parts`` files in offset order within each partition."""
    msgs = read_message_table(spark, folder).withColumn(
        "part", F.pmod(F.col("offset"), F.lit(parts))
    )
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:02d}")
        msgs.where(F.col("part") == i).drop("part").coalesce(1).write.parquet(path)
        paths.append(_single_file(path, f"log-{i:02d}.parquet"))
    return paths


def _single_file(folder, name):
    """The one Parquet file Spark wrote in ``folder``, renamed to ``name`` beside it."""
    (part,) = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    target = os.path.join(folder, name)
    os.rename(os.path.join(folder, part), target)
    return target


def _publish(path, source):
    """Move a staged file into the watched folder, as a producer would."""
    os.makedirs(source, exist_ok=True)
    os.rename(path, os.path.join(source, os.path.basename(path)))


def _batch_board(spark, folder):
    latest = reports.latest_reports(decode_reports(read_message_table(spark, folder)))
    return peers.leaderboard(scoring.z_scores(latest))


def _run(spark, source, base, **outputs):
    live = LiveOutputs(store=f"{base}/store", **{k: f"{base}/{k}" for k in outputs})
    q = start_live(
        stream_message_folder(spark, source, max_files_per_trigger=1),
        f"{base}/checkpoint",
        live,
        DRAIN,
    )
    q.awaitTermination()
    assert q.exception() is None


def test_board_equals_batch_after_restart(spark, sf001, tmp_path):
    source = tmp_path / "log"
    parts = _split_log(spark, sf001, str(tmp_path / "staged"), 4)
    # First run sees two files, the second run resumes from the checkpoint with all four.
    for p in parts[:2]:
        _publish(p, source)
    base = str(tmp_path / "out")
    _run(spark, str(source), base, board=True, stats=True, snapshots=True)
    for p in parts[2:]:
        _publish(p, source)
    _run(spark, str(source), base, board=True, stats=True, snapshots=True)

    board = spark.read.parquet(f"{base}/board")
    assert _rows(board, LEADERBOARD_FIELDS) == _rows(_batch_board(spark, sf001), LEADERBOARD_FIELDS)
    latest = reports.latest_reports(decode_reports(read_message_table(spark, sf001)))
    stats_cols = ["year", "reports", "scored", "Yearly_Avg_Z", "Yearly_StdDev"]
    expected_stats = peers.peer_stats(scoring.z_scores(latest))
    assert _rows(spark.read.parquet(f"{base}/stats"), stats_cols) == _rows(expected_stats, stats_cols)
    snapshots = spark.read.parquet(f"{base}/snapshots")
    assert snapshots.select("batch_id").distinct().count() == 4


def test_replayed_batch_leaves_outputs_unchanged(spark, sf001, tmp_path):
    latest = reports.latest_reports(
        decode_reports(read_message_table(spark, sf001)), keep_position=True
    )
    base = str(tmp_path)
    live = LiveOutputs(store=f"{base}/store", board=f"{base}/board")
    live(latest, 0)
    first = _rows(spark.read.parquet(f"{base}/board"), LEADERBOARD_FIELDS)
    live(latest, 0)
    assert _rows(spark.read.parquet(f"{base}/board"), LEADERBOARD_FIELDS) == first
    assert spark.read.parquet(f"{base}/store").count() == latest.count()


def _report(ticker, year, score):
    # Made-up amounts chosen so that the Z-score equals ``score``: revenue is 100 times the score
    # over assets and liabilities of 100, everything else zero.
    revenue = None if score is None else 100.0 * score
    return (ticker, year, f"{year}-12-31", revenue, 0.0, 0.0, 0.0, 100.0, 100.0, 0.0, 0.0,
            0.0 if score is not None else None, 0.0, 0.0, 0.0)


HAND_ROWS = [
    ("A", 2021, 9.00), ("B", 2021, 3.00), ("C", 2021, 2.99), ("D", 2021, 2.50),
    ("E", 2021, 1.81), ("F", 2021, 1.81), ("G", 2021, 1.80), ("H", 2021, 1.00),
    ("I", 2021, None), ("A", 2022, 2.00), ("A", 2023, 2.01), ("B", 2023, 2.00),
    ("C", 2023, 2.00), ("D", 2023, 2.00), ("E", 2023, 2.00),
]


def _write_messages(spark, rows, source, offset0, ts):
    reports_df = spark.createDataFrame([_report(*r) for r in rows], REPORT_SCHEMA)
    msgs = encode_reports(reports_df).select(
        "key",
        "value",
        F.lit("company_reports").alias("topic"),
        F.lit(0).alias("partition"),
        (F.monotonically_increasing_id() + F.lit(offset0)).alias("offset"),
        F.lit(ts).cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    staged = f"{source}-staging-{offset0}"
    msgs.coalesce(1).write.parquet(staged)
    _publish(_single_file(staged, f"messages-{offset0:04d}.parquet"), source)


def test_hand_computed_board_and_restatement(spark, tmp_path):
    source = tmp_path / "log"
    _write_messages(spark, HAND_ROWS, str(source), 0, "2024-01-01 00:00:00")
    base = str(tmp_path / "out")
    _run(spark, str(source), base, board=True)
    board = {(r.year, r.ticker): r for r in spark.read.parquet(f"{base}/board").collect()}
    a = board[(2021, "A")]
    assert (a.Rank, a.Z_Score, a.Health_Zone, a.Performance, a.Is_Anomaly, a.Yearly_Avg_Z) == (
        1, 9.0, "Safe (Green)", "Outperforming", "YES", 2.99
    )
    assert board[(2021, "C")].Health_Zone == "Grey (Caution)"
    assert board[(2021, "C")].Performance == "Underperforming"
    assert {t for (y, t) in board if y == 2021} == {"A", "B", "C", "D", "E", "F"}
    assert board[(2021, "E")].Rank == 5 and board[(2021, "F")].Rank == 5
    assert board[(2022, "A")].Is_Anomaly == "No"
    assert board[(2023, "A")].Is_Anomaly == "YES"
    assert [board[(2023, t)].Rank for t in "BCDE"] == [2, 2, 2, 2]

    # Restate A's 2021 score to 0.50: the board, ranks and mean of 2021 all move.
    _write_messages(spark, [("A", 2021, 0.50)], str(source), 100, "2024-02-01 00:00:00")
    _run(spark, str(source), base, board=True)
    rows = [r for r in spark.read.parquet(f"{base}/board").collect() if r.year == 2021]
    assert sorted((r.ticker, r.Rank) for r in rows) == [
        ("B", 1), ("C", 2), ("D", 3), ("E", 4), ("F", 4)
    ]
    assert {r.Yearly_Avg_Z for r in rows} == {1.93}


def test_a_restated_report_rewrites_one_bucket(spark, tmp_path):
    """Made-up scores of many companies; after each restatement the board is that of all reports."""
    position = {"timestamp": F.lit("2024-01-01").cast("timestamp"), "partition": F.lit(0), "offset": F.lit(0)}
    rows = {(f"T{i}", 2020 + i % 2): _report(f"T{i}", 2020 + i % 2, i / 4) for i in range(60)}
    base = str(tmp_path)
    live = LiveOutputs(store=f"{base}/store", board=f"{base}/board", stats=f"{base}/stats", buckets=4)
    live(spark.createDataFrame(list(rows.values()), REPORT_SCHEMA).withColumns(position), 0)
    for step, change in enumerate([("T58", 2020, -3.0), ("T0", 2020, 99.0), ("T0", 2020, None), ("T0", 2020, None)]):
        before = set(spark.read.parquet(f"{base}/store").inputFiles())
        rows[change[:2]] = _report(*change)
        live(spark.createDataFrame([_report(*change)], REPORT_SCHEMA).withColumns(position), step + 1)
        after = set(spark.read.parquet(f"{base}/store").inputFiles())
        assert len(before - after) == len(after - before) == 1
        scored = scoring.z_scores(spark.createDataFrame(list(rows.values()), REPORT_SCHEMA))
        for name, expected in (("board", peers.leaderboard(scored)), ("stats", peers.peer_stats(scored))):
            published = spark.read.parquet(f"{base}/{name}")
            assert _rows(published, expected.columns) == _rows(expected, expected.columns)


def test_earlier_create_time_does_not_replace(spark, tmp_path):
    source = tmp_path / "log"
    _write_messages(spark, [("A", 2021, 3.0)], str(source), 0, "2024-03-01 00:00:00")
    _write_messages(spark, [("A", 2021, 1.0)], str(source), 5, "2024-01-01 00:00:00")
    base = str(tmp_path / "out")
    _run(spark, str(source), base, board=True)
    (row,) = spark.read.parquet(f"{base}/board").collect()
    assert row.Z_Score == 3.0


def test_scored_stream_is_exactly_once_across_restart(spark, sf001, tmp_path):
    source = tmp_path / "log"
    parts = _split_log(spark, sf001, str(tmp_path / "staged"), 3)
    _publish(parts[0], source)
    out, ckpt = str(tmp_path / "scored"), str(tmp_path / "ckpt")
    for step in range(2):
        q = start_scored_stream(
            stream_message_folder(spark, str(source), 1), out, ckpt, DRAIN
        )
        q.awaitTermination()
        if step == 0:
            for p in parts[1:]:
                _publish(p, source)
    scored = spark.read.parquet(out)
    keyed = reports.keyed_reports(decode_reports(read_message_table(spark, sf001)))
    assert scored.count() == keyed.count()
    assert scored.select("partition", "offset").distinct().count() == keyed.count()


@pytest.mark.parametrize("k", [1, 5])
def test_board_size_is_k_plus_ties(spark, sf001, k):
    latest = reports.latest_reports(decode_reports(read_message_table(spark, sf001)))
    board = peers.leaderboard(scoring.z_scores(latest), k)
    assert board.where(F.col("Rank") > k).count() == 0


def test_late_prints_correct_past_closes(spark, sf001, tmp_path):
    """After each micro-batch, in any order and after a restart, means equal those of all prints so far."""
    prints = read_table(spark, sf001, "trade_prints").where("ticker < 'E'")
    source, outputs = tmp_path / "prints", LivePrices(f"{tmp_path}/closes", f"{tmp_path}/yearly", buckets=2)
    yearly = lambda rows: {
        (r.ticker, r.year): (r.days, pytest.approx(r.mean_close, rel=1e-12)) for r in rows.collect()
    }
    # The last prints of each day come first, so that most later ones must not replace a close.
    parts = [F.hour("trade_ts") >= 15, F.hour("trade_ts") < 12, F.hour("trade_ts").between(12, 14)]
    so_far = None
    for i, part in enumerate(parts):
        rows = prints.where(part)
        so_far = rows if so_far is None else so_far.unionByName(rows)
        rows.coalesce(1).write.parquet(f"{tmp_path}/staged-{i}")
        _publish(_single_file(f"{tmp_path}/staged-{i}", f"prints-{i}.parquet"), source)
        stream = spark.readStream.schema(prints.schema).parquet(str(source))
        query = start_live_prices(stream, f"{tmp_path}/checkpoint", outputs, DRAIN)
        query.awaitTermination()
        assert query.exception() is None
        expected = yearly(prices.yearly_mean_price(prices.daily_close_price(so_far)))
        assert expected and yearly(spark.read.parquet(outputs.yearly)) == expected
    outputs(prints.where(parts[0]), 0)  # a replayed micro-batch
    assert yearly(spark.read.parquet(outputs.yearly)) == expected


def test_a_late_print_reads_and_writes_its_own_bucket(spark, tmp_path):
    """Made-up prints: a later trade replaces the close of a past day, an earlier one doesn't."""
    columns = "print_id long, ticker string, trade_ts timestamp_ntz, price double"
    at = lambda text: datetime.fromisoformat(text)
    outputs = LivePrices(f"{tmp_path}/closes", f"{tmp_path}/yearly")
    outputs(spark.createDataFrame([
        (1, "A", at("2020-01-02 10:00:00"), 5.0), (2, "B", at("2020-01-02 10:00:00"), 7.0),
        (3, "A", at("2021-01-04 10:00:00"), 9.0), (4, "A", at("2021-01-04 11:00:00"), float("nan")),
    ], columns), 0)
    files = lambda: {str(p) for p in (tmp_path / "closes").rglob("*.parquet")}
    before = files()
    outputs(spark.createDataFrame([
        (5, "A", at("2020-01-02 10:00:00"), 6.0), (6, "A", at("2020-01-02 09:00:00"), 1.0),
    ], columns), 1)
    assert len(before - files()) == 1  # only the bucket of A in 2020 was written anew
    found = {(r.ticker, r.year): r.mean_close for r in spark.read.parquet(outputs.yearly).collect()}
    assert found == {("A", 2020): 6.0, ("B", 2020): 7.0, ("A", 2021): 9.0}
    outputs(spark.createDataFrame([], columns), 2)
