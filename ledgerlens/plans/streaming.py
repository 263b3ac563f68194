"""Streaming jobs run to completion over the data folder's report log or report files.

Each job streams its source with an ``availableNow`` trigger into fresh folders under the shared
folder, then returns the published result read back as a table. Calling ``start_*`` from
``ledgerlens.streaming`` directly with a Kafka source and no trigger runs the same job live. The boards
and the store also take ``messages``, a stream such as ``stream_topic`` gives, in place of the folder's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans.assembly import filings_to_csv
from ledgerlens.schema import LEADERBOARD_FIELDS, REPORT_FIELDS
from ledgerlens.sources.messages import stream_message_table
from ledgerlens.sources.report_files import stream_reports_csv
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.streaming.live import LiveOutputs, start_live, start_scored_stream
from ledgerlens.streaming.prices import LivePrices, start_live_prices
from ledgerlens.workspace import ensure_checkpoint_dir, run_dir

DRAIN = {"availableNow": True}


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _run_live(
    spark: SparkSession, folder: str, name: str, messages: DataFrame | None = None, **outputs
) -> str:
    ensure_checkpoint_dir(spark)
    base = run_dir(spark, name)
    paths = {key: f"{base}/{key}" for key, wanted in outputs.items() if wanted}
    live = LiveOutputs(store=f"{base}/store", **paths)
    messages = messages if messages is not None else stream_message_table(spark, folder)
    _drain(start_live(messages, f"{base}/checkpoint", live, DRAIN))
    return base


def scored_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every keyed message scored on arrival, append-only."""
    base = run_dir(spark, "scored_report_stream")
    _drain(
        start_scored_stream(
            stream_message_table(spark, folder), f"{base}/scored", f"{base}/checkpoint", DRAIN
        )
    )
    return spark.read.parquet(f"{base}/scored")


def report_store_upsert(
    spark: SparkSession, folder: str, messages: DataFrame | None = None
) -> DataFrame:
    """The report store after streaming the whole log: newest report per ticker and year."""
    base = _run_live(spark, folder, "report_store", messages)
    return spark.read.parquet(f"{base}/store").select(
        *REPORT_FIELDS, "timestamp", "partition", "offset"
    )


def live_leaderboard(
    spark: SparkSession, folder: str, messages: DataFrame | None = None
) -> DataFrame:
    """The published yearly top-five board after streaming the whole log."""
    base = _run_live(spark, folder, "live_leaderboard", messages, board=True)
    return spark.read.parquet(f"{base}/board").select(*LEADERBOARD_FIELDS)


def live_peer_stats(
    spark: SparkSession, folder: str, messages: DataFrame | None = None
) -> DataFrame:
    """Yearly Z-score statistics over the newest reports, after streaming the whole log."""
    base = _run_live(spark, folder, "live_peer_stats", messages, stats=True)
    return spark.read.parquet(f"{base}/stats").select(
        "year", "reports", "scored", "Yearly_Avg_Z", "Yearly_StdDev"
    )


def leaderboard_snapshots(
    spark: SparkSession, folder: str, messages: DataFrame | None = None
) -> DataFrame:
    """Every published board snapshot, one per micro-batch, tagged with its batch id."""
    base = _run_live(spark, folder, "leaderboard_snapshots", messages, board=True, snapshots=True)
    return spark.read.parquet(f"{base}/snapshots").select("batch_id", *LEADERBOARD_FIELDS)


def live_close_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly mean prices from daily closes that follow the trade prints, late ones included."""
    base = run_dir(spark, "live_close_prices")
    prints = stream_table(spark, folder, "trade_prints", read_table(spark, folder, "trade_prints").schema)
    outputs = LivePrices(closes=f"{base}/closes", yearly=f"{base}/yearly")
    _drain(start_live_prices(prints, f"{base}/checkpoint", outputs, DRAIN))
    return spark.read.parquet(outputs.yearly).select("ticker", "year", "mean_close", "days")


def csv_live_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly top-five board over report CSV files read as a stream."""
    ensure_checkpoint_dir(spark)
    base = run_dir(spark, "csv_live_leaderboard")
    filings_to_csv(spark, folder, target=f"{base}/csv")

    def decode(rows: DataFrame) -> DataFrame:
        return rows.where(F.trim(F.col("ticker")) != "")

    live = LiveOutputs(store=f"{base}/store", board=f"{base}/board")
    query = start_live(
        stream_reports_csv(spark, f"{base}/csv"),
        f"{base}/checkpoint",
        live,
        DRAIN,
        decode=decode,
        order_by=["report_date"],
    )
    _drain(query)
    return spark.read.parquet(f"{base}/board").select(*LEADERBOARD_FIELDS)
