"""Live jobs over the report log: a keyed report store and boards refreshed every micro-batch.

State: the newest report per (ticker, year) is a streaming ``max_by`` aggregate ordered by log
position, with no watermark, because an old year can be restated at any time. Spark keeps it in
the checkpointed state store. In update mode each micro-batch hands over only the keys that
changed, already resolved against everything seen before.

Publishing: ``foreachBatch`` merges those rows into a report store partitioned by year and ticker
bucket, so a restated report rewrites one bucket and not its whole year. Beside the store lie two
small tables with the same partitions: the sums behind each bucket's statistics, and its leading
reports. Refreshing a year's board and statistics reads only these.

Every table is written with dynamic partition overwrite from what the store holds, so replaying a
micro-batch after a failure rewrites the same partitions with the same content. Lineage is cut with
``checkpoint()`` before a partition that was read is overwritten.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import peers, scoring
from ledgerlens.operators.reports import keyed_reports
from ledgerlens.schema import LEADERBOARD_FIELDS, LOG_POSITION, REPORT_FIELDS
from ledgerlens.sources.messages import decode_reports
from ledgerlens.workspace import ensure_checkpoint_dir, has_table

KEYS = ["ticker", "year"]
PLACE = ["year", "bucket"]
BUCKETS = 8


def newest_report_state(decoded: DataFrame, order_by: Sequence[str] = LOG_POSITION) -> DataFrame:
    """Streaming aggregate: newest decoded report per (ticker, year) by ``order_by``."""
    fields = [f for f in REPORT_FIELDS if f not in KEYS] + [
        f for f in order_by if f not in REPORT_FIELDS
    ]
    newest = (
        keyed_reports(decoded)
        .groupBy(*KEYS)
        .agg(F.max_by(F.struct(*fields), F.struct(*order_by)).alias("r"))
    )
    return newest.select(*KEYS, *[F.col(f"r.{f}").alias(f) for f in fields])


def touched(batch: DataFrame) -> dict[int, list[int]]:
    """The buckets of each year that a micro-batch reaches: calendar years times buckets at most."""
    places: dict[int, list[int]] = {}
    for year, bucket in batch.select(*PLACE).distinct().collect():
        places.setdefault(year, []).append(bucket)
    return places


def within(places: dict[int, list[int]]) -> Column:
    """A filter on partitions, which keeps Spark from reading any others."""
    parts = [(F.col("year") == y) & F.col("bucket").isin(b) for y, b in places.items()]
    return functools.reduce(Column.__or__, parts)


def merge_into_store(batch: DataFrame, store_path: str, buckets: int = BUCKETS) -> DataFrame:
    """Replace the stored rows of the batch's keys with the batch rows; returns the new rows of the
    touched buckets (lineage already cut). ``buckets`` must stay the same for the life of a store."""
    spark = batch.sparkSession
    merged = batch.withColumn("bucket", F.pmod(F.xxhash64("ticker"), F.lit(buckets)).cast("int"))
    if has_table(spark, store_path):
        old = spark.read.parquet(store_path).where(within(touched(merged)))
        kept = old.join(batch.select(*KEYS), KEYS, "left_anti")
        merged = kept.unionByName(merged.select(*old.columns))
    merged = merged.checkpoint(eager=True)
    overwrite(merged, store_path, PLACE)
    return merged


def overwrite(df: DataFrame, path: str, partitions: Sequence[str]) -> None:
    """Replace the partitions that ``df`` has rows of, each written as one file."""
    (
        df.repartition(*partitions).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions)
        .parquet(path)
    )


class LiveOutputs:
    """The ``foreachBatch`` handler: merges a micro-batch into the store and refreshes outputs.

    ``board`` and ``stats`` are year-partitioned tables of the current board and statistics;
    ``snapshots`` receives the whole board after every micro-batch, one folder per batch id;
    ``console`` also prints the whole board, untruncated, after every micro-batch (the board
    holds k rows plus ties per year, so it is small). The sums and leading reports of each bucket
    are kept in ``{store}_moments`` and ``{store}_leaders``. ``buckets`` is how many parts each year of
    the store has, which are written in parallel; neither it nor ``k`` may change for the life of a store.
    """

    def __init__(
        self,
        store: str,
        board: str | None = None,
        stats: str | None = None,
        snapshots: str | None = None,
        k: int = 5,
        console: bool = False,
        buckets: int = BUCKETS,
    ):
        self.store, self.board, self.stats, self.snapshots, self.k = store, board, stats, snapshots, k
        self.console, self.buckets = console, buckets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        # The changed keys are read several times; a reliable checkpoint evaluates the stateful
        # micro-batch once and survives the loss of an executor.
        batch = batch.checkpoint(eager=True)
        if batch.isEmpty():
            return
        merged = merge_into_store(batch, self.store, self.buckets)
        if self.board or self.stats:
            self.refresh(merged, [r.year for r in batch.select("year").distinct().collect()])
        if self.board and (self.snapshots or self.console):
            whole = batch.sparkSession.read.parquet(self.board)
            if self.snapshots:
                whole.write.mode("overwrite").parquet(f"{self.snapshots}/batch_id={batch_id}")
            if self.console:
                rows = whole.count()
                whole.orderBy("year", "Rank", "ticker").show(rows, truncate=False)

    def refresh(self, merged: DataFrame, years: list[int]) -> None:
        """Sum up the rewritten buckets, then publish the board and statistics of their years."""
        scored = scoring.z_scores(merged, keep=["bucket"])
        of_years = lambda path: merged.sparkSession.read.parquet(path).where(F.col("year").isin(years))
        overwrite(peers.peer_moments(scored, PLACE), f"{self.store}_moments", PLACE)
        stats = peers.stats_of_moments(peers.merge_moments(of_years(f"{self.store}_moments")))
        if self.stats:
            overwrite(stats, self.stats, ["year"])
        if self.board:
            leaders = peers.top_k(scored, self.k, PLACE).drop("Rank")
            overwrite(leaders, f"{self.store}_leaders", PLACE)
            board = peers.top_k(of_years(f"{self.store}_leaders"), self.k)
            board = peers.peer_comparison(board, stats=stats).select(*LEADERBOARD_FIELDS)
            overwrite(board, self.board, ["year"])


def start_live(
    messages: DataFrame,
    checkpoint: str,
    outputs: LiveOutputs,
    trigger: dict | None = None,
    decode: Callable[[DataFrame], DataFrame] | None = None,
    order_by: Sequence[str] = LOG_POSITION,
) -> StreamingQuery:
    """Start the stateful stream: decode, keep the newest report per key, publish per batch.

    ``messages`` is any streaming DataFrame of Kafka-shaped records (a topic or a folder);
    ``decode`` may replace the message decoder for other report sources.
    """
    decoded = decode(messages) if decode else decode_reports(messages, keep=LOG_POSITION)
    state = newest_report_state(decoded, order_by)
    writer = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(outputs)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_scored_stream(
    messages: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Score each message on arrival, without state, appending one row per keyed message.

    The file sink and checkpoint make the output exactly once across stops and restarts.
    """
    decoded = keyed_reports(decode_reports(messages, keep=LOG_POSITION))
    scored = scoring.z_scores(decoded, keep=["partition", "offset", "timestamp"]).select(
        "partition", "offset", "timestamp", "ticker", "year", "Z_Score", "Health_Zone"
    )
    writer = (
        scored.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
