"""Live closing prices: daily closes and yearly mean prices kept current while trade prints stream in.

The closes are a table of their own, with one row per ticker and trading day, partitioned by year and
ticker bucket. Each row keeps the trade time and id of the print that set the close. So a late print
replaces a past close exactly when it is the later trade, and no old print is read again. Merging is a
maximum: prints may come in any order, twice, or in a replayed micro-batch, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators.prices import last_prints, later_prints, yearly_mean_price
from ledgerlens.streaming.live import BUCKETS, PLACE, overwrite, touched, within
from ledgerlens.workspace import ensure_checkpoint_dir, has_table


class LivePrices:
    """The ``foreachBatch`` handler: merges a micro-batch of prints into ``closes``, the daily closes,
    and refreshes ``yearly``, the mean close per ticker and year, for the buckets that it reached.

    ``buckets`` is how many parts each year has; it may not change for the life of the tables.
    """

    def __init__(self, closes: str, yearly: str, buckets: int = BUCKETS):
        self.closes, self.yearly, self.buckets = closes, yearly, buckets

    def placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("ticker"), F.lit(self.buckets)).cast("int"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ensure_checkpoint_dir(spark)
        with_place = lambda rows: self.placed(rows).withColumn("year", F.year("trade_date"))
        merged = with_place(last_prints(batch)).checkpoint(eager=True)
        if merged.isEmpty():
            return
        if has_table(spark, self.closes):
            old = spark.read.parquet(self.closes).where(within(touched(merged)))
            # The partitions that are read here are overwritten next.
            merged = with_place(later_prints(old.unionByName(merged))).checkpoint(eager=True)
        overwrite(merged, self.closes, PLACE)
        overwrite(self.placed(yearly_mean_price(merged)), self.yearly, PLACE)


def start_live_prices(
    prints: DataFrame, checkpoint: str, outputs: LivePrices, trigger: dict | None = None
) -> StreamingQuery:
    """Start the stream of trade prints; started again with the same folders, it goes on where it stopped."""
    writer = prints.writeStream.option("checkpointLocation", checkpoint).foreachBatch(outputs)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
