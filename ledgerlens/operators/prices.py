"""Share prices from intraday trade prints: daily closes, yearly means and the report price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.workspace import ensure_checkpoint_dir


def _good_prints(prints: DataFrame) -> DataFrame:
    return prints.where(~F.isnan("price")).select(
        "ticker",
        F.to_date("trade_ts").alias("trade_date"),
        "trade_ts",
        "print_id",
        "price",
    )


def _last_price() -> F.Column:
    """The price of the last print; time and print id form one number, so that Spark can hash."""
    time = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', trade_ts)")
    order = time.cast("decimal(18,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("print_id")
    return F.max_by("price", order.cast("decimal(38,0)")).alias("close")


def daily_close(prints: DataFrame) -> DataFrame:
    """Closing price and print count per (ticker, trade_date) from trade prints.

    The close is the price of the last print of the day by trade time, ties broken by the
    greater print id; bad ticks (NaN prices) are skipped. ``prints`` counts distinct print ids,
    so a print delivered twice counts once. Delivery time plays no part: a late print counts on
    its trade date.

    Copies of a print are first collapsed by a hash aggregate keyed by (ticker, day, print id),
    which spreads even a ticker with a large share of all prints evenly over tasks. The day's
    close and count then combine on the map side, so the second shuffle carries about one row
    per ticker, day and task.
    """
    unique = _good_prints(prints).groupBy("ticker", "trade_date", "print_id").agg(
        F.max("trade_ts").alias("trade_ts"), F.max("price").alias("price")
    )
    return unique.groupBy("ticker", "trade_date").agg(
        _last_price(), F.count(F.lit(1)).alias("prints")
    )


def daily_close_price(prints: DataFrame) -> DataFrame:
    """Closing price per (ticker, trade_date), without the print count.

    Copies of a print cannot change the close, so no de-duplication is needed: the aggregate
    combines on the map side and the shuffle carries about one row per ticker, day and task.
    """
    return _good_prints(prints).groupBy("ticker", "trade_date").agg(_last_price())


def last_prints(prints: DataFrame) -> DataFrame:
    """The last print of each (ticker, trade_date): its price as ``close``, trade time and print id.

    The trade time and id tell which of two such rows is the later one, so results over parts of the
    prints can be merged by ``later_prints``.
    """
    return later_prints(_good_prints(prints).withColumnRenamed("price", "close"))


def later_prints(prints: DataFrame) -> DataFrame:
    """Of several last prints of a (ticker, trade_date), the one with the greatest time and id."""
    last = F.max_by(F.struct("close", "trade_ts", "print_id"), F.struct("trade_ts", "print_id"))
    return prints.groupBy("ticker", "trade_date").agg(last.alias("last")).select("ticker", "trade_date", "last.*")


def yearly_mean_price(closes: DataFrame) -> DataFrame:
    """Mean daily close per (ticker, calendar year), each trading day once, and the day count."""
    return closes.groupBy("ticker", F.year("trade_date").alias("year")).agg(
        F.avg("close").alias("mean_close"), F.count(F.lit(1)).alias("days")
    )


def resolve_close_price(periods: DataFrame, closes: DataFrame) -> DataFrame:
    """Price of each report period: the close on exactly the period end (``exact``), else the
    mean close of that calendar year (``year_mean``; days after the report included), else 0.0
    (``none``). The last close before the date is never used.

    ``periods`` needs ``ticker`` and ``period_end``; its other columns are kept. The daily
    closes are read once: each report key meets the closes of its ticker and calendar year, and
    one aggregate per report yields both the yearly mean and the exact-date close, so the trade
    prints behind ``closes`` are shuffled a single time. ``periods`` (one row per report) is
    checkpointed because it is read twice, for the keys and for the result.
    """
    ensure_checkpoint_dir(periods.sparkSession)
    periods = periods.checkpoint(eager=True)
    keys = periods.select("ticker", "period_end", F.year("period_end").alias("price_year"))
    days = closes.select(
        "ticker", F.year("trade_date").alias("price_year"), "trade_date", "close"
    )
    prices = (
        keys.join(days, ["ticker", "price_year"], "left")
        .groupBy("ticker", "period_end")
        .agg(
            F.max(F.when(F.col("trade_date") == F.col("period_end"), F.col("close"))).alias(
                "exact_close"
            ),
            F.avg("close").alias("year_close"),
        )
    )
    joined = periods.join(prices, ["ticker", "period_end"], "left")
    return joined.withColumns(
        {
            "close_price": F.coalesce("exact_close", "year_close", F.lit(0.0)),
            "price_source": F.when(F.col("exact_close").isNotNull(), F.lit("exact"))
            .when(F.col("year_close").isNotNull(), F.lit("year_mean"))
            .otherwise(F.lit("none")),
        }
    ).drop("exact_close", "year_close")


def price_sources_by_year(resolved: DataFrame) -> DataFrame:
    """Per report year: reports, how many were priced from the exact-date close, the yearly
    mean or not at all, and the exact share."""
    counts = resolved.groupBy("year").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(F.col("price_source") == "exact", 1)).alias("exact"),
        F.count(F.when(F.col("price_source") == "year_mean", 1)).alias("year_mean"),
        F.count(F.when(F.col("price_source") == "none", 1)).alias("none"),
    )
    return counts.withColumn("exact_share", F.col("exact") / F.col("reports"))
