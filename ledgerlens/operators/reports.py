"""Operators over the decoded report log: newest version per key, quarantine and audit."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.functions.dates import iso_date_or_null
from ledgerlens.schema import AMOUNT_FIELDS, LOG_POSITION, REPORT_FIELDS
from ledgerlens.sources.messages import decode_reports, is_json_object


def keyed_reports(decoded: DataFrame) -> DataFrame:
    """Decoded reports that have both a ticker and a year; the rest can never become a report."""
    return decoded.where(F.col("ticker").isNotNull() & F.col("year").isNotNull())


def latest_reports(
    decoded: DataFrame,
    order_by: Sequence[str] = LOG_POSITION,
    keep_position: bool = False,
) -> DataFrame:
    """The newest report per (ticker, year), so resent copies and restatements count once.

    Newest means the greatest ``order_by`` tuple, by default (timestamp, partition, offset): a
    message with an earlier create time never replaces a later one, whatever its offset.
    Tickers compare as exact text. One aggregation with a map-side partial ``max_by``.
    """
    fields = [f for f in REPORT_FIELDS if f not in ("ticker", "year")]
    payload = F.struct(*fields, *order_by)
    newest = (
        keyed_reports(decoded)
        .groupBy("ticker", "year")
        .agg(F.max_by(payload, F.struct(*order_by)).alias("r"))
    )
    cols = [F.col("ticker"), F.col("year")] + [F.col(f"r.{f}").alias(f) for f in fields]
    if keep_position:
        cols += [F.col(f"r.{f}").alias(f) for f in order_by]
    return newest.select(*cols)


def changed_reports(reports: DataFrame, logged: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """The reports that ``logged`` lacks or has with other values, with ``change``: new or changed.

    ``logged`` has one row per ticker and year. Of several reports of a ticker in one year, that with the
    latest report_date counts. Numbers differ beyond ``tolerance``, relative to the larger one; NULL
    equals only NULL, and NaN only NaN.
    """
    fields = [f for f in REPORT_FIELDS if f not in ("ticker", "year")]
    newest = reports.groupBy("ticker", "year").agg(F.max_by(F.struct(*fields), "report_date").alias("own"))
    known = logged.select("ticker", "year", F.struct(*fields).alias("known"))

    def same(name: str) -> Column:
        a, b = F.col(f"own.{name}"), F.col(f"known.{name}")
        if name not in AMOUNT_FIELDS:
            return a.eqNullSafe(b)
        near = ~F.isnan(a) & ~F.isnan(b) & (F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b)))
        finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
        return a.eqNullSafe(b) | F.coalesce(near & finite, F.lit(False))

    unchanged = functools.reduce(Column.__and__, map(same, fields))
    change = F.when(F.col("known").isNull(), "new").when(~unchanged, "changed")
    return newest.join(known, ["ticker", "year"], "left").select(
        "ticker", "year", "own.*", change.alias("change")
    ).where("change IS NOT NULL")


def bad_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become a report, with ``reason``: ``unparsable`` (not a JSON object),
    ``no_ticker`` or ``no_year``. Position and raw value are kept for inspection."""
    decoded = decode_reports(messages, keep=["partition", "offset", "timestamp", "value"])
    fields = [F.col(f) for f in REPORT_FIELDS]
    reason = (
        F.when(~is_json_object(F.col("value"), fields), F.lit("unparsable"))
        .when(F.col("ticker").isNull(), F.lit("no_ticker"))
        .when(F.col("year").isNull(), F.lit("no_year"))
    )
    return (
        decoded.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "timestamp", "reason", "value")
    )


def restatement_audit(messages: DataFrame) -> DataFrame:
    """Company-years sent more than once, and whether the repeats changed anything.

    ``versions`` counts distinct raw values; ``changed`` is true when two messages differ in any
    of the fifteen decoded fields, NaN equal to NaN and NULL to NULL. Comparing the least and
    greatest field tuple answers that without a second distinct aggregate. Raw values are
    compared by their SHA-256 digest, so the distinct count shuffles 32 bytes per message
    instead of whole message bodies, some of which carry long notes.
    """
    decoded = keyed_reports(decode_reports(messages, keep=["timestamp", "value"]))
    fields = F.struct(*REPORT_FIELDS)
    audit = decoded.groupBy("ticker", "year").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.sha2(F.col("value"), 256)).alias("versions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.min(fields).alias("lo"),
        F.max(fields).alias("hi"),
    )
    return audit.where(F.col("messages") >= 2).select(
        "ticker",
        "year",
        "messages",
        "versions",
        "first_timestamp",
        "last_timestamp",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed"),
    )


def report_versions(decoded: DataFrame, order_by: Sequence[str] = LOG_POSITION) -> DataFrame:
    """Per (ticker, year) sent at least twice: ``messages``, ``changed`` (two messages differ in
    a decoded field), and the ``first`` and ``last`` version as structs of the report fields,
    by log position. One aggregation with map-side combine."""
    fields = [f for f in REPORT_FIELDS if f not in ("ticker", "year")]
    payload = F.struct(*fields)
    position = F.struct(*order_by)
    agg = (
        keyed_reports(decoded)
        .groupBy("ticker", "year")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min(payload).alias("lo"),
            F.max(payload).alias("hi"),
            F.min_by(payload, position).alias("first"),
            F.max_by(payload, position).alias("last"),
        )
    )
    return agg.where(F.col("messages") >= 2).select(
        "ticker",
        "year",
        "messages",
        (~F.col("lo").eqNullSafe(F.col("hi"))).alias("changed"),
        "first",
        "last",
    )


def report_history(decoded: DataFrame, order_by: Sequence[str] = LOG_POSITION) -> DataFrame:
    """The versions of each (ticker, year), so that any past state of the log can be rebuilt.

    A message that differs from the one before it in any field starts a version, in force from its
    ``timestamp`` (``valid_from``) until the next version (``valid_to``, NULL for the current one).
    NULL equals NULL and NaN equals NaN. Both windows and the aggregation share one shuffle by
    (ticker, year), whose groups are the messages of a single report.
    """
    fields = [f for f in REPORT_FIELDS if f not in ("ticker", "year")]
    payload = F.struct(*fields)
    log = Window.partitionBy("ticker", "year").orderBy(*order_by)
    starts = (~payload.eqNullSafe(F.lag(payload).over(log))).cast("int")
    versions = (
        keyed_reports(decoded).withColumn("starts", starts)
        .withColumn("version", F.sum("starts").over(log).cast("int"))
        .groupBy("ticker", "year", "version")
        .agg(
            F.min("timestamp").alias("valid_from"),
            F.count(F.lit(1)).alias("messages"),
            F.max_by(payload, F.struct(*order_by)).alias("report"),
        )
    )
    following = Window.partitionBy("ticker", "year").orderBy("version")
    return versions.select(
        "ticker", "year", "version", "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"), "messages", "report.*",
    )


def report_latency(decoded: DataFrame, order_by: Sequence[str] = LOG_POSITION) -> DataFrame:
    """Per (ticker, year): the first and current message time and the days from the current
    report's period end to the first message, a measure of how late reports are published.

    One aggregation with map-side combine; ``latency_days`` is NULL when the report date is
    missing or not an ISO date.
    """
    fields = [f for f in REPORT_FIELDS if f not in ("ticker", "year")]
    agg = (
        keyed_reports(decoded)
        .groupBy("ticker", "year")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("timestamp").alias("first_timestamp"),
            F.max_by(F.struct(*fields), F.struct(*order_by)).getField("report_date").alias(
                "report_date"
            ),
        )
    )
    period_end = iso_date_or_null(F.col("report_date"))
    return agg.select(
        "ticker",
        "year",
        "report_date",
        "messages",
        "first_timestamp",
        # UTC calendar day of the first message, independent of the session time zone.
        (
            F.floor(F.unix_micros("first_timestamp") / F.lit(86_400_000_000)).cast("int")
            - F.unix_date(period_end)
        ).alias("latency_days"),
    )
