"""From raw statement lines to one row of report amounts per company period.

Vendor deliveries repeat rows and restate values with a later ``filed_at``. The current value of
a line item is the one filed last. Rather than resolving lines, pivoting them and joining the two
statements as three shuffles, ``period_summary`` does all three in a single aggregation keyed by
(ticker, period_end): each line's text is converted first, then for each mapped (statement,
label) pair ``max_by`` keeps the value and badness filed last. Every buffer is fixed-width, so
Spark plans a hash aggregate that combines on the map side. The income and balance sheet of the
same date meet in the same group, so the same-date join costs nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import iso_date_or_null, parse_amount_text
from ledgerlens.schema import (
    BALANCE_ITEMS,
    INCOME_ITEMS,
    MAPPED_LABELS,
    NULLABLE_ITEMS,
    STATEMENT_ITEMS,
)

STATEMENTS = ("income", "balance")


def _slot(statement: str, label: str) -> str:
    """Column name of the current text of one (statement, label) pair."""
    return f"{statement}__{label.lower().replace(' ', '_')}"


def valid_statement_lines(lines: DataFrame) -> DataFrame:
    """Income and balance lines whose period end is a real ``YYYY-MM-DD`` date."""
    return (
        lines.where(F.col("statement").isin(*STATEMENTS))
        .withColumn("period_date", iso_date_or_null(F.col("period_end")))
        .where(F.col("period_date").isNotNull())
    )


def current_statement_lines(lines: DataFrame) -> DataFrame:
    """The current value of each line item per (ticker, statement, period_end, line_item).

    Repeated rows count once and the row filed last wins. The text converts by
    ``parse_amount_text``; unconvertible text gives NULL with ``bad`` set.
    """
    latest = (
        valid_statement_lines(lines)
        .groupBy("ticker", "statement", "period_date", "line_item")
        .agg(
            F.max_by("value", "filed_at").alias("raw"),
            F.max("filed_at").alias("filed_at"),
        )
    )
    value, bad = parse_amount_text(F.col("raw"))
    return latest.select(
        "ticker",
        "statement",
        F.col("period_date").alias("period_end"),
        "line_item",
        value.alias("value"),
        "filed_at",
        bad.alias("bad"),
    )


def period_summary(lines: DataFrame) -> DataFrame:
    """One row per (ticker, period_end) with statement presence, badness and mapped amounts.

    Columns: ``ticker``, ``period_end`` (date), ``has_income``, ``has_balance``, ``bad_value``
    (the current line of a mapped label, in either statement, holds unconvertible text), and one
    parsed amount column per statement and label of that statement's own fields, NULL when the
    line is absent or NULL.

    Each line's text is converted before aggregating, so every aggregation buffer is a number,
    a flag or a timestamp and Spark can use hash aggregation with map-side combine.
    """
    value, bad = parse_amount_text(F.col("value"))
    valid = valid_statement_lines(lines).select(
        "ticker", "statement", "period_date", "line_item", "filed_at",
        value.alias("num"), bad.alias("bad"),
    )
    aggs = []
    bad_slots = []
    for statement in STATEMENTS:
        aggs.append(F.max(F.col("statement") == statement).alias(f"has_{statement}"))
        own = set(STATEMENT_ITEMS[statement].values())
        for label in MAPPED_LABELS:
            hit = (F.col("statement") == statement) & (F.col("line_item") == label)
            filed = F.when(hit, F.col("filed_at"))
            slot = _slot(statement, label)
            if label in own:
                # Only a statement's own labels become report fields.
                aggs.append(F.max_by(F.when(hit, F.col("num")), filed).alias(slot))
            aggs.append(F.max_by(F.when(hit, F.col("bad")), filed).alias(f"{slot}__bad"))
            bad_slots.append(f"{slot}__bad")
    summary = valid.groupBy("ticker", F.col("period_date").alias("period_end")).agg(*aggs)
    any_bad = F.coalesce(
        F.greatest(*[F.col(c).cast("int") for c in bad_slots]) == 1, F.lit(False)
    )
    return summary.select(
        "ticker",
        "period_end",
        F.coalesce("has_income", F.lit(False)).alias("has_income"),
        F.coalesce("has_balance", F.lit(False)).alias("has_balance"),
        any_bad.alias("bad_value"),
        *[_slot(st, label) for st in STATEMENTS for label in STATEMENT_ITEMS[st].values()],
    )


def bad_date_periods(lines: DataFrame) -> DataFrame:
    """Distinct (ticker, period_end text) whose period end is not a valid ISO date."""
    return (
        lines.where(iso_date_or_null(F.col("period_end")).isNull())
        .select("ticker", "period_end")
        .distinct()
    )


def rejected_periods(lines: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Company periods that cannot become a report, with reason ``bad_value`` or ``bad_date``.

    A bad period never stops the job; other periods of the same company are unaffected.
    """
    summary = summary if summary is not None else period_summary(lines)
    bad_value = summary.where("bad_value").select(
        "ticker",
        F.date_format("period_end", "yyyy-MM-dd").alias("period_end"),
        F.lit("bad_value").alias("reason"),
    )
    bad_date = bad_date_periods(lines).withColumn("reason", F.lit("bad_date"))
    return bad_value.unionByName(bad_date)


def companies_with_both_statements(lines: DataFrame) -> DataFrame:
    """Tickers with at least one income line and one balance line of a valid period.

    One small aggregate by ticker straight from the lines; lines with NULL or bad values count.
    """
    return (
        valid_statement_lines(lines)
        .groupBy("ticker")
        .agg(
            F.max(F.col("statement") == "income").alias("i"),
            F.max(F.col("statement") == "balance").alias("b"),
        )
        .where("i AND b")
        .select("ticker")
    )


def _report_rows(summary: DataFrame, both: DataFrame) -> DataFrame:
    """Summary rows of the periods that give a report: an income statement, no bad mapped
    value, and a company that has both statements (``both``)."""
    return summary.where(F.col("has_income") & ~F.col("bad_value")).join(both, "ticker", "left_semi")


def _period_keys() -> list[F.Column]:
    return [
        F.col("ticker"),
        F.col("period_end"),
        F.date_format("period_end", "yyyy-MM-dd").alias("report_date"),
        F.year("period_end").alias("year"),
    ]


def report_periods(summary: DataFrame, both: DataFrame) -> DataFrame:
    """Periods that give a report, one per company and income-statement period end.

    ``report_date`` is the ISO text of the period end, ``year`` its calendar year whatever the
    fiscal year end.
    """
    return _report_rows(summary, both).select(*_period_keys())


def _field(statement: str, field: str, label: str) -> F.Column:
    value = F.col(_slot(statement, label))
    if field in NULLABLE_ITEMS:
        return value.alias(field)
    return F.coalesce(value, F.lit(0.0)).alias(field)


def statement_pivot(summary: DataFrame) -> DataFrame:
    """One wide row per (ticker, statement, period_end) of a period without bad mapped values.

    A field takes its own statement's line; an absent line or NULL value is 0.0, except
    ``retained_earnings`` and ``market_cap``, which stay NULL; NaN stays NaN. Fields of the other
    statement are NULL.
    """
    fields = list(INCOME_ITEMS) + list(BALANCE_ITEMS)
    rows = []
    for statement in STATEMENTS:
        own = STATEMENT_ITEMS[statement]
        cols = [F.lit(statement).alias("statement"), F.col(f"has_{statement}").alias("present")]
        for field in fields:
            if field in own:
                cols.append(_field(statement, field, own[field]))
            else:
                cols.append(F.lit(None).cast("double").alias(field))
        rows.append(F.struct(*cols))
    return (
        summary.where(~F.col("bad_value"))
        .select("ticker", "period_end", F.inline(F.array(*rows)))
        .where("present")
        .select(
            "ticker",
            "statement",
            "period_end",
            "total_revenue",
            "net_income",
            "current_assets",
            "current_liabilities",
            "total_assets",
            "total_liabilities",
            "stockholders_equity",
            "interest_expense",
            "ebit",
            "retained_earnings",
            "market_cap",
        )
    )


def joined_statements(summary: DataFrame, both: DataFrame) -> DataFrame:
    """Each report period's income amounts with the balance amounts of exactly the same date.

    With no balance sheet of that date, the five balance amounts are 0.0 and retained earnings
    and market cap are NULL, which is what the absent-line rule gives as well. Balance-only
    periods give nothing.
    """
    return _report_rows(summary, both).select(
        *_period_keys(),
        *[_field("income", f, label) for f, label in INCOME_ITEMS.items()],
        *[_field("balance", f, label) for f, label in BALANCE_ITEMS.items()],
    )


def period_outcomes(summary: DataFrame, both: DataFrame) -> DataFrame:
    """What became of each company period with valid statement lines: ``report``, or the reason
    it gave none: ``missing_statement`` (the company lacks a whole statement), ``bad_value`` (an
    unconvertible mapped amount) or ``balance_only`` (no income statement for that date)."""
    flagged = summary.join(
        both.withColumn("_both", F.lit(True)), "ticker", "left"
    )
    outcome = (
        F.when(F.col("_both").isNull(), F.lit("missing_statement"))
        .when(F.col("bad_value"), F.lit("bad_value"))
        .when(~F.col("has_income"), F.lit("balance_only"))
        .otherwise(F.lit("report"))
    )
    return flagged.select(
        "ticker",
        "period_end",
        F.year("period_end").alias("year"),
        "has_income",
        "has_balance",
        outcome.alias("outcome"),
    )
