"""Annual report assembly from statement lines and trade prints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.prices import daily_close_price, resolve_close_price
from ledgerlens.operators.statements import (
    companies_with_both_statements,
    joined_statements,
    period_summary,
)
from ledgerlens.schema import REPORT_FIELDS


def assemble_reports(lines: DataFrame, prints: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """One report per company and income-statement period, in the report message layout.

    Companies lacking either statement and periods with an unconvertible mapped amount are
    skipped; the job never stops on them. The result does not depend on the order or repetition
    of input rows. With ``tickers``, a table with that column, only the lines and prints of these
    companies are processed.
    """
    if tickers is not None:
        lines, prints = (x.join(tickers, "ticker", "left_semi") for x in (lines, prints))
    periods = joined_statements(period_summary(lines), companies_with_both_statements(lines))
    priced = resolve_close_price(periods, daily_close_price(prints))
    return priced.select(*REPORT_FIELDS)


def select_universe(reports: DataFrame, watchlist: DataFrame, list_name: str) -> DataFrame:
    """Rows whose ticker equals, as exact text, a ticker of watchlist ``list_name``.

    A semi join keeps each row once however often its ticker is listed.
    """
    return reports.join(listed_tickers(watchlist, list_name), "ticker", "left_semi")


def listed_tickers(watchlist: DataFrame, list_name: str) -> DataFrame:
    return watchlist.where(F.col("list_name") == list_name).select("ticker")


def reports_from_filings(filings: DataFrame, closes: DataFrame) -> DataFrame:
    """One report per counted income filing, with the counted balance filing of the same ticker
    and period end. Only the latest filing per (ticker, statement, period_end) counts (ties:
    greater filing id), so an amendment replaces the original. An absent or NULL item is 0.0,
    except retained earnings and market cap, which stay NULL; with no balance filing every
    balance field follows that rule. The price is resolved as for statement-line reports.

    Items are parsed and pivoted inside each filing's record; a single aggregation by
    (ticker, period_end) then keeps the latest income and balance filing with ``max_by``.
    """
    from ledgerlens.schema import BALANCE_ITEMS, INCOME_ITEMS, NULLABLE_ITEMS
    from ledgerlens.sources.filings import filing_items

    def item(label: str) -> F.Column:
        return F.try_element_at(
            F.filter(F.col("items"), lambda x: x["line_item"] == label), F.lit(1)
        )["value"]

    per_filing = filing_items(filings).select(
        "ticker",
        "statement",
        "period_end",
        F.struct("filed_at", "filing_id").alias("version"),
        F.struct(*[item(label).alias(n) for n, label in INCOME_ITEMS.items()]).alias("income"),
        F.struct(*[item(label).alias(n) for n, label in BALANCE_ITEMS.items()]).alias("balance"),
    )

    def latest(statement: str) -> F.Column:
        mine = F.col("statement") == statement
        return F.max_by(F.when(mine, F.col(statement)), F.when(mine, F.col("version")))

    periods = per_filing.groupBy("ticker", "period_end").agg(
        F.max(F.col("statement") == "income").alias("has_income"),
        latest("income").alias("i"),
        latest("balance").alias("b"),
    )

    def field(part: str, name: str) -> F.Column:
        value = F.col(f"{part}.{name}")
        return value.alias(name) if name in NULLABLE_ITEMS else F.coalesce(value, F.lit(0.0)).alias(name)

    reports = periods.where("has_income").select(
        "ticker",
        "period_end",
        F.date_format("period_end", "yyyy-MM-dd").alias("report_date"),
        F.year("period_end").alias("year"),
        *[field("i", n) for n in INCOME_ITEMS],
        *[field("b", n) for n in BALANCE_ITEMS],
    )
    return resolve_close_price(reports, closes).select(*REPORT_FIELDS)
