"""Jobs that build reports from statement lines, trade prints and filings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import assembly, prices, statements
from ledgerlens.operators.reports import changed_reports, latest_reports as newest_reports
from ledgerlens.sources.filings import filing_line_items as parse_filings
from ledgerlens.sources.messages import (
    DEFAULT_TOPIC,
    decode_reports,
    encode_reports,
    read_message_table,
    write_message_folder,
    write_topic,
)
from ledgerlens.sources.report_files import read_reports_csv, write_reports_csv
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import run_dir, stored

DEFAULT_WATCHLIST = "core_ten"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "statement_lines")


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return statements.period_summary(_lines(spark, folder))


def _closes(spark: SparkSession, folder: str) -> DataFrame:
    return prices.daily_close(read_table(spark, folder, "trade_prints"))


def _close_prices(spark: SparkSession, folder: str) -> DataFrame:
    return prices.daily_close_price(read_table(spark, folder, "trade_prints"))


def current_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of each line item per company, statement and period."""
    return statements.current_statement_lines(_lines(spark, folder))


def rejected_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Company periods with an unconvertible mapped amount or period date."""
    lines = _lines(spark, folder)
    return statements.rejected_periods(lines, statements.period_summary(lines))


def companies_with_both_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Companies with both an income statement and a balance sheet."""
    return statements.companies_with_both_statements(_lines(spark, folder))


def report_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Fiscal periods that give a report."""
    lines = _lines(spark, folder)
    return statements.report_periods(
        statements.period_summary(lines), statements.companies_with_both_statements(lines)
    )


def statement_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row of amounts per company, statement and usable period."""
    return statements.statement_pivot(_summary(spark, folder))


def joined_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Income amounts with the same-date balance amounts, per report period."""
    lines = _lines(spark, folder)
    joined = statements.joined_statements(
        statements.period_summary(lines), statements.companies_with_both_statements(lines)
    )
    return joined.drop("period_end")


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Closing price and print count per ticker and trading day."""
    return _closes(spark, folder)


def yearly_mean_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily close per ticker and calendar year."""
    return prices.yearly_mean_price(_close_prices(spark, folder))


def resolved_close_price(spark: SparkSession, folder: str) -> DataFrame:
    """The price of each report period and where it came from."""
    resolved = prices.resolve_close_price(report_periods(spark, folder), _close_prices(spark, folder))
    return resolved.select("ticker", "period_end", "close_price", "price_source")


def assembled_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Annual reports from statement lines and trade prints."""
    return assembly.assemble_reports(
        _lines(spark, folder), read_table(spark, folder, "trade_prints")
    )


def watchlist_reports(
    spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Assembled reports of the companies on one watchlist."""
    tickers = assembly.listed_tickers(read_table(spark, folder, "watchlist"), list_name)
    prints = read_table(spark, folder, "trade_prints")
    return assembly.assemble_reports(_lines(spark, folder), prints, tickers)


def report_publish(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Assemble every report and publish one keyed JSON message per report.

    Messages go to ``target``, a folder of records shaped like the report log (a fresh folder
    under the shared folder when not given), or to ``topic`` of the Kafka ``servers``. Returns the
    published reports.
    """
    reports = stored(assembled_reports(spark, folder), "published_reports")
    _publish(reports, target, servers, topic)
    return reports


def _publish(reports: DataFrame, target: str | None, servers: str | None, topic: str) -> None:
    if servers:
        write_topic(encode_reports(reports), servers, topic)
    else:
        write_message_folder(encode_reports(reports), target or run_dir(reports.sparkSession, "report_log"))


def changed_report_publish(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    servers: str | None = None,
    topic: str = DEFAULT_TOPIC,
    log: DataFrame | None = None,
) -> DataFrame:
    """Assemble every report, but publish only those that the log lacks or holds with other values.

    ``log`` has the messages published so far, such as ``read_topic`` gives; by default it is the
    folder's. The other arguments are those of ``report_publish``. Returns the published reports with
    ``change``, which is new or changed.
    """
    log = log if log is not None else read_message_table(spark, folder)
    logged = newest_reports(decode_reports(log))
    reports = stored(changed_reports(assembled_reports(spark, folder), logged), "changed_reports")
    _publish(reports, target, servers, topic)
    return reports


def filing_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled report amounts parsed from HTML statement filings."""
    return parse_filings(read_table(spark, folder, "filings"))


def filing_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Annual reports built from the counted HTML filings and trade prints."""
    filings = read_table(spark, folder, "filings")
    return assembly.reports_from_filings(filings, _close_prices(spark, folder))


def filings_to_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Parse filings into reports, write them as CSV with a header and read them back."""
    target = target or run_dir(spark, "filing_reports_csv")
    write_reports_csv(filing_reports(spark, folder), target)
    return read_reports_csv(spark, target)


def price_source_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year, how report prices were found: exact-date close, yearly mean or none."""
    resolved = prices.resolve_close_price(report_periods(spark, folder), _close_prices(spark, folder))
    return prices.price_sources_by_year(resolved.withColumn("year", F.year("period_end")))


def period_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each company period with statement lines and whether it became a report, or why not."""
    lines = _lines(spark, folder)
    return statements.period_outcomes(
        statements.period_summary(lines), statements.companies_with_both_statements(lines)
    )
