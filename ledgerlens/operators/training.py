"""Training-set construction: zero-filled amounts, six ratios and a next-year growth label.

The look-ahead runs in a window by ticker ordered by year. A ticker has at most one current
report per year, so each window partition is small however large the log grows, and the many
tickers spread evenly over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import safe_div, zero_if_missing
from ledgerlens.schema import TRAINING_AMOUNTS, TRAINING_FIELDS

GROWTH_THRESHOLD = 0.05


def fill_missing(df: DataFrame, columns: list[str] = TRAINING_AMOUNTS) -> DataFrame:
    """NULL and NaN amounts become 0.0; infinity and text columns are untouched."""
    return df.withColumns({c: zero_if_missing(F.col(c).cast("double")) for c in columns})


def ratio_exprs() -> dict[str, Column]:
    """The six financial ratios; a zero divisor gives NULL. Negative equity is not special."""
    c = F.col
    return {
        "current_ratio": safe_div(c("current_assets"), c("current_liabilities")),
        "net_profit_margin": safe_div(c("net_income"), c("total_revenue")),
        "roe": safe_div(c("net_income"), c("stockholders_equity")),
        "roa": safe_div(c("net_income"), c("total_assets")),
        "debt_to_equity": safe_div(c("total_liabilities"), c("stockholders_equity")),
        "debt_to_assets": safe_div(c("total_liabilities"), c("total_assets")),
    }


def financial_ratios(reports: DataFrame) -> DataFrame:
    """Adds the six ratios after filling missing amounts with zero, as the training path does."""
    return fill_missing(reports).withColumns(ratio_exprs())


def _label_exprs(next_price: Column, threshold: float) -> dict[str, Column]:
    ret = F.when(next_price.isNotNull(), safe_div(next_price - F.col("close_price"), F.col("close_price")))
    return {
        "next_year_price": next_price,
        "yearly_return": ret,
        "label": F.when(ret > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0)),
    }


def growth_labels(
    df: DataFrame, consecutive: bool = False, threshold: float = GROWTH_THRESHOLD
) -> DataFrame:
    """Adds ``next_year_price``, ``yearly_return`` and ``label``.

    The next price is the close of the same ticker's next report by year (the next existing
    year, whatever the gap), or with ``consecutive=True`` only that of ``year + 1``. The label is
    1.0 when the return is strictly above ``threshold`` (5%), else 0.0, also when the return is
    NULL. Also adds
    ``next_year``, the year the look-ahead reached.
    """
    w = Window.partitionBy("ticker").orderBy("year")
    next_year = F.lead("year").over(w)
    next_close = F.lead("close_price").over(w)
    df = df.withColumns({"next_year": next_year, "_next_close": next_close})
    if consecutive:
        nxt = F.when(F.col("next_year") == F.col("year") + 1, F.col("_next_close"))
    else:
        nxt = F.col("_next_close")
    return df.withColumns(_label_exprs(nxt, threshold)).drop("_next_close")


def labelled_reports(reports: DataFrame) -> DataFrame:
    """All current reports with the 22 training columns, before any row is dropped.

    The look-ahead precedes the drops, so a dropped report still gives its predecessor's next
    price. ``next_year`` tells whether a next report exists.
    """
    base = fill_missing(reports.select("ticker", "year", "report_date", *TRAINING_AMOUNTS))
    return growth_labels(base.withColumns(ratio_exprs()))


def split_training_rows(labelled: DataFrame) -> DataFrame:
    """Adds ``reject_reason``: ``no_next_report`` for a ticker's last report, else
    ``undefined_value`` when a training column is NULL or NaN (a zero divisor, a zero close, a
    NULL report date), else NULL for a kept row. Infinity is kept."""
    undefined = F.lit(False)
    for c in TRAINING_FIELDS:
        col = F.col(c)
        is_double = c not in ("ticker", "year", "report_date")
        bad = col.isNull() | (F.isnan(col) if is_double else F.lit(False))
        undefined = undefined | bad
    return labelled.withColumn(
        "reject_reason",
        F.when(F.col("next_year").isNull(), F.lit("no_next_report")).when(
            undefined, F.lit("undefined_value")
        ),
    )


def build_training_set(reports: DataFrame) -> DataFrame:
    """The 22-column training set from current reports: one row per kept (ticker, year)."""
    rows = split_training_rows(labelled_reports(reports))
    return rows.where(F.col("reject_reason").isNull()).select(*TRAINING_FIELDS)


def training_rejects(reports: DataFrame) -> DataFrame:
    """Current reports the training set drops, with the reason; together with the training set
    they cover every current report exactly once."""
    rows = split_training_rows(labelled_reports(reports))
    return rows.where(F.col("reject_reason").isNotNull()).select(
        "ticker", "year", F.col("reject_reason").alias("reason")
    )


def training_preview(training: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` training rows by ticker (code-point order) and year: a top-n report."""
    return (
        training.select("ticker", "year", "roe", "debt_to_equity", "label")
        .orderBy("ticker", "year")
        .limit(n)
    )


def label_counts(training: DataFrame) -> DataFrame:
    """Rows and positive labels per year, to check class balance before fitting."""
    counts = training.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("positives"),
    )
    return counts.withColumn("positive_share", F.col("positives") / F.col("rows"))


def lookahead_gaps(labelled: DataFrame) -> DataFrame:
    """Labels whose look-ahead crosses a missing year: the next report is not the next year's."""
    return labelled.where(F.col("next_year") > F.col("year") + 1).select(
        "ticker",
        "year",
        "next_year",
        (F.col("next_year") - F.col("year")).alias("gap"),
        "yearly_return",
        "label",
    )


def zone_growth(labels: DataFrame, scores: DataFrame) -> DataFrame:
    """Per year and health zone: reports, those whose price grew, their share and the mean return.

    Only reports with a score, a price and a next price count; a price of 0 means that none was found.
    """
    priced = labels.where((F.col("close_price") > 0) & (F.col("next_year_price") > 0))
    scored = scores.where(F.col("Z_Score").isNotNull()).select("ticker", "year", "Health_Zone")
    growing = F.sum(F.col("label").cast("long"))
    return priced.join(scored, ["ticker", "year"]).groupBy("year", "Health_Zone").agg(
        F.count(F.lit(1)).alias("reports"),
        growing.alias("growing"),
        (growing / F.count(F.lit(1))).alias("growing_share"),
        F.avg("yearly_return").alias("mean_return"),
    )
