"""Altman (1968) Z-score and health zone of a report.

E. I. Altman, "Financial Ratios, Discriminant Analysis and the Prediction of Corporate
Bankruptcy", Journal of Finance 23(4), 1968.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import finite, safe_div
from ledgerlens.schema import DISTRESS, GREY, SAFE

# Discriminant weights of X1..X5.
Z_WEIGHTS = (1.2, 1.4, 3.3, 0.6, 1.0)
# Zone cut-offs: above SAFE_ABOVE is safe; from DISTRESS_BELOW to SAFE_ABOVE inclusive is grey.
SAFE_ABOVE = 2.99
DISTRESS_BELOW = 1.81


def altman_factors(df: DataFrame) -> DataFrame:
    """Adds ``working_capital`` and X1..X5. NULL, NaN and infinite amounts count as missing; a
    missing input or a zero divisor makes a factor NULL."""
    a = {c: finite(F.col(c)) for c in (
        "current_assets", "current_liabilities", "total_assets", "retained_earnings",
        "ebit", "market_cap", "total_liabilities", "total_revenue",
    )}
    wc = a["current_assets"] - a["current_liabilities"]
    return df.withColumns(
        {
            "working_capital": wc,
            "X1": safe_div(wc, a["total_assets"]),
            "X2": safe_div(a["retained_earnings"], a["total_assets"]),
            "X3": safe_div(a["ebit"], a["total_assets"]),
            "X4": safe_div(a["market_cap"], a["total_liabilities"]),
            "X5": safe_div(a["total_revenue"], a["total_assets"]),
        }
    )


def z_score_expr() -> Column:
    """1.2 X1 + 1.4 X2 + 3.3 X3 + 0.6 X4 + 1.0 X5, added left to right in double precision and
    rounded half up to two places on the sum's shortest decimal text (0.145 gives 0.15)."""
    terms = [F.lit(w) * F.col(f"X{i + 1}") for i, w in enumerate(Z_WEIGHTS)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.round(total, 2)


def health_zone_expr(
    score: Column,
    low: float = DISTRESS_BELOW,
    high: float = SAFE_ABOVE,
    null_label: str | None = None,
) -> Column:
    """Safe above ``high``; grey from ``low`` to ``high`` inclusive; otherwise distress. A NULL
    score is distress too, unless ``null_label`` names a zone of its own for it."""
    zone = F.when(score > F.lit(high), F.lit(SAFE)).when(score >= F.lit(low), F.lit(GREY))
    if null_label is not None:
        zone = zone.when(score.isNull(), F.lit(null_label))
    return zone.otherwise(F.lit(DISTRESS))


def z_scores(reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Factors, rounded Z-score and health zone of every report.

    Output columns: ticker, year, working_capital, X1..X5, Z_Score, Health_Zone, plus ``keep``.
    """
    scored = altman_factors(reports).withColumn("Z_Score", z_score_expr())
    scored = scored.withColumn("Health_Zone", health_zone_expr(F.col("Z_Score")))
    cols = ["ticker", "year", "working_capital", "X1", "X2", "X3", "X4", "X5", "Z_Score",
            "Health_Zone"]
    return scored.select(*cols, *(keep or []))


def delisting_by_zone(
    scored: DataFrame, companies: DataFrame, known_until: int, horizon: int = 5
) -> DataFrame:
    """How many reports of each health zone were followed by a delisting within 1 to ``horizon`` years.

    ``known_until`` is the last calendar year whose delistings are known. A report counts for
    ``years_ahead`` only when that many years after its own are known, and not at all when its company had left the
    exchange by the end of its year. Of several companies with one ticker, that with the greatest id counts.
    """
    left = companies.groupBy("ticker").agg(
        F.max_by(F.struct(F.year("delisted_on").alias("left_in")), "company_id").alias("c")
    ).select("ticker", "c.left_in")
    known_years = F.lit(known_until) - F.col("year").cast("long")
    ahead = F.explode(F.sequence(F.lit(1), F.least(F.lit(horizon), known_years).cast("int")))
    reports = (
        scored.where(F.col("Z_Score").isNotNull() & (F.col("year") < known_until)).join(left, "ticker")
        .where("left_in IS NULL OR left_in > year")
        .select("year", "Health_Zone", "left_in", ahead.alias("years_ahead"))
    )
    gone = F.count(F.when(F.col("left_in") <= F.col("year") + F.col("years_ahead"), 1))
    return reports.groupBy("years_ahead", "Health_Zone").agg(
        F.count(F.lit(1)).alias("reports"), gone.alias("delisted"), (gone / F.count(F.lit(1))).alias("delisted_share")
    )
