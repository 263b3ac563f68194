"""Peer statistics, comparisons, ranks and top-k boards over scored reports.

Peer groups are few and large (by default all reports of a year), so nothing here runs a window
over a whole peer group of rows:

* statistics are aggregates that combine on the map side; scores are summed as integers, so the
  result doesn't depend on row order or partitioning, and the sums of disjoint parts of a group
  can be kept and added up later;
* top-k boards filter on ``rank()``, which Spark plans as a map-side ``WindowGroupLimit`` that
  keeps only k rows (plus ties) per group and partition before the shuffle;
* full ranks are a distributed prefix sum over the distinct (group, score) pairs, joined back.

Joins are left to Spark, which picks their strategy from the sizes it measures.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import round_half_up_ratio
from ledgerlens.schema import LEADERBOARD_FIELDS
from ledgerlens.workspace import ensure_checkpoint_dir

# Scores are summed exactly in two parts: whole multiples of UNIT, and what is left in hundredths.
UNIT = 2.0**40
SUMMED_SCORE = 1e45  # both sums of smaller scores fit a decimal
SQUARED_SCORE = 1e8  # sums of squares of scores up to this size fit a decimal


def _cents(score: Column) -> Column:
    """A two-decimal score as an exact integer number of hundredths."""
    return F.round(score * F.lit(100.0)).cast("decimal(38,0)")


def _quotient(a: Column, b: Column) -> Column:
    """The integer quotient of two decimals, rounded towards zero."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def peer_moments(scored: DataFrame, by: Sequence[str] = ("year",), score: str = "Z_Score") -> DataFrame:
    """The sums behind the statistics of each group: one row that ``merge_moments`` can add to others."""
    x = F.when(F.abs(score) < SUMMED_SCORE, F.col(score))
    low = x % F.lit(UNIT)
    cents = _cents(F.when(F.abs(score) <= SQUARED_SCORE, F.col(score)))
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(score).alias("scored"),
        F.sum(((x - low) / F.lit(UNIT)).cast("decimal(38,0)")).alias("high"),
        F.sum(_cents(low)).alias("low"),
        F.sum(cents * cents).alias("squares"),
        F.max(F.abs(score)).alias("largest"),
        F.avg(score).alias("mean"),
        (F.var_pop(score) * F.count(score)).alias("spread"),
    )


def merge_moments(moments: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Combine the moments of disjoint parts, such as buckets of companies, into those of ``by``.

    A group has one row for each part, so the list of its means is short.
    """
    part = F.struct("mean", "spread", F.col("scored").cast("double").alias("n"))
    sums = moments.groupBy(*by).agg(
        *[F.sum(x).alias(x) for x in ("reports", "scored", "high", "low", "squares")],
        F.max("largest").alias("largest"),
        F.array_sort(F.collect_list(F.when(F.col("scored") > 0, part))).alias("parts"),
    )

    def add(a: Column, b: Column) -> Column:
        n, step = a["n"] + b["n"], b["mean"] - a["mean"]
        return F.struct(
            (a["mean"] + step * b["n"] / n).alias("mean"),
            (a["spread"] + b["spread"] + step * step * a["n"] * b["n"] / n).alias("spread"),
            n.alias("n"),
        )

    none = F.struct(F.lit(0.0).alias("mean"), F.lit(0.0).alias("spread"), F.lit(0.0).alias("n"))
    return sums.withColumn("whole", F.aggregate("parts", none, add)).select(
        *by, "reports", "scored", "high", "low", "squares", "largest", "whole.mean", "whole.spread"
    )


def stats_of_moments(
    moments: DataFrame,
    by: Sequence[str] = ("year",),
    avg_name: str = "Yearly_Avg_Z",
    std_name: str = "Yearly_StdDev",
) -> DataFrame:
    """The statistics of each group of ``peer_moments``, as ``peer_stats`` describes them."""
    n = F.col("scored").cast("decimal(38,0)")
    total = F.col("high") * F.lit(int(UNIT) * 100).cast("decimal(15,0)") + F.col("low")
    # Sample variance in hundredths squared: (n * sum(c^2) - sum(c)^2) / (n * (n - 1)).
    num = n * F.col("squares") - total * total
    den = n * (n - F.lit(1))
    exact_std = F.sqrt(num.cast("double") / den.cast("double")) / F.lit(100.0)
    # Twelve digits, for the last ones of a floating point sum depend on the order of its rows.
    wide_std = F.format_string("%.11e", F.sqrt(F.col("spread") / (F.col("scored") - 1))).cast("double")
    std = F.round(F.when(F.col("largest") <= SQUARED_SCORE, exact_std).otherwise(wide_std), 2)

    # The mean of the high parts in whole units, with its remainder carried into the low parts.
    unit = F.lit(int(UNIT) * 100).cast("decimal(15,0)")
    whole = _quotient(F.col("high"), n)
    rest = (F.col("high") - whole * n) * unit + F.col("low")
    borrow = F.when((whole > 0) & (rest < 0), 1).when((whole < 0) & (rest > 0), -1).otherwise(0)
    rest = rest + borrow * (n * unit)
    exact_mean = (whole - borrow).cast("double") * F.lit(UNIT) + round_half_up_ratio(rest, F.col("scored"))
    mean = F.when(F.col("largest") < SUMMED_SCORE, exact_mean).otherwise(F.round("mean", 2))
    return moments.select(
        *by,
        "reports",
        "scored",
        F.when(F.col("scored") > 0, mean).alias(avg_name),
        F.when(F.col("scored") >= 2, std).otherwise(F.lit(0.0)).alias(std_name),
    )


def peer_stats(
    scored: DataFrame,
    by: Sequence[str] = ("year",),
    score: str = "Z_Score",
    avg_name: str = "Yearly_Avg_Z",
    std_name: str = "Yearly_StdDev",
) -> DataFrame:
    """Per peer group: ``reports``, ``scored``, the mean of non-NULL scores and their sample
    deviation, both rounded half up to two places. The mean is NULL with no score; the deviation
    is 0.0 with fewer than two. The mean is exact for scores up to 1e45 in size, the deviation for
    scores up to 1e8; beyond that, it has twelve digits."""
    return stats_of_moments(peer_moments(scored, by, score), by, avg_name, std_name)


def performance_expr(score: Column, mean: Column) -> Column:
    """``Outperforming`` strictly above the rounded mean, else ``Underperforming``."""
    return F.when(score > mean, F.lit("Outperforming")).otherwise(F.lit("Underperforming"))


def anomaly_expr(score: Column, mean: Column, std: Column, sigmas: float = 2.0) -> Column:
    """``YES`` when the score lies strictly more than ``sigmas`` rounded deviations from the
    rounded mean, in either direction, else ``No``."""
    return F.when(F.abs(score - mean) > F.lit(sigmas) * std, F.lit("YES")).otherwise(F.lit("No"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    joined = left.join(right, cond, "left")
    for k in keys:
        joined = joined.drop(right[k])
    return joined


def peer_comparison(
    scored: DataFrame,
    by: Sequence[str] = ("year",),
    avg_name: str = "Yearly_Avg_Z",
    std_name: str = "Yearly_StdDev",
    stats: DataFrame | None = None,
) -> DataFrame:
    """Each scored row with its group's rounded mean and deviation, ``Performance`` and
    ``Is_Anomaly``. Statistics cover the whole group, the row itself included; a NULL group key
    is a group of its own."""
    stats = stats if stats is not None else peer_stats(scored, by, avg_name=avg_name, std_name=std_name)
    joined = _null_safe_join(scored, stats.select(*by, avg_name, std_name), list(by))
    z, mean, std = F.col("Z_Score"), F.col(avg_name), F.col(std_name)
    return joined.withColumns(
        {"Performance": performance_expr(z, mean), "Is_Anomaly": anomaly_expr(z, mean, std)}
    )


def peer_ranks(
    scored: DataFrame, by: Sequence[str] = ("year",), ascending: bool = False
) -> DataFrame:
    """Adds ``Rank`` = 1 + the number of rows of the same group with a strictly better score.

    Equal scores share a rank and leave a gap; NULL scores are worse than any score and share
    the rank after the last scored row.

    The count of better rows is a distributed prefix sum, so no task ever holds a whole peer
    group: the (group, score) counts are range-partitioned in rank order and checkpointed, which
    fixes each count's partition; running counts are taken within (partition, group), and each
    partition's offset is the total of the earlier partitions of the same group, from a table of
    partitions times groups. Rows without a score take the rank after their group's scored rows
    directly, so that however many there are, they never meet in one join key.
    """
    spark = scored.sparkSession
    ensure_checkpoint_dir(spark)
    order = F.asc_nulls_last("Z_Score") if ascending else F.desc_nulls_last("Z_Score")
    with_score = scored.where(F.col("Z_Score").isNotNull())
    counts = with_score.groupBy(*by, "Z_Score").agg(F.count(F.lit(1)).alias("_n"))
    placed = (
        counts.repartitionByRange(*[F.col(b).asc_nulls_first() for b in by], order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    within = Window.partitionBy("_pid", *by).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = placed.withColumn("_before", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    totals = placed.groupBy("_pid", *by).agg(F.sum("_n").alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *by, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")
    )
    ranks = _null_safe_join(local, offsets, ["_pid", *by]).select(
        *by,
        "Z_Score",
        (F.lit(1) + F.col("_offset") + F.col("_before")).cast("int").alias("Rank"),
    )
    ranked = _null_safe_join(with_score, ranks, [*by, "Z_Score"])
    sizes = placed.groupBy(*by).agg(F.sum("_n").alias("_scored"))
    rest = _null_safe_join(scored.where(F.col("Z_Score").isNull()), sizes, by)
    last = (F.coalesce("_scored", F.lit(0)) + 1).cast("int")
    return ranked.unionByName(rest.withColumn("Rank", last).drop("_scored"))


def top_k(
    scored: DataFrame, k: int = 5, by: Sequence[str] = ("year",), ascending: bool = False
) -> DataFrame:
    """Rows ranked ``k`` or better within their group; ties at the cut are all kept.

    ``rank()`` filtered by a constant is planned as a map-side ``WindowGroupLimit``, so each
    task forwards at most k rows plus ties per group to the shuffle.
    """
    order = F.asc_nulls_last("Z_Score") if ascending else F.desc_nulls_last("Z_Score")
    w = Window.partitionBy(*by).orderBy(order)
    return scored.withColumn("Rank", F.rank().over(w).cast("int")).where(F.col("Rank") <= k)


def leaderboard(
    scored: DataFrame, k: int = 5, by: Sequence[str] = ("year",), ordered: bool = True
) -> DataFrame:
    """The top ``k`` reports of each group by Z-score with zone, performance against the group
    mean, anomaly flag and the mean; statistics cover every report of the group, including
    those cut. Ordered by group, rank and ticker unless ``ordered`` is false (for a table,
    which needs no global sort)."""
    stats = peer_stats(scored, by)
    leaders = top_k(scored, k, by)
    board = peer_comparison(leaders, by, stats=stats).select(*LEADERBOARD_FIELDS)
    return board.orderBy(*by, "Rank", "ticker") if ordered else board


def bottom_k(scored: DataFrame, k: int = 5, by: Sequence[str] = ("year",)) -> DataFrame:
    """The ``k`` lowest scored reports of each group (NULL scores excluded), ranked from the
    lowest, with zone, anomaly flag and the mean over all reports of the group."""
    stats = peer_stats(scored, by)
    lows = top_k(scored.where(F.col("Z_Score").isNotNull()), k, by, ascending=True)
    board = peer_comparison(lows, by, stats=stats)
    return board.select(
        *by, "Rank", "ticker", "Z_Score", "Health_Zone", "Is_Anomaly", "Yearly_Avg_Z"
    )


def zone_counts(scored: DataFrame, by: Sequence[str] = ("year",)) -> DataFrame:
    """Reports per group and health zone; NULL scores count under distress."""
    return scored.groupBy(*by, "Health_Zone").agg(F.count(F.lit(1)).alias("reports"))


def latest_health(scored: DataFrame) -> DataFrame:
    """Each ticker's most recent year with its score and zone, and its number of reports."""
    latest = scored.groupBy("ticker").agg(
        F.max_by(F.struct("year", "Z_Score", "Health_Zone"), F.col("year")).alias("r"),
        F.count(F.lit(1)).alias("reports"),
    )
    return latest.select("ticker", "r.year", "r.Z_Score", "r.Health_Zone", "reports")


def zone_transitions(scored: DataFrame) -> DataFrame:
    """Reports whose zone differs from the same ticker's previous report (the greatest earlier
    year, whatever the gap), with the change in score. A ticker has one row per year, so the
    window by ticker is small."""
    w = Window.partitionBy("ticker").orderBy("year")
    prev = scored.select(
        "ticker",
        "year",
        "Z_Score",
        "Health_Zone",
        F.lag("year").over(w).alias("prev_year"),
        F.lag("Health_Zone").over(w).alias("prev_zone"),
        F.lag("Z_Score").over(w).alias("prev_Z_Score"),
    )
    return prev.where(
        F.col("prev_year").isNotNull() & (F.col("Health_Zone") != F.col("prev_zone"))
    ).select(
        "ticker",
        "year",
        "prev_year",
        "prev_zone",
        "Health_Zone",
        "Z_Score",
        "prev_Z_Score",
        (F.col("Z_Score") - F.col("prev_Z_Score")).alias("z_change"),
    )


def anomalies(compared: DataFrame) -> DataFrame:
    """Two-sigma outliers of ``peer_comparison`` output and the side of the mean they lie on."""
    return compared.where(F.col("Is_Anomaly") == "YES").select(
        "ticker",
        "year",
        "Z_Score",
        "Yearly_Avg_Z",
        "Yearly_StdDev",
        F.when(F.col("Z_Score") > F.col("Yearly_Avg_Z"), F.lit("above"))
        .otherwise(F.lit("below"))
        .alias("direction"),
    )


def sector_benchmark(scored: DataFrame, companies: DataFrame) -> DataFrame:
    """Reports of companies with a known sector, compared with their (year, sector) peers."""
    sectors = companies.where(F.col("sector").isNotNull()).select("ticker", "sector")
    with_sector = scored.join(sectors, "ticker")
    return peer_comparison(
        with_sector, ("year", "sector"), avg_name="Sector_Avg_Z", std_name="Sector_StdDev"
    )
