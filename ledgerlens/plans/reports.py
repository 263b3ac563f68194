"""Jobs over the report log: decoding, current reports, Z-scores, peers and boards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import peers, reports, scoring
from ledgerlens.operators.assembly import select_universe
from ledgerlens.schema import LOG_POSITION
from ledgerlens.sources.messages import decode_reports as decode, encode_reports, read_message_table
from ledgerlens.sources.tables import read_table
from ledgerlens.workspace import ensure_checkpoint_dir

DEFAULT_WATCHLIST = "core_ten"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_message_table(spark, folder)


def current_reports(
    spark: SparkSession, folder: str, log: DataFrame | None = None
) -> DataFrame:
    """Newest report per (ticker, year) of the whole log, checkpointed: one row per company-year,
    computed once per call from the files as they are now and shared by every step of the job
    (statistics, ranks, boards) instead of decoding the log again."""
    ensure_checkpoint_dir(spark)
    log = log if log is not None else messages(spark, folder)
    return reports.latest_reports(decode(log)).checkpoint(eager=True)


def scored_reports(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.z_scores(current_reports(spark, folder))


def decoded_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Every message decoded into the fifteen report fields, with its log position."""
    return decode(messages(spark, folder), keep=["partition", "offset", "timestamp"])


def latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Newest report per company and year."""
    return reports.latest_reports(decode(messages(spark, folder)))


def bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot become a report, with the reason."""
    return reports.bad_messages(messages(spark, folder))


def restatement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Company-years sent more than once and whether the repeats changed anything."""
    return reports.restatement_audit(messages(spark, folder))


def encoded_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each current report as one keyed JSON message."""
    return encode_reports(latest_reports(spark, folder))


def z_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Z-score factors, score and health zone of every current report."""
    return scored_reports(spark, folder)


def delisting_by_zone(spark: SparkSession, folder: str, known_until: int = 2024) -> DataFrame:
    """Per health zone, the share of reports whose company left the exchange one to five years later."""
    companies = read_table(spark, folder, "companies")
    return scoring.delisting_by_zone(scored_reports(spark, folder), companies, known_until)


def peer_stats_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly count, mean and sample deviation of Z-scores."""
    return peers.peer_stats(scored_reports(spark, folder))


def peer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each report against its year's mean and deviation."""
    return peers.peer_comparison(scored_reports(spark, folder)).select(
        "ticker", "year", "Z_Score", "Health_Zone", "Yearly_Avg_Z", "Yearly_StdDev",
        "Performance", "Is_Anomaly",
    )


def peer_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every current report within its year."""
    scored = scored_reports(spark, folder).select("ticker", "year", "Z_Score")
    return peers.peer_ranks(scored)


def leaderboard_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly top five by Z-score with zone, performance, anomaly flag and mean."""
    return peers.leaderboard(scored_reports(spark, folder))


def bottom_five_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly five lowest scored reports, a distress watch."""
    return peers.bottom_k(scored_reports(spark, folder))


def zone_counts_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Current reports per year and health zone."""
    return peers.zone_counts(scored_reports(spark, folder))


def latest_health_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's most recent zone and score."""
    return peers.latest_health(scored_reports(spark, folder))


def anomaly_list(spark: SparkSession, folder: str) -> DataFrame:
    """Two-sigma outliers and their side of the yearly mean."""
    return peers.anomalies(peers.peer_comparison(scored_reports(spark, folder)))


def zone_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Companies whose zone changed since their previous report."""
    return peers.zone_transitions(scored_reports(spark, folder))


def _sector_rows(spark: SparkSession, folder: str) -> DataFrame:
    return peers.sector_benchmark(
        scored_reports(spark, folder), read_table(spark, folder, "companies")
    )


def sector_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's score against its sector's yearly mean."""
    return _sector_rows(spark, folder).select(
        "ticker", "year", "sector", "Z_Score", "Sector_Avg_Z", "Sector_StdDev",
        "Performance", "Is_Anomaly",
    )


def sector_stats_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and deviation of Z-scores per year and sector."""
    scored = scored_reports(spark, folder)
    sectors = read_table(spark, folder, "companies").where(F.col("sector").isNotNull())
    kept = scored.join(sectors.select("ticker", "sector"), "ticker")
    return peers.peer_stats(
        kept, ("year", "sector"), avg_name="Sector_Avg_Z", std_name="Sector_StdDev"
    )


def sector_leaderboard(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Yearly top five per sector, judged against sector peers."""
    rows = _sector_rows(spark, folder)
    return peers.top_k(rows, k, ("year", "sector")).select(
        "year", "sector", "Rank", "ticker", "Z_Score", "Health_Zone", "Performance",
        "Is_Anomaly", "Sector_Avg_Z",
    )


def watchlist_leaderboard(
    spark: SparkSession, folder: str, list_name: str = DEFAULT_WATCHLIST
) -> DataFrame:
    """Yearly top five among one watchlist's companies, with statistics over that list only."""
    listed = select_universe(
        decode(messages(spark, folder)), read_table(spark, folder, "watchlist"), list_name
    )
    ensure_checkpoint_dir(spark)
    return peers.leaderboard(scoring.z_scores(reports.latest_reports(listed).checkpoint()))


def restatement_score_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How restatements moved a company-year's score and zone from first to current version.

    One aggregation per (ticker, year) finds whether the versions differ and picks the oldest
    and newest message's report; only the changed company-years are scored.
    """
    versions = reports.report_versions(decode(messages(spark, folder), keep=LOG_POSITION))
    changed = versions.where("changed").select("ticker", "year", "first.*", "last")
    first = scoring.z_scores(changed, keep=["last"]).select(
        "ticker", "year", "last.*", F.col("Z_Score").alias("first_Z_Score"),
        F.col("Health_Zone").alias("first_zone"),
    )
    return scoring.z_scores(first, keep=["first_Z_Score", "first_zone"]).select(
        "ticker", "year", "first_Z_Score", "first_zone", F.col("Z_Score").alias("last_Z_Score"),
        F.col("Health_Zone").alias("last_zone"), (F.col("Z_Score") - F.col("first_Z_Score")).alias("z_change"),
    )


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each report with the time it was in force."""
    return reports.report_history(decode(messages(spark, folder), keep=LOG_POSITION))


def report_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Days from each company-year's period end to the first message that reported it."""
    return reports.report_latency(decode(messages(spark, folder), keep=LOG_POSITION))
