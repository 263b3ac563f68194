"""Each job's rows equal the DuckDB statement of its result, on regular and odd data."""

from __future__ import annotations

import pytest

from ledgerlens.plans import assembly, reports, streaming, training
from ledgerlens.plans.oracles import oracle_queries
from tests.compare import assert_same_rows, duck_rows

KEYS = {
    "decoded_reports": ["partition", "offset"],
    "latest_reports": ["ticker", "year"],
    "bad_messages": ["partition", "offset"],
    "restatement_audit": ["ticker", "year"],
    "z_scores": ["ticker", "year"],
    "peer_stats_by_year": ["year"],
    "peer_comparison": ["ticker", "year"],
    "peer_ranks": ["ticker", "year"],
    "leaderboard_batch": ["year", "ticker"],
    "bottom_five_per_year": ["year", "ticker"],
    "zone_counts_by_year": ["year", "Health_Zone"],
    "latest_health_by_company": ["ticker"],
    "anomaly_list": ["ticker", "year"],
    "zone_transitions": ["ticker", "year"],
    "sector_benchmark": ["ticker", "year"],
    "sector_stats_by_year": ["year", "sector"],
    "sector_leaderboard": ["year", "sector", "ticker"],
    "watchlist_leaderboard": ["year", "ticker"],
    "restatement_score_changes": ["ticker", "year"],
    "report_history": ["ticker", "year", "version"],
    "zone_growth_by_year": ["year", "Health_Zone"],
    "financial_ratios": ["ticker", "year"],
    "growth_labels": ["ticker", "year"],
    "growth_labels_consecutive": ["ticker", "year"],
    "lookahead_gaps": ["ticker", "year"],
    "training_set_build": ["ticker", "year"],
    "training_rejects": ["ticker", "year"],
    "training_preview": ["ticker", "year"],
    "label_counts_by_year": ["year"],
    "feature_vectors": ["ticker", "year"],
    "current_statement_lines": ["ticker", "statement", "period_end", "line_item"],
    "rejected_periods": ["ticker", "period_end", "reason"],
    "companies_with_both_statements": ["ticker"],
    "report_periods": ["ticker", "period_end"],
    "statement_pivot": ["ticker", "statement", "period_end"],
    "joined_statements": ["ticker", "report_date"],
    "daily_close": ["ticker", "trade_date"],
    "yearly_mean_price": ["ticker", "year"],
    "resolved_close_price": ["ticker", "period_end"],
    "assembled_reports": ["ticker", "report_date"],
    "watchlist_reports": ["ticker", "report_date"],
    "filing_line_items": ["filing_id", "line_item"],
    "filings_to_csv": ["ticker", "report_date"],
    "live_leaderboard": ["year", "ticker"],
    "live_peer_stats": ["year"],
    "report_store_upsert": ["ticker", "year"],
    "scored_report_stream": ["partition", "offset"],
    "csv_live_leaderboard": ["year", "ticker"],
    "period_outcomes": ["ticker", "period_end"],
    "price_source_by_year": ["year"],
    "report_latency": ["ticker", "year"],
    "live_close_prices": ["ticker", "year"],
    "delisting_by_zone": ["years_ahead", "Health_Zone"],
}

# Means are floating-point averages in both engines; everything else is exact.
TOLERANCE = {"yearly_mean_price": 1e-9, "live_close_prices": 1e-9, "resolved_close_price": 1e-9, "assembled_reports": 1e-9}

ORDERED = {"leaderboard_batch", "watchlist_leaderboard", "training_preview"}


def job(name: str):
    for module in (assembly, reports, training, streaming):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


SQL = oracle_queries()


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle(spark, sf001, name):
    result = job(name)(spark, sf001)
    assert_same_rows(
        result,
        duck_rows(sf001, SQL[name]),
        keys=KEYS.get(name),
        rel=TOLERANCE.get(name, 1e-12),
        ordered=name in ORDERED,
    )


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle_on_odd_rows(spark, odd_dir, name):
    result = job(name)(spark, odd_dir)
    assert_same_rows(
        result,
        duck_rows(odd_dir, SQL[name]),
        keys=KEYS.get(name),
        rel=TOLERANCE.get(name, 1e-12),
        ordered=name in ORDERED,
    )
