"""Physical plans: JVM-only evaluation, no single-task stages, map-side top-k, pushdown."""

from __future__ import annotations

import pytest

from ledgerlens.plans import assembly, reports, training

BATCH_JOBS = {
    "assembled_reports": assembly.assembled_reports,
    "current_statement_lines": assembly.current_statement_lines,
    "daily_close": assembly.daily_close,
    "filing_line_items": assembly.filing_line_items,
    "bad_messages": reports.bad_messages,
    "restatement_audit": reports.restatement_audit,
    "leaderboard_batch": reports.leaderboard_batch,
    "peer_comparison": reports.peer_comparison,
    "peer_ranks": reports.peer_ranks,
    "sector_leaderboard": reports.sector_leaderboard,
    "zone_transitions": reports.zone_transitions,
    "restatement_score_changes": reports.restatement_score_changes,
    "growth_labels": training.growth_labels,
    "training_rejects": training.training_rejects,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_and_no_single_task_stage(spark, sf001, name):
    plan = _plan(BATCH_JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "SinglePartition" not in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(reports.leaderboard_batch(spark, sf001))
    # The first exchange by year is that of the ranked rows; the statistics have one of their own.
    below = plan.split("Exchange hashpartitioning(year")[1]
    assert "WindowGroupLimit" in below


def test_statement_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(assembly.joined_statements(spark, sf001))
    scans = [line for line in plan.splitlines() if "statement_lines.parquet" in line or "FileScan parquet" in line]
    text = "\n".join(scans)
    assert "In(statement, [balance,income])" in plan
    assert "received_ts" not in text and "venue" not in text and "size" not in text.replace("sizeInBytes", "")


def test_prints_are_read_once_for_assembly(spark, sf001):
    plan = _plan(assembly.assembled_reports(spark, sf001))
    assert plan.count("trade_prints.parquet") == 1


def test_filing_parsing_has_no_shuffle(spark, sf001):
    plan = _plan(assembly.filing_line_items(spark, sf001))
    assert "Exchange" not in plan
