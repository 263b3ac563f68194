"""Structured Streaming jobs over the report log, report files and trade prints."""

from ledgerlens.streaming.live import (
    LiveOutputs,
    newest_report_state,
    start_live,
    start_scored_stream,
)
from ledgerlens.streaming.prices import LivePrices, start_live_prices

__all__ = [
    "LiveOutputs", "LivePrices", "newest_report_state", "start_live", "start_live_prices", "start_scored_stream",
]
