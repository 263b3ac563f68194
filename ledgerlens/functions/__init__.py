"""Column expressions shared by batch and streaming jobs; all run inside the JVM."""

from ledgerlens.functions.numeric import (
    finite,
    parse_amount_text,
    round_half_up_ratio,
    safe_div,
    zero_if_missing,
)
from ledgerlens.functions.dates import iso_date_or_null
from ledgerlens.functions.html import cell_amount, cell_label, table_rows

__all__ = [
    "cell_amount",
    "cell_label",
    "finite",
    "iso_date_or_null",
    "parse_amount_text",
    "round_half_up_ratio",
    "safe_div",
    "table_rows",
    "zero_if_missing",
]
