"""Column helpers that read labelled amounts out of HTML statement tables.

Everything is a regular-expression expression evaluated in the JVM, so a filing of any size is
parsed inside its task without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_CELL = r"(?is)<td\b[^>]*>(.*?)</td\s*>"


def table_rows(html: Column) -> Column:
    """Array of the inner HTML of every ``<tr>`` element, in page order."""
    return F.regexp_extract_all(html, F.lit(_ROW), 1)


def row_cells(row: Column) -> Column:
    """Array of the inner HTML of every ``<td>`` cell of one table row."""
    return F.regexp_extract_all(row, F.lit(_CELL), 1)


def _decode_entities(text: Column) -> Column:
    text = F.regexp_replace(text, r"(?i)&nbsp;|&#160;|&#xa0;", " ")
    return F.regexp_replace(text, r"(?i)&amp;|&#38;", "&")


def cell_label(cell: Column) -> Column:
    """Visible label text: footnotes (``<sup>``) dropped, tags removed, white space collapsed."""
    text = F.regexp_replace(cell, r"(?is)<sup\b[^>]*>.*?</sup\s*>", "")
    text = F.regexp_replace(text, r"(?s)<[^>]*>", "")
    text = _decode_entities(text)
    text = F.regexp_replace(text, r"[\s ]+", " ")
    return F.regexp_replace(text, r"^ | $", "")


def cell_amount(cell: Column) -> Column:
    """Amount in a table cell as a double.

    Tags, white space, currency signs and thousands separators are removed; entities are not
    decoded. ``(250)`` and ``-250`` are negative; a lone dash is zero; any other text is NULL.
    """
    text = F.regexp_replace(cell, r"(?s)<[^>]*>", "")
    text = F.regexp_replace(text, r"[\s $£€¥,]", "")
    number = r"([0-9]+(\.[0-9]+)?)"
    magnitude = F.regexp_extract(text, rf"^[(-]?{number}\)?$", 1).try_cast("double")
    return (
        F.when(text.rlike(r"^[-—]$"), F.lit(0.0))
        .when(text.rlike(rf"^\({number}\)$") | text.rlike(rf"^-{number}$"), -magnitude)
        .when(text.rlike(rf"^{number}$"), magnitude)
    )
