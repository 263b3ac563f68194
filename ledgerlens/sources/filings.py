"""HTML statement filings: labelled amounts from the rows of each filing's table.

Parsing is expression-only (regular expressions and array functions in the JVM) and stays
within each filing's record, so a page with tens of kilobytes of notes costs only its own task a
little more time and no filing's rows are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.html import cell_amount, cell_label, row_cells, table_rows
from ledgerlens.schema import MAPPED_LABELS


def filing_items(filings: DataFrame) -> DataFrame:
    """Each filing with ``items``: its matched (line_item, pos, value) structs, the first table
    row of each mapped label only, computed inside the filing's record (no shuffle).

    A row counts when it has at least two ``<td>`` cells and its cleaned first cell equals a
    mapped label ignoring case; ``line_item`` is the canonical label and ``value`` the parsed
    second cell (NULL when it is not an amount).
    """
    canonical = F.create_map(
        *[x for label in MAPPED_LABELS for x in (F.lit(label.lower()), F.lit(label))]
    )
    rows = F.transform(
        table_rows(F.col("html")), lambda r, i: F.struct(i.alias("pos"), row_cells(r).alias("cells"))
    )
    items = F.transform(
        F.filter(rows, lambda x: F.size(x["cells"]) >= 2),
        lambda x: F.struct(
            canonical[F.lower(cell_label(x["cells"][0]))].alias("line_item"),
            x["pos"].alias("pos"),
            cell_amount(x["cells"][1]).alias("value"),
        ),
    )
    # Sorted by label, then row position, so the first row of each label leads its run.
    ordered = filings.withColumn(
        "items", F.array_sort(F.filter(items, lambda x: x["line_item"].isNotNull()))
    ).drop("html")
    firsts = F.filter(
        F.col("items"),
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(
            x["line_item"] != F.element_at(F.col("items"), i)["line_item"]
        ),
    )
    return ordered.withColumn("items", firsts)


def filing_line_items(filings: DataFrame) -> DataFrame:
    """One row per filing and mapped label found in its table: the first matching row wins.

    All of a filing's rows come from its own record, so the matching and the first-row choice
    run on arrays inside that record: the job is a narrow map with no shuffle.
    """
    return filing_items(filings).select(
        "filing_id", "ticker", "statement", "period_end", F.inline("items")
    ).select("filing_id", "ticker", "statement", "period_end", "line_item", "value")


def current_filings(filings: DataFrame) -> DataFrame:
    """The filing that counts per (ticker, statement, period_end): the latest ``filed_at``,
    ties broken by the greater ``filing_id``, so an amendment replaces the original."""
    latest = filings.groupBy("ticker", "statement", "period_end").agg(
        F.max_by(F.col("filing_id"), F.struct("filed_at", "filing_id")).alias("filing_id")
    )
    return latest.select("filing_id")
