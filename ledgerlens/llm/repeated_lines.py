"""Remove passages that repeat across documents, found as runs of three equal lines or whole short texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_table

RUN = 3
WHITE_SPACE = " \t\r\v\f"


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def filled_places(lines: Column) -> Column:
    """The places (0, 1, ...) of the lines that hold more than white space."""
    places = F.transform(lines, lambda x, i: F.when(F.btrim(x, F.lit(WHITE_SPACE)) != "", i))
    return F.filter(places, lambda i: i.isNotNull())


def line_runs(documents: DataFrame) -> DataFrame:
    """doc_id, place, hash and length of each run of three lines, counted without blank ones.

    The lines of a text with fewer are one run. White space around a line doesn't count.
    """
    filled = F.filter(
        F.transform(lines_of(F.col("text")), lambda x: F.btrim(x, F.lit(WHITE_SPACE))), lambda x: x != ""
    )
    hashes = documents.select("doc_id", F.transform(filled, lambda x: F.xxhash64(x)).alias("lines"))
    runs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("lines") - (RUN - 1), F.lit(1))),
        lambda i: F.xxhash64(*(F.element_at("lines", i + k) for k in range(RUN))),
    )
    whole = F.when(F.size("lines") == 1, F.xxhash64(F.get("lines", F.lit(0)))).otherwise(
        F.xxhash64(F.get("lines", F.lit(0)), F.get("lines", F.lit(1)))
    )
    runs = F.when(F.size("lines") >= RUN, runs).otherwise(F.array(whole))
    return hashes.where(F.size("lines") > 0).select(
        "doc_id", F.least(F.size("lines"), F.lit(RUN)).alias("length"), F.posexplode(runs).alias("place", "run")
    )


def repeated_places(documents: DataFrame) -> DataFrame:
    """doc_id and the places of the lines that later occurrences of a run cover.

    Of equal runs, the one in the smallest doc_id, and there the first, stays whole.
    """
    runs = line_runs(documents)
    first = (
        runs.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("run", F.col("first.doc_id").alias("first_doc"), F.col("first.place").alias("first_place"))
    )
    own = F.col("doc_id") == F.col("first_doc")
    start = F.when(own, F.greatest("place", F.col("first_place") + RUN)).otherwise(F.col("place"))
    return (
        runs.join(first, "run")
        .where(~own | (F.col("place") > F.col("first_place")))
        .select("doc_id", F.explode(F.sequence(start, F.col("place") + F.col("length") - 1)).alias("line"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("repeated"))
    )


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents, with all their columns, without the passages that an earlier one has.

    A passage is a run of three or more lines, blank lines between them aside, or a whole text of one
    or two lines. Adds n_removed, the
    number of lines taken out. Texts without a repeated run stay as they are, null, empty and
    blank ones among them. A text of repeated passages alone becomes empty. doc_id must be unique
    and not null; a column named n_removed is replaced.
    """
    repeated = repeated_places(documents.select("doc_id", "text"))
    lines = lines_of(F.col("text"))
    filled = filled_places(lines)
    gone = F.transform("repeated", lambda k: F.get(filled, k))
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    rest = F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")
    rest = F.when(F.size("repeated") == F.size(filled), F.lit("")).otherwise(rest)
    columns = [x for x in documents.columns if x != "n_removed"]
    found = documents.select(*columns).join(repeated, "doc_id", "left")
    return found.select(
        *(F.when(F.col("repeated").isNull(), F.col("text")).otherwise(rest).alias("text") if x == "text"
          else F.col(x) for x in columns),
        F.when(F.col("repeated").isNull(), 0).otherwise(F.size("repeated")).alias("n_removed"),
    )


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return remove_repeated_lines(read_table(spark, folder, "documents"))
