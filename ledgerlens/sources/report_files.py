"""Report and training-set files: Parquet training sets and CSV report folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import REPORT_FIELDS, REPORT_SCHEMA


def write_training_set(training: DataFrame, path: str) -> None:
    """Replace the Parquet training set at ``path``."""
    training.write.mode("overwrite").parquet(path)


def read_training_set(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


BAD_RECORD = "bad_record"
# Quotes inside fields are doubled, and white space around fields belongs to them.
_CSV_FORMAT = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_reports_csv(reports: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Persist cleaned reports as CSV files with a header row. NaN is written as ``NaN`` and
    NULL as an empty field, so reading back with the report schema gives the same rows: spaces,
    quotes and line breaks stay, and only empty text becomes NULL."""
    (
        reports.select(*REPORT_FIELDS)
        .write.mode(mode)
        .options(**_CSV_FORMAT)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def _csv_reader(reader):
    # Records may hold line breaks, so each file is read by one task; write many files, not large ones.
    schema = T.StructType([*REPORT_SCHEMA.fields, T.StructField(BAD_RECORD, T.StringType())])
    return (
        reader.schema(schema)
        .options(**_CSV_FORMAT)
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", BAD_RECORD)
        .option("nullValue", "")
        .option("nanValue", "NaN")
    )


def _only_whole(rows: DataFrame) -> DataFrame:
    """Blank every field of the records that didn't parse, of which Spark may have read a part."""
    # Spark only parses the fields that a query uses. The hash, always in this range, uses all of them.
    checked = F.when(F.xxhash64(*REPORT_FIELDS) >= -(2**63), F.col(BAD_RECORD))
    rows, good = rows.withColumn(BAD_RECORD, checked), F.col(BAD_RECORD).isNull()
    return rows.select(*[F.when(good, F.col(f)).alias(f) for f in REPORT_FIELDS], BAD_RECORD)


def read_reports_csv(spark: SparkSession, path: str, bad_records: bool = False) -> DataFrame:
    """Cleaned report CSV files as a table, with the fixed fifteen-field report schema.

    Records that don't parse, such as those with another number of fields or a year that isn't a
    number, are left out. With ``bad_records`` they are rows of their own, which have the record's text
    in a column of that name, ``bad_record``, and NULL in all others.
    """
    rows = _only_whole(_csv_reader(spark.read).csv(path))
    return rows if bad_records else rows.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)


def stream_reports_csv(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, bad_records: bool = False
) -> DataFrame:
    """Cleaned report CSV files arriving in a folder, as a stream of the rows of ``read_reports_csv``."""
    reader = _csv_reader(spark.readStream)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = _only_whole(reader.csv(path))
    return rows if bad_records else rows.where(F.col(BAD_RECORD).isNull()).drop(BAD_RECORD)


def publish_board(board: DataFrame, path: str | None = None) -> None:
    """Publish a whole board: overwrite the Parquet table at ``path``, or, without a path, print
    every row untruncated. A board holds k rows plus ties per group, so printing it is cheap."""
    if path:
        board.write.mode("overwrite").parquet(path)
    else:
        board.show(board.count(), truncate=False)
