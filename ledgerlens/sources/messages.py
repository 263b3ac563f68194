"""The report log: one UTF-8 JSON report per message, as a Kafka topic or a folder of records.

Every reader returns records in the column layout of a Kafka source (``MESSAGE_SCHEMA``), so the
same decoding and scoring code serves a live topic, a dump of it and a test folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schema import (
    AMOUNT_FIELDS,
    LOG_POSITION,
    MESSAGE_SCHEMA,
    REPORT_FIELDS,
    REPORT_SCHEMA,
)
from ledgerlens.sources.tables import read_table, stream_table
from ledgerlens.workspace import has_table

DEFAULT_TOPIC = "company_reports"

# Bare NaN and Infinity tokens are part of the log's format.
_JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false",
}

# Text fields are parsed as VARIANT so their JSON type can be checked; the rest as typed.
_TEXT_FIELDS = ("ticker", "report_date")
_WIRE_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.VariantType()) if f.name in _TEXT_FIELDS else f
        for f in REPORT_SCHEMA.fields
    ]
)


# --- Kafka ------------------------------------------------------------------------------------


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "earliest",
    ending: str = "latest",
) -> DataFrame:
    """Bounded scan of a Kafka topic, by default the whole log from the earliest offset."""
    return (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("endingOffsets", ending)
        .load()
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded subscription to a Kafka topic from a configurable starting offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def write_topic(messages: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish every ``key``/``value`` record to a Kafka topic from the executors."""
    (
        messages.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


# --- Folders of Kafka-shaped records ------------------------------------------------------------


def read_message_table(spark: SparkSession, folder: str, name: str = "report_messages") -> DataFrame:
    """Batch scan of a dumped report log table."""
    return read_table(spark, folder, name).select(*MESSAGE_SCHEMA.fieldNames())


def stream_message_table(
    spark: SparkSession,
    folder: str,
    name: str = "report_messages",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The dumped report log read as a stream of Kafka-shaped records."""
    return stream_table(spark, folder, name, MESSAGE_SCHEMA, max_files_per_trigger)


def stream_message_folder(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A folder of Parquet files of Kafka-shaped records read as a stream, one or more files
    per micro-batch."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_message_folder(
    messages: DataFrame,
    path: str,
    topic: str = DEFAULT_TOPIC,
    partitions: int = 12,
) -> None:
    """Append encoded ``key``/``value`` messages to a folder of records shaped like the log.

    As with Kafka's default partitioner, messages of one key share a log partition. Offsets are
    unique and increasing within a write and start after the largest offset already in the
    folder, so repeated publishes never reuse a position. All messages of one write share its
    create time.
    """
    spark = messages.sparkSession
    last = spark.read.parquet(path).agg(F.max("offset")).first()[0] if has_table(spark, path) else None
    base = -1 if last is None else int(last)
    records = messages.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        (F.pmod(F.xxhash64("key"), F.lit(partitions))).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(base + 1)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    records.select(*MESSAGE_SCHEMA.fieldNames()).write.mode("append").parquet(path)


# --- Decoding and encoding ------------------------------------------------------------------------


def _nan_tokens_as_zero(text: Column) -> Column:
    """JSON text with bare NaN and Infinity values replaced by 0, for parsers that reject them."""
    return F.regexp_replace(text, r"([:\[,]\s*)[-+]?(NaN|Infinity)", "$10")


def _single_object(text: Column) -> Column:
    """True when the text is one JSON value in braces and nothing more.

    Text without inner braces is told by its ends; only other text is parsed again.
    """
    flat = text.rlike(r"^\s*\{[^{}]*\}\s*$")
    wrapped = F.concat(F.lit("["), _nan_tokens_as_zero(text), F.lit("]"))
    return flat | F.coalesce(F.json_array_length(wrapped) == 1, F.lit(False))


def decode_reports(messages: DataFrame, keep: Sequence[str] = LOG_POSITION) -> DataFrame:
    """Decode each message value into the fifteen typed report fields.

    Fields are matched by exact name. A field that is absent, null or of the wrong JSON type is
    NULL while the others survive; a bare NaN decodes to NaN; unknown fields are ignored. A value
    that is not a JSON object gives NULL in every field. Columns in ``keep`` (by default the
    message's log position) are carried along. Works on batch and streaming input alike.
    """
    text = F.col("value").cast("string")
    parsed = F.from_json(F.when(_single_object(text), text), _WIRE_SCHEMA, _JSON_READ_OPTIONS)
    fields = []
    for name in REPORT_FIELDS:
        field = parsed.getField(name)
        if name in _TEXT_FIELDS:
            # Read as VARIANT so that only a JSON string counts; a number or array is NULL.
            field = F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
        elif name in AMOUNT_FIELDS:
            # The parser also takes a quoted "NaN" or "Infinity", which is text, for a number.
            special = F.isnan(field) | (F.abs(field) == float("inf"))
            field = F.when(~(special & text.rlike(rf'"{name}"\s*:\s*"')), field)
        fields.append(field.alias(name))
    return messages.select(*keep, *fields)


def is_json_object(value: Column, decoded_fields: Sequence[Column]) -> Column:
    """True when the message value is a JSON object.

    Any decoded field proves it; only when all fifteen are NULL is the text parsed again, so the
    extra parse runs for rare rows alone.
    """
    any_field = F.greatest(*[c.isNotNull().cast("int") for c in decoded_fields]) == 1
    text = value.cast("string")
    keys = F.json_object_keys(_nan_tokens_as_zero(text))
    single_quotes = text.rlike(r"^\s*\{\s*'")
    return F.when(any_field, F.lit(True)).otherwise(
        F.coalesce(keys.isNotNull() & _single_object(text) & ~single_quotes, F.lit(False))
    )


def _json_string(c: Column) -> Column:
    """A string column as an escaped JSON string literal, or ``null``: the one element of
    ``to_json([c])`` without its brackets."""
    listed = F.to_json(F.array(c))
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def _json_number(c: Column) -> Column:
    """A double as a JSON number token: shortest round-trip text, bare NaN, Infinity or null."""
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .otherwise(c.cast("string"))
    )


def encode_reports(reports: DataFrame) -> DataFrame:
    """One keyed message per report: key = ticker as UTF-8 bytes; value = a JSON object of the
    fifteen report fields, NaN as a bare NaN and NULL as ``null``.

    Decoding the value with ``decode_reports`` gives back exactly the source row.
    """
    parts = [
        F.concat(F.lit('"ticker": '), _json_string(F.col("ticker"))),
        F.concat(
            F.lit('"year": '),
            F.coalesce(F.col("year").cast("string"), F.lit("null")),
        ),
        F.concat(F.lit('"report_date": '), _json_string(F.col("report_date"))),
    ] + [
        F.concat(F.lit(f'"{name}": '), _json_number(F.col(name).cast("double")))
        for name in AMOUNT_FIELDS
    ]
    value = F.concat(F.lit("{"), F.concat_ws(", ", *parts), F.lit("}"))
    return reports.select(
        F.encode(F.col("ticker"), "UTF-8").alias("key"),
        F.encode(value, "UTF-8").alias("value"),
    )
