"""Kafka readers and writers set the options a Kafka source and sink expect.

No broker or connector is needed: a recording stand-in for Spark's reader and writer captures
the calls.
"""

from __future__ import annotations

from ledgerlens.sources import messages


class Recorder:
    """Stands in for DataFrameReader, DataStreamReader and DataFrameWriter."""

    def __init__(self):
        self.calls = {}

    def format(self, name):
        self.calls["format"] = name
        return self

    def option(self, key, value):
        self.calls[key] = value
        return self

    def load(self):
        self.calls["loaded"] = True
        return self

    def save(self):
        self.calls["saved"] = True


class FakeSession:
    def __init__(self):
        self.read = Recorder()
        self.readStream = Recorder()


class FakeFrame:
    def __init__(self):
        self.write = Recorder()
        self.selected = None

    def select(self, *cols):
        self.selected = cols
        return self


def test_bounded_read_starts_at_the_earliest_offset():
    spark = FakeSession()
    messages.read_topic(spark, "broker:9092", "company_reports")
    assert spark.read.calls == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "company_reports",
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
        "loaded": True,
    }


def test_stream_start_is_configurable():
    spark = FakeSession()
    messages.stream_topic(spark, "broker:9092", "company_reports", starting="earliest",
                          max_offsets_per_trigger=500)
    calls = spark.readStream.calls
    assert calls["format"] == "kafka" and calls["subscribe"] == "company_reports"
    assert calls["startingOffsets"] == "earliest" and calls["maxOffsetsPerTrigger"] == 500
    assert calls["failOnDataLoss"] == "true"


def test_publish_writes_key_and_value_to_the_topic():
    frame = FakeFrame()
    messages.write_topic(frame, "broker:9092", "company_reports")
    assert frame.selected == ("key", "value")
    assert frame.write.calls == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "company_reports",
        "saved": True,
    }
