"""Test the Kafka and schema registry clients against fakes, with no server required."""

import json
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.error import HTTPError

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from lakewake.feed import SHOP_EVENTS
from lakewake.functions.avro import record_fields
from lakewake.operators.offsets import OffsetRange, format_offsets_option
from lakewake.schemas import MESSAGE
from lakewake.sources import registry as registry_module
from lakewake.sources.registry import (
    HttpRegistry,
    TableRegistry,
    UnknownSchema,
    initial_registry_entries,
)
from lakewake.sources.topics import KafkaTopic
from tests.support import wire
from tests.support.rows import collect_dicts, make_df, make_message


@pytest.fixture
def broker(spark, tmp_path):
    """Set up a fake Kafka connector that echoes its read options as a message and logs writes."""
    sent_path = tmp_path / "sent"

    @dataclass
    class FakeKafkaReader(DataSourceReader):
        options: dict

        def read(self, partition):
            timestamp = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
            yield b"key", json.dumps(
                self.options
            ).encode(), "events", 1, 2**32, timestamp, 0

    @dataclass
    class FakeKafkaWriter(DataSourceWriter):
        options: dict

        def write(self, rows):
            for row in rows:
                headers = {header.key: bytes(header.value) for header in row.headers}
                sent_path.write_text(
                    repr((self.options["topic"], bytes(row.value), headers))
                )
            return WriterCommitMessage()

    class Connector(DataSource):
        def schema(self):
            return (
                "key binary, value binary, topic string, partition int, offset bigint,"
                " timestamp timestamp, timestampType int"
            )

        def reader(self, schema):
            return FakeKafkaReader(dict(self.options))

        def writer(self, schema, overwrite):
            return FakeKafkaWriter(dict(self.options))

    spark.dataSource.register(Connector)
    return (
        KafkaTopic(spark, "broker.invalid:9092", "events", connector="Connector"),
        sent_path,
    )


def test_start_offsets_list_all_partitions_or_default_to_earliest():
    assert format_offsets_option("events", {}, range(3)) == "earliest"
    assert json.loads(format_offsets_option("events", {1: 8}, range(2))) == {
        "events": {"0": -2, "1": 8}
    }


def test_kafka_topic_reads_bounded_range_and_forwards_messages_unchanged(spark, broker):
    topic, sent_path = broker
    (received,) = collect_dicts(topic.read(OffsetRange({0: 5}, {0: 9, 1: 3})))
    options = json.loads(received["msg_value"])
    assert json.loads(options["startingoffsets"]) == {"events": {"0": 5, "1": -2}}
    assert json.loads(options["endingoffsets"]) == {"events": {"0": 9, "1": 3}}
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert (received["kafka_offset"], received["msg_time"]) == (
        2**32,
        datetime(2024, 3, 10, 2, 30),
    )

    topic.forward(make_df(spark, MESSAGE, [make_message(12, b"\xff", partition=3)]))
    expected_headers = {"source_kafka_partition": b"3", "source_kafka_offset": b"12"}
    assert sent_path.read_text() == repr(("events", b"\xff", expected_headers))


def test_initial_registry_matches_existing_feed_schemas(spark, dataset_named):
    feed_schemas = dataset_named("sf0.001").schemas()
    for schema_id, schema in (
        TableRegistry(initial_registry_entries(spark, SHOP_EVENTS))
        .schemas(6, 7)
        .items()
    ):
        assert record_fields(schema) == record_fields(feed_schemas[schema_id])


def test_registry_client_fetches_schema_from_id_endpoint(tmp_path):
    (tmp_path / "schemas/ids").mkdir(parents=True)
    (tmp_path / "schemas/ids/7").write_text(json.dumps({"schema": wire.SCHEMAS[7]}))
    assert HttpRegistry(tmp_path.as_uri()).schemas(7) == {7: wire.SCHEMAS[7]}


def test_registry_client_lists_subject_versions(monkeypatch):
    responses = {
        "subjects/a%2Fb/versions": [1, 2],
        "subjects/a%2Fb/versions/1": {"id": 5, "schema": "old"},
        "subjects/a%2Fb/versions/2": {"id": 7, "schema": "new"},
    }
    monkeypatch.setattr(HttpRegistry, "_get", lambda self, path: responses[path])
    assert HttpRegistry("http://registry.invalid").versions("a/b") == {
        5: "old",
        7: "new",
    }


@pytest.mark.parametrize(("status", "error"), [(404, UnknownSchema), (500, HTTPError)])
def test_only_http_404_raises_unknown_schema_error(monkeypatch, status, error):
    def raise_http_error(url, timeout):
        raise HTTPError(url, status, "refused", None, None)

    monkeypatch.setattr(registry_module, "urlopen", raise_http_error)
    with pytest.raises(error):
        HttpRegistry("http://registry.invalid").schemas(7)
