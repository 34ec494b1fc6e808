"""Look up Avro writer schemas by id in a schema registry or a table of registry responses."""

import json
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get_json_object
from pyspark.sql.types import StructType

from lakewake.feed import Feed
from lakewake.schemas import REGISTRY_ENTRY, WIRE_KEY, WIRE_RECORD
from lakewake.small_tables import collect_bounded, create_local_df

_MAX_SCHEMAS = 100_000


class UnknownSchema(LookupError):
    """Raised when a requested schema is not in the registry."""


class Registry(Protocol):
    def schemas(self, *schema_ids: int) -> dict[int, str]:
        """Return the Avro schema for each id. Raise UnknownSchema if any is missing."""

    def versions(self, subject: str) -> dict[int, str]:
        """Return all Avro schemas registered under ``subject``, keyed by schema id."""


def extract_avro_schema(response: Column | str) -> Column:
    """Extract the Avro schema from a registry JSON response."""
    return get_json_object(response, "$.schema")


def initial_registry_entries(spark: SparkSession, feed: Feed) -> DataFrame:
    """Return a registry table seeded with the key and value schemas of a new feed."""
    entries = [
        (
            feed.key_schema_id,
            feed.key_subject,
            1,
            _build_registry_response("Key", WIRE_KEY),
        ),
        (
            feed.value_schema_id,
            feed.value_subject,
            1,
            _build_registry_response("Value", WIRE_RECORD),
        ),
    ]
    return create_local_df(spark, entries, REGISTRY_ENTRY)


def _build_registry_response(name: str, record: StructType) -> str:
    """Build the registry response for an Avro record whose non-key fields are nullable."""
    field_types = {field.name: field.dataType.typeName() for field in record}
    fields = [
        {
            "name": field,
            "type": avro_type if field in WIRE_KEY.names else ["null", avro_type],
        }
        for field, avro_type in field_types.items()
    ]
    return json.dumps(
        {"schema": json.dumps({"type": "record", "name": name, "fields": fields})}
    )


@dataclass(frozen=True)
class TableRegistry:
    """A schema registry backed by a table of schema_id, subject, schema_version and response."""

    entries: DataFrame

    def schemas(self, *schema_ids: int) -> dict[int, str]:
        schemas_by_id = self._matching(col("schema_id").isin(*schema_ids))
        if missing_ids := sorted(set(schema_ids) - schemas_by_id.keys()):
            raise UnknownSchema(f"the registry has no schema with id {missing_ids[0]}")
        return schemas_by_id

    def versions(self, subject: str) -> dict[int, str]:
        return self._matching(col("subject") == subject)

    def ids(self) -> list[int]:
        rows = collect_bounded(
            self.entries.select("schema_id"), "schemas", _MAX_SCHEMAS
        )
        return [row.schema_id for row in rows]

    def _matching(self, condition: Column) -> dict[int, str]:
        schemas_df = self.entries.filter(condition).select(
            "schema_id", extract_avro_schema("response")
        )
        return dict(collect_bounded(schemas_df, "schemas", _MAX_SCHEMAS))


@dataclass(frozen=True)
class HttpRegistry:
    """An HTTP schema registry client. Responses are not cached."""

    url: str
    timeout_seconds: float = 30

    def schemas(self, *schema_ids: int) -> dict[int, str]:
        return {
            schema_id: self._get(f"schemas/ids/{schema_id}")["schema"]
            for schema_id in schema_ids
        }

    def versions(self, subject: str) -> dict[int, str]:
        path = f"subjects/{quote(subject, safe='')}/versions"
        responses = [self._get(f"{path}/{version}") for version in self._get(path)]
        return {response["id"]: response["schema"] for response in responses}

    def _get(self, path: str):
        try:
            with urlopen(
                f"{self.url.rstrip('/')}/{path}", timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code == 404:
                raise UnknownSchema(f"the registry has nothing at {path}") from error
            raise
