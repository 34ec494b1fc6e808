"""Change feed configuration: the source table, topic and required message schemas."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """The data contract between the capture job and the lake.

    The defaults are the names and schema registry ids of the shop's event feed.
    """

    topic_prefix: str = "cdc"
    source_schema: str = "public"
    source_table: str = "f_events"
    key_schema_id: int = 6
    value_schema_id: int = 7
    partitions: int = 6
    # Whether to accept all registered versions of the value schema instead of only the pinned one.
    every_version: bool = False

    @property
    def topic(self) -> str:
        return f"{self.topic_prefix}.{self.source_schema}.{self.source_table}"

    @property
    def dead_letter_topic(self) -> str:
        return f"{self.topic}.dlq"

    @property
    def key_subject(self) -> str:
        return f"{self.topic}-key"

    @property
    def value_subject(self) -> str:
        """The registry subject that lists every version of the value schema."""
        return f"{self.topic}-value"


SHOP_EVENTS = Feed()
