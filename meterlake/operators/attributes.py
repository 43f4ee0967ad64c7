"""Parse an event's string attributes into typed columns."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, array_size, col, map_keys, zeroifnull

from meterlake.functions.text import as_boolean, as_double, as_long, as_timestamp

_TYPE_PARSERS = {
    "long": as_long,
    "double": as_double,
    "boolean": as_boolean,
    "timestamp": as_timestamp,
}


def attribute(key: str) -> Column:
    """Return an attribute's string value, or null if it is missing."""
    return col("attributes")[key]


def attribute_count() -> Column:
    """Count an event's distinct attribute keys, including those with null values."""
    return zeroifnull(array_size(array_distinct(map_keys("attributes"))))


@dataclass(frozen=True)
class TypedAttribute:
    """An attribute to parse as 'long', 'double', 'boolean' or 'timestamp' into a column named ``name`` or ``key``."""

    key: str
    type: str
    default: int | float | bool | str | None = None
    name: str | None = None

    def column(self) -> Column:
        """Return the parsed value, or the default if the attribute is missing, null or malformed."""
        if self.type not in _TYPE_PARSERS:
            raise ValueError(
                f"Cannot read {self.key!r} as {self.type!r}; choose from {sorted(_TYPE_PARSERS)}"
            )
        return _TYPE_PARSERS[self.type](attribute(self.key), self.default).alias(
            self.name or self.key
        )


def typed_attributes(events: DataFrame, specs: Sequence[TypedAttribute]) -> DataFrame:
    """Select ``event_id`` and the requested attributes as typed columns, for both valid and invalid events."""
    return events.select("event_id", *[spec.column() for spec in specs])
