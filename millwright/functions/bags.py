"""Helpers for sensor bags: map columns from truck sensor name to value, with missing values kept as null entries."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    map_contains_key,
    map_from_arrays,
    size,
    try_element_at,
)

from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import finite_array


def bag_key(column_name: str) -> str:
    """Convert a sensor column name to its map key and CSV header, e.g. 's171_0' to '171_0'."""
    return column_name.removeprefix("s")


def pack_sensors(column_names: Sequence[str]) -> Column:
    """Pack sensor columns into a map, replacing NaN and infinities with null."""
    return map_from_arrays(
        lit([bag_key(name) for name in column_names]), finite_array(*column_names)
    )


def has_sensor(sensor_map: ColumnOrName, key: str) -> Column:
    """Return whether the map contains the sensor key, regardless of its value."""
    return map_contains_key(sensor_map, key)


def sensor_equals(sensor_map: ColumnOrName, key: str, value: float | None) -> Column:
    """Return whether the map contains this key-value pair. ``None`` matches an existing key with a null value."""
    return has_sensor(sensor_map, key) & try_element_at(
        sensor_map, lit(key)
    ).eqNullSafe(value)


def count_nulls(values: ColumnOrName) -> Column:
    """Count the nulls in an array."""
    return size(F.filter(values, lambda value: value.isNull()))
