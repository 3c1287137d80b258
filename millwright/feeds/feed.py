"""Common interface that lets jobs process all feeds uniformly."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from millwright.functions.columns import alias_columns
from millwright.sources.csv_records import CsvColumn
from millwright.warehouse.equipment import (
    EquipmentKind,
    find_first_occurrences,
    create_single_occurrence,
)
from millwright.warehouse.schema import Table

ACCEPTED = "accepted"
MISSING_VALUE = "missing_value"
# Rows with this status are well formed. They are counted and dropped, not quarantined.
OUTSIDE_CALENDAR = "outside_calendar"


@dataclass(frozen=True)
class Feed:
    """A raw feed's validation rules and its mapping to a fact table."""

    name: str
    kind: EquipmentKind
    fact: Table
    # The column that defines arrival order.
    order: str
    # The validation status: ``ACCEPTED`` or the row's first rejection reason.
    outcome: Callable[[], Column]
    # The fact columns derived from the source row alone.
    fact_columns: Callable[[], dict[str, Column]]
    csv_columns: Mapping[str, CsvColumn]
    # The unified columns derived from a fact row, for feeds included in the unified table.
    unified_columns: Callable[[], dict[str, Column]] | None = None
    # The fixed equipment ID for a single-unit feed that has no ID column.
    only_unit: str | None = None

    def is_accepted(self) -> Column:
        """Return whether a row passes validation."""
        return self.outcome() == ACCEPTED

    def unit_id(self) -> Column:
        """Return the row's equipment ID."""
        return lit(self.only_unit) if self.only_unit else col(self.kind.id_column)

    def sightings(self, df: DataFrame) -> DataFrame:
        """Return the first occurrence of each unit to register, including units with no accepted rows."""
        if self.only_unit:
            return create_single_occurrence(df.sparkSession, self.only_unit)
        return find_first_occurrences(df, self.unit_id(), self.order)

    def unify(self, facts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Map facts to the unified schema, omitting the features that this source lacks."""
        columns = {
            "source_system": lit(self.kind.source_system),
            **self.unified_columns(),
        }
        return facts.select(*keep, *alias_columns(columns))


def failure_label(is_failure: Column, failure_code: str) -> dict[str, Column]:
    """Build the unified label columns for a source with a single failure type."""
    return {
        "label_binary": is_failure.cast("int"),
        "failure_type": when(is_failure, failure_code),
    }
