"""Machine tool work cycles. The feed has no timestamps, so each cycle is assumed to last one hour."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, rtrim, when

from millwright.feeds.feed import ACCEPTED, MISSING_VALUE, Feed
from millwright.functions.columns import all_of, is_true
from millwright.functions.failures import FAILURE_MODES, first_failure_code
from millwright.functions.numbers import (
    is_finite,
    kelvin_to_celsius,
    parse_whole,
    to_flag,
)
from millwright.functions.text import stored_width
from millwright.sources.csv_records import CsvColumn, text_or_null
from millwright.sources.schemas import MACHINE_MEASURES
from millwright.warehouse.equipment import FIXED_UNITS, MACHINE
from millwright.warehouse.schema import FACT_MACHINE, MODE_COLUMNS

CLOCK_STEP = timedelta(hours=1)

# Source CSV headers. Flag columns missing from a file default to 0.
CSV_COLUMNS = {
    "udi": CsvColumn("UDI", parse_whole),
    "product_id": CsvColumn("Product ID", text_or_null),
    "product_type": CsvColumn("Type", text_or_null),
    "air_temperature_k": CsvColumn("Air temperature [K]"),
    "process_temperature_k": CsvColumn("Process temperature [K]"),
    "rotational_speed_rpm": CsvColumn("Rotational speed [rpm]"),
    "torque_nm": CsvColumn("Torque [Nm]"),
    "tool_wear_min": CsvColumn("Tool wear [min]"),
    "machine_failure": CsvColumn("Machine failure", if_absent=0),
    **{code.lower(): CsvColumn(code, if_absent=0) for code in FAILURE_MODES},
}


def has_all_measures() -> Column:
    """Return whether all five of the cycle's measures are finite."""
    return is_true(all_of(map(is_finite, MACHINE_MEASURES)))


def recorded_modes() -> dict[str, Column]:
    """Map each failure mode code to its boolean flag, which is null if the source value is missing."""
    return {code: to_flag(code.lower()) for code in FAILURE_MODES}


def _validation_status() -> Column:
    is_incomplete = col("udi").isNull() | ~has_all_measures()
    return (
        when(is_incomplete, MISSING_VALUE)
        .when(stored_width("product_type") > 1, "too_long")
        .otherwise(ACCEPTED)
    )


def _fact_columns() -> dict[str, Column]:
    return {
        **{name: col(name).cast("double") for name in MACHINE_MEASURES},
        "product_type": rtrim("product_type"),
        **{MODE_COLUMNS[code]: flag for code, flag in recorded_modes().items()},
        "machine_failure": to_flag("machine_failure"),
    }


def _unified_columns() -> dict[str, Column]:
    return {
        "temperature_celsius": kelvin_to_celsius("air_temperature_k"),
        "rpm": col("rotational_speed_rpm"),
        "torque_nm": col("torque_nm"),
        "tool_wear_min": col("tool_wear_min"),
        "label_binary": col("machine_failure").cast("int"),
        "failure_type": first_failure_code(
            {code: col(name) for code, name in MODE_COLUMNS.items()}
        ),
    }


FEED = Feed(
    name="machine_cycles",
    kind=MACHINE,
    fact=FACT_MACHINE,
    order="line_no",
    outcome=_validation_status,
    fact_columns=_fact_columns,
    csv_columns=CSV_COLUMNS,
    unified_columns=_unified_columns,
    only_unit=FIXED_UNITS[MACHINE],
)
