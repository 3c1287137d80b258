"""Star schema table definitions, including column constraints and defaults."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, lit, map_values, raise_error

from millwright.functions.failures import FAILURE_MODES
from millwright.functions.times import timestamp_ntz_literal
from millwright.sources.schemas import MACHINE_MEASURES, PUMP_MEASURES, UNIFIED_FEATURES

SOURCE_SYSTEMS = ("AI4I", "SCANIA", "MetroPT3", "Pump")

# Seed rows for the failure type dimension: key, code, name, category and severity level.
FAILURE_TYPES = (
    (1, "TWF", "Tool Wear Failure", "Mechanical", 2),
    (2, "HDF", "Heat Dissipation Failure", "Thermal", 1),
    (3, "PWF", "Power Failure", "Electrical", 1),
    (4, "OSF", "Overstrain Failure", "Mechanical", 2),
    (5, "RNF", "Random Failure", "Unknown", 3),
    (6, "Air_Leak", "Air Compressor Leak", "Leak", 2),
    (7, "Pump_Failure", "Pump Malfunction", "Mechanical", 1),
)

# Map failure codes and compressor signals to fact column names.
MODE_COLUMNS = {code: f"{code.lower()}_failure" for code in FAILURE_MODES}
ANALOG_COLUMNS = {
    "tp2": "tp2_pressure_bar",
    "tp3": "tp3_pressure_bar",
    "h1": "h1_pressure_bar",
    "dv_pressure": "dv_pressure_bar",
    "reservoirs": "reservoirs_pressure_bar",
    "oil_temperature": "oil_temperature_celsius",
    "motor_current": "motor_current_amps",
}
DIGITAL_COLUMNS = {
    "comp": "comp_signal",
    "dv_electric": "dv_electric_signal",
    "towers": "towers_signal",
    "mpg": "mpg_signal",
    "lps": "lps_signal",
    "pressure_switch": "pressure_switch",
    "oil_level": "oil_level_ok",
    "caudal_impulses": "caudal_impulse",
}


@dataclass(frozen=True)
class Field:
    """A column definition. ``parent`` declares a foreign key to the column of the same name in that table."""

    name: str
    data_type: str
    required: bool = False
    unique: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()
    parent: "Table | None" = None
    default: bool | int | str | None = None
    defaults_to_load_time: bool = False

    def default_value(self, load_time: datetime) -> Column:
        """Return the value to use when the column is missing from the input."""
        return (
            timestamp_ntz_literal(load_time)
            if self.defaults_to_load_time
            else lit(self.default).cast(self.data_type)
        )


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key.

    A table with ``renamed_from`` set keeps the original table's directory. Files are sorted by the SQL
    expressions in ``sorted_by``, so that min/max statistics allow effective data skipping. For fact tables,
    ``failure`` is the SQL predicate that identifies a failure.
    """

    name: str
    fields: tuple[Field, ...]
    renamed_from: str | None = None
    sorted_by: tuple[str, ...] = ()
    failure: str | None = None

    @property
    def key(self) -> str:
        """The name of the first column."""
        return self.fields[0].name

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    def columns_of(self, data_type: str) -> list[str]:
        """Return the names of columns with the given type, in schema order."""
        return [field.name for field in self.fields if field.data_type == data_type]

    def measures(self) -> Column:
        """Return an array of measures, including nulls, from the sensor map if present, else the double columns."""
        map_columns = self.columns_of("map<string,double>")
        return (
            map_values(map_columns[0])
            if map_columns
            else array(*self.columns_of("double"))
        )

    def conform(self, df: DataFrame, load_time: datetime) -> DataFrame:
        """Select the table's columns by name, filling missing columns with defaults. Explicit nulls are preserved."""
        input_columns = set(df.columns)
        defaults = {
            field.name: field.default_value(load_time)
            for field in self.fields
            if field.name not in input_columns
        }
        return df.withColumns(defaults).select(*[field.name for field in self.fields])

    def refuse_missing(self, df: DataFrame) -> DataFrame:
        """Add NOT NULL checks to required columns. A null raises an error on evaluation, failing the batch write."""
        errors = {
            field.name: raise_error(f"{self.name}.{field.name} is null")
            for field in self.fields
            if field.required
        }
        return df.withColumns(
            {name: coalesce(name, error) for name, error in errors.items()}
        )


def _key(name: str, data_type: str = "bigint") -> Field:
    return Field(name, data_type, required=True, unique=True)


def _fields(data_type: str, *names: str, **constraints) -> list[Field]:
    return [Field(name, data_type, **constraints) for name in names]


DIM_EQUIPMENT = Table(
    "dim_equipment",
    (
        _key("equipment_key"),
        Field("machine_id", "string", width=20),
        Field("vehicle_id", "string", width=50),
        Field("compressor_id", "string", width=20),
        Field("pump_id", "string", width=20),
        Field("equipment_type", "string", width=50),
        Field("manufacturer", "string", width=100),
        Field(
            "source_system", "string", required=True, width=20, allowed=SOURCE_SYSTEMS
        ),
        Field("created_at", "timestamp_ntz", defaults_to_load_time=True),
    ),
)
DIM_TIME = Table(
    "dim_time",
    (
        _key("time_key"),
        Field("full_timestamp", "timestamp_ntz", required=True),
        Field("calendar_date", "date", required=True),
        *_fields("int", "year", "month", "day", "hour", required=True),
        Field("shift", "string", width=10),
        Field("range_no", "int"),
    ),
)
DIM_FAILURE_TYPE = Table(
    "dim_failure_type",
    (
        _key("failure_type_key", "int"),
        Field("failure_code", "string", required=True, unique=True, width=20),
        Field("failure_name", "string", width=100),
        Field("failure_category", "string", width=50),
        Field("severity_level", "int"),
    ),
)

_EQUIPMENT_KEY_FIELD = Field(
    "equipment_key", "bigint", required=True, parent=DIM_EQUIPMENT
)
_HOURLY_FACT_FIELDS = (
    _key("measurement_id"),
    _EQUIPMENT_KEY_FIELD,
    Field("time_key", "bigint", required=True, parent=DIM_TIME),
)
_BY_MONTH_AND_UNIT = ("time_key div 10000", "equipment_key", "time_key")

FACT_MACHINE = Table(
    "fact_ai4i",
    (
        *_HOURLY_FACT_FIELDS,
        Field("udi", "bigint", required=True),
        *_fields("double", *MACHINE_MEASURES, required=True),
        Field("product_type", "string", width=1),
        *_fields("boolean", *MODE_COLUMNS.values(), "machine_failure", default=False),
    ),
    sorted_by=("machine_failure", *_BY_MONTH_AND_UNIT),
    failure="machine_failure",
)
FACT_TRUCK = Table(
    "fact_scania",
    (
        _key("measurement_id"),
        _EQUIPMENT_KEY_FIELD,
        Field("time_step", "int", required=True),
        Field("has_failed", "boolean"),
        Field("sensor_readings", "map<string,double>"),
    ),
    sorted_by=("has_failed", "equipment_key", "time_step"),
    failure="has_failed",
)
# The truck fact table after consolidation renames it.
FACT_FLEET_EVENTS = replace(
    FACT_TRUCK, name="fact_fleet_events", renamed_from=FACT_TRUCK.name
)
FACT_COMPRESSOR = Table(
    "fact_metropt3",
    (
        *_HOURLY_FACT_FIELDS,
        *_fields("double", *ANALOG_COLUMNS.values()),
        *_fields("boolean", *DIGITAL_COLUMNS.values()),
        Field("label_status", "string", width=20, default="unknown"),
    ),
    sorted_by=("label_status", *_BY_MONTH_AND_UNIT),
    failure="label_status = 'failure'",
)
FACT_PUMP = Table(
    "fact_pump",
    (
        *_HOURLY_FACT_FIELDS,
        *_fields("double", *PUMP_MEASURES),
        Field("is_failing", "boolean", required=True),
    ),
    sorted_by=("is_failing", *_BY_MONTH_AND_UNIT),
    failure="is_failing",
)
FACT_UNIFIED = Table(
    "fact_sensor_readings",
    (
        *_HOURLY_FACT_FIELDS,
        Field("source_system", "string", required=True, width=20),
        *_fields("double", *UNIFIED_FEATURES),
        Field("label_binary", "int", required=True),
        Field("failure_type", "string", width=20),
        Field("ingested_at", "timestamp_ntz", defaults_to_load_time=True),
    ),
    sorted_by=("source_system", "label_binary", *_BY_MONTH_AND_UNIT),
    failure="label_binary = 1",
)
# Trial loads use a separate table so that a subsequent full load does not duplicate their rows.
TRUCK_TRIAL = replace(FACT_TRUCK, name="trial_fleet_events")
# Migration audit tables: the old-to-new key mapping, and the original equipment key of each rekeyed fact.
MERGED_KEYS = Table(
    "merged_equipment_keys", (_key("old_equipment_key"), _EQUIPMENT_KEY_FIELD)
)
REKEYED_FACTS = Table(
    "rekeyed_facts",
    (_key("measurement_id"), Field("old_equipment_key", "bigint", required=True)),
)
QUARANTINE = Table(
    "quarantined_rows",
    (
        *_fields("string", "origin", "reason", "record", required=True),
        Field("copies", "bigint", default=1),
        Field("quarantined_at", "timestamp_ntz", defaults_to_load_time=True),
    ),
)
DELIVERED_FILES = Table(
    "delivered_files",
    (
        *_fields("string", "folder", "file_name", "path", required=True),
        *_fields("bigint", "size_bytes", "modified_ms"),
        Field("digest", "string"),
    ),
)
# Synthetic timestamps are derived from row offsets, which carry over between deliveries.
DELIVERED_ROWS = Table(
    "delivered_rows",
    (_key("delivery", "string"), Field("row_count", "bigint", required=True)),
)

DIMENSIONS = (DIM_EQUIPMENT, DIM_TIME, DIM_FAILURE_TYPE)
SOURCE_FACTS = (FACT_MACHINE, FACT_TRUCK, FACT_COMPRESSOR, FACT_PUMP)
LOAD_RECORDS = (DELIVERED_FILES, DELIVERED_ROWS, QUARANTINE, MERGED_KEYS, REKEYED_FACTS)
# In dependency order: each table follows the tables it references.
ALL_TABLES = (
    *DIMENSIONS,
    *LOAD_RECORDS,
    *SOURCE_FACTS,
    FACT_FLEET_EVENTS,
    FACT_UNIFIED,
    TRUCK_TRIAL,
)
