"""Parse the CSV files under a landing folder into typed rows.

Ragged lines and repeated headers are written, with their source file name, to a new Parquet table at ``quarantine``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    left,
    length,
    transform,
    when,
)

from millwright.feeds import compressors, machines, pumps, trucks
from millwright.feeds.feed import MISSING_VALUE
from millwright.functions.bags import count_nulls
from millwright.functions.columns import ColumnOrName
from millwright.functions.numbers import parse_decimal, to_flag
from millwright.functions.times import parse_timestamp, time_key
from millwright.sources.csv_records import (
    get_valid_records,
    read_file_records,
    materialize_records,
    read_records,
    reject_unless,
    get_rejected_lines,
)
from millwright.sources.files import LATIN_1, Files
from millwright.sources.schemas import (
    COMPRESSOR_ANALOG,
    COMPRESSOR_DIGITAL,
    MACHINE_MEASURES,
)
from millwright.warehouse.schema import MODE_COLUMNS

MACHINE_FILES = "machines.csv"
COMPRESSOR_FILES = "compressor.csv"
PUMP_FILES = "pumps.csv"
READOUT_FILES = f"*{trucks.READOUT_FILE_SUFFIX}"


def split_of_readout_file() -> Column:
    """Extract the data split from a readout file's name."""
    return left("file_name", length("file_name") - len(trucks.READOUT_FILE_SUFFIX))


def parse_pump_records(lines: DataFrame) -> DataFrame:
    """Parse pump records, rejecting those with a missing pump ID or flag."""
    return reject_unless(
        read_records(lines, pumps.CSV_COLUMNS), pumps.is_valid_reading(), MISSING_VALUE
    )


def scan_machine_files(
    spark: SparkSession, root: str, quarantine: str, pattern: str = MACHINE_FILES
) -> DataFrame:
    """Read the cycles from all machine files. Flags that a file does not report are treated as not set."""
    records = read_file_records(Files.under(spark, root, pattern), machines.CSV_COLUMNS)
    flags = {
        MODE_COLUMNS[code]: flag for code, flag in machines.recorded_modes().items()
    }
    cycles = records.withColumns(
        flags | {"machine_failure": to_flag("machine_failure")}
    )
    return _quarantine_and_select(
        cycles,
        quarantine,
        "udi",
        "product_type",
        *MACHINE_MEASURES,
        "machine_failure",
        *flags,
    )


def scan_truck_files(
    spark: SparkSession,
    root: str,
    quarantine: str,
    sensor_limit: int | None = trucks.BAG_SIZE,
) -> DataFrame:
    """Read all readout files as Latin-1, keeping each file's first ``sensor_limit`` sensors (``None`` keeps all).

    Sensors are the columns whose name starts with a digit and contains an underscore. ``null_sensors`` counts
    missing and unparseable values across all sensors, regardless of the limit.
    """
    indices = transform(
        "header",
        lambda name, index: when(name.rlike(r"\A\d") & name.contains("_"), index),
    )
    sensor_indices = array_compact(indices)

    def apply_sensor_limit(values: Column) -> Column:
        return values if sensor_limit is None else F.slice(values, 1, sensor_limit)

    records = read_file_records(
        Files.under(spark, root, READOUT_FILES),
        {name: trucks.CSV_COLUMNS[name] for name in ("vehicle_id", "time_step")},
        LATIN_1,
        per_header={
            "sensor_places": sensor_indices,
            "sensor_names": transform(
                apply_sensor_limit(sensor_indices), lambda index: get("header", index)
            ),
        },
    )
    values = transform(
        "sensor_places", lambda index: parse_decimal(get("fields", index))
    )
    return _quarantine_and_select(
        records.withColumn("all_values", values),
        quarantine,
        split_of_readout_file().alias("data_split"),
        "vehicle_id",
        "time_step",
        "sensor_names",
        apply_sensor_limit(col("all_values")).alias("sensor_values"),
        count_nulls("all_values").alias("null_sensors"),
    )


def scan_compressor_files(
    spark: SparkSession, root: str, quarantine: str, pattern: str = COMPRESSOR_FILES
) -> DataFrame:
    """Parse the readings from all compressor files. Lines without a valid timestamp are also quarantined."""
    records = read_file_records(
        Files.under(spark, root, pattern), compressors.CSV_COLUMNS
    )
    timestamped = records.withColumn("read_time", parse_timestamp("read_at"))
    return _quarantine_and_select(
        reject_unless(timestamped, col("read_time").isNotNull(), compressors.BAD_TIME),
        quarantine,
        "read_time",
        time_key("read_time").alias("time_key"),
        array(*COMPRESSOR_ANALOG).alias("analog"),
        array(*[col(signal) != 0 for signal in COMPRESSOR_DIGITAL]).alias("digital"),
    )


def _quarantine_and_select(
    records: DataFrame, quarantine: str, *columns: ColumnOrName
) -> DataFrame:
    """Quarantine rejected lines and select ``folder`` and ``columns`` from valid records, scanning the files once."""
    parsed = materialize_records(records, *columns)
    get_rejected_lines(parsed).write.parquet(quarantine)
    return get_valid_records(parsed).drop("file_name", "problem", "line_text")
