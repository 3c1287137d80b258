"""Input table schemas and sensor column groups."""

COMPRESSOR_ANALOG = (
    "tp2",
    "tp3",
    "h1",
    "dv_pressure",
    "reservoirs",
    "oil_temperature",
    "motor_current",
)
COMPRESSOR_DIGITAL = (
    "comp",
    "dv_electric",
    "towers",
    "mpg",
    "lps",
    "pressure_switch",
    "oil_level",
    "caudal_impulses",
)
MACHINE_MEASURES = (
    "air_temperature_k",
    "process_temperature_k",
    "rotational_speed_rpm",
    "torque_nm",
    "tool_wear_min",
)
PUMP_MEASURES = (
    "temperature",
    "vibration",
    "pressure",
    "flow_rate",
    "rpm",
    "operational_hours",
)
UNIFIED_FEATURES = (
    "temperature_celsius",
    "pressure_bar",
    "rpm",
    "vibration",
    "current_amps",
    "torque_nm",
    "tool_wear_min",
)

# Bin count per truck sensor family, in column order. Single-bin families are counters.
TRUCK_FAMILY_BINS = {
    171: 1,
    666: 1,
    427: 1,
    837: 1,
    167: 10,
    309: 1,
    272: 10,
    835: 1,
    370: 1,
    291: 11,
    158: 10,
    100: 1,
    459: 20,
    397: 36,
}
_TRUCK_FAMILIES = {
    family: tuple(f"s{family}_{n}" for n in range(bins))
    for family, bins in TRUCK_FAMILY_BINS.items()
}
TRUCK_SENSORS = tuple(name for names in _TRUCK_FAMILIES.values() for name in names)
TRUCK_COUNTERS = tuple(
    names[0] for names in _TRUCK_FAMILIES.values() if len(names) == 1
)
TRUCK_HISTOGRAMS = {
    family: names for family, names in _TRUCK_FAMILIES.items() if len(names) > 1
}
TRUCK_TEXT_SENSOR = "s459_8"
TRUCK_SPECS = tuple(f"spec_{n}" for n in range(8))


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


INPUT_TABLES = {
    "compressor_readings": {
        "reading_no": "bigint",
        **_columns_of_type("string", "compressor_id", "read_at"),
        **_columns_of_type("double", *COMPRESSOR_ANALOG, *COMPRESSOR_DIGITAL),
    },
    "compressor_incidents": {
        **_columns_of_type("bigint", "line_no", "incident_id"),
        "compressor_id": "string",
        **_columns_of_type("timestamp_ntz", "started_at", "ended_at"),
        "severity": "string",
        "reported_at": "timestamp_ntz",
        "remark": "string",
    },
    "machine_cycles": {
        **_columns_of_type("bigint", "line_no", "udi"),
        **_columns_of_type("string", "product_id", "product_type"),
        **_columns_of_type("double", "air_temperature_k", "process_temperature_k"),
        "rotational_speed_rpm": "bigint",
        "torque_nm": "double",
        **_columns_of_type(
            "bigint",
            "tool_wear_min",
            "machine_failure",
            "twf",
            "hdf",
            "pwf",
            "osf",
            "rnf",
        ),
    },
    "pump_readings": {
        **_columns_of_type("bigint", "line_no", "pump_id"),
        **_columns_of_type("double", *PUMP_MEASURES),
        "maintenance_flag": "bigint",
    },
    "truck_readouts": {
        "line_no": "bigint",
        "data_split": "string",
        "vehicle_id": "bigint",
        "time_step": "double",
        **{
            name: "string" if name == TRUCK_TEXT_SENSOR else "double"
            for name in TRUCK_SENSORS
        },
    },
    "truck_specs": {
        "line_no": "bigint",
        "data_split": "string",
        "vehicle_id": "bigint",
        **_columns_of_type("string", *TRUCK_SPECS),
    },
    "truck_repairs": {
        **_columns_of_type("bigint", "line_no", "vehicle_id"),
        "length_of_study_time_step": "double",
        "in_study_repair": "bigint",
    },
    "truck_labels": {
        "line_no": "bigint",
        "data_split": "string",
        **_columns_of_type("bigint", "vehicle_id", "class_label"),
    },
    "equipment_registry": {
        "equipment_key": "bigint",
        **_columns_of_type(
            "string", "machine_id", "vehicle_id", "compressor_id", "pump_id"
        ),
        **_columns_of_type("string", "equipment_type", "manufacturer", "source_system"),
        "created_at": "timestamp_ntz",
    },
    "sensor_history": {
        **_columns_of_type("bigint", "measurement_id", "equipment_key", "time_key"),
        "source_system": "string",
        **_columns_of_type("double", *UNIFIED_FEATURES),
        "label_binary": "int",
        "failure_type": "string",
        "ingested_at": "timestamp_ntz",
    },
    "landing_lines": {
        "line_no": "bigint",
        **_columns_of_type("string", "folder", "file_name", "line_text"),
    },
}


def input_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in INPUT_TABLES[table].items()
    )
