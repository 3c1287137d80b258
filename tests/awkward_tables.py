"""Edge-case input tables with skewed keys, duplicates, ties, gaps, malformed data and boundary values.

All data here, including the corrupted text, is synthetic.
"""

import math
import random
from datetime import datetime, timedelta

from millwright.feeds import compressors, machines, pumps
from millwright.sources.schemas import (
    COMPRESSOR_ANALOG,
    COMPRESSOR_DIGITAL,
    PUMP_MEASURES,
    TRUCK_SENSORS,
    TRUCK_SPECS,
    TRUCK_TEXT_SENSOR,
    UNIFIED_FEATURES,
)

# Covers both ends of the calendar range, a leap day, both New York DST transitions and two year boundaries.
BASE_TIMESTAMPS = [
    datetime(2019, 12, 31, 23, 55),
    datetime(2020, 2, 29, 23, 50),
    datetime(2021, 3, 14, 1, 50),
    datetime(2021, 11, 7, 1, 50),
    datetime(2024, 12, 31, 23, 50),
    datetime(2026, 12, 31, 23, 50),
]
COMPRESSOR_IDS = [
    "COMP_001",
    "COMP_001",
    "COMP_001",
    "comp_001",
    "COMP_001 ",
    "Kompressor Ö",
    "",
]
VEHICLE_IDS = [7, 7, 7, 7, 7, 7, None, -5, 0, 2**53 + 1, *range(10, 30)]
PUMP_IDS = [1, 1, 1, 1, 2, 3, 17, -4, 2**62, None]
SPLITS = ["train", "train", "train", "test", "validation"]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-02-30 10:00:00",
    "2021-3-14 01:50:00",
    " 2021-03-14 01:50:00",
    "2021-03-14T01:50:00",
]
INVALID_TIMESTAMPS += [
    "2021-03-14 24:00:00",
    "2021-03-14 01:50:60",
    "2021-03-14 01:50:00\n",
    "2021-03-14 01:50:00.0",
]
EDGE_CASE_NUMBERS = [
    "",
    "NA",
    "NaN",
    "null",
    "Infinity",
    "1e999",
    "0x10",
    "1d",
    "1_0",
    " 7 ",
    "+.5",
    "5.",
    "-1.5E2",
    ".",
]
EDGE_CASE_FIELDS = [
    *EDGE_CASE_NUMBERS,
    '"7,25"',
    '"8"',
    '""',
    '"say ""hi"", twice"',
    "défaut €",
    "9007199254740993",
    "1.7e1",
]


class _RandomDataGenerator(random.Random):
    def mostly(self, typical, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else typical

    def measure(self, typical: float) -> float | None:
        return self.mostly(
            typical, None, math.nan, math.inf, -math.inf, -0.0, typical * 1000
        )

    def flag(self, rate: float = 0.3) -> int | None:
        return self.mostly(int(self.random() < rate), None, 2, -1)

    def numbered(self, rows: list[dict], column: str = "line_no") -> list[dict]:
        """Assign increasing sequence numbers with irregular gaps and return the rows shuffled."""
        sequence_number = -50
        for row in rows:
            sequence_number += self.mostly(1, 2, 40, 10**9)
            row[column] = sequence_number
        return self.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "compressor_readings": _generate_compressor_readings(rng),
        "compressor_incidents": rng.numbered(
            [_generate_incident(rng) for _ in range(90)]
        ),
        "machine_cycles": rng.numbered([_generate_cycle(rng) for _ in range(400)]),
        "pump_readings": rng.numbered(
            [_generate_pump_reading(rng, failing=n // 40 % 3 == 0) for n in range(500)]
        ),
        "truck_readouts": rng.numbered([_generate_readout(rng) for _ in range(600)]),
        "truck_specs": rng.numbered([_generate_spec(rng) for _ in range(50)]),
        "truck_repairs": rng.numbered([_generate_repair(rng) for _ in range(50)]),
        "truck_labels": rng.numbered(
            [{**_generate_truck(rng), "class_label": rng.flag()} for _ in range(30)]
        ),
        "equipment_registry": [
            _generate_registration(rng, key) for key in range(-2, 40, 2)
        ],
        "sensor_history": _generate_history(rng),
        "landing_lines": rng.numbered(_generate_landing_lines(rng)),
    }


def _generate_compressor_readings(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for timestamp in BASE_TIMESTAMPS * 3:
        compressor_id, signals = rng.choice(COMPRESSOR_IDS), dict.fromkeys(
            COMPRESSOR_ANALOG + COMPRESSOR_DIGITAL, 1.0
        )
        for _ in range(70):
            timestamp += timedelta(
                seconds=rng.choice(
                    [0, 1, 9, 10, 10, 10, 10, 11, rng.choice([59, 60, 61, 600, 601])]
                )
            )
            signals[rng.choice(COMPRESSOR_ANALOG[2:])] = round(rng.uniform(-1, 9), 2)
            signals[rng.choice(COMPRESSOR_DIGITAL)] = float(rng.random() < 0.6)
            signals["tp3"] = rng.mostly(signals["tp3"], rng.random())
            read_at = rng.mostly(
                timestamp.isoformat(" "),
                *INVALID_TIMESTAMPS,
                "1970-01-01 00:00:00",
                "2027-06-01 00:00:00",
            )
            values = {
                name: rng.mostly(value, rng.measure(value), None, math.nan)
                for name, value in signals.items()
            }
            rows.append({"compressor_id": compressor_id, "read_at": read_at, **values})
    rows = rng.numbered(rows, "reading_no")
    return rows + rng.choices(rows, k=60)


def _generate_incident(rng: _RandomDataGenerator) -> dict:
    start = rng.choice(BASE_TIMESTAMPS) + timedelta(
        seconds=rng.randrange(-30, 400) * 10, microseconds=rng.mostly(0, 1, -1)
    )
    end = start + timedelta(
        seconds=rng.choice([-5, 0, 0.5, 10, 60, 61, 130, rng.choice([300, 3600, 7300])])
    )
    return {
        "incident_id": rng.randrange(-3, 60),
        "compressor_id": rng.mostly(rng.choice(COMPRESSOR_IDS), None, "unknown"),
        "started_at": rng.mostly(
            start, None, None, datetime(1960, 1, 1) if start.year < 2021 else None
        ),
        "ended_at": rng.mostly(
            end, None, None, datetime(9999, 1, 1) if start.year > 2025 else None
        ),
        "severity": rng.choice(["low", "HIGH ", None]),
        "reported_at": rng.mostly(
            end + timedelta(seconds=rng.choice([0, 3600, 3601])),
            None,
            BASE_TIMESTAMPS[0],
        ),
        "remark": rng.choice(["hiss\nat valve", "", None]),
    }


def _generate_cycle(rng: _RandomDataGenerator) -> dict:
    air_temperature = rng.choice([298.0, 300.1])
    return {
        "udi": rng.mostly(rng.randrange(300), None, 1, 1, 2**60),
        "product_id": rng.choice(["L1", None]),
        "product_type": rng.mostly(
            rng.choice("LMH"), None, "", "  ", "M  ", " M", "LM", "l", "🔧", "M\t"
        ),
        "air_temperature_k": rng.measure(air_temperature),
        "process_temperature_k": rng.measure(
            air_temperature + rng.choice([8.5, 8.6, 8.7, 11])
        ),
        "rotational_speed_rpm": rng.mostly(
            rng.choice([1379, 1380, 1500, 2800]), None, 0
        ),
        "torque_nm": rng.measure(rng.choice([10.0, 40.5, 55.0, 60.0, 65.0])),
        "tool_wear_min": rng.mostly(rng.choice([0, 199, 200, 240, 241]), None),
        **{
            flag: rng.flag(0.15)
            for flag in ("machine_failure", "twf", "hdf", "pwf", "osf", "rnf")
        },
    }


def _generate_pump_reading(rng: _RandomDataGenerator, failing: bool) -> dict:
    return {
        "pump_id": rng.choice(PUMP_IDS),
        **{
            name: rng.measure(round(rng.gauss(10 + 2 * failing, 1), 1))
            for name in PUMP_MEASURES
        },
        "flow_rate": rng.mostly(0.1, None, math.nan),
        "maintenance_flag": rng.flag(0.95 if failing else 0.05),
    }


def _generate_truck(rng: _RandomDataGenerator) -> dict:
    return {"vehicle_id": rng.choice(VEHICLE_IDS), "data_split": rng.choice(SPLITS)}


def _generate_readout(rng: _RandomDataGenerator) -> dict:
    scale = rng.mostly(1.0, 0.0)
    sensors = {name: scale * rng.randrange(1000) for name in TRUCK_SENSORS}
    for name in rng.sample(TRUCK_SENSORS, 3):
        sensors[name] = rng.choice([None, math.nan, math.inf, -1.0, 0.0])
    sensors[TRUCK_TEXT_SENSOR] = rng.mostly(
        str(sensors[TRUCK_TEXT_SENSOR]), None, *EDGE_CASE_NUMBERS
    )
    edge_case_steps = [
        None,
        math.nan,
        math.inf,
        -0.0,
        -2.5,
        2147483647.4,
        2147483647.5,
        -2147483648.5,
        1e18,
    ]
    return {
        **_generate_truck(rng),
        "time_step": rng.mostly(rng.randrange(200) / 2, *edge_case_steps),
        **sensors,
    }


def _generate_spec(rng: _RandomDataGenerator) -> dict:
    return {
        **_generate_truck(rng),
        **{
            name: rng.mostly(rng.choice("AB"), None, "", "a", "A ")
            for name in TRUCK_SPECS
        },
    }


def _generate_repair(rng: _RandomDataGenerator) -> dict:
    length = rng.mostly(
        float(rng.randrange(1, 15) * 10), None, math.nan, math.inf, 0.0, -1.0
    )
    return {
        "vehicle_id": rng.choice(VEHICLE_IDS),
        "length_of_study_time_step": length,
        "in_study_repair": rng.flag(0.6),
    }


def _generate_registration(rng: _RandomDataGenerator, key: int) -> dict:
    return {
        "equipment_key": key,
        "machine_id": rng.choice([None, None, "m001", "M001 ", "M" * 21]),
        "vehicle_id": rng.choice([None, "7", "7", "17", "17.0", " 12", "-5"]),
        "compressor_id": rng.choice([None, None, "comp_001", "", "Ö" * 20 + "  "]),
        "pump_id": rng.choice([None, "1", "17", "02", "-4"]),
        "equipment_type": rng.choice(["Truck", "truck", "", None]),
        "manufacturer": rng.choice(["Works", "🔧" * 100, "🔧" * 101]),
        "source_system": rng.choice(
            ["Pump", "SCANIA", "pump", "Pump ", "", None, "P" * 21]
        ),
        "created_at": rng.choice([None, datetime(2021, 3, 14, 2, 30)]),
    }


def _generate_history(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(700):
        timestamp = rng.choice(BASE_TIMESTAMPS) + timedelta(hours=rng.randrange(-4, 5))
        invalid_time_keys = [
            None,
            0,
            -2021031402,
            2021023010,
            2021031424,
            2021130100,
            2021030000,
            2**62,
        ]
        rows.append(
            {
                "measurement_id": rng.randrange(-5, 2000),
                "equipment_key": rng.mostly(
                    rng.choice([2, 2, 2, 4, 6, 10, -2]), None, 5, 2**40
                ),
                "time_key": rng.mostly(
                    int(f"{timestamp:%Y%m%d%H}"), *invalid_time_keys
                ),
                "source_system": rng.mostly(
                    rng.choice(["AI4I", "MetroPT3", "Pump"]),
                    None,
                    "",
                    "pump",
                    "a/b" * 99,
                ),
                **{
                    name: rng.measure(float(rng.randrange(30)))
                    for name in UNIFIED_FEATURES
                },
                "label_binary": rng.flag(),
                "failure_type": rng.choice(
                    [None, None, "TWF", "HDF", "Air_Leak", "twf", "T" * 21]
                ),
                "ingested_at": rng.mostly(
                    timestamp, None, datetime(2021, 3, 14, 2, 30)
                ),
            }
        )
    return rows + rng.choices(rows, k=40) + rows[:1] * 300


def _generate_landing_lines(rng: _RandomDataGenerator) -> list[dict]:
    sensors = [f"{family}_{bin_no}" for family in (9, 171) for bin_no in range(8)]
    headers_by_file = {
        "machines.csv": [column.header for column in machines.CSV_COLUMNS.values()],
        "pumps.csv": [column.header for column in pumps.CSV_COLUMNS.values()],
        "compressor.csv": [
            "",
            *(column.header for column in compressors.CSV_COLUMNS.values()),
        ],
        "train_operational_readouts.csv": ["vehicle_id", "time_step", "1_é€", *sensors],
        "test_operational_readouts.csv": [
            "vehicle_id",
            "time_step",
            "a_1",
            "12",
            *sensors[:3],
        ],
        "train_tte.csv": ["vehicle_id", "in_study_repair"],
        **dict.fromkeys(
            ["test_labels.csv", "Test_Labels.csv", "train-label.txt"],
            ["vehicle_id", "class_label"],
        ),
        **dict.fromkeys(
            ["Pumps.csv", "SPARE.CSV", "_hidden.csv", "a:b.csv"], ["x", "", "x"]
        ),
    }
    folders = [
        "",
        "hall [1] {a,b}/drop+1 %20",
        "Ö/_drop=2",
        "../up",
        "depot",
        "depot/inner",
    ]
    return [
        {"folder": folder, "file_name": name, "line_text": text}
        for folder in folders
        for name, header in headers_by_file.items()
        if rng.random() < 0.8
        for text in _generate_csv_lines(rng, list(header))
    ]


def _generate_csv_lines(
    rng: _RandomDataGenerator, header: list[str]
) -> list[str | None]:
    schema_change = rng.choice(["none", "none", "shuffle", "lose", "repeat"])
    if schema_change == "shuffle":
        rng.shuffle(header)
    elif schema_change == "lose":
        header.pop()
    elif schema_change == "repeat":
        header += [header[1], '"note, free"']

    def generate_field(name: str) -> str:
        if name == "timestamp":
            return rng.mostly(
                f"{rng.choice(BASE_TIMESTAMPS) + timedelta(minutes=20)}",
                *INVALID_TIMESTAMPS[1:8],
            )
        return rng.mostly(str(rng.randrange(4)), *EDGE_CASE_FIELDS)

    lines = [
        ",".join(map(generate_field, header)) for _ in range(rng.choice([0, 2, 12, 12]))
    ]
    noisy_lines = [
        rng.mostly(line, None, "", " ", line + ",", ",".join(header)) for line in lines
    ]
    return [*rng.choice([[], [""], [None]]), ",".join(header), *noisy_lines]
