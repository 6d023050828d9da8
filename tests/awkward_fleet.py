"""A small synthetic fleet dataset in which nearly every row is an edge case.

Aircraft, dates and values have low cardinality, so ties, duplicates and boundary values are common.
The dates span a leap day, two month ends and a daylight saving transition. All malformed text here
is intentional.
"""

import random
from datetime import date, datetime, time, timedelta

HOT_AIRCRAFT = "ZZ-HOT"
FLEET = [
    HOT_AIRCRAFT,
    "ZZ-AAA",
    "ZZ-BBB",
    "zz-aaa",
    "ZZ-É𝔸B",
    *(f"ZY-{n:03d}" for n in range(9)),
]
UNKNOWN_AIRCRAFT = ["ZZ-NEW", "zz-bbb"]
DAYS = [date(2024, 2, 18) + timedelta(days=n) for n in range(45)]
OUTLIER_DAYS = [
    date(2000, 1, 1),
    date(1969, 12, 31),
    date(1924, 3, 1),
    date(2023, 12, 31),
]
ARRIVAL_DELAYS = [
    timedelta(days=n, seconds=s)
    for n in (0, 1, 1, 3, 7, 20)
    for s in (-1, 0, 1, 40_000)
]

VALID_NUMBER_STRINGS = ["60", "61.5", "+7e1", "-0", "6.25E1", "070.0"]
INVALID_NUMBER_STRINGS = [
    "",
    "NaN",
    "Infinity",
    "4,5",
    " 60",
    "60 ",
    "6.",
    ".5",
    "1e999",
    "0x1F",
    "7d",
    "٦٠",
]
BAD_TIMES = [
    "",
    "date",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01 10:00:60",
    "2024-03-01T10:00:00",
    "2024-03-01 10:00:00.5",
    "2024-3-1 10:00:00",
    "2024-03-01",
]
BAD_DAYS = [
    None,
    "",
    "now",
    "01-03-2024",
    "2023-02-29",
    "2024-3-1",
    "2024-03-01\n",
    " 2024-03-01",
]
HEADERS = [
    *["date;channel;Value"] * 6,
    "Value;channel;date",
    "DATE;unit;;value;spare",
    "value;Date",
    "date;channel;raw",
    "date;Value;value",
    "date ;Value",
    "﻿date;Value",
    "",
]

# Two trees whose thresholds and risks exactly match values in the data, plus a single-leaf tree.
TREES = [
    (1, "current", 0, False, "avg_value", 62.0, 2, 5, 30, 20),
    (2, "current", 1, False, "flightcycles", 2.0, 3, 4, 20, 8),
    (3, "current", 2, True, "", 0.0, 3, 3, 93, 7),
    (4, "current", 2, True, "", 0.0, 4, 4, 5, 5),
    (5, "current", 1, False, "delayedminutes", 0.0, 6, 7, 10, 12),
    (6, "current", 2, True, "", 0.0, 6, 6, 43, 57),
    (7, "current", 2, True, "", 0.0, 7, 7, 86, 114),
    (8, "previous", 0, False, "flighthours", 2.5, 9, 10, 30, 20),
    (9, "previous", 1, True, "", 0.0, 9, 9, 1, 2),
    (10, "previous", 1, True, "", 0.0, 10, 10, 71, 29),
    (11, "stump", 0, True, "", 0.0, 11, 11, 4, 1),
]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    readings = _generate_readings(rng)
    return {
        "sensor_readings": readings,
        "sensor_files": _generate_files(rng, readings),
        "aircraft_utilization": _generate_utilization(rng),
        "operation_interruptions": _generate_interruptions(rng),
        "prediction_requests": _generate_requests(rng),
        "stored_matrix": _generate_saved_matrix(rng),
        "stored_tree": TREES,
    }


def _random_aircraft(rng: random.Random) -> str:
    return HOT_AIRCRAFT if rng.random() < 0.35 else rng.choice(FLEET + UNKNOWN_AIRCRAFT)


def _random_day(rng: random.Random) -> date:
    return rng.choice(
        rng.choices([OUTLIER_DAYS, DAYS[11:13], DAYS], weights=[1, 6, 20])[0]
    )


def _random_arrival_time(rng: random.Random, day: date) -> datetime:
    return datetime.combine(max(day, DAYS[0]), time()) + rng.choice(ARRIVAL_DELAYS)


def _with_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 25
    return rng.sample(rows, len(rows))


def _random_file_name(
    rng: random.Random, aircraft_id: str, day: date, file_index: int
) -> str:
    date_prefix = rng.choices(
        [f"{day:%d%m%y}", "310224", "+10324", "flight"], [30, 1, 1, 1]
    )[0]
    return f"{date_prefix}-{rng.choice(['A', 'A', 'B C', 'D+E', '%20', '[1]'])}{file_index}-{aircraft_id}.csv"


def _generate_timestamps(rng: random.Random, day: date, count: int) -> list[datetime]:
    timestamp = datetime.combine(
        day, time(rng.choice([0, 1, 2, 9, 23]), rng.choice([0, 30, 45]))
    )
    gaps = rng.choices(
        [300, 0, 299, 301, 1800, 1801, 90_000], [40, 4, 1, 1, 2, 2, 1], k=count
    )
    return [timestamp := timestamp + timedelta(seconds=gap) for gap in gaps]


def _generate_readings(rng: random.Random) -> list[tuple]:
    rows = []
    for file_index in range(600):
        aircraft_id = _random_aircraft(rng)
        day = _random_day(rng)
        value = 60.0
        file_name = _random_file_name(rng, aircraft_id, day, file_index)
        landed_at = _random_arrival_time(rng, day)
        change_probability = rng.choice([0.05, 0.2, 1])
        for timestamp in _generate_timestamps(
            rng, day, 900 if file_index == 0 else rng.choice([1, 2, 6, 14])
        ):
            if rng.random() < change_probability:
                sensor_values = [58.0, 60.0, 62.0, 66.5, None, -999.0]
                value = rng.choices(sensor_values, [9, 9, 9, 19, 4, 0.3])[0]
            read_at = None if rng.random() < 0.03 else timestamp
            rows.append((aircraft_id, file_name, read_at, value, landed_at))
    reloaded_rows = [(*row[:4], row[4] + timedelta(days=9)) for row in rows[900:960]]
    constant_rows = [
        ("ZZ-ONE", "c.csv", ts, 0.1, rows[0][4])
        for ts in _generate_timestamps(rng, DAYS[3], 70)
    ]
    singleton_rows = [
        ("ZZ-NIL", "n.csv", None, None, rows[0][4]),
        ("ZZ-TWO", *rows[0][1:]),
    ]
    return _with_duplicates(rng, rows + reloaded_rows + constant_rows + singleton_rows)


def _generate_files(rng: random.Random, readings: list[tuple]) -> list[tuple]:
    files = {}
    for file_index in range(1000, 1250):
        day = _random_day(rng)
        file_name = _random_file_name(rng, _random_aircraft(rng), day, file_index)
        file_name += rng.choices(["", ".tmp"], [20, 1])[0]
        files[file_name] = _random_arrival_time(rng, day), _generate_file_text(rng, day)
        if rng.random() < 0.05:
            files[f"again-{file_name}"] = files[file_name]
    for _, file_name, _, _, landed_at in rng.sample(readings, 40):
        files[file_name] = landed_at + timedelta(
            seconds=rng.randint(-1, 1)
        ), _generate_file_text(rng, DAYS[5])
    for file_name in [
        "ZZ-AAA.csv",
        "_copy.csv",
        "_a-ZZ-AAA.csv",
        "a:b-ZZ-AAA.csv",
        "010324-ZZ-AAA.CSV",
    ]:
        files[file_name] = datetime(2024, 3, 1), "date;Value\n2024-03-01 10:00:00;64\n"
    return [(file_name, *fields) for file_name, fields in files.items()]


def _generate_file_text(rng: random.Random, day: date) -> str:
    header = rng.choice(HEADERS)
    lines = [header]
    for timestamp in _generate_timestamps(rng, day, rng.choice([0, 1, 5, 12])):
        fields = {
            "date": str(timestamp) if rng.random() < 0.9 else rng.choice(BAD_TIMES),
            "value": rng.choice(
                VALID_NUMBER_STRINGS if rng.random() < 0.8 else INVALID_NUMBER_STRINGS
            ),
        }
        line = ";".join(fields.get(name.lower(), '"x') for name in header.split(";"))
        variants = [
            [line],
            [line, line],
            ["", line],
            [line + ";"],
            [line[:12]],
            [header],
            [" "],
        ]
        lines += rng.choices(variants, [25, 2, 1, 1, 1, 1, 1])[0]
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choices([line_ending, "", "\r"], [6, 3, 1])[0]


def _generate_utilization(rng: random.Random) -> list[tuple]:
    measures_by_key = {}
    for _ in range(1500):
        day = _random_day(rng)
        measures_by_key[rng.choice(FLEET), day, _random_arrival_time(rng, day)] = (
            rng.choices(
                [1.25, 2.5, 7.0, 24.0, 150.0, -1.0, None], [9, 9, 9, 1, 1, 1, 1]
            )[0],
            rng.choices([0, 1, 2, 3, -1, None], [3, 9, 9, 9, 1, 1])[0],
            rng.choices([0.0, 15.0, -4.0, None], [15, 9, 1, 1])[0],
        )
    rows = [
        (aircraft_id, day, *measures, ts)
        for (aircraft_id, day, ts), measures in measures_by_key.items()
    ]
    return _with_duplicates(rng, rows)


def _generate_interruptions(rng: random.Random) -> list[tuple]:
    rows = []
    durations = [60, 150, 1440, 1, 0, -5, None, 2880, 30, 45, 50_000]
    for i in range(150):
        day = _random_day(rng)
        started_at = datetime.combine(
            day, rng.choice([time(), time(2, 30), time(23, 59, 59)])
        )
        rows.append(
            (
                rng.choices([_random_aircraft(rng), "ZZ-AAA ", None], [20, 1, 1])[0],
                started_at if rng.random() < 0.95 else None,
                rng.choices(["3453", "03453", "3453 ", "2100", None], [6, 1, 1, 3, 1])[
                    0
                ],
                durations[i % len(durations)],
                _random_arrival_time(rng, day),
            )
        )
    return _with_duplicates(
        rng, [*rows, (None, None, "9999", 60, datetime(2024, 3, 1))]
    )


def _generate_requests(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(-5, 700):
        day = _random_day(rng)
        aircraft_id = rng.choices(
            [_random_aircraft(rng), "", " ZZ-AAA", None], [30, 1, 1, 1]
        )[0]
        date_strings = [str(day), rng.choice(BAD_DAYS), "0001-01-01", "9999-12-31"]
        raw_date = rng.choices(date_strings, [50, 6, 1, 1])[0]
        rows.append((request_id, aircraft_id, raw_date, _random_arrival_time(rng, day)))
    return _with_duplicates(rng, rows)


def _generate_saved_matrix(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(900):
        avg_value = rng.choice(VALID_NUMBER_STRINGS + ["62", "62.0000004", "58.5"])
        risk = 0.8 if float(avg_value) > 62 else 0.1
        fields = [
            rng.choice(["1.25", "2.5", "7"]),
            rng.choices(
                ["1", "2", "3.0", "30e-1", "2.5", "2147483648"], [9, 9, 9, 1, 1, 1]
            )[0],
            "0",
            avg_value,
            "Maintenance" if rng.random() < risk else "NonMaintenance",
        ]
        if rng.random() < 0.15:
            invalid_value = rng.choice(
                [*INVALID_NUMBER_STRINGS, None, "maintenance", "Maintenance "]
            )
            fields[rng.randrange(5)] = invalid_value
        rows.append((3 * row_id - 50, *fields))
    return rows
