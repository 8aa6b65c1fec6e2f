"""Small test inputs. All rows are synthetic, including the malformed lines and cells."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clickmill import schema
from clickmill.schema import EVENT_COLUMNS
from clickmill.sources.inputs import SCHEMAS

HEADER = ",".join(EVENT_COLUMNS)
NAN, INFINITY = float("nan"), float("inf")
EDGE_CASE_TEXTS = [
    "",
    " ",
    "acme ",
    "ACME",
    "a_b",
    "a,b",
    "a#b",
    'say "hi"',
    "it's",
    "back\\slash",
    "two\nlines",
]
EDGE_CASE_TEXTS += ["žluť", "😀", "ｚ"]

_CELLS = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "segment",
)
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_BAD_TIMES = [None, "", "unknown", "2019-10-01", "2019-10-01T10:00:00Z"]
_BAD_TIMES += ["2019-02-30 10:00:00 UTC", "2019-10-01 24:00:00 UTC"]
_LOG_DAYS = "2019-09-30 2019-10-01 2019-10-02 2019-10-15 2019-10-16 2019-11-30 2019-12-30 2020-05-02".split()
_EDGE_CASE_EVENT_TYPES = [None, "", "View", "cart ", "remove_from_cart", "přání/50%"]
_EDGE_CASE_PRICES = [None, NAN, INFINITY, -INFINITY, 0.0, -3.5, 12_345_678.91]


def make_event(**values: object) -> dict[str, object]:
    """Build a default view event with the given overrides. ``day`` sets the event time to noon on that date."""
    day = values.pop("day", "2019-10-01")
    defaults = (
        f"{day} 12:00:00 UTC",
        "view",
        1,
        10,
        "home.lamp",
        "acme",
        10.0,
        1,
        "s1",
    )
    return {**dict(zip(EVENT_COLUMNS, defaults)), "dt_month": day[:7], **values}


def make_message(
    row: dict[str, object], message_id: int, delay: timedelta = timedelta(seconds=1)
) -> dict[str, object]:
    """Build a feed message for an event, received ``delay`` after its event time."""
    time_text = (
        "2020-05-03 00:00:00 UTC"
        if row["event_time"] in _BAD_TIMES
        else row["event_time"]
    )
    event_timestamp = datetime.strptime(time_text, "%Y-%m-%d %H:%M:%S UTC").replace(
        tzinfo=UTC
    )
    return {**row, "message_id": message_id, "received_at": event_timestamp + delay}


def csv_line(row: dict[str, object]) -> str:
    """Serialize an event as a single line of an input CSV file."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row[name] for name in EVENT_COLUMNS)
    return buffer.getvalue().replace("\n", " ")


def profile_key(user_id: int) -> str:
    """Return the hash-prefixed row key of a user's profile."""
    return f"{hashlib.md5(str(user_id).encode()).hexdigest()[:4]}_{user_id}"


def make_arrow_table(rows: Iterable[dict | tuple], schema_ddl: str) -> pa.Table:
    """Build an Arrow table with the given schema from dicts or from tuples in column order."""
    fields = [
        (name, _parse_arrow_type(type_name))
        for name, type_name in map(str.split, schema_ddl.split(", "))
    ]
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(schema.column_names(schema_ddl), row))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def table(
    spark: SparkSession, rows: Iterable[dict | tuple], schema_ddl: str = schema.RAW_LOG
) -> DataFrame:
    """Create a DataFrame from rows, using the raw log schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema_ddl), schema_ddl)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema_ddl),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_csv_files(folder: Path, files: dict[str, list[str]]) -> str:
    """Write a folder of CSV files, each with a header."""
    folder.mkdir(exist_ok=True)
    for name, lines in files.items():
        (folder / name).write_text(
            "".join(f"{line}\n" for line in (HEADER, *lines)), encoding="utf-8"
        )
    return str(folder)


def generate_random_events(
    seed: int, count: int, days: list[str] = _LOG_DAYS
) -> list[dict[str, object]]:
    """Generate events with dirty values in every column, using few users, sessions and timestamps to force ties."""
    rng = random.Random(seed)

    def maybe_corrupt(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else value

    def generate_event() -> dict[str, object]:
        day = rng.choice(days)
        time_of_day = rng.choice(
            ["00:00:00", "09:30:00", "09:30:01", "18:20:00", "23:59:59"]
        )
        return {
            "event_time": maybe_corrupt(f"{day} {time_of_day} UTC", _BAD_TIMES),
            "event_type": maybe_corrupt(
                rng.choice(["view", *schema.STAGES]), _EDGE_CASE_EVENT_TYPES
            ),
            "product_id": maybe_corrupt(rng.randrange(6), [None]),
            "category_id": maybe_corrupt(10**17 + rng.randrange(3), [None]),
            "category_code": maybe_corrupt(
                f"home.kind{rng.randrange(35)}", [None, *EDGE_CASE_TEXTS]
            ),
            "brand": rng.choice(
                [
                    None,
                    None,
                    "unknown brand",
                    *EDGE_CASE_TEXTS,
                    *[f"brand{n}" for n in range(30)],
                ]
            ),
            "price": maybe_corrupt(rng.randrange(1, 30_000) / 100, _EDGE_CASE_PRICES),
            "user_id": maybe_corrupt(4_000_000_000 + rng.randrange(120), [None, -7, 0]),
            "user_session": maybe_corrupt(
                f"s{rng.randrange(150)}", [None, "", "S1", "s1 "]
            ),
            "dt_month": maybe_corrupt(day[:7], ["2019-11", "2019-12"]),
        }

    return [generate_event() for _ in range(count)]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables, with sessions at and above the bot threshold and one event duplicated to a third of the log."""
    rng = random.Random(0)
    base_events = generate_random_events(1, 1500)
    duplicates = [
        {**row, "dt_month": rng.choice([row["dt_month"], "2020-01"])}
        for row in rng.sample(base_events, 80)
    ]
    long_sessions = [
        {**row, "user_session": session_id}
        for seed, (session_id, size) in enumerate(
            [("at the limit", 500), ("over the limit", 501), (None, 501)], start=2
        )
        for row in generate_random_events(seed, size)
    ]
    skewed_events = [
        make_event(brand="copied", user_session=None, event_type="purchase")
    ] * 1600
    feed_days = ["2019-09-29", "2019-10-02", "2020-05-02", "2020-05-03"]
    feed_events = [
        *rng.sample(base_events, 60),
        *generate_random_events(5, 300, feed_days),
    ]
    delays = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-2, 0, 1, 24, 100)
        for micros in (0, 1)
    ]
    january_lines = _generate_csv_lines(6, 20)
    return {
        "user_behavior": [*base_events, *duplicates, *long_sessions, *skewed_events],
        "behavior_resent": [
            *generate_random_events(7, 120, ["2019-10-02", "2019-10-03"]),
            *[make_event(day="2019-10-15")] * 501,
        ],
        "behavior_feed": [
            make_message(row, 3 * index, rng.choice(delays))
            for index, row in enumerate(feed_events + rng.sample(feed_events, 90))
        ],
        "raw_file_lines": _files(
            {
                "2019-Oct.csv": _generate_csv_lines(8, 150),
                "2019-Nov.csv": _generate_csv_lines(9, 40),
                "2019-Dec.csv": [],
                "2020-Jan.csv": january_lines,
                "2019-oct.csv": _generate_csv_lines(8, 10),
                "_a [copy] 100%.csv": _generate_csv_lines(8, 5),
                "notes.CSV": _generate_csv_lines(10, 5),
            }
        ),
        "resent_file_lines": _files(
            {
                "2019-Nov.csv": [*_generate_csv_lines(9, 40), "x" * 1023],
                "2020-Jan.csv": [*january_lines, "x" * 1022],
                "2020-Apr.csv": _generate_csv_lines(11, 10),
                "2020-May.csv": _generate_csv_lines(12, 10),
            }
        ),
        "profile_store": _generate_profiles(),
        "brand_dim": [
            {"brand": brand, "brand_group": rng.choice([None, "north", "south"])}
            for brand in ["", "acme", "no events", *[f"brand{n}" for n in range(20)]]
        ],
    }


def _generate_csv_lines(seed: int, count: int) -> list[str]:
    valid_line = csv_line(make_event())
    malformed_lines = [
        "",
        " ",
        HEADER,
        "event_time",
        "export stopped",
        valid_line[:30],
        f"{valid_line},",
        f"{valid_line},retry",
        ",,,,,,,,",
    ]
    malformed_lines.append(valid_line + "," * 30_000)
    numeric_edge_cases = [
        make_event(user_id="guest"),
        make_event(user_id=" 5"),
        make_event(category_id=2**63),
        make_event(product_id="1.5"),
    ]
    numeric_edge_cases += [
        make_event(price=price) for price in ("n/a", "NaN", "-Inf", "1e3")
    ]
    return [
        *map(csv_line, generate_random_events(seed, count) + numeric_edge_cases),
        *malformed_lines,
    ]


def _files(files: dict[str, list[str]]) -> list[dict]:
    return [
        {"file_name": name, "line_no": 2 * index + 1, "line_text": line}
        for name, lines in files.items()
        for index, line in enumerate([HEADER, *lines])
    ]


def _generate_profiles() -> list[dict]:
    rng = random.Random(13)

    def make_cell(value: object) -> str | None:
        return (
            rng.choice([None, "", "nan", "None", "inf", "2.5", "-1"])
            if rng.random() < 0.1
            else str(value)
        )

    def make_profile(row_key: str) -> dict:
        rfm_values = [
            rng.randrange(60),
            rng.randrange(5),
            rng.randrange(20) * 12.25,
            *rng.choices(range(1, 6), k=3),
        ]
        segment = rng.choice(
            [
                "Core Users",
                "At-Risk Users",
                "New Users",
                "General Users",
                "a, b",
                "",
                None,
            ]
        )
        rfm = dict(zip(_CELLS, [*map(make_cell, rfm_values), segment]))
        model = {"cluster_id": make_cell(rng.randrange(4))}
        return {
            "row_key": row_key,
            "rfm": rng.choice([rfm] * 15 + [None]),
            "model": rng.choice([model] * 8 + [None]),
        }

    malformed_keys = [
        "",
        "tmp-77",
        "0000_guest7",
        "0000_7_7",
        "zzzz_4000000070",
        f"0000_{2**63}",
        "0000_007",
    ]
    malformed_keys.append(profile_key(-7))
    return [
        make_profile(key)
        for key in [
            *[profile_key(4_000_000_050 + n) for n in range(150)],
            *malformed_keys,
        ]
    ]


def _parse_arrow_type(type_name: str) -> pa.DataType:
    if not type_name.startswith("struct<"):
        return _ARROW_TYPES[type_name]
    return pa.struct(
        [
            (field.split(":")[0], pa.string())
            for field in type_name.removeprefix("struct<").split(",")
        ]
    )
