"""Generate small input tables from a few edge-case values, with many nulls, ties and duplicates.

All data, including the corrupted cells and file names, is synthetic.
"""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderhouse.schema import FACT_COLUMN_RENAMES, HEADERS, SOURCE_COLUMNS, ColumnKind
from orderhouse.sources.tables import INPUT_SCHEMAS
from tests.support import INGESTION_TIMESTAMP, format_csv, make_upload_row

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"

LOAD_DATES = [date(2026, 2, 27) + timedelta(days) for days in (0, 1, 3, 4, 10, 11)]
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_b.csv",
    ".c",
    "../d.csv",
    "e f+g%41.csv",
    "h*[1]:é.csv.gz",
    "",
]
NOTES = [
    None,
    "",
    " ",
    "NULL",
    'say "hi", twice',
    "two\nlines",
    "back\\slash\\",
    '""',
    "#",
    "😋",
]

_TEXT_VALUES = {
    "restaurant_id": [
        None,
        "",
        " ",
        "\t",
        "7",
        "007",
        "r1",
        "R1",
        "R1",
        "R1",
        "R2",
        "R3",
        "R4",
    ],
    "restaurant_name": [
        None,
        "",
        "Apex",
        " apex ",
        "Élan",
        "élan",
        "😋",
        "ｚ",
        *"BCDEFGHIJKLMN",
    ],
    "subzone": [None, " ", "North", "NORTH", *"ABCDEFGH"],
    "city": [None, "", "Avon", "Avon", "Avon", "AVON", "Brook"],
    "order_id": [None, "", " ", *(f"O{number}" for number in range(60))],
    "order_status": [
        None,
        "",
        "Delivered",
        "Delivered",
        "Delivered ",
        "delivered",
        "Rejected",
    ],
    "delivery": [None, "", "Fleet", "Fleet", "fleet "],
    "customer_id": [None, "", " ", "c1", *(f"C{number}" for number in range(25))],
}
_ITEM_ENTRIES = [
    *(
        "1 x Slaw",
        "2 x Slaw",
        "3 x slaw",
        "1 x Tart",
        " 000002 x Tart  ",
        "0 x Box 2 x 4",
        "1 x 😋",
    ),
    *(
        "1 x  Tea",
        "1 x Tea\n",
        "1234567 x Soup",
        "2 x ",
        "x Soup",
        "\t1 x Soup",
        "2 X Soup",
        "",
    ),
]
_AMOUNTS = [None, "-1", "0", "0.01", "2.50", "5", "5.01", "9.99"]
_MINUTES = [
    None,
    "-2",
    "0",
    "0.01",
    "10",
    "10.01",
    "15",
    "30",
    "30.01",
    "1500",
    "4000.50",
]
_DAYS = [
    date(2026, 1, 5),
    date(2026, 1, 31),
    date(2026, 2, 1),
    date(2026, 2, 2),
    date(2026, 2, 28),
]
_DAYS += [
    date(2026, 3, 1),
    date(2026, 3, 7),
    date(2026, 3, 8),
    date(2026, 3, 9),
    date(2026, 5, 1),
]
_CLOCK_SECONDS = [0, 1, 900, 1800, 3601, 7200, 9000, 9015, 10800, 85500, 86399]

_VALID_CELLS = {
    ColumnKind.NUMBER: [
        None,
        "",
        " ",
        "0",
        "5.",
        ".5",
        "+1.005",
        "-0,1",
        "25e-1",
        f"\t3{NBSP}",
    ],
    ColumnKind.DISTANCE: [
        None,
        "",
        "3km",
        "<1km",
        " <5 KM",
        "2.555 Km ",
        "7",
        "-1km",
        "km<",
        "1km2",
    ],
    ColumnKind.TIME: [
        *(None, "", "2:30 AM, March 8 2026"),
        *(" 12:5 am,  MAY 01 2026\t", "1:0 PM, May 1 2026"),
    ],
}
_INVALID_CELLS = [
    *(
        ("total", cell)
        for cell in (",", "$5", "NaN", "1_000", "1e10", "9999999999.995")
    ),
    *(("distance", cell) for cell in ("km", ">5km", "1,200km", "1e8")),
    *(
        ("order_placed_at", cell)
        for cell in ("1:00 PM, Sep 1 2026", "1:00 PM, February 29 2026")
    ),
    *(("rating", "9.995"), ("order_id", "x" * 51), ("order_ready_marked", "😋" * 101)),
]


def tables(seed):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "stg_orders": _with_duplicates(
            rng, [_random_staged_row(rng, LOAD_DATES[:5]) for _ in range(500)]
        ),
        "stg_orders_legacy": [
            _random_staged_row(rng, LOAD_DATES[:2])
            | {"items_in_order": rng.choice([None, -3, 0, 12])}
            for _ in range(20)
        ],
        "raw_orders": _with_duplicates(
            rng, [_random_raw_row(rng, rng.choice(LOAD_DATES[2:])) for _ in range(200)]
        ),
        "order_files": [
            _random_upload_row(rng, upload_id)
            for upload_id in rng.sample(range(-5, 95), 45)
        ],
        "wh_restaurants": [
            _random_staged_row(rng, LOAD_DATES)
            | {"restaurant_key": key, "restaurant_id": restaurant_id}
            for key, restaurant_id in (
                (-4, ""),
                (1, "R1"),
                (2, "R1"),
                (3, "gone"),
                (2**40, "7"),
            )
        ],
        "wh_customers": [
            {
                "customer_key": key,
                "customer_id": customer_id,
                "created_at": INGESTION_TIMESTAMP,
            }
            for key, customer_id in (
                (0, ""),
                (1, "C1"),
                (5, "C1"),
                (6, "gone"),
                (2**41, "C2"),
            )
        ],
        "wh_orders": _with_duplicates(
            rng, [_random_fact_row(rng, 2**33 + key) for key in range(80)]
        ),
    }


def write_tables(folder, rows_by_table):
    """Write all input tables to ``folder``. Tables missing from ``rows_by_table`` are empty."""
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _with_duplicates(rng, rows):
    return rng.sample(rows + rows[:30] + rows[:5], len(rows) + 35)


def _random_text_fields(rng):
    row = {
        c.name: rng.choice(_TEXT_VALUES.get(c.name, NOTES))
        for c in SOURCE_COLUMNS
        if c.is_text
    }
    items = ",".join(rng.choices(_ITEM_ENTRIES, k=rng.randrange(4)))
    return row | {"items_in_order": rng.choice([None, items, items, items])}


def _random_staged_row(rng, load_dates):
    row = _random_text_fields(rng)
    for column in SOURCE_COLUMNS:
        if column.kind in (ColumnKind.NUMBER, ColumnKind.DISTANCE):
            value = rng.choice(
                _MINUTES if column.name.endswith("minutes") else _AMOUNTS
            )
            row[column.name] = value and Decimal(value)
    midnight = datetime.combine(rng.choice(_DAYS), datetime.min.time())
    placed_at = midnight + timedelta(seconds=rng.choice(_CLOCK_SECONDS))
    return row | {
        "order_placed_at": None if rng.random() < 0.08 else placed_at,
        "source_file_name": rng.choice(["a.csv", "A.csv"]),
        "load_date": rng.choice(load_dates),
        "loaded_at": datetime(2026, 3, 12, rng.randrange(2), tzinfo=UTC),
        "created_at": INGESTION_TIMESTAMP,
    }


def _random_raw_row(rng, load_date):
    row = _random_text_fields(rng) | {
        "source_file_name": rng.choice(["a.csv", "b.csv"]),
        "load_date": load_date,
    }
    row |= {
        c.name: rng.choice(_VALID_CELLS[c.kind])
        for c in SOURCE_COLUMNS
        if not c.is_text
    }
    if load_date == LOAD_DATES[3] and rng.random() < 0.4:
        row.update(rng.sample(_INVALID_CELLS, 2))
    return row


def _random_upload_row(rng, upload_id):
    load_date = rng.choice(LOAD_DATES[2:])
    header = [
        *HEADERS,
        *rng.sample(["Till", "Till", "", "Review", "total"], rng.randrange(3)),
    ]
    rng.shuffle(header)
    header.sort(key=lambda cell: cell != "Order ID")
    if load_date in LOAD_DATES[3:5] and rng.random() < 0.3:
        header.remove("City")
    lines = [header]
    for _ in range(0 if load_date == LOAD_DATES[4] else rng.randrange(6)):
        row = _random_raw_row(rng, load_date)
        cells = {column.header: row[column.name] or "" for column in SOURCE_COLUMNS}
        line = [
            rng.choice(NOTES[1:]) if h == "Review" else cells.get(h, "") for h in header
        ]
        lines += rng.choice(
            [[line], [line], [line[:20]], [[*line, "more"]], [[], line], [[""]]]
        )
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    text = format_csv(lines, rng.choice(["\n", "\r\n"]), quoting)
    text = rng.choice([text, text, text, text.rstrip("\r\n"), "\n" + text, "", "\r\n"])
    bom = rng.choice(["", BYTE_ORDER_MARK])
    return make_upload_row(upload_id, bom + text, load_date, rng.choice(FILE_NAMES))


def _random_fact_row(rng, order_key):
    row = _random_staged_row(rng, [date(2026, 1, 1), *LOAD_DATES[:2]])
    placed_at = row["order_placed_at"]
    return {
        FACT_COLUMN_RENAMES.get(name, name): value for name, value in row.items()
    } | {
        "order_key": order_key,
        "restaurant_key": rng.choice([None, -4, 1, 1, 2, 2**40, 2**40 + 1]),
        "customer_key": rng.choice([None, 0, 1, 5, 7, 2**41, 2**41 + 1]),
        "order_date": placed_at and placed_at.date(),
        "order_hour": placed_at and placed_at.hour,
    }
