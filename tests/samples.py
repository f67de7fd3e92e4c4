"""Test input data. All orders, customers and files are synthetic, and their data quality issues are intentional."""

import csv
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordermill.semantic import MEASURES, TIME_CALCULATIONS
from ordermill.sources.schemas import SCHEMAS
from ordermill.sources.tables import literal_frame

HOME_COUNTRY = "United Kingdom"
FIRST_LOAD_TIME = datetime(2021, 1, 2, 3, 4, 5, 678901, UTC)
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_line(
    invoice="700001",
    code="20001",
    name="blue mug",
    quantity=1,
    time="2020-01-15 10:00",
    price=2.5,
    customer=101,
    country=HOME_COUNTRY,
    sheet="p1",
    load=0,
):
    """Build a `bronze_lines` row."""
    invoice_ts = datetime.fromisoformat(time) if isinstance(time, str) else time
    lineage = (
        sheet,
        FIRST_LOAD_TIME + timedelta(days=load),
        f"{sheet}.csv",
        f"hash-of-{sheet}",
    )
    return (
        invoice,
        code,
        name,
        quantity,
        invoice_ts,
        price,
        customer,
        country,
        *lineage,
    )


def make_delivery(delivery_id, file_name, text, minute=0, min_bytes=0, sheet="web"):
    """Build an `extract_files` row for one delivered file."""
    return (
        delivery_id,
        file_name,
        sheet,
        FIRST_LOAD_TIME + timedelta(minutes=minute),
        min_bytes,
        text,
    )


def bronze(spark, lines):
    return literal_frame(spark, lines, SCHEMAS["bronze_lines"])


def write_file(path, table, rows):
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, SCHEMAS[table].split(","))
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_file(Path(data_dir, f"{name}.parquet"), name, rows)
    return str(data_dir)


SAMPLE_LINES = [
    make_line("700001", "20001", "blue mug", 4, "2019-03-31 10:00", 2.5),
    make_line("700001", "20001", "blue mug", 4, "2019-03-31 10:00", 2.5, sheet="p2"),
    make_line("700001", "20001", "blue mug", 2, "2019-03-31 10:00", 2.5),
    make_line("700001", "SHIP", "freight", 1, "2019-03-31 10:00", 6),
    make_line("700001", "SHIP", "freight", 1, "2019-03-31 10:00", 6, sheet="p2"),
    make_line(
        "700002", "20002B", " tin box ", 10, "2019-04-01 09:00", 1.2, None, "France"
    ),
    make_line("C700003", "20001", "BLUE MUG", -1, "2019-04-06 12:00", 2.5),
    make_line("700004", "20003", None, -5, "2019-04-07 08:00", 0, None, "Unspecified"),
    make_line(
        "700005", "20002B", "zinc box", 5, "2020-02-29 15:00", 1.4, 101, "France", "p2"
    ),
    make_line(
        "700006", "200045", "oak tray", 3, "2020-03-31 11:00", 10, 102, sheet="p2"
    ),
    make_line(
        "700006", "200045", "elm tray", 1, "2020-03-31 11:00", 10, 102, sheet="p2"
    ),
    make_line("700007", "20003", "  ", -2, "2020-03-31 16:00", 1.5, 102, sheet="p2"),
]

_CODES = ["10001", "10002", "10003", "10004", "10005a", "10005A", "100061", "10007 "]
_EDGE_CASE_CODES = [
    None,
    "",
    "FEE",
    " 10001",
    "1000",
    "\u0661\u0662\u0663\u0664\u0665",
    "10008\n",
    "10009😀",
    "10009\ufffd",
]
_NAMES = [
    "mug",
    "Mug",
    " mug",
    "mug\u00a0",
    "\tmug",
    "café",
    "cafe\u0301",
    "CAFÉ",
    "😀",
    "\ufffd",
    "\u2003",
    "",
    None,
]
_NON_DOMESTIC_COUNTRIES = [
    "France",
    "france",
    " France\u3000",
    "Unspecified",
    "European Community",
    "Ølvania",
    " ",
    None,
]
_COUNTRIES = [HOME_COUNTRY] * 6 + _NON_DOMESTIC_COUNTRIES
_QUANTITIES = [1, 1, 2, 2, 3, 0, -1, 0.5, 1.5, 2.5, -0.4, None, float("nan")]
_PRICES = [2.5] * 5 + [
    0.1 + 0.2,
    0.3,
    12.5,
    0.5,
    0,
    -0.0,
    -3.00005,
    1.00005,
    1e-7,
    99999.99,
    None,
    float("nan"),
]
_GRANTS = [
    (1, HOME_COUNTRY),
    (1, HOME_COUNTRY),
    (1, "France"),
    (2, " France"),
    (2, "Ølvania"),
    (3, None),
    (4, "France"),
    (4, HOME_COUNTRY),
]
_DAYS = [
    "2019-02-28",
    "2019-12-30",
    "2020-01-01",
    "2020-02-28",
    "2020-02-29",
    "2020-03-01",
    "2021-02-28",
    "2021-12-31",
]


def _generate_edge_case_lines(rng, invoice_numbers, days, loads):
    lines = []
    for number in invoice_numbers:
        start = datetime.fromisoformat(rng.choice(days)) - timedelta(
            days=rng.choice([0, 0, 0, 1, 7, 45])
        )
        customer = rng.choice([None, None, 7, 7, 7, 8, 10, -1, number % 9])
        country = rng.choice(_COUNTRIES)
        invoice = rng.choice(
            [str(number)] * 12 + [f"C{number}", f"c{number}", " C1", "", None]
        )
        for _ in range(rng.randint(1, 9)):
            code = rng.choice(_CODES * 4 + _EDGE_CASE_CODES + [f"2{number:04d}"] * 2)
            offset = timedelta(
                hours=rng.choice([0, 9, 9, 23, -800]),
                microseconds=rng.choice([0, 0, 0, 120000]),
            )
            time = rng.choice([start + offset] * 15 + [None])
            quantity = rng.choice(_QUANTITIES)
            price = rng.choice(_PRICES)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                name = rng.choice([f"item {code}"] * 9 + _NAMES)
                line_country = rng.choice([country, country, rng.choice(_COUNTRIES)])
                line_customer = rng.choice([customer] * 9 + [9])
                lineage = (rng.choice(["a", "b", "B", "é"]), rng.choice(loads))
                lines.append(
                    make_line(
                        invoice,
                        code,
                        name,
                        quantity,
                        time,
                        price,
                        line_customer,
                        line_country,
                        *lineage,
                    )
                )
            if time and quantity and rng.random() < 0.2:
                cancel_delay = timedelta(
                    hours=rng.choice([-1, 0, 30, 168]), seconds=rng.choice([0, 0, 1])
                )
                cancel_ts = min(time + cancel_delay, datetime.fromisoformat(max(days)))
                lines.append(
                    make_line(
                        f"C{number}",
                        code,
                        name,
                        -quantity,
                        cancel_ts,
                        price,
                        customer,
                        country,
                        *lineage,
                    )
                )
    return lines


def generate_purchase_history(seed=1):
    """Generate two years of lines with a purchase rate, product group and churn date per customer, plus edge cases."""
    rng = random.Random(seed)
    lines = _generate_edge_case_lines(rng, range(40), _DAYS, loads=[0])
    for customer in range(1000, 1300):
        purchase_rate = rng.choice([0.005, 0.02, 0.05])
        product_group = rng.randrange(5)
        country = rng.choice([HOME_COUNTRY, HOME_COUNTRY, HOME_COUNTRY, "France"])
        for day in range(min(rng.randrange(100, 1300), 731)):
            time = datetime(2020, 1, 1, 12) + timedelta(days=day)
            if rng.random() < purchase_rate * (0.2 if time.weekday() > 4 else 1):
                for product in rng.sample(range(12), 4):
                    code = f"3{product_group}{product:03d}"
                    quantity = rng.randint(1, 6)
                    lines.append(
                        make_line(
                            f"{customer}-{day}",
                            code,
                            code,
                            quantity,
                            time,
                            2.5,
                            customer,
                            country,
                        )
                    )
    return lines


def to_csv_text(lines, newline="\n"):
    """Serialize bronze rows to CSV text with a header."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=newline).writerows(
        [HEADER.split(","), *(row[:8] for row in lines)]
    )
    return buffer.getvalue()


EDGE_CASE_DELIVERIES = [
    make_delivery(1, "cut.csv", HEADER[:20], min_bytes=100),
    make_delivery(
        3, "cut.csv", to_csv_text(SAMPLE_LINES, "\r\n"), minute=1, min_bytes=100
    ),
    make_delivery(2, "cut.csv", "", minute=2, min_bytes=100),
    make_delivery(5, "tie.csv", to_csv_text(SAMPLE_LINES[:2]), sheet="till"),
    make_delivery(4, "tie.csv", to_csv_text(SAMPLE_LINES[:1]), sheet="till"),
    make_delivery(6, "Tie.csv", to_csv_text(SAMPLE_LINES[:1])),
    make_delivery(7, "no_floor.csv", to_csv_text(SAMPLE_LINES), min_bytes=None),
    make_delivery(8, "null.csv", None, sheet="silent"),
    make_delivery(9, "header_only.csv", f"{HEADER}\n\n\r\n"),
    make_delivery(10, "error_page.csv", "<html>\nBusy\n</html>"),
    make_delivery(11, "bytes.csv", "é", min_bytes=2),
    make_delivery(12, "blank_header.csv", f"\n{HEADER}\n1,2"),
    make_delivery(
        13,
        "cells.csv",
        "\n".join(
            [
                'Till,"Price",Quantity,Customer ID,InvoiceDate,Description,StockCode,invoice,Invoice',
                '1, 1.5 ,2e1,50123.0,2020-02-29T10:00:00,"tray, 6"" wide",10001,x,C1',
                '1,NaN,n/a,7.5,2021-02-29 10:00:00,"",10001,x,',
                "1,Infinity,0x10,9007199254740993,2020-01-01 24:00:00, padded ,10001,x,2,surplus,cells",
                "1,1d,1f,1e3,pending,back\\slash",
                '1,.5,5.,-3,2020-13-01 00:00:00,"""",10001',
                f'1,+1,-0,,,"{"long, " * 5000}",10001',
                " ",
                "",
                HEADER,
                "END OF EXTRACT,,",
            ]
        ),
    ),
]


def _generate_edge_case_requests(rng):
    date_bounds = [
        None,
        date(2000, 1, 1),
        date(2030, 1, 1),
        date(2021, 2, 1),
        *map(date.fromisoformat, _DAYS),
    ]
    pairs = [
        (measure, calc)
        for measure in (*MEASURES, "margin", None)
        for calc in (*TIME_CALCULATIONS, "wtd", None)
    ]
    requests = []
    for request_id, (measure, calculation) in enumerate(pairs * 3):
        start_date = rng.choice(date_bounds)
        end_date = rng.choice(date_bounds)
        if start_date and end_date and rng.random() < 0.9:
            start_date, end_date = sorted((start_date, end_date))
        filters = rng.choice([None] * 5 + [HOME_COUNTRY, "france"]), rng.choice(
            [None] * 5 + ["sale", "cancellation"]
        )
        user_id = rng.choice([None] * 5 + [1, 2, 3, 99])
        requests.append(
            (request_id, measure, calculation, start_date, end_date, *filters, user_id)
        )
    return requests


def generate_edge_case_tables(seed=1):
    """Generate all six input tables with many nulls, ties, duplicates, unusual strings, leap days and late rows."""
    rng = random.Random(seed)
    bronze_rows = _generate_edge_case_lines(rng, range(260), _DAYS, loads=[0, 1, 2])
    redelivered_rows = [
        make_line(
            *row[:2],
            rng.choice([row[2], "renamed"]),
            *row[3:7],
            rng.choice(_COUNTRIES),
            rng.choice("Az"),
            5,
        )
        for row in rng.sample(
            [row for row in bronze_rows if not row[4] or row[4].year > 2019], 120
        )
    ]
    return {
        "bronze_lines": bronze_rows,
        "incoming_lines": [
            *_generate_edge_case_lines(
                rng, range(250, 310), ["2021-12-31", "2022-01-05"], loads=[4, 5]
            ),
            *redelivered_rows,
            make_line(
                customer=555, country="Atlantis", time="2018-06-01 12:00", load=4
            ),
        ],
        "extract_files": EDGE_CASE_DELIVERIES,
        "control_totals": [
            ("a", sum(row[8] == "a" for row in bronze_rows)),
            ("b", 1),
            ("B", 10**6),
            ("never", 0),
        ],
        "market_access": _GRANTS,
        "report_requests": _generate_edge_case_requests(rng),
    }


def write_skewed_tables(data_dir, n_files=3):
    """The awkward tables in several files each. One line holds a third of bronze, and one order another third."""
    tables = generate_edge_case_tables()
    duplicate_lines = [
        make_line("9", "10001", customer=7, sheet="ab"[i % 2]) for i in range(4000)
    ]
    large_order_lines = [
        make_line("10", "10002", quantity=i + 5, customer=7, sheet="a")
        for i in range(4000)
    ]
    tables["bronze_lines"] += duplicate_lines + large_order_lines
    for name, rows in tables.items():
        for i in range(n_files):
            write_file(
                Path(data_dir, f"{name}.parquet", f"{i}.parquet"),
                name,
                rows[i::n_files],
            )
    return str(data_dir)
