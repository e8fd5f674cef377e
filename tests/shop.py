"""Small input tables consisting mostly of edge cases. All names, emails and corrupt values are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.frames import as_schema
from tillstar.queries.inputs import SCHEMAS
from tillstar.schema import RAW_COLUMNS

GUEST_CUSTOMER_ID = "C0"
ORDER_HEADER = "order_id,customer_id,product_id,quantity,order_date,unit_price_at_order"
VALID_ORDER = "O1,C1,P1,2,2024-02-29,4.5"
OVERSIZED_ORDER = "O2,C1,P1,500,2024-02-29,4.5"

_EDGE_CASE_IDS = [None, "", " ", "c1", "C1 ", "é" * 20, "😀" * 21]
_NAMES = [
    "Ann",
    "ann",
    " Ann ",
    "Anna",
    "Änn",
    "Bo",
    'Bo "B", Jr',
    "😀o",
    "a\\",
    "two\r\nlines",
    "n" * 100,
    "n" * 101,
    "",
    None,
]
_EMAILS = [
    "a@shop.example",
    "A@Shop.example ",
    "b@shop.example",
    "not given",
    " ",
    "e" * 256,
    "",
    None,
]
_STATES = ["QA", "QA", "QA", "QB", "qa", "QA ", "😀😀", "", None]
_CATEGORIES = [
    "Garden",
    "Garden",
    "garden",
    "Garden ",
    "Toys",
    "Toys",
    "Tea, Coffee",
    "Éclairs",
    "",
    None,
]
_LEAP_DAY = ["2024-02-29", "02/29/2024", "29-02-2024"]
_VALID_DATES = [
    *_LEAP_DAY,
    "07/03/2024",
    "07-03-2024",
    "2023-12-31",
    "03/03/2025",
    "0001-01-01",
]
_MALFORMED_DATES = ["2024-3-7", " 2024-03-07", "2024-03-07\n", "2024-03-07 08:00:00"]
_INVALID_DATES = ["2023-02-29", *_MALFORMED_DATES, "0000-01-01", "٢٠٢٤-٠٣-٠٧", "", None]
_QUANTITIES = [
    "1",
    "2",
    "100",
    "101",
    "0",
    "-3",
    "+4",
    " 5 ",
    "007",
    "2147483647",
    "",
    None,
]
_INVALID_QUANTITIES = [
    "2147483648",
    "9" * 20,
    "2.0",
    "1e2",
    "two",
    "\t2",
    "2\n",
    "٢",
    " ",
]
_PRICES = [
    "9.99",
    "1000",
    "1000.01",
    "0",
    "-0.0",
    "-2.5",
    ".5",
    "5.",
    "+1E2",
    " 3.25 ",
    "1e13",
    "",
    None,
]
_INVALID_PRICES = [
    "$4.50",
    "4,50",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    ".",
    "1_000",
    " ",
]

# Start on the day of New York's spring-forward DST transition.
_FEED_START = datetime(2025, 3, 9)


def write(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, declared_schema in SCHEMAS.items():
        schema = to_arrow_schema(as_schema(declared_schema))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_orders_with_dates(data_dir: str) -> pd.DataFrame:
    """Inner join the warehouse orders to the date dimension to add ``date``."""
    dates_df = pd.read_parquet(
        f"{data_dir}/wh_dates.parquet", columns=["date_key", "date"]
    )
    return pd.read_parquet(f"{data_dir}/wh_orders.parquet").merge(dates_df)


def parse_raw_csv_files(
    data_dir: str, dataset: str
) -> Iterator[tuple[dict, list[str], list[dict]]]:
    """Yield each raw CSV file of a dataset with its header and records, parsed with Python's ``csv`` module."""
    for raw_file in read_rows(data_dir, "landing_files"):
        path = raw_file["file_path"]
        if (
            path.startswith(f"raw/{dataset}/")
            and path.endswith(".csv")
            and Path(path).name[0] not in "_."
        ):
            # Escape lone carriage returns, which csv.reader would treat as line terminators.
            text = (
                raw_file["body"]
                .removeprefix("\ufeff")
                .replace("\r\n", "\n")
                .replace("\r", "<CR>")
            )
            lines = [
                [field.replace("<CR>", "\r") for field in line]
                for line in csv.reader(io.StringIO(text))
                if line
            ]
            if lines:
                yield raw_file, lines[0], [
                    dict(zip(lines[0], line)) for line in lines[1:]
                ]


def read_raw_order_records(data_dir: str) -> list[tuple]:
    """Return the file path and raw order columns of every record in the order CSV files."""
    return [
        (
            raw_file["file_path"],
            *(record.get(column) or None for column in RAW_COLUMNS["orders"]),
        )
        for raw_file, _, records in parse_raw_csv_files(data_dir, "orders")
        for record in records
    ]


def write_raw_zone(raw_dir: str, *order_lines: str) -> str:
    """Write a raw zone with one CSV file per dataset: one customer, one product and the given order lines."""
    lines_by_dataset = {
        "customers": [
            "customer_id,first_name,last_name,email,state,signup_date",
            "C1,Ann,Bo,,QA,01-02-2024",
        ],
        "products": ["product_id,product_name,category,unit_price", "P1,Rake,Garden,5"],
        "orders": [ORDER_HEADER, *order_lines],
    }
    Path(raw_dir).mkdir(exist_ok=True)
    for dataset, lines in lines_by_dataset.items():
        Path(raw_dir, f"{dataset}.csv").write_text(
            "".join(f"{line}\r\n" for line in lines)
        )
    return raw_dir


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with low-cardinality keys and timestamps, so duplicates, ties and boundary cases are common."""
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [f"C{i}" for i in range(60)]
    product_ids = [f"P{i}" for i in range(40)]

    def sample_id(valid_ids: list[str]) -> str | None:
        return choice(_EDGE_CASE_IDS) if rng.random() < 0.15 else choice(valid_ids)

    def sample_value(valid_values: list, invalid_values: list) -> str | None:
        return choice(invalid_values if rng.random() < 0.15 else valid_values)

    def make_raw_customer() -> tuple:
        return (
            sample_id(customer_ids[35:]),
            choice(_NAMES),
            choice(_NAMES[:3]),
            choice(_EMAILS),
            choice(_STATES),
            sample_value(_VALID_DATES, _INVALID_DATES),
        )

    def make_raw_product() -> tuple:
        return (
            sample_id(product_ids),
            choice([*_NAMES, "p" * 256]),
            choice(_CATEGORIES),
            choice(_PRICES + _INVALID_PRICES),
        )

    def make_raw_order() -> tuple:
        return (
            sample_id([f"O{i}" for i in range(820, 960)]),
            sample_id([GUEST_CUSTOMER_ID] * 5 + customer_ids[45:55]),
            sample_id(product_ids),
            sample_value(_QUANTITIES, _INVALID_QUANTITIES),
            sample_value(_VALID_DATES, _INVALID_DATES),
            sample_value(_PRICES, _INVALID_PRICES),
        )

    def generate_with_duplicates(make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 4)
        return rng.sample(rows, len(rows))

    def generate_feed(make_record, count: int) -> list[tuple]:
        def make_message() -> tuple:
            offset = timedelta(
                minutes=30 * rng.randrange(200), microseconds=choice([0, 0, 0, 1])
            )
            return _FEED_START + offset, choice(records)

        records = [make_record() for _ in range(count // 2)]
        delays = [
            timedelta(hours=hours, microseconds=micros)
            for hours in (0, 0, 0, 1, 24)
            for micros in (0, 0, 1)
        ]
        messages = generate_with_duplicates(make_message, count)
        return [
            (i, event_time, event_time + choice(delays), *record)
            for i, (event_time, record) in enumerate(messages)
        ]

    load_times = [datetime(2024, 3, 10, 2, 30), datetime(2024, 12, 31, 23, 45)]
    days = sorted(
        {date(2023, 11, 1) + timedelta(days=rng.randrange(440)) for _ in range(45)}
        | {date(2024, 2, 29)}
    )

    def make_order_fact(order_number: int) -> tuple:
        customer_id = (
            GUEST_CUSTOMER_ID if rng.random() < 1 / 3 else choice(customer_ids)
        )
        order_date = choice(days[5:13] if customer_id == GUEST_CUSTOMER_ID else days)
        quantity = choice([1, 1, 2, 3, 100])
        price = choice([None, 0.0, 0.1, 1.005, 9.99, 9.99, 1000.0])
        line_total = None if price is None else quantity * price
        return (
            f"O{order_number}",
            customer_id,
            choice(product_ids),
            int(f"{order_date:%Y%m%d}"),
            quantity,
            price,
            line_total,
            rng.random() < 0.1,
            choice(load_times),
        )

    def make_warehouse_customer(customer_id: str) -> tuple:
        email = choice([*_EMAILS, *(f"{i}@shop.example" for i in range(40))])
        signup_date = choice(
            [None, date(2024, 1, 31), date(2024, 1, 31), date(2024, 6, 1)]
        )
        return (
            customer_id,
            choice(_NAMES),
            choice(_NAMES[:3]),
            email,
            choice(_STATES),
            signup_date,
            email is not None,
            choice(load_times),
        )

    list_prices = [None, 0.0, -1.0, 9.99, 9.99, 20.0, float("inf"), float("nan")]
    return {
        "raw_customers": generate_with_duplicates(make_raw_customer, 80),
        "raw_products": generate_with_duplicates(make_raw_product, 80),
        "raw_orders": generate_with_duplicates(make_raw_order, 400),
        "order_feed": generate_feed(make_raw_order, 600),
        "customer_feed": generate_feed(make_raw_customer, 160),
        "wh_customers": [
            make_warehouse_customer(customer_id)
            for customer_id in [*customer_ids[:50], "c1", "é" * 20]
        ],
        "wh_products": [
            (
                product_id,
                choice(_NAMES),
                choice(_CATEGORIES),
                choice(list_prices),
                choice(load_times),
            )
            for product_id in [*product_ids[3:], "unsold"]
        ],
        "wh_dates": [
            (
                int(f"{d:%Y%m%d}"),
                d,
                d.year,
                d.month,
                d.day,
                (d.month + 2) // 3,
                f"{d:%a}",
            )
            for d in days[2:]
        ],
        "wh_orders": [make_order_fact(i) for i in range(900)],
        "landing_files": [
            (path, _FEED_START + timedelta(hours=7 * i), body)
            for i, (path, body) in enumerate(_RAW_FILES.items())
        ],
        "product_extracts": generate_with_duplicates(
            lambda: (*make_raw_product(), choice([*days[::15], date(2024, 2, 29)])), 300
        ),
        "erasure_requests": [
            (i, customer_id, _FEED_START)
            for i, customer_id in enumerate(
                [GUEST_CUSTOMER_ID, "C40", "C40", *_EDGE_CASE_IDS]
            )
        ],
    }


_RAW_FILES = {
    "raw/orders/d1/plain.csv": f"{ORDER_HEADER}\n{VALID_ORDER}\n{VALID_ORDER}\n,C1,P1,1,2024-02-29,1\n",
    "raw/orders/d1/windows.csv": (
        '\ufeff"order_date","order_id","quantity"\r\n"07/03/2024","O ""2"", b",""\r\n\r\n"x","\\"," 3"'
    ),
    "raw/orders/d1/ragged.csv": f"\n\n{ORDER_HEADER},note\nO3\n \n{VALID_ORDER},a,b,c\n{ORDER_HEADER},note\n,,,\n",
    "raw/orders/d1/header only.csv": f"{ORDER_HEADER}\n",
    "raw/orders/d1/empty.csv": "",
    "raw/orders/d1/blank.csv": "\ufeff\r\n\n",
    "raw/orders/d1/_marker.csv": "order_id\nO5\n",
    "raw/orders/d1/_part=1.csv": "order_id\nO5\n",
    "raw/orders/d1/.plain.csv.crc": "0badc0de",
    "raw/orders/d1/notes.txt": "order_id\nO6\n",
    "raw/orders/d 2/a+b %41 é😀[1].csv": 'Order_Id,order_id,order_date\nx,O7\ry,2024-02-29\n#,"'
    + 'a""' * 4000
    + '",2024-02-29\n',
    "raw/orders/day=3/deep/er/same.csv": f"{ORDER_HEADER}\nO8,C1,P1,,2024-02-29,3\nO9,C1,P1,two,2024-02-29,3\n",
    "raw/orders/day=3/deep/er/twin.csv": f"{ORDER_HEADER}\nO8,C1,P1,,2024-02-29,3\nO9,C1,P1,two,2024-02-29,3\n",
    "raw/orders/top.csv": "order_id,order_date\nO10,2024-02-29",
    "raw/orders/d1/late.csv": f"{ORDER_HEADER}\nO11,C2,P2,3,2024-02-29,2\n",
    "raw/customers/d1/a.csv": 'state,customer_id,"a,b"\nQA,C1,x\nQA,,y\nQB,C1,z\n',
    "raw/returns/d1/a.csv": "order_id\nO12\n",
    "elsewhere/orders/a.csv": "order_id\nO13\n",
}
