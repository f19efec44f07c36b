"""Small synthetic tables of edge cases. All names, addresses, IDs and malformed values are fictional test data."""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.by_hand import OPEN_END_TIMESTAMP
from tillhouse.entities import CUSTOMERS, ENTITIES, PRODUCTS, SALES, Entity
from tillhouse.sources.tables import SCHEMAS

BATCHES = [datetime(2025, 11, 18, 6, 0, 1) + timedelta(hours=6 * n) for n in range(8)]

BLANKS = [None, "", " ", "\u00a0\t", "None", " null ", "NaN", "NULL"]
NUMBERS = [
    *(
        "0",
        "-0",
        "-0.004",
        "0.005",
        "0.00999999999999999999",
        "1.",
        ".5",
        "+2",
        " 3\u00a0",
        "2.999999999999999999999",
    ),
    *(
        "1e1",
        "25E-1",
        "0e99",
        "1e99",
        "-1e-99",
        "1e100",
        "2147483647.9",
        "2147483648",
        "9999999999.995",
        "99999.994",
    ),
    *(
        "100.004",
        "100.005",
        "1000",
        "$5",
        "1,299.00",
        "Infinity",
        "0x10",
        "1d",
        "\u0663",
        ".",
        "1 0",
    ),
]
TIMES = [
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "0000-01-01",
        " 2024-01-15 ",
        "2024-01-15 10:30",
        "2024-01-15garbage",
    ),
    *(
        "2024-01-15T10:30:00.120",
        "2024-01-15T10:30:00.1234567",
        "2024-01-15T10:30:00Z",
        "2024-01-15T24:00:00",
    ),
    *(
        "2024-01-15T23:59:60",
        "01/15/2024",
        "15/01/2024",
        "15-01-2024",
        "2024/01/15",
        "2024-03-10 02:30:00",
    ),
    *(
        "1919-12-31",
        "1920-01-01",
        "2008-12-31T12:00:00",
        "2019-12-31T23:59:59",
        "2031-01-01",
        "2025-11-19T06:00:02",
    ),
]
TEXTS = [
    *(
        "o'brien-SMITH",
        " mary  ann ",
        "\u00e9LODIE",
        "\u0438\u0412\u0410\u041d",
        "3rd a.b",
        "ab",
        "x" * 3000,
    ),
    *(
        'say "hi", twice',
        '"',
        "a\r\nb\nc\rd",
        "back\\slash\\",
        '\\"',
        "#first",
        "\U0001f33f" * 60,
        "12345\n",
        " us",
    ),
]


def uuid(n: int) -> str:
    return f"{n:08x}-abcd-4ef0-8abc-0123456789ab"


def _uuid_variants(n: int) -> list[str]:
    text = uuid(n)
    normalizable = [
        text.upper(),
        f" {{{text}}}\t",
        f"URN:UUID:{text}",
        text.replace("-", ""),
        f"{text}\n",
    ]
    return [
        *normalizable,
        text.replace("-4", "-1"),
        text.replace("-8", "-c"),
        text[:-1],
        f"{{{text}",
        "CUST-00001",
    ]


def customer(n: int, **changes: str | None) -> dict:
    values = (
        uuid(n),
        "Ada",
        "Quill",
        f"ada{n}@shop.example",
        "555-0100",
        "1 Mill Lane",
        "Eastby",
        "QA",
        "US",
    )
    values += ("10001", "1990-05-15", "2024-01-15T10:30:00", None)
    return dict(zip(CUSTOMERS.fields, values, strict=True)) | changes


def product(n: int, **changes: str | None) -> dict:
    values = (
        uuid(n),
        f"Lamp {n}",
        "Electronics",
        "Lights",
        "Glim",
        "10.00",
        "6.50",
        "Glim Works",
        "40",
        None,
    )
    return dict(zip(PRODUCTS.fields, values, strict=True)) | changes


def sale(n: int, **changes: str | None) -> dict:
    values = (
        uuid(n),
        uuid(1),
        uuid(1),
        "Lamp 1",
        "Electronics",
        "3",
        "10.00",
        "30.00",
        "10",
        "2025-06-15T14:30:00",
    )
    return (
        dict(zip(SALES.fields, (*values, "Cash", "Eastby", None), strict=True))
        | changes
    )


RECORD_FACTORIES = {CUSTOMERS: customer, PRODUCTS: product, SALES: sale}


def feed(*files: Iterable[dict]) -> list[dict]:
    """Build feed rows from the records of consecutive batches, adding ``batch_ts`` and ``row_id``."""
    rows = [
        {**record, "batch_ts": batch_ts}
        for batch_ts, records in zip(BATCHES, files, strict=False)
        for record in records
    ]
    return [{**row, "row_id": 7 * n} for n, row in enumerate(rows, 1)]


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(folder: Path, **tables: list[dict]) -> Path:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def csv_text(
    records: list[dict], header: Iterable[str], line_terminator: str = "\r\n"
) -> str:
    def format_row(cells: Iterable[str | None]) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(cells)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    header = list(header)
    return format_row(header) + "".join(
        format_row(map(record.get, header)) for record in records
    )


def write_batch_file(
    inbox: Path,
    entity: Entity,
    batch_index: int,
    records: list[dict],
    header: Iterable[str] = (),
) -> Path:
    """Write or overwrite an entity's CSV file for one of the :data:`BATCHES`."""
    path = (
        inbox / entity.name / f"{entity.name}_{BATCHES[batch_index]:%Y%m%d_%H%M%S}.csv"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(csv_text(records, header or entity.fields).encode())
    return path


def _make_edge_case_records(entity: Entity) -> list[dict]:
    """Build one record per field and edge-case value of its type, plus many records with a duplicate key."""
    records = []
    for field, data_type in entity.fields.items():
        values_by_type = {"string": TEXTS, "date": TIMES, "timestamp_ntz": TIMES}
        values = (
            _uuid_variants(2)
            if field.endswith("_id")
            else values_by_type.get(data_type, NUMBERS)
        )
        records += [
            RECORD_FACTORIES[entity](1000 + len(records) + n, **{field: v})
            for n, v in enumerate(BLANKS + values)
        ]
    return records + [
        RECORD_FACTORIES[entity](1, row_hash=f"copy {n % 3}")
        for n in range(len(records) // 2)
    ]


def _feeds(rng: Random) -> dict[str, list[dict]]:
    """Build six batches: one incomplete, three loadable, one full of invalid rows and one blocked behind it."""

    def make_customers(city: str) -> list[dict]:
        birth_dates = ["2000-11-18", "2000-11-19", "1960-02-29", "2008-12-31", None]
        unchanged = [
            customer(n, date_of_birth=birth_dates[n % 5], address=TEXTS[7 + n % 8])
            for n in range(4, 30)
        ]
        return [
            customer(1, city=city),
            customer(2, row_hash="kept"),
            customer(3, first_name=" o'HARA "),
            *unchanged,
        ]

    def make_products(price: str) -> list[dict]:
        stock_levels = ["0", "10.9", "50", "51", None]
        return [
            product(1, unit_price=price),
            *(product(n, stock_quantity=stock_levels[n % 5]) for n in range(2, 30)),
        ]

    def make_sales(start_id: int) -> list[dict]:
        return [
            sale(
                n,
                customer_id=uuid(rng.choice([1, rng.randrange(1, 30)])),
                product_id=uuid(rng.choice([1, rng.randrange(1, 30)])),
                discount_percent=rng.choice([None, "0", "12.35", "100"]),
                sale_date=rng.choice(
                    ["2019-12-31", "2025-03-09 02:30:00", "2025-11-01T08:00:00.250"]
                ),
            )
            for n in range(start_id, start_id + 50)
        ]

    missing_last_name = customer(50, last_name=None)
    duplicate_email = customer(51, email="ADA4@shop.example")
    return {
        "customer_feed": feed(
            make_customers("Eastby"),
            [*make_customers("Eastby"), missing_last_name],
            [*make_customers("Westby"), duplicate_email],
            make_customers("Eastby"),
            _make_edge_case_records(CUSTOMERS),
            make_customers("Northby"),
        ),
        "product_feed": feed(
            [],
            make_products("10"),
            make_products("12.5"),
            make_products("10"),
            _make_edge_case_records(PRODUCTS),
            make_products("9"),
        ),
        "sales_feed": feed(
            make_sales(100),
            [*make_sales(140), sale(900, customer_id=uuid(50))],
            [
                *make_sales(180),
                sale(901, total_amount="30.02"),
                sale(902, total_amount="30.0149"),
            ],
            make_sales(220),
            _make_edge_case_records(SALES),
            make_sales(260),
        ),
    }


def _make_star_tables(rng: Random) -> dict[str, list[dict]]:
    def choose_or_null(*values: object) -> object:
        return None if rng.random() < 0.1 else rng.choice(values)

    def random_amount(low: int, high: int) -> Decimal | None:
        return choose_or_null(Decimal(rng.randint(100 * low, 100 * high)) / 100)

    def random_scd2_fields() -> dict:
        effective_date = datetime(2024, 11, 1) + timedelta(
            days=rng.choice([0, 61, rng.randrange(380)])
        )
        effective_date += timedelta(microseconds=rng.choice([0, 0, 1, 10**10]))
        expiration_date = choose_or_null(
            OPEN_END_TIMESTAMP,
            datetime(2025, 1, 1),
            effective_date + timedelta(days=rng.randrange(-2, 90)),
        )
        metadata = {
            "is_current": choose_or_null(True, False),
            "row_hash": choose_or_null("kept", "old"),
            "created_at": effective_date,
        }
        return {
            "effective_date": effective_date,
            "expiration_date": expiration_date,
            **metadata,
        }

    def random_natural_key() -> str:
        return rng.choice([uuid(1), *[uuid(rng.randrange(2, 45))] * 2])

    customers = [
        {
            **random_scd2_fields(),
            "customer_key": 3 * key,
            "customer_id": random_natural_key(),
            "full_name": choose_or_null("Ada Quill", "Bo Reed"),
            "email": choose_or_null(
                "not given",
                f" Home{key // 2}@shop.example\u00a0",
                f"home{key // 2}@shop.example",
            ),
            "city": choose_or_null("Eastby", "eastby", "\u00c9ston"),
            "state": choose_or_null("QA", "QB", "QC"),
        }
        for key in range(1, 90)
    ]
    customers.append({**random_scd2_fields(), "customer_key": 1, "customer_id": ""})
    products = [
        {
            **random_scd2_fields(),
            "product_key": 3 * key,
            "product_id": random_natural_key(),
            "category": choose_or_null(
                "Electronics", "electronics", "Clothing", "Unknown"
            ),
            "sub_category": choose_or_null("Lights", "Socks"),
            "unit_price": rng.choice(
                [random_amount(-1, 90), Decimal("0.01"), Decimal(0)]
            ),
            "cost_price": random_amount(0, 60),
            "profit_margin": random_amount(-90, 90),
            "stock_quantity": choose_or_null(-3, 0, 10, 11, 50, 200, 201),
        }
        for key in range(1, 70)
    ]
    facts = [
        {
            "sale_key": 2 * key,
            "sale_id": rng.choice(
                [uuid(150), uuid(5000 + key // 3), uuid(9000 + key), f"SALE-{key}"]
            ),
            "customer_key": choose_or_null(
                3, rng.randrange(3), 3 * rng.randrange(95), 3 * rng.randrange(95)
            ),
            "product_key": choose_or_null(
                3, 3 * rng.randrange(75), 3 * rng.randrange(75)
            ),
            "date_key": choose_or_null(
                int(f"{date(2025, 11, 25) - timedelta(rng.randrange(400)):%Y%m%d}")
            ),
            "quantity": choose_or_null(-1, 1, 3, 3, 40),
            "unit_price": choose_or_null(Decimal(10), random_amount(1, 90)),
            "total_amount": choose_or_null(Decimal(30), random_amount(1, 900)),
            "discount_percent": choose_or_null(
                *map(Decimal, ("-1", "0", "10", "10.01", "20", "20.01", "101"))
            ),
            "discount_amount": random_amount(0, 9),
            "net_amount": rng.choice([random_amount(-50, 900)] * 9 + [Decimal(0)]),
            "payment_method": choose_or_null("Cash", "cash", "PayPal", ""),
        }
        for key in range(1, 900)
    ]
    edge_case_date_keys = [
        20250229,
        20240229,
        20251301,
        20250100,
        20250132,
        20250099,
        20191231,
        20301231,
        20310101,
        -1,
        2**31 - 1,
    ]
    for fact, key in zip(facts, edge_case_date_keys, strict=False):
        fact["date_key"] = key
    return {"dim_customers": customers, "dim_products": products, "fact_sales": facts}


def _store() -> list[dict]:
    contents = {}
    for entity in ENTITIES:
        fields, valid_records = list(entity.fields), [
            RECORD_FACTORIES[entity](n) for n in range(1, 4)
        ]
        flags = ["Yes", " t ", "0", "NO", "", "\u00a0", "maybe", None]
        valid_csv = csv_text(valid_records, fields, "\n")
        files = {
            "20251101_000000": valid_csv,
            "20251102_000000": csv_text(
                _make_edge_case_records(entity), reversed(fields)
            ),
            "20251103_000000": csv_text(
                [valid_records[0] | {"opt_in": v} for v in flags],
                [*fields[:-1], "opt_in", "a,b"],
            ),
            "20251104_000000": csv_text(
                valid_records,
                fields[1:] if entity is CUSTOMERS else [*fields, fields[1]],
            ),
            "20251105_000000": {
                CUSTOMERS: "",
                PRODUCTS: csv_text([], [*fields, "opt_in"]) + "\r\n",
            }.get(entity, valid_csv),
            "20251106_000000": f'{valid_csv}\n\r\n{uuid(7)},short\n \n""\n{valid_csv.splitlines()[1]},surplus,"more"',
            "99999999_999999": valid_csv.replace("2025-06-15", "2029-06-15"),
        }
        contents |= {
            f"raw-data/{entity.name}/{entity.name}_{stamp}.csv": text
            for stamp, text in files.items()
        }
    extra_paths = [
        "sales/sales_20251107_000000.csv",
        "sales/products_20251107_000000.csv",
        "sales/sales_1_2.CSV",
        "x.txt",
    ]
    contents |= {
        f"{bucket}/{name}": valid_csv
        for bucket in ("raw-data", "archive-data", "other")
        for name in extra_paths
    }
    contents |= {
        "loose.csv": "\u00e9",
        "raw-data/sales/sales_20251108_000000.csv\n": valid_csv,
    }

    detail = {
        "rule": "email_format",
        "type": "regex",
        "severity": "HIGH",
        "count": 2,
        "sample_value": '\u00e9 "x"\n',
    }
    summary = {
        "total_rows": 9,
        "clean_rows": 7,
        "pass_rate": 77.775,
        "batch_halted": True,
        "halt_reason": None,
    }
    entities = {
        "sales": {"summary": summary, "violation_details": [detail, detail, {}]},
        "products": {},
        "x": None,
    }
    report = json.dumps(
        {"report_id": "r", "overall_status": "WARN", "entities": entities}
    )
    reports = [
        report,
        json.dumps({"entities": entities}, indent=2),
        "{}",
        "",
        "null",
        f"[{report}]",
        f"{report} x",
    ]
    reports += [
        report + report,
        report.replace('"report_id"', "'report_id'"),
        report[:-1],
        report[: len(report) // 2],
    ]
    contents |= {
        f"processed-data/dq-reports/dq_report_{n:02d}.json": text
        for n, text in enumerate(reports)
    }
    contents["processed-data/dq-reports/dq_report_99.json.bak"] = report
    return [
        {
            "object_path": path,
            "content": text,
            "last_modified": datetime(2025, 3, 9) + timedelta(seconds=1000.7 * n),
        }
        for n, (path, text) in enumerate(contents.items())
    ]


def _make_log_tables(rng: Random) -> dict[str, list[dict]]:
    def choose_or_null(*values: object) -> object:
        return rng.choice([None, *values])

    def random_timestamp() -> datetime | None:
        return choose_or_null(
            datetime(2025, 10, 1),
            *[datetime(2025, 3, 1) + timedelta(hours=rng.randrange(4000))] * 6,
        )

    def random_counts(*columns: str) -> dict:
        return {column: choose_or_null(0, 7, 2**31 - 1) for column in columns}

    payloads = [
        json.dumps({"total_amount": value})
        for value in ("1.005", " 2 ", 3.335, None, "1e20", "NaN", [1])
    ]
    payloads += [
        '{"total_amount": "4"',
        '{"total_amount": "4"} x',
        '[{"total_amount": "4"}]',
        "{}",
    ]
    return {
        "etl_runs": [
            {
                **random_counts(
                    "records_inserted", "records_updated", "records_rejected"
                ),
                "run_id": n,
                "job_name": rng.choice(["load_sales", "Load_Sales"]),
                "run_date": random_timestamp(),
                "status": choose_or_null("success", "failed", "SUCCESS"),
                "execution_time_seconds": choose_or_null(
                    Decimal(3600), Decimal("3600.01")
                ),
            }
            for n in range(130)
        ],
        "validation_runs": [
            {
                **random_counts("total_rows", "quarantined_rows"),
                "validation_id": n,
                "report_id": "r",
                "entity": rng.choice(["sales", "products", "Sales"]),
                "pass_rate": choose_or_null(Decimal("99.99"), Decimal(0)),
                "batch_halted": choose_or_null(True, False),
                "validated_at": random_timestamp(),
            }
            for n in range(400)
        ],
        "rejected_rows": [
            {
                "rejection_id": n,
                "stage": rng.choice(["pre_load", "quarantine", "Quarantine"]),
                "entity": rng.choice(["sales", "customers", "Sales"]),
                "source_data": rng.choice(payloads),
                "violated_rules": choose_or_null(
                    [],
                    [None],
                    ["unique"],
                    ["enum", None, "unique", "enum"],
                    ["unknown"],
                ),
                "rejected_at": random_timestamp(),
                "reviewed": choose_or_null(True, False, False),
                "resolution": choose_or_null("fixed", "Fixed", "discarded"),
            }
            for n in range(300)
        ],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Build all tables except the settings, in random row order, with hot keys, duplicates, nulls and edge cases."""
    rng = Random(seed)
    tables = {
        **_feeds(rng),
        **_make_star_tables(rng),
        "store_objects": _store(),
        **_make_log_tables(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
