"""Small versions of all input datasets, covering many edge cases.

All data is synthetic, including the deliberately malformed CSV text.
"""

import datetime as dt
import random
from pathlib import Path

from tests.support import (
    make_fact,
    make_catalog_row,
    make_message,
    make_sale,
    make_upload,
    version,
    write_datasets,
)
from tillstar.schemas import STANDARD_HEADER

CITIES = [
    "Quorvale",
    "Quorvale",
    " quorvale ",
    "Drummoq, Upper",
    "Zén",
    "Ze\u0301n",
    "",
    None,
]
CATEGORIES = ["Workshop", "Workshop", "Outdoor", "outdoor", "", None]
PRODUCT_IDS = [
    "A",
    "A",
    "A",
    "a ",
    "B",
    "C",
    "D",
    "E",
    "\uff5e",
    "\U0001f600",
    "N",
    "",
    None,
]
NAMES = [
    "Kettle",
    " KETTLE",
    'Pen, 6" blue',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
    "",
    None,
]
PRICES = [10, 10, 10, "9.99", "0.01", 0, -5, 31, "9999999999.99", None]
QUANTITIES = [1, 1, 2, 3, 5, 6, 0, -2, 2**31 - 1, None]
EDGE_CASE_DATES = [
    *(
        "2024",
        "2024-2",
        " 2024-2-9 ",
        "2024-02-29T10:00",
        "2024-03-01 noon",
        "\t2024-03-02\n",
    ),
    *(
        "2023-02-30",
        "05.01.2024",
        "202401",
        "+2024-01-01",
        "2024-01 x",
        "0000-01-01",
        "",
        None,
    ),
]
AMOUNTS = [
    10,
    10,
    20,
    "49.99",
    50,
    "-0.01",
    -50,
    0,
    1500,
    "123456789012345678.91",
    None,
]

VALID_LINE = "1,2,A,Kettle,Workshop,10.50,2,2024-03-01,Quorvale"
EDGE_CASE_LINES = [
    '2,2,B,"Pen, 6"" blue","",+5,-1,2024-3-2,"Drummoq, Upper"',
    '3,,,  spaced  ,back\\,"7.5",1,,5" wide',
    "4,2,A",
    f"{VALID_LINE},extra",
    "A-17,guest,A,Kettle,Workshop,1.005,99999999999,n/a,Quorvale",
    '99999999999999999999,3000000000,A,Kettle,Workshop,"1,5", 1,2024-02-30,Quorvale',
    "5,2,A,Kettle,Workshop,99999999999,1,2024-03-01,lone\rreturn",
    "6,2,A,Kettle,Workshop,1e3,1.0,2024-03-01,Quorvale",
    ",,,,,,,,",
    " ",
    "",
    STANDARD_HEADER,
    '7,2,A,"never closed,Workshop,1,1,2024-03-01,Quorvale',
    '8,2,A,"closed" early,Workshop,1,1,2024-03-01,Quorvale',
]
EDGE_CASE_KEYS = [
    *(
        "a",
        "a/b",
        "a.csv",
        "a.csv/b.csv",
        "A.csv",
        "a//b",
        "/a",
        "a/",
        "",
        ".",
        "../up.csv",
    ),
    *(
        "_hidden.csv",
        "x=1/y.csv",
        "a b+c%20.csv",
        "[*]{?}:.csv",
        "岚.csv",
        "z.gz",
        "k" * 700,
    ),
]


def build_csv_text(*lines: str, end: str = "\n") -> str:
    return "".join(line + end for line in (STANDARD_HEADER, *lines))


def uploads() -> list[dict]:
    files = [
        ("plain.csv", build_csv_text(VALID_LINE, VALID_LINE, EDGE_CASE_LINES[0]), 0),
        (
            "plain.csv",
            build_csv_text(VALID_LINE, EDGE_CASE_LINES[1], EDGE_CASE_LINES[1]),
            40,
        ),
        ("plain.csv", None, 50),
        ("tie.csv", build_csv_text(VALID_LINE), 3),
        (
            "tie.csv",
            "\ufeff" + build_csv_text(*EDGE_CASE_LINES, end="\r\n") + VALID_LINE,
            3,
        ),
        ("tie.csv", build_csv_text(EDGE_CASE_LINES[2]), 1),
        ("never.csv", None, 4),
        ("emptied.csv", build_csv_text(VALID_LINE), 5),
        ("emptied.csv", "", 70),
        ("emptied.csv", "", 71),
        ("mark.csv", "\ufeff", 6),
        ("header.csv", STANDARD_HEADER, 6),
        ("late header.csv", "\n" + build_csv_text(VALID_LINE), 7),
        (
            "swapped.csv",
            build_csv_text(VALID_LINE).replace("Price,Quantity", "Quantity,Price"),
            8,
        ),
        ("long.csv", build_csv_text(*[VALID_LINE] * 2100, *EDGE_CASE_LINES), 9),
        *[
            (key, build_csv_text(f"{index}{VALID_LINE}"), 10)
            for index, key in enumerate(EDGE_CASE_KEYS)
        ],
    ]
    rows = [make_upload(index, *file) for index, file in enumerate(files)]
    return [
        *rows,
        make_upload(len(rows), "b", build_csv_text(VALID_LINE), bucket="shop/a"),
    ]


def write_edge_case_datasets(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)

    def generate_date() -> str:
        return str(
            dt.date(2023, 12, 20)
            + dt.timedelta(days=rng.choice([*range(0, 150, 7), 400]))
        )

    def generate_sale_fields() -> dict:
        return {
            "user_id": rng.choice([77, 77, 77, 1, 2, -3, 2**40, None]),
            "product_id": rng.choice(PRODUCT_IDS),
            "product_name": rng.choice(NAMES),
            "category": rng.choice(CATEGORIES),
            "price": rng.choice(PRICES),
            "quantity": rng.choice(QUANTITIES),
            "order_date": (
                rng.choice(EDGE_CASE_DATES) if rng.random() < 0.2 else generate_date()
            ),
            "city": rng.choice(CITIES),
        }

    order_ids = [*range(-70, 200), 2**40, 2**62, *[5] * 60, *[None] * 10]
    sales = [
        make_sale(rng.choice(order_ids), **generate_sale_fields()) for _ in range(500)
    ]
    product_columns = ("product_id", "product_name", "category", "price")
    versions = dict.fromkeys(
        tuple(row[name] for name in product_columns) for row in sales[:40]
    )
    facts = [
        make_fact(
            rng.choice([*range(100), None]),
            user_id=rng.choice([77, 77, 77, *range(-3, 12), 2**40, None]),
            product_key=rng.choice([0] * 10 + [*range(-2, 35), None]),
            order_date=rng.choice([generate_date()] * 9 + [None]),
            city=rng.choice(CITIES),
            quantity=rng.choice(QUANTITIES),
            total_price=rng.choice(AMOUNTS),
        )
        for _ in range(400)
    ]
    feed = [
        make_message(
            index,
            (
                rng.randrange(0, 3000, 30)
                if index % 2
                else rng.choice([0, 30, 60, 61, 20_000])
            ),
            rng.choice(["new", "new", "amend", "cancel", "Cancel"]),
            rng.choice([90, 90, 90, *range(80, 120)]),
            **generate_sale_fields(),
        )
        for index in range(200)
    ]
    resent_sales = sales[:20] + [
        make_sale(rng.choice(order_ids), **generate_sale_fields()) for _ in range(30)
    ]
    products_by_key = {
        key: dict(zip(product_columns, row)) for key, row in enumerate(versions)
    }
    view_rows = [
        {**row, **products_by_key.get(row["product_key"], {})}
        for row in facts + facts[:38]
    ]
    view_rows[0]["city"], view_rows[1]["order_date"] = "Elsewhere", dt.date(2030, 1, 31)
    return write_datasets(
        output_dir,
        raw_sales=sales + sales[:60],
        resent_sales=resent_sales,
        stored_view=view_rows,
        stored_products=[version(key, *row) for key, row in enumerate(versions)],
        stored_facts=facts + facts[:40],
        sales_feed=feed + feed[:30],
        csv_uploads=uploads(),
        product_catalog=[
            make_catalog_row("A", "Kettle", "Workshop", "9.99", 31),
            make_catalog_row("a", "Small kettle", "Outdoor", "0.25", "0.75"),
            make_catalog_row("B", "", "Outdoor", 10, 10),
        ],
        city_list=[{"city": city} for city in ("Quorvale", "Drummoq,  Upper", "Zén")],
    )
