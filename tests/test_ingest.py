import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.awkward import VALID_LINE, build_csv_text
from tests.support import (
    create_df,
    make_catalog_row,
    money,
    collect_rows,
    make_sale,
    sample_dir,
    make_upload,
)
from tillstar.plans.ingest import masking
from tillstar.plans.ingest.generate import (
    generate_sales,
    generate_sales_csv,
    stand_in_extract,
)
from tillstar.plans.ingest.inspection import validate_and_store_lines
from tillstar.plans.ingest.recovery import recover_orders
from tillstar.schemas import (
    CATALOG_SCHEMA,
    CITIES_SCHEMA,
    SALES_SCHEMA,
    STANDARD_HEADER,
    UPLOADS_SCHEMA,
)
from tillstar.sources.csv_files import read_csv, read_sales_csv, write_sales_csv
from tillstar.sources.datasets import read_dataset


def test_validation_casts_valid_records_and_quarantines_invalid_ones(spark, tmp_path):
    uploads = create_df(
        spark,
        UPLOADS_SCHEMA,
        [make_upload(1, "a.csv", build_csv_text("", VALID_LINE, "1,2"))],
    )
    accepted, quarantined = validate_and_store_lines(
        uploads, str(tmp_path / "screened")
    )
    assert collect_rows(accepted.select("line_no", "price")) == Counter(
        [(3, money("10.50"))]
    )
    assert collect_rows(quarantined) == Counter([(1, 4, "field_count", "1,2")])


@pytest.fixture
def odd_sales(spark):
    rng, tokens = random.Random(4), [*'a ,"\\\n\r\t#\x00\ufeff岚', '""', "\r\n", "null"]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(1, 4)))

    rows = [
        make_sale(
            n, product_name=random_text(), order_date=random_text(), city=random_text()
        )
        for n in range(2000)
    ]
    return create_df(
        spark,
        SALES_SCHEMA,
        [*rows, dict.fromkeys(SALES_SCHEMA.names), make_sale(city="x" * 50_000)],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, odd_sales, tmp_path):
    write_sales_csv(
        create_df(spark, SALES_SCHEMA, [make_sale(-1)]), str(tmp_path / "csv")
    )
    write_sales_csv(odd_sales, str(tmp_path / "csv"))
    assert collect_rows(read_sales_csv(spark, str(tmp_path / "csv"))) == collect_rows(
        odd_sales
    )
    for path in (tmp_path / "csv").glob("*.csv"):
        assert path.read_bytes().startswith(f"{STANDARD_HEADER}\n".encode())


def test_csv_write_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_sales_csv(create_df(spark, SALES_SCHEMA, [make_sale()]), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_csv_read_infers_types_only_without_schema(spark, tmp_path):
    path = tmp_path / "swapped.csv"
    path.write_text(
        build_csv_text(VALID_LINE).replace("OrderID,UserID", "UserID,OrderID")
    )
    types = dict(read_csv(spark, str(path)).dtypes)
    assert (types["OrderID"], types["Price"], types["OrderDate"]) == (
        "int",
        "double",
        "date",
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_sales_csv(spark, str(path)).collect()


def test_generated_orders_depend_only_on_seed_and_reference_data(spark, as_if_large):
    products = [
        make_catalog_row("A", low="1.50", high="4.00"),
        make_catalog_row("B", "Pen", low="0.25", high="0.75"),
    ]
    cities = [{"city": name} for name in ("Oslo", "Lima", "Pune")]

    def generate_orders(step, seed):
        reference_dfs = create_df(spark, CATALOG_SCHEMA, products[::step]), create_df(
            spark, CITIES_SCHEMA, cities[::step]
        )
        return generate_sales(*reference_dfs, 500, seed)

    orders = generate_orders(1, seed=1)
    assert (
        collect_rows(orders)
        == collect_rows(generate_orders(-1, seed=1))
        != collect_rows(generate_orders(1, seed=2))
    )
    assert set(collect_rows(orders.select("product_id", "product_name", "price"))) == {
        *[("A", "Kettle", price) for price in (2, 3, 4)],
        ("B", "Pen", money("0.25")),
    }


def test_generated_extract_covers_expected_value_ranges(spark):
    orders = generate_sales_csv(spark, sample_dir("sf0.001"), count=20_000).toPandas()
    assert sorted(orders.order_id) == list(range(1, 20_001))
    assert (orders.order_date.min(), orders.order_date.max()) == (
        "2022-01-01",
        "2024-05-31",
    )
    assert set(orders.quantity) == {1, 2, 3, 4, 5}
    assert orders.user_id.between(100, 50_000).all() and orders.notna().all(axis=None)
    assert (
        orders.city.nunique()
        == read_dataset(spark, sample_dir("sf0.001"), "city_list").count()
    )


def test_synthetic_extract_matches_source_row_count_and_requires_reference_data(
    spark, awkward_dir, empty_dir
):
    source_df = read_dataset(spark, awkward_dir, "raw_sales")
    assert stand_in_extract(spark, awkward_dir).count() == source_df.count()
    with pytest.raises(ValueError, match="to draw from"):
        stand_in_extract(spark, empty_dir)


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (masking.mask_buyers, "user_id"),
        (masking.mask_cities, "city"),
        (masking.mask_dates, "order_date"),
    ],
)
def test_masking_randomizes_one_column_consistently_per_order(
    spark, awkward_dir, job, column
):
    source_df = read_dataset(spark, awkward_dir, "raw_sales")
    masked_df = job(spark, awkward_dir)
    assert masked_df.dtypes == source_df.dtypes
    assert collect_rows(masked_df.drop(column)) == collect_rows(source_df.drop(column))
    assert collect_rows(masked_df) != collect_rows(source_df)
    orders = masked_df.where("order_id IS NOT NULL")
    assert len(collect_rows(orders.select("order_id", column))) == len(
        collect_rows(orders.select("order_id"))
    )
    assert len(collect_rows(masked_df.where("order_id IS NULL").select(column))) > 1


def test_masked_cities_match_city_list(spark, awkward_dir):
    valid_cities = collect_rows(read_dataset(spark, awkward_dir, "city_list"))
    assert set(
        collect_rows(masking.mask_cities(spark, awkward_dir).select("city"))
    ) == set(valid_cities)


def test_recovers_orders_by_column_name_or_default_position(spark, tmp_path):
    header = 'note,"CITY",' + STANDARD_HEADER.removesuffix(",City").lower()
    custom_header_csv = f"\ufeff{header}\r\nx,Lima,1,2,A,Kettle,,9.50,3,today\r\n\r\n{header}\r\nx,Lima,1\r\n"
    files = {
        "named": custom_header_csv,
        "bare": f"{VALID_LINE}\n{STANDARD_HEADER}\n",
        "twice": f"{STANDARD_HEADER},city\n{VALID_LINE}",
        "sound": build_csv_text(VALID_LINE),
    }
    uploads = create_df(
        spark,
        UPLOADS_SCHEMA,
        [make_upload(n, *file) for n, file in enumerate(files.items())],
    )
    recovered, failed = recover_orders(uploads, str(tmp_path))
    assert collect_rows(
        recovered.select("upload_id", "line_no", "quantity", "city")
    ) == Counter([(0, 2, 3, "Lima"), (1, 1, 2, "Quorvale"), (2, 2, 2, "Quorvale")])
    assert collect_rows(failed.drop("line_text")) == Counter(
        [(0, 5, "field_count"), (2, 1, "field_count")]
    )
