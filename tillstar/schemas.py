"""Schemas of the datasets that the jobs read and write."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(12, 2)
AMOUNT = DecimalType(23, 2)  # Wide enough for any price times any quantity.
MONEY = DecimalType(38, 2)  # Wide enough for sums of amounts.


def struct_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by nullable ``columns``."""
    base_fields = [field for part in parts for field in part]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def rename_fields(schema: StructType, mapping: dict[str, str]) -> StructType:
    """Return ``schema`` with its fields renamed according to ``mapping``."""
    return struct_of(
        **{mapping.get(field.name, field.name): field.dataType for field in schema}
    )


PRODUCT_VERSION_SCHEMA = struct_of(
    product_id=TEXT, product_name=TEXT, category=TEXT, price=PRICE
)
VERSION_COLUMNS = PRODUCT_VERSION_SCHEMA.names

SALES_SCHEMA = struct_of(
    struct_of(order_id=BIGINT, user_id=BIGINT),
    PRODUCT_VERSION_SCHEMA,
    quantity=INT,
    order_date=TEXT,
    city=TEXT,
)

# Maps each column name to its header name in the order files.
HEADER_NAMES = {
    "order_id": "OrderID",
    "user_id": "UserID",
    "product_id": "ProductID",
    "product_name": "ProductName",
    "category": "Category",
    "price": "Price",
    "quantity": "Quantity",
    "order_date": "OrderDate",
    "city": "City",
}
STANDARD_HEADER = ",".join(HEADER_NAMES.values())

# Warehouse tables store product attributes under the order files' header names.
STORED_NAMES = {name: HEADER_NAMES[name] for name in VERSION_COLUMNS}

PRODUCTS_SCHEMA = struct_of(PRODUCT_VERSION_SCHEMA, product_key=BIGINT)

FACTS_SCHEMA = struct_of(
    order_id=BIGINT,
    user_id=BIGINT,
    product_key=BIGINT,
    order_date=DATE,
    city=TEXT,
    quantity=INT,
    total_price=AMOUNT,
)

ANALYTICS_VIEW_SCHEMA = struct_of(
    order_id=BIGINT,
    user_id=BIGINT,
    order_date=DATE,
    city=TEXT,
    quantity=INT,
    total_price=AMOUNT,
    product_name=TEXT,
    category=TEXT,
    price=PRICE,
)

UPLOADS_SCHEMA = struct_of(
    upload_id=BIGINT,
    bucket_name=TEXT,
    object_key=TEXT,
    uploaded_at=TIMESTAMP_NTZ,
    csv_text=TEXT,
)
FILE_KEY = ["bucket_name", "object_key"]

FEED_SCHEMA = struct_of(
    struct_of(message_id=BIGINT, sent_at=TIMESTAMP_NTZ, change_kind=TEXT), SALES_SCHEMA
)

CATALOG_SCHEMA = struct_of(
    product_id=TEXT, product_name=TEXT, category=TEXT, min_price=PRICE, max_price=PRICE
)

CITIES_SCHEMA = struct_of(city=TEXT)
