"""Schemas for the input tables and the stored sales table.

All timestamps are ``timestamp_ntz`` values in a common time zone, so results do not depend on the
session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
STRING = StringType()
TIME = TimestampNTZType()


def struct(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by ``columns`` as nullable fields."""
    fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


PERIOD = struct(year=INT, month=INT)
SALE = struct(
    brand_id=BIGINT, brand=STRING, line_id=BIGINT, line=STRING, sold_at=TIME, qty=BIGINT
)
SALE_FROM_FILE = struct(struct(file_path=STRING), SALE)

SALE_RECORDS = struct(SALE, file_id=BIGINT, loaded_at=TIME)
AUTHOR = struct(name=STRING, location=STRING, verified=BOOLEAN)
ENTITIES = struct(hashtags=ArrayType(struct(text=STRING)))
POSTS = struct(
    post_id=BIGINT,
    created_at=TIME,
    collected_at=TIME,
    lang=STRING,
    short_text=STRING,
    source_app=STRING,
    author_id=BIGINT,
    author=AUTHOR,
    entities=ENTITIES,
    reply_to_id=BIGINT,
)
POST_DETAILS = struct(post_id=BIGINT, fetched_at=TIME, full_text=STRING)

INPUT_TABLES = {
    "sale_records": SALE_RECORDS,
    "sale_files": struct(file_id=BIGINT, file_name=STRING, received_at=TIME),
    "brand_catalog": struct(brand_id=BIGINT, brand=STRING),
    "line_catalog": struct(line_id=BIGINT, line=STRING),
    "workbook_files": struct(file_path=STRING, modified_at=TIME, file_bytes=BINARY),
    "legacy_workbook_files": struct(
        file_path=STRING, modified_at=TIME, file_bytes=BINARY
    ),
    "csv_rows": struct(file_name=STRING, row_no=INT, raw_row=STRING),
    "posts": POSTS,
    "post_details": POST_DETAILS,
    "post_ratings": struct(post_id=BIGINT, sentiment=STRING),
    "search_pages": struct(page_id=BIGINT, fetched_at=TIME, body=STRING),
}

# Maps the headers in outlet workbooks and CSV exports to column names.
SALE_HEADINGS = {
    "ID_MARCA": "brand_id",
    "MARCA": "brand",
    "ID_LINHA": "line_id",
    "LINHA": "line",
    "DATA_VENDA": "sold_at",
    "QTD_VENDA": "qty",
}
