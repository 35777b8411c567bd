"""The three daily extracts and the two change feeds of the retail business.

An extract folder holds one table per dataset, ``<folder>/<table>.parquet`` or
``<folder>/<table>.csv``.  Schemas are declared here so that nothing has to be
inferred from the data on each load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("customer_status", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("supplier", T.StringType()),
    T.StructField("created_date", T.DateType()),
])

ORDER_FIELDS = [
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("order_status", T.StringType()),
]

ORDERS_SCHEMA = T.StructType(ORDER_FIELDS + [
    T.StructField("extract_file", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

ORDER_UPDATES_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType())] + ORDER_FIELDS
    + [T.StructField("updated_at", T.TimestampNTZType())])

PRICE_CHANGES_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])


@dataclass(frozen=True)
class Dataset:
    """A named source: ``name`` is the dataset, ``table`` the extract it comes from."""

    name: str
    table: str
    schema: T.StructType


CUSTOMERS = Dataset("customers", "customers_raw", CUSTOMERS_SCHEMA)
PRODUCTS = Dataset("products", "products_raw", PRODUCTS_SCHEMA)
ORDERS = Dataset("orders", "orders_raw", ORDERS_SCHEMA)
ORDER_UPDATES = Dataset("order_updates", "order_updates", ORDER_UPDATES_SCHEMA)
PRICE_CHANGES = Dataset("price_changes", "price_changes", PRICE_CHANGES_SCHEMA)

#: The three daily extracts, in load order.
DAILY_EXTRACTS = (CUSTOMERS, PRODUCTS, ORDERS)


def extract_path(folder: str, dataset: Dataset, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{dataset.table}.{fmt}"


def read_extract(spark: SparkSession, folder: str, dataset: Dataset,
                 fmt: str = "parquet") -> DataFrame:
    """Read one extract whole with its declared schema.

    CSV columns are found by their header, in any order; a column the file lacks and a value that
    does not fit its type are NULL (see :func:`unreadable_values`).
    """
    if fmt == "csv":
        return typed(read_source(spark, folder, dataset, fmt), dataset.schema)
    return spark.read.schema(dataset.schema).parquet(extract_path(folder, dataset, fmt))


def read_source(spark: SparkSession, folder: str, dataset: Dataset, fmt: str = "parquet") -> DataFrame:
    """The extract with the columns it really has; those of a CSV file as text."""
    path = extract_path(folder, dataset, fmt)
    return spark.read.option("header", True).csv(path) if fmt == "csv" else spark.read.parquet(path)


def typed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Text columns in the order and types of ``schema``."""
    return rows.select(*_typed_columns(rows, schema))


def _typed_columns(rows: DataFrame, schema: T.StructType) -> list[Column]:
    return [
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema]


def unreadable_values(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """The text rows with a value that does not fit its type, with ``unreadable``: column to text."""
    found = [F.when(F.col(f"`{f.name}`").isNotNull() & F.col(f"`{f.name}`").try_cast(f.dataType).isNull(),
                    F.struct(F.lit(f.name).alias("key"), F.col(f"`{f.name}`").alias("value")))
             for f in schema if f.name in rows.columns]
    return (rows.withColumn("unreadable", F.map_from_entries(F.array_compact(F.array(*found))))
            .filter(F.size("unreadable") > 0))


class Extracts:
    """Lazy readers for every extract in one folder."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt

    def read(self, dataset: Dataset) -> DataFrame:
        return read_extract(self.spark, self.folder, dataset, self.fmt)

    def source(self, dataset: Dataset) -> DataFrame:
        return read_source(self.spark, self.folder, dataset, self.fmt)

    def whole(self, dataset: Dataset) -> DataFrame:
        """The extract with every column it has: the declared ones typed, then any others as they are."""
        source = self.source(dataset)
        declared = typed(source, dataset.schema) if self.fmt == "csv" else source
        others = [c for c in source.columns if c not in declared.columns]
        return declared if not others else source.select(*_typed_columns(source, dataset.schema), *others)

    def path(self, dataset: Dataset) -> str:
        return extract_path(self.folder, dataset, self.fmt)

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def order_updates(self) -> DataFrame:
        return self.read(ORDER_UPDATES)

    @property
    def price_changes(self) -> DataFrame:
        return self.read(PRICE_CHANGES)
