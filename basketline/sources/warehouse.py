"""The warehouse: a directory of tables, optionally registered as a catalog database."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.filesystem import HadoopPath, join_uri
from basketline.sources.tables import (
    CatalogTable,
    Partitioning,
    Table,
    TableSpec,
    get_catalog_partition_columns,
    quote_identifier,
    quote_literal,
)

# The star schema of the fixed-weight index. Other jobs define their tables in their own modules.
DIM_CATEGORY = TableSpec(
    "dim_category",
    "category_name STRING, category_id BIGINT, hierarchy INT, weight DOUBLE, price DOUBLE, parent BIGINT",
    order=("category_id",),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    "product_id BIGINT, category_id BIGINT, name STRING, weight DOUBLE, base_price DOUBLE, change_count BIGINT",
    order=("product_id",),
)
DAILY_PRICES = TableSpec(
    "fact_sku_daily_price",
    "dt DATE, product_id BIGINT, category_id BIGINT, name STRING, price DOUBLE",
    Partitioning.MONTH,
    order=("dt", "category_id", "product_id"),
)
# The same table partitioned by day, as created by jobs that update individual dates.
DAILY_PRICES_BY_DAY = replace(DAILY_PRICES, partitioning=Partitioning.DAY)
PRICE_INDEX = TableSpec(
    "price_index_daily",
    "dt DATE, index_level STRING, category_name STRING, index_type STRING, index_value DOUBLE",
    Partitioning.MONTH,
    order=("dt", "index_level", "category_name", "index_type"),
)
CORE_TABLES = (DIM_CATEGORY, DIM_PRODUCT, DAILY_PRICES, PRICE_INDEX)


class Warehouse:
    """A collection of tables stored under ``root``.

    If ``database`` is given, the database and every table used are created in the session's
    catalog if they do not exist, and ``root`` defaults to the database's location.

    Large tables that are updated incrementally are partitioned by day. Bulk-loaded tables are partitioned
    by month, so updating one day rewrites its month. Set ``day_partitions`` to use daily partitions for
    all new partitioned tables. An existing table always keeps its partitioning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        day_partitions: bool = False,
    ):
        if root is None and database is None:
            raise ValueError("a warehouse needs a root folder or a database name")
        if root is not None:
            # The catalog would resolve a relative path against its own warehouse directory.
            root = HadoopPath(spark, root).full_uri()
        if database is not None:
            location_clause = "" if root is None else f"LOCATION {quote_literal(root)}"
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} {location_clause}"
            )
        self.spark = spark
        self.database = database
        self.day_partitions = day_partitions
        self.root = root or self._database_location()

    def _database_location(self) -> str:
        database_info = self.spark.sql(
            f"DESCRIBE DATABASE {quote_identifier(self.database)}"
        ).collect()
        return dict(database_info)["Location"]

    def table(self, spec: TableSpec) -> Table:
        """Open a table for writing, first rolling back any update interrupted in an earlier run."""
        table = self._open(spec)
        table.recover()
        return table

    def read(
        self, spec: TableSpec, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a table, optionally from ``start`` to ``end``. The result is empty if it was never written.

        Partial writes are never visible; see :meth:`Table.read_finished`.
        """
        return self._open(spec).read_finished(start, end)

    def create_tables(self, specs: Iterable[TableSpec] = CORE_TABLES) -> list[str]:
        """Create any missing tables and return the names of all tables in the warehouse."""
        tables = [self._open(spec) for spec in specs]
        if self.database is not None:
            catalog_tables = self.spark.sql(
                f"SHOW TABLES IN {quote_identifier(self.database)}"
            ).collect()
            return sorted(
                row.tableName for row in catalog_tables if not row.isTemporary
            )
        for table in tables:
            HadoopPath(self.spark, table.path).make_folder()
        return HadoopPath(self.spark, self.root).names("[a-z]*")

    def row_counts(self, specs: Iterable[TableSpec] = CORE_TABLES) -> DataFrame:
        """Return the ``table_name`` and current ``row_count`` of each table."""
        counts = (
            self.read(spec).agg(
                F.lit(spec.name).alias("table_name"), F.count("*").alias("row_count")
            )
            for spec in specs
        )
        return reduce(DataFrame.unionByName, counts)

    def in_session(self, spark: SparkSession) -> "Warehouse":
        """Return a copy of this warehouse bound to another session, such as that of a streaming query."""
        return Warehouse(spark, self.root, self.database, self.day_partitions)

    def _partitioning(self, spec: TableSpec) -> Partitioning:
        table_dir = HadoopPath(self.spark, join_uri(self.root, spec.name))
        period_columns = {
            scheme: replace(spec, partitioning=scheme).period_column
            for scheme in Partitioning
        }
        existing = [
            scheme
            for scheme, column in period_columns.items()
            if table_dir.has_entry(f"{column}=*")
        ]
        if not existing and self.database is not None:
            name = f"{quote_identifier(self.database)}.{quote_identifier(spec.name)}"
            catalog_columns = (
                get_catalog_partition_columns(self.spark, name)
                if self.spark.catalog.tableExists(name)
                else []
            )
            existing = [
                scheme
                for scheme, column in period_columns.items()
                if column in catalog_columns
            ]
        return (
            existing[0]
            if existing
            else Partitioning.DAY if self.day_partitions else spec.partitioning
        )

    def _open(self, spec: TableSpec) -> Table:
        if spec.partitioning is not None:
            spec = replace(spec, partitioning=self._partitioning(spec))
        if self.database is None:
            return Table(self.spark, self.root, spec)
        return CatalogTable(self.spark, self.root, spec, self.database)
