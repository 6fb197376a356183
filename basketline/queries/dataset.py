"""Access to a directory of input tables and the derived DataFrames shared by most queries."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketline.filesystem import HadoopPath
from basketline.operators.basket import join_basket, sku_weights
from basketline.operators.cleaning import clean_categories, clean_products
from basketline.operators.fixed_weight import price_index_daily
from basketline.operators.pricing import daily_prices, first_category, traded_prices
from basketline.scratch import new_scratch_path
from basketline.sources.inputs import input_path, read_input
from basketline.sources.warehouse import Warehouse

_SINGLE_PARTITION_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Dataset:
    """Reader for the input tables in ``data_dir``. All DataFrames are evaluated lazily."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read a raw input table without cleaning it."""
        return read_input(self.spark, self.data_dir, name)

    def quotes(self) -> DataFrame:
        return self.table("price_quotes")

    def files(self) -> DataFrame:
        """Read the source files. They are highly compressed, so a small table is repartitioned to use all cores."""
        files = self.table("source_files")
        if (
            HadoopPath(self.spark, input_path(self.data_dir, "source_files")).size()
            > _SINGLE_PARTITION_BYTES
        ):
            return files
        return files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_path"
        )

    def dim_product(self) -> DataFrame:
        return clean_products(self.table("products"))

    def dim_category(self) -> DataFrame:
        return clean_categories(self.table("categories"))

    def weights(self) -> DataFrame:
        return sku_weights(self.dim_product(), self.dim_category())

    def prices(self) -> DataFrame:
        return daily_prices(self.quotes())

    def categorized_prices(self) -> DataFrame:
        return daily_prices(self.quotes(), first_category())

    def traded_prices(self) -> DataFrame:
        return traded_prices(self.quotes())

    def index(self) -> DataFrame:
        """Compute the daily fixed-weight price index."""
        return price_index_daily(
            join_basket(self.prices(), self.weights(), "top_category_id"),
            self.dim_category(),
        )


def create_temp_warehouse(spark: SparkSession, in_catalog: bool = False) -> Warehouse:
    """Create an empty warehouse whose files last until the application exits, optionally as a new catalog database."""
    database = f"basketline_trial_{uuid.uuid4().hex}" if in_catalog else None
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), database)
