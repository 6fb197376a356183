"""Helpers for running this package's Python code on Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import basketline
from basketline.filesystem import HadoopPath, TemporaryFolder, join_uri
from basketline.scratch import get_shared_folder

# Intermediate arrays use about 20 times the memory of the input text, so keep batches small.
TEXT_BATCH_BYTES = 2**19


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship the package to the executors, unless it was loaded from an archive already sent by ``--py-files``."""
    package_dir = Path(basketline.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    uri = join_uri(
        TemporaryFolder(spark, get_shared_folder(spark)).uri,
        f"basketline-{uuid.uuid4().hex}.zip",
    )
    HadoopPath(spark, uri).write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(uri)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``batch_bytes`` of ``text``. Individual texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        chunk_ids = (np.cumsum(lengths) - lengths) // batch_bytes
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    map_fn: Callable[..., tuple],
    output_ddl: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
    using: Sequence[str] = (),
) -> DataFrame:
    """Replace ``text`` with the columns in ``output_ddl``, computed by ``map_fn`` from an Arrow array of texts.

    Null texts are passed as empty strings. Columns in ``using`` are passed as extra arrays and also dropped.
    """
    ship_library(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    input_columns = ["text", *using]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, batch_bytes):
            result = batch.drop_columns(input_columns)
            for field, values in zip(
                arrow_schema,
                map_fn(*(batch[name] for name in input_columns)),
                strict=True,
            ):
                result = result.append_column(field.name, pa.array(values, field.type))
            yield result

    filled = df.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    return filled.mapInArrow(
        map_partition, StructType([*filled.drop(*input_columns).schema, *output_schema])
    )
