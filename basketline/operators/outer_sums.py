"""Sums of outer products of per-product vectors, computed by matrix multiplication in each partition.

Several estimators need ``sum over products of x[a] * y[b]`` for all periods ``a`` and ``b``. A
self-join would emit every pair of periods for every product. Instead, each task multiplies dense
blocks of products and emits one small matrix whose size is bounded by the number of periods.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BLOCK_ROWS = 2048


def product_histories(df: DataFrame, period: Column, **fields: Column) -> DataFrame:
    """Collect each product's ``fields`` into a ``history`` array of structs, with ``period`` as epoch days in ``at``.

    ``df`` has one row per product and period, so partition it by product first: partial
    aggregation would not reduce the amount of data shuffled.
    """
    element = F.struct(
        F.unix_date(period).alias("at"),
        *(value.alias(name) for name, value in fields.items()),
    )
    return df.groupBy("product_id").agg(F.collect_list(element).alias("history"))


def outer_sums(
    vectors: DataFrame,
    left_col: str,
    right_col: str,
    terms: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """For each term ``name: (x, y)``, sum ``left_col.x[a] * right_col.y[b]`` over all rows.

    ``left_col`` and ``right_col`` name arrays of structs with an integer field ``at``, unique within an
    array, and the numeric fields referenced by ``terms``. Missing positions are treated as zero. The
    result has the columns ``left_at``, ``right_at`` and one per term; all-zero entries are omitted.
    """
    terms, block_rows = dict(terms), _BLOCK_ROWS

    def expand_axis(
        periods: np.ndarray, arrays: pa.Array, sums: np.ndarray, axis: int
    ) -> tuple[np.ndarray, np.ndarray]:
        new_periods = np.setdiff1d(arrays.flatten().field("at").to_numpy(), periods)
        insert_indices = np.searchsorted(periods, new_periods)
        return np.insert(periods, insert_indices, new_periods), np.insert(
            sums, insert_indices, 0.0, axis
        )

    def to_dense(arrays: pa.Array, periods: np.ndarray, field: str) -> np.ndarray:
        elements = arrays.flatten()
        row_indices = np.repeat(
            np.arange(len(arrays)), pc.list_value_length(arrays).to_numpy()
        )
        matrix = np.zeros((len(arrays), len(periods)))
        matrix[
            row_indices, np.searchsorted(periods, elements.field("at").to_numpy())
        ] = elements.field(field).to_numpy()
        return matrix

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        left_periods = right_periods = np.empty(0, np.int32)
        sums = np.zeros((len(terms), 0, 0))
        for batch in batches:
            left_periods, sums = expand_axis(left_periods, batch[left_col], sums, 1)
            right_periods, sums = expand_axis(right_periods, batch[right_col], sums, 2)
            for start in range(0, batch.num_rows, block_rows):
                block = batch.slice(start, block_rows)
                for total, (x, y) in zip(sums, terms.values()):
                    total += to_dense(block[left_col], left_periods, x).T @ to_dense(
                        block[right_col], right_periods, y
                    )
        a, b = np.nonzero(sums.any(axis=0))
        yield pa.record_batch(
            {
                "left_at": left_periods[a],
                "right_at": right_periods[b],
                **dict(zip(terms, sums[:, a, b])),
            }
        )

    schema = ", ".join(
        ["left_at INT", "right_at INT", *(f"{name} DOUBLE" for name in terms)]
    )
    partial_sums = vectors.select(*dict.fromkeys((left_col, right_col))).mapInArrow(
        sum_outer_products, schema
    )
    return partial_sums.groupBy("left_at", "right_at").agg(
        *(F.sum(name).alias(name) for name in terms)
    )
