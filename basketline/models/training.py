"""Training data preparation: train/test splitting and deterministic row ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOLD_OUT_ONE_IN = 5

_ROWS_PER_PARTITION = 500_000


def assign_split(
    row_id: Column, label: Column, holdout_modulus: int = HOLD_OUT_ONE_IN
) -> Column:
    """Assign ``unlabelled``, ``test`` or ``train``. The train/test split depends only on the id, so it is stable."""
    return (
        F.when(label.isNull(), "unlabelled")
        .when(row_id % holdout_modulus == 0, "test")
        .otherwise("train")
        .alias("split")
    )


def repartition_deterministically(df: DataFrame, row_count: int, key: str) -> DataFrame:
    """Repartition ``df`` by its unique ``key`` and sort within partitions.

    Seeded sampling and floating-point sums depend on row order. Deriving the order from the data
    alone makes a fit independent of file layout and cluster size.
    """
    return df.repartition(
        row_count // _ROWS_PER_PARTITION + 1, key
    ).sortWithinPartitions(key)
