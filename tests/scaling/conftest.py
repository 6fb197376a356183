"""Fixtures for recording a job's Parquet writes."""

from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import get_physical_plan


@dataclass(frozen=True)
class RecordedWrite:
    """A recorded Parquet write. ``bounded`` is true if scan and shuffle partition sizes are both set to 16 MiB."""

    path: str
    plan: str
    bounded: bool


@pytest.fixture
def writes(monkeypatch: pytest.MonkeyPatch) -> list[RecordedWrite]:
    """Record every Parquet write made during the test, including writes to scratch tables."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet
    partition_size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )

    def record_write(writer: DataFrameWriter, path: str, **options: object) -> None:
        bounded = all(
            writer._spark.conf.get(key, None) == "16m" for key in partition_size_keys
        )
        recorded_writes.append(
            RecordedWrite(path, get_physical_plan(writer._df), bounded)
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes
