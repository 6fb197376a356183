"""Parquet tables with date-range reads and full or per-day overwrites."""

import json
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketline.filesystem import HadoopPath, join_uri
from basketline.functions.dates import in_date_range, month_key, in_dates
from basketline.layout import WEEK_COLUMN, sort_with_week_key
from basketline.session import (
    limit_listing_parallelism,
    session_settings,
    parallelize_partition_writes,
)

# Number of micro-batches between compactions of a merge-on-read table.
FOLD_EVERY = 32

_FOLDED_BATCH = -1
_WHOLE_TABLE = "*"

# Time series keys, where present in a table. Rows with the same key change little from day to day.
_SERIES_COLUMNS = ("product_id", "shop_id")


class IncompleteTableError(RuntimeError):
    """Raised when a job was interrupted while overwriting the table and has not been rerun."""


class Partitioning(Enum):
    """The granularity of a table's date partitions."""

    MONTH = "month"
    DAY = "day"

    def of(self, day: date) -> str:
        """Return the partition value for ``day``, as it appears in the directory name."""
        return (
            str(day.year * 100 + day.month)
            if self is Partitioning.MONTH
            else day.isoformat()
        )

    def first_day(self, partition: str) -> date:
        if self is Partitioning.MONTH:
            return date(*divmod(int(partition), 100), 1)
        return date.fromisoformat(partition)


@dataclass(frozen=True)
class TableSpec:
    """The schema and storage layout of a table.

    ``order`` is the sort order within each file, and ``dated_by`` is the column that determines a row's date.
    A ``batched`` table writes each micro-batch to its own ``batch_id`` partition. Setting ``merge`` makes
    the table merge-on-read: batches hold partial rows, which that function combines at read time.
    """

    name: str
    columns: str
    partitioning: Partitioning | None = None
    order: tuple[str, ...] = ()
    dated_by: str = "dt"
    batched: bool = False
    merge: Callable[[DataFrame], DataFrame] | None = None

    @property
    def period_column(self) -> str:
        """The name of the month or day partition column."""
        if self.partitioning is Partitioning.MONTH:
            return "ym"
        return "dt" if self.dated_by == "dt" else f"{self.dated_by}_day"

    @property
    def partition_columns(self) -> list[str]:
        return ([self.period_column] if self.partitioning else []) + (
            ["batch_id"] if self.batched else []
        )

    @property
    def stored_columns(self) -> str:
        month_ddl = ", ym INT" if self.partitioning is Partitioning.MONTH else ""
        day_ddl = (
            f", {self.period_column} DATE"
            if self.partitioning is Partitioning.DAY and self.dated_by != "dt"
            else ""
        )
        return (
            self.columns
            + month_ddl
            + day_ddl
            + (", batch_id BIGINT" if self.batched else "")
        )


class TableMetadata:
    """Table metadata, stored in a JSON sidecar file and updated atomically."""

    def __init__(self, spark: SparkSession, uri: str):
        self._file = HadoopPath(spark, uri)

    def read(self) -> dict[str, Any]:
        return json.loads(self._file.read_text()) if self._file.exists() else {}

    def get(self, key: str, default: Any = None) -> Any:
        return self.read().get(key, default)

    def set(self, **updates: Any) -> None:
        """Add or update metadata entries. A value of ``None`` removes the key."""
        merged = {**self.read(), **updates}
        self._file.write_text(
            json.dumps(
                {key: value for key, value in merged.items() if value is not None}
            )
        )


class Table:
    """A Parquet table stored at ``root/NAME``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = join_uri(root, spec.name)
        self.note = TableMetadata(spark, join_uri(root, "_notes", f"{spec.name}.json"))
        self._schema = StructType.fromDDL(spec.columns)
        self._undo_rows = join_uri(root, "_undo", spec.name)

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read all rows, or those from ``start`` to ``end`` with partition pruning."""
        if start is None and end is None:
            return self._scan(None)
        return self._scan(self._partitions_between(start, end)).filter(
            in_date_range(self._day(), start, end)
        )

    def read_days(self, days: Collection[date] | None) -> DataFrame:
        """Read the rows for ``days`` with partition pruning, or all rows if ``days`` is ``None``."""
        if days is None:
            return self._scan(None)
        return self._scan(self._partitions_of(days)).filter(in_dates(self._day(), days))

    def read_finished(
        self, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return only committed data, so that readers never see a partial write.

        Returns the previous rows after an interrupted update, and raises after an interrupted overwrite.
        """
        metadata = self.note.read()
        if metadata.get("incomplete"):
            raise IncompleteTableError(
                f"{self.spec.name} is half written; run the job that writes it again"
            )
        unfinished = metadata.get("unfinished")
        if unfinished is None:
            return self.read(start, end)
        df = self._rows_before(unfinished)
        affected_partitions = unfinished["partitions"]
        if affected_partitions is not None:
            df = df.unionByName(
                self._scan(
                    [
                        name
                        for name in self.partitions()
                        if name not in affected_partitions
                    ]
                )
            )
        return (
            df
            if start is None and end is None
            else df.filter(in_date_range(self._day(), start, end))
        )

    def read_keys(self, keys_df: DataFrame, before_batch: int) -> DataFrame:
        """Read the merged rows for ``keys_df`` as of just before ``before_batch``. Other keys are not shuffled."""
        partial_rows = (
            self._stored(None)
            .filter(F.col("batch_id") < before_batch)
            .select(self._schema.names)
        )
        return self.spec.merge(
            partial_rows.join(keys_df, keys_df.columns, "left_semi")
        ).select(self._schema.names)

    def first_day(self) -> date | None:
        """Return the earliest stored date without scanning later partitions."""
        return self._find_day(F.min, self._partitions_between(None, None))

    def last_day(self) -> date | None:
        """Return the latest stored date without scanning earlier partitions."""
        return self._find_day(F.max, self._partitions_between(None, None)[::-1])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``, which must not read from this table."""
        output_df = self._laid_out(df)
        with self._replacing(None):
            self._write(output_df, whole=True)

    def replace_if_changed(self, df: DataFrame) -> None:
        """Call :meth:`replace` unless the last call wrote the same rows, in which case :meth:`version` is unchanged."""
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(38, 0)")
        fingerprint = str(self._typed(df).agg(F.sum(row_hash)).first()[0])
        if self.note.get("fingerprint") != fingerprint:
            self.replace(df)
            self.note.set(fingerprint=fingerprint)

    def replace_days(
        self, df: DataFrame, days: Collection[date] | None, by_day: bool = False
    ) -> None:
        """Overwrite only the given ``days`` with ``df``, or the entire table if ``days`` is ``None``.

        Set ``by_day`` to skip the shuffle when ``df`` is read directly from a table partitioned by day.
        """
        if days is None:
            self.replace(df)
        elif (
            self._existing(self._partitions_of(days))
            and self.spec.partitioning is Partitioning.MONTH
        ):
            self.update(lambda _: df, days)
        elif days:
            output_df = self._laid_out(df, by_day=by_day)
            with self._replacing(days):
                self._replace_partitions(output_df, self._partitions_of(days))

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a ``batched`` table. A replayed batch overwrites its earlier output."""
        self._write(self._laid_out(df, batch_id), whole=False)

    def upsert_batch(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch into a merge-on-read table exactly once.

        Existing files are rewritten only during compaction, which runs every :data:`FOLD_EVERY` batches.
        """
        if (batch_id + 1) % FOLD_EVERY:
            self.append_batch(self.spec.merge(self._typed(df)), batch_id)
        else:
            self.update(
                lambda existing: self.spec.merge(existing.unionByName(self._typed(df))),
                batch_id=batch_id,
            )

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        days: Collection[date] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Replace the rows for ``days``, or all rows, with the result of applying ``transform`` to them.

        Parquet overwrites are not atomic, and these rows cannot be rebuilt from the caller's input alone.
        The affected partitions are therefore backed up until the update commits, and :meth:`recover`
        restores them after a failure. A ``batch_id`` that has already been applied is skipped.
        """
        partitions = None if days is None else self._partitions_of(days)
        if partitions == [] or batch_id is not None and self.has_applied(batch_id):
            return
        unfinished = {"partitions": partitions, "had_rows": self._has_files(partitions)}
        if unfinished["had_rows"]:
            self._scan(partitions).write.parquet(self._undo_rows, mode="overwrite")
        backup_df = self._rows_before(unfinished)
        is_affected = F.lit(True) if days is None else in_dates(self._day(), days)
        updated_df = backup_df.filter(~is_affected).unionByName(
            self._typed(transform(backup_df.filter(is_affected)))
        )
        self.note.set(unfinished=unfinished, **self._change_of(days))
        self._replace_partitions(self._laid_out(updated_df), partitions)
        batch_metadata = {} if batch_id is None else {"batch_id": batch_id}
        self.note.set(
            unfinished=None,
            incomplete=self._still_incomplete(partitions),
            **batch_metadata,
        )
        if unfinished["had_rows"]:
            HadoopPath(self.spark, self._undo_rows).remove()

    def has_applied(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is the last micro-batch committed by :meth:`update`."""
        return self.note.get("batch_id") == batch_id

    def recover(self) -> None:
        """Roll back an interrupted :meth:`update`."""
        unfinished = self.note.get("unfinished")
        if unfinished is not None:
            self._replace_partitions(
                self._laid_out(self._rows_before(unfinished)), unfinished["partitions"]
            )
            self.note.set(unfinished=None)

    def version(self) -> str | None:
        """Return a token that changes on every overwrite or update, or ``None`` before the first one."""
        return self.note.get("version")

    def changed_days(self, consumer: str) -> list[date] | None:
        """Return the dates changed since ``consumer`` last called :meth:`caught_up`. ``None`` means all dates."""
        days = self.note.get("changed_days", {}).get(consumer)
        return None if days is None else [date.fromisoformat(day) for day in days]

    def caught_up(self, consumer: str) -> None:
        """Mark the downstream table ``consumer`` as up to date with this table."""
        self.note.set(changed_days={**self.note.get("changed_days", {}), consumer: []})

    def partitions(self) -> list[str]:
        """List the existing month or day partition values."""
        partition_dirs = HadoopPath(self.spark, self.path).names(
            f"{self.spec.period_column}=*"
        )
        return [dir_name.partition("=")[2] for dir_name in partition_dirs]

    @contextmanager
    def _replacing(self, days: Collection[date] | None) -> Iterator[None]:
        partitions = None if days is None else self._partitions_of(days)
        incomplete = {
            *self.note.get("incomplete", []),
            *([_WHOLE_TABLE] if days is None else partitions),
        }
        self.note.set(incomplete=sorted(incomplete), **self._change_of(days))
        yield
        self.note.set(incomplete=self._still_incomplete(partitions))

    def _still_incomplete(self, written: list[str] | None) -> list[str] | None:
        return (
            None
            if written is None
            else sorted(set(self.note.get("incomplete", [])).difference(written))
        )

    def _change_of(self, days: Collection[date] | None) -> dict[str, Any]:
        """Build the metadata that must be saved before modifying ``days``, or the entire table."""
        consumers = {} if days is None else self.note.get("changed_days", {})
        changed_days = {
            name: sorted({*pending_days, *map(str, days)})
            for name, pending_days in consumers.items()
        }
        return {
            "version": uuid.uuid4().hex,
            "fingerprint": None,
            "changed_days": changed_days,
        }

    def _scan(self, partitions: list[str] | None) -> DataFrame:
        df = self._stored(partitions).select(self._schema.names)
        return df if self.spec.merge is None else self._typed(self.spec.merge(df))

    def _stored(self, partitions: list[str] | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if self._has_files(None) else []
        else:
            paths = [
                self._folder(partition) for partition in self._existing(partitions)
            ]
        if not paths:
            return self._no_rows().withColumn("batch_id", F.lit(_FOLDED_BATCH))
        with limit_listing_parallelism(self.spark):
            return (
                self.spark.read.schema(self.spec.stored_columns)
                .option("basePath", self.path)
                .parquet(*paths)
            )

    def _has_files(self, partitions: list[str] | None) -> bool:
        if partitions is None:
            return HadoopPath(self.spark, self._location).exists()
        return bool(self._existing(partitions))

    def _write(self, df: DataFrame, whole: bool) -> None:
        by_day = self.spec.partitioning is Partitioning.DAY
        with parallelize_partition_writes(df.sparkSession) if by_day else nullcontext():
            self._overwrite(df, "static" if whole else "dynamic")

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        writer = df.write.option("partitionOverwriteMode", mode)
        writer.parquet(
            self.path, mode="overwrite", partitionBy=self.spec.partition_columns
        )

    def _clear(self, partition: str) -> None:
        self._no_rows().drop(*self.spec.partition_columns).write.parquet(
            self._folder(partition), mode="overwrite"
        )

    def _replace_partitions(self, df: DataFrame, partitions: list[str] | None) -> None:
        partition_dirs = {
            name: HadoopPath(self.spark, self._folder(name))
            for name in self._existing(partitions or [])
        }
        old_files = {
            name: directory.first_name("[^_.]*")
            for name, directory in partition_dirs.items()
        }
        self._write(df, whole=partitions is None)
        # Dynamic overwrite skips partitions with no new rows. Any that still contain an old file are stale.
        for name, old_file in old_files.items():
            if old_file is not None and partition_dirs[name].has_entry(old_file):
                self._clear(name)

    def _laid_out(
        self, df: DataFrame, batch_id: int = _FOLDED_BATCH, by_day: bool = False
    ) -> DataFrame:
        """Cluster rows by date for writing, splitting skewed dates across tasks, and sort within partitions."""
        output_df = self._typed(df)
        partitioning = self.spec.partitioning
        if partitioning is None:
            output_df = output_df.hint("rebalance")
            sort_columns = self.spec.order
        else:
            period = self.spec.period_column
            output_df = output_df.withColumn(
                period,
                (
                    month_key(self._day())
                    if partitioning is Partitioning.MONTH
                    else self._day()
                ),
            )
            sort_columns = (
                period,
                *(name for name in self.spec.order if name != period),
            )
            if not by_day:
                output_df = self._days_together(output_df)
        if sort_columns:
            output_df = output_df.sortWithinPartitions(*sort_columns)
        return (
            output_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            if self.spec.batched
            else output_df
        )

    def _days_together(self, df: DataFrame) -> DataFrame:
        series_keys = [name for name in _SERIES_COLUMNS if name in df.columns]
        if not series_keys:
            return (
                df.withColumn("_day", self._day())
                .hint("rebalance", "_day")
                .drop("_day")
            )
        return (
            sort_with_week_key(df, self._day(), *series_keys)
            .hint("rebalance", WEEK_COLUMN)
            .drop(WEEK_COLUMN)
        )

    def _find_day(
        self, agg_func: Callable[[Column], Column], partitions: list[str]
    ) -> date | None:
        for partition in partitions:
            day = self._scan([partition]).agg(agg_func(self._day())).first()[0]
            if day is not None:
                return day
        return None

    def _partitions_between(self, start: date | None, end: date | None) -> list[str]:
        partitioning = self.spec.partitioning
        low = partitioning.first_day(partitioning.of(start or date.min))
        high = end or date.max
        return sorted(
            (
                name
                for name in self.partitions()
                if low <= partitioning.first_day(name) <= high
            ),
            key=partitioning.first_day,
        )

    def _partitions_of(self, days: Collection[date]) -> list[str]:
        return sorted({self.spec.partitioning.of(day) for day in days})

    def _existing(self, partitions: list[str]) -> list[str]:
        return (
            sorted(set(partitions).intersection(self.partitions()))
            if partitions
            else []
        )

    @cached_property
    def _location(self) -> str:
        return self.path

    def _folder(self, partition: str) -> str:
        return join_uri(self._location, f"{self.spec.period_column}={partition}")

    def _day(self) -> Column:
        return F.col(self.spec.dated_by).cast("date")

    def _typed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self._cast("`{name}`"))

    def _no_rows(self) -> DataFrame:
        return self.spark.range(1).selectExpr(*self._cast("NULL")).limit(0)

    def _cast(self, expr_template: str) -> list[str]:
        return [
            f"CAST({expr_template.format(name=field.name)} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self._schema
        ]

    def _rows_before(self, unfinished: dict[str, Any]) -> DataFrame:
        if not unfinished["had_rows"]:
            return self._no_rows()
        return self.spark.read.schema(self._schema).parquet(self._undo_rows)


class CatalogTable(Table):
    """A table registered in the catalog for SQL access. An existing table keeps its definition."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec, database: str):
        super().__init__(spark, root, spec)
        self.name = f"{quote_identifier(database)}.{quote_identifier(spec.name)}"
        if not spark.catalog.tableExists(self.name):
            self._create()

    def _create(self) -> None:
        HadoopPath(self.spark, self.path).make_folder()
        partition_columns = ", ".join(self.spec.partition_columns)
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.stored_columns}) "
            f"USING parquet {partition_clause} LOCATION {quote_literal(self.path)}"
        )
        # An in-memory catalog has no record of partitions written by earlier sessions.
        if partition_columns and HadoopPath(self.spark, self.path).names("*=*"):
            self.spark.catalog.recoverPartitions(self.name)

    def partitions(self) -> list[str]:
        self._require_own_partitioning()
        column = self.spec.period_column
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return sorted(
            {
                path.split("/")[0].removeprefix(f"{column}=")
                for (path,) in partition_rows
            }
        )

    @cached_property
    def _location(self) -> str:
        table_info = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return [row.data_type for row in table_info if row.col_name == "Location"][-1]

    def _stored(self, partitions: list[str] | None) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.spec.period_column).isin(partitions))
        )

    def _overwrite(self, df: DataFrame, mode: str) -> None:
        if mode == "dynamic":
            self._require_own_partitioning()
        table_columns = self.spark.table(self.name).columns
        aligned_df = df.select(
            *(name if name in df.columns else F.lit(None) for name in table_columns)
        )
        with session_settings(
            aligned_df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": mode}
        ):
            aligned_df.write.insertInto(self.name, overwrite=True)

    def _clear(self, partition: str) -> None:
        column = self.spec.period_column
        nulls = ", ".join(
            "NULL" for name in self.spark.table(self.name).columns if name != column
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({column} = '{partition}') SELECT {nulls} WHERE false"
        )

    def _require_own_partitioning(self) -> None:
        """Raise if the partitioning differs from the spec, as a partial overwrite would delete other dates."""
        if self._defined_by != self.spec.partition_columns:
            raise ValueError(
                f"{self.name} is partitioned by {self._defined_by}, not by {self.spec.partition_columns}"
            )

    @cached_property
    def _defined_by(self) -> list[str]:
        return get_catalog_partition_columns(self.spark, self.name)


def get_catalog_partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Return the partition columns of a catalog table."""
    col_names = [row.col_name for row in spark.sql(f"DESCRIBE TABLE {table}").collect()]
    return (
        col_names[col_names.index("# col_name") + 1 :]
        if "# col_name" in col_names
        else []
    )


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
