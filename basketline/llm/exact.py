"""Exact deduplication as a stateful streaming query, using only DataFrame functions.

The RocksDB state store has no TTL and maps each digest to the id and locator of the first document
seen with it. A later document with the same digest is a candidate duplicate: both texts are fetched
by locator and compared in full.
"""

import posixpath
import re
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketline.filesystem import join_uri
from basketline.llm.documents import document_key, filter_by_decisions, text_or_empty
from basketline.llm.skew import salt, with_totals
from basketline.operators.sieve import bloom_filter_join
from basketline.scratch import materialize, materialize_and_clean_up, new_scratch_path
from basketline.session import session_settings
from basketline.sources.inputs import stream_inbox
from basketline.sources.tables import TableSpec
from basketline.sources.warehouse import Warehouse
from basketline.streaming.runner import ROCKSDB_STATE_SETTINGS, start_job

# A fetch filters on up to this many files so that the rest are pruned. Above the limit, all files are scanned.
_MAX_LISTED_FILES = 10_000


def fold_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ExactDeduplicator:
    """Incrementally finds exact duplicate texts in the Parquet files at ``source``.

    Texts are duplicates if ``normalise`` returns the same bytes; null is treated as empty. The state and a
    ledger table with one row per document are stored under ``store``, so later runs process only new files.
    Locators reference rows in the source files, so those files must not be modified, moved or deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        store: str,
        normalise: Callable[[Column], Column] = fold_ascii,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = str(source)
        self._store = Warehouse(spark, store)
        self._normalise, self._digest = normalise, digest
        self._schema = (
            spark.read.parquet(self._source, recursiveFileLookup=True)
            .select("doc_id", "text")
            .schema
        )
        self._ledger = TableSpec(
            "ledger",
            f"doc_id {self._schema['doc_id'].dataType.simpleString()}, locator STRUCT<file BIGINT, row BIGINT>, "
            "digest BINARY, variant STRING",
            batched=True,
        )

    def start(self) -> StreamingQuery:
        """Start a query that processes the files added since the last call and then stops.

        Each batch reads every file containing the first occurrence of one of its candidate duplicates.
        A backlog is therefore processed as a single batch, which reads each file at most twice.
        """
        digests = self._digests()
        timestamped = digests.withColumn("seen_at", F.current_timestamp())
        state = timestamped.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", "locator")).alias("first")
        )
        with session_settings(self._spark, ROCKSDB_STATE_SETTINGS):
            combined = digests.unionByName(state, allowMissingColumns=True)
            return start_job(
                self._store, "state", combined, self._record, every=None, mode="update"
            )

    def decisions(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each processed document.

        Each duplicate group keeps the document with the largest id, regardless of text length; null ids sort
        lowest. Duplicate rows are counted individually, and exactly one row per group is kept. Other source
        columns are ignored, and an empty source gives an empty result.
        """
        ledger = self._store.read(self._ledger).withColumn(
            "content", F.struct("digest", "variant")
        )
        row_key = F.struct("doc_id", "locator")
        return with_totals(
            ledger,
            ["content"],
            "locator",
            keeper=(F.max, row_key),
            group_size=(F.sum, F.lit(1)),
        ).select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (row_key == F.col("keeper")).alias("kept"),
            "content.digest",
        )

    def _digests(self) -> DataFrame:
        """Write the digests of new files and stream them back, so that two reads hash the texts only once."""
        # Use a glob so the source can also be a single file, which Spark rejects as a plain path.
        parent_dir, name = posixpath.split(
            re.sub(r"[\\{},*?\[\]]", r"\\\g<0>", self._source.rstrip("/"))
        )
        docs = stream_inbox(
            self._spark,
            join_uri(parent_dir, f"{{{name}}}"),
            self._schema,
            split_backlog=False,
        )
        hashed = docs.select(
            "doc_id",
            _row_locator(),
            self._digest(self._normalise(text_or_empty())).alias("digest"),
        )
        path = join_uri(self._store.root, "digests")
        checkpoint = join_uri(self._store.root, "_checkpoints", "digests")
        writer = hashed.writeStream.trigger(availableNow=True)
        writer.start(path, "parquet", checkpointLocation=checkpoint).awaitTermination()
        return stream_inbox(self._spark, path, hashed.schema, split_backlog=False)

    def _record(self, _: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the ledger. On a hash collision, ``variant`` holds the normalised text."""
        # Continue in the caller's session, because adaptive query execution is disabled in a stateful stream's session.
        path = new_scratch_path(self._spark, "batch")
        batch.write.parquet(path)
        staged = self._spark.read.schema(batch.schema).parquet(path)
        new_docs = materialize(
            with_totals(staged, ["digest"], "locator", anchor=(F.max, "first.locator"))
            .filter(F.col("locator").isNotNull())
            .select("doc_id", "locator", "digest", "anchor")
        )
        variants = materialize(
            self._variants(new_docs.filter(F.col("locator") != F.col("anchor")))
        )
        self._store.table(self._ledger).append_batch(
            new_docs.join(variants, "locator", "left"), batch_id
        )

    def _variants(self, candidates: DataFrame) -> DataFrame:
        """Return candidates that differ from their anchor. Candidates are salted and anchors replicated per salt."""
        salted = candidates.select(
            "locator", "anchor", salt(candidates, "locator").alias("salt")
        )
        locators = materialize(
            salted.unionByName(salted.withColumn("locator", F.col("anchor")).distinct())
        )
        is_anchor = F.col("locator") == F.col("anchor")
        window = (
            Window.partitionBy("anchor", "salt")
            .orderBy(~is_anchor)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        missing_file_error = F.raise_error(
            F.lit(f"a file that was read from {self._source} is no longer there")
        )
        text = F.col("text")
        anchor_text = F.coalesce("anchor_text", missing_file_error)
        return (
            self._fetch(locators)
            .withColumn("anchor_text", F.first(F.when(is_anchor, text)).over(window))
            .filter(
                (text != anchor_text)
                & (self._normalise(text) != self._normalise(anchor_text))
            )
            .select("locator", self._normalise(text).alias("variant"))
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the source ``text`` for each ``locator``."""
        docs = self._spark.read.schema(self._schema).parquet(
            self._source, recursiveFileLookup=True
        )
        file_hashes = [
            row.file
            for row in locators.select("locator.file")
            .distinct()
            .take(_MAX_LISTED_FILES + 1)
        ]
        if len(file_hashes) <= _MAX_LISTED_FILES:
            docs = docs.filter(F.xxhash64("_metadata.file_path").isin(file_hashes))
        return bloom_filter_join(
            docs.select(_row_locator(), text_or_empty().alias("text")),
            locators,
            ["locator"],
        )


def find_exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return :meth:`ExactDeduplicator.decisions` for the current contents of the Parquet table at ``source``."""

    def build() -> DataFrame:
        deduplicator = ExactDeduplicator(
            spark, source, new_scratch_path(spark, "copies")
        )
        deduplicator.start().awaitTermination()
        return deduplicator.decisions()

    return materialize_and_clean_up(spark, build)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :meth:`ExactDeduplicator.decisions` keeps, preserving the schema.

    The streaming query needs a file source, so ids and texts are staged in the shared scratch directory.
    """
    spark = docs.sparkSession

    def build_decisions() -> DataFrame:
        staging_path = new_scratch_path(spark, "inbox")
        docs.select(document_key().alias("doc_id"), "text").write.parquet(staging_path)
        return find_exact_duplicates(spark, staging_path).select(
            F.col("doc_id").alias("key"), "kept"
        )

    return filter_by_decisions(docs, materialize_and_clean_up(spark, build_decisions))


def _row_locator() -> Column:
    """Return a struct that locates a scanned row by its file path hash and its row index in that file."""
    file_hash = F.xxhash64("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return F.struct(file_hash.alias("file"), row_index.alias("row")).alias("locator")
