"""A content-addressed archive of WARC records.

``payloads`` stores deduplicated payloads, keyed by SHA-256 digest. ``headers`` stores the remaining
bytes of each record verbatim. Joining the two tables reconstructs the original records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.filesystem import HadoopPath, join_uri
from basketline.llm.skew import append_parquet, settle, skew_join
from basketline.llm.warc import field_value, split_records, warc_fields
from basketline.operators.groups import materialize_lookup
from basketline.scratch import scratch_area

_DECLARED_SHA256 = "(?<=^sha256:)[0-9a-f]{64}$"


class ContentArchive:
    """An archive stored under the ``root`` directory. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.headers_path = join_uri(root, "headers")
        self.payloads_path = join_uri(root, "payloads")

    def add(self, records_df: DataFrame) -> None:
        """Append rows with ``record_id`` (any type) and ``record`` (binary). Other columns are ignored.

        Payloads are deduplicated only after a byte-for-byte comparison. A hash collision, or a mismatch
        between a payload and the SHA-256 declared in its header, fails the call without storing anything.

        Null ids, null or empty records and duplicate rows are stored as is. Records stored by an earlier
        call are skipped, and payloads are written before headers, so an interrupted call is safe to retry.
        """
        parsed_df = split_records(records_df).withColumn(
            "digest", self.digest(F.col("payload"))
        )
        with scratch_area(self.spark):
            headers_df = settle(self._headers_of(parsed_df))
            append_parquet(
                self._new_payloads(parsed_df, headers_df), self.payloads_path
            )
            if self._is_written(self.headers_path):
                existing_df = self.headers().select(
                    F.struct(*headers_df.columns).alias("stored")
                )
                headers_df = headers_df.join(
                    existing_df,
                    F.struct(*headers_df.columns) == F.col("stored"),
                    "left_anti",
                )
            append_parquet(headers_df, self.headers_path)

    def records(self) -> DataFrame:
        """Return each ``record_id`` with its original ``record``, ``payload`` and payload ``digest``.

        Revisit records resolve to the referenced payload, or null if it is not in the archive. Digests
        are verified on read, and a corrupt or missing payload raises an error. A skew join distributes
        records that share a very common payload across multiple tasks.
        """
        headers_df = self.headers().withColumn(
            "place", F.xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        payloads_df = self.payloads().withColumn(
            "verified", self.digest(F.col("payload")) == F.col("digest")
        )
        is_valid = F.coalesce("verified", F.col("revisit") | F.col("digest").isNull())
        integrity_error = F.raise_error(
            F.concat(F.lit("damaged or lost payload "), "digest")
        )
        inline_payload = F.when(F.col("revisit"), F.lit(b"")).otherwise(
            F.col("payload")
        )
        return (
            skew_join(headers_df, payloads_df, "digest", "place")
            .withColumn(
                "payload", F.when(is_valid, F.col("payload")).otherwise(integrity_error)
            )
            .select(
                "record_id",
                F.concat("header", inline_payload, "trailer").alias("record"),
                "payload",
                "digest",
            )
        )

    def headers(self) -> DataFrame:
        """Read each record's ``record_id``, ``header``, ``trailer``, ``digest`` and ``revisit`` flag."""
        return self.spark.read.parquet(self.headers_path)

    def payloads(self) -> DataFrame:
        """Read each distinct ``payload`` with its ``digest``."""
        return self.spark.read.schema("digest STRING, payload BINARY").parquet(
            self.payloads_path
        )

    def digest(self, payload: Column) -> Column:
        """Compute the SHA-256 digest used as the payload's content address."""
        return F.sha2(payload, 256)

    def _headers_of(self, parsed_df: DataFrame) -> DataFrame:
        fields = warc_fields(F.col("header"))
        declared_digest = F.regexp_substr(
            F.lower(field_value(fields, "WARC-Payload-Digest")), F.lit(_DECLARED_SHA256)
        )
        is_revisit = field_value(fields, "WARC-Type").eqNullSafe("revisit") & (
            F.length("payload") == 0
        )
        mismatch_error = F.raise_error(
            F.concat(F.lit("payload does not match its declared digest "), "declared")
        )
        digest = (
            F.when(F.col("revisit"), F.col("declared"))
            .when(F.col("declared") != F.col("digest"), mismatch_error)
            .otherwise(F.col("digest"))
        )
        return parsed_df.withColumns(
            {"declared": declared_digest, "revisit": is_revisit}
        ).select("record_id", "header", "trailer", digest.alias("digest"), "revisit")

    def _new_payloads(self, parsed_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        """Return payloads not yet stored. Map-side deduplication limits shuffling of even very common payloads."""
        candidates_df = parsed_df.select(
            "digest", "payload", F.lit(False).alias("stored")
        )
        if self._is_written(self.payloads_path):
            digest_hashes_df = materialize_lookup(
                headers_df.select(F.xxhash64("digest").alias("wanted")).distinct()
            )
            existing_df = self.payloads().join(
                digest_hashes_df, F.xxhash64("digest") == F.col("wanted"), "left_semi"
            )
            candidates_df = candidates_df.unionByName(
                existing_df.withColumn("stored", F.lit(True))
            )
        collision_error = F.raise_error(
            F.concat(F.lit("different payloads share the digest "), "digest")
        )
        return (
            candidates_df.groupBy("digest")
            .agg(
                F.collect_set("payload").alias("variants"),
                F.bool_or("stored").alias("stored"),
            )
            .filter(
                F.when(F.size("variants") > 1, collision_error).otherwise(
                    ~F.col("stored")
                )
            )
            .select("digest", F.explode("variants").alias("payload"))
        )

    def _is_written(self, path: str) -> bool:
        return HadoopPath(self.spark, path).has_entry("part-*")
