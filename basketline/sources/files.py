"""Read GBK-encoded source files as lines of text, from a table of whole files or from a folder.

Spark's CSV reader binds columns by position using a single header and hides encoding errors, but
each source file has its own column order and its malformed lines must be identified. Files are
therefore read as lines here and parsed into typed records in :mod:`basketline.sources.records`.
"""

import posixpath
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketline.filesystem import HadoopPath
from basketline.operators.groups import broadcast_if_small
from basketline.scratch import materialize
from basketline.session import limit_listing_parallelism, session_settings
from basketline.sources.inputs import stream_inbox
from basketline.sources.objects import arrow_can_open, with_first_line

ENCODING = "GBK"

# Spark needs these settings to support GBK and to replace invalid bytes instead of failing. It reads
# them when it resolves a ``decode`` call, so they can be restored right afterwards.
_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}

# The column name that appears in the headers of all three file types.
_HEADER_MARKER = "category_id"

_BLOCK_LINES = 10_000


class FileSet(Protocol):
    """A set of files, each identified by a ``file_path`` that begins with its feed folder."""

    def paths(self) -> DataFrame:
        """Return one ``file_path`` per file, without reading any content."""

    def open(self, path_filter: Column) -> DataFrame:
        """Return one row per file matching ``path_filter``, with its first line as ``header``."""

    def lines(self, opened_df: DataFrame) -> DataFrame:
        """Return the non-empty lines as ``line_text``, with ``position`` as their sort key.

        Columns that the caller added to ``opened_df`` are repeated on every line of their file.
        The header may be included, but is never a valid record.
        """

    def without_headers(self, invalid_df: DataFrame) -> DataFrame:
        """Drop each file's first line from ``invalid_df``, a subset of :meth:`lines`. Repeated headers are kept."""


def is_undecodable(text: Column) -> Column:
    """Check whether ``text`` was decoded from bytes that are not valid GBK.

    The JVM maps most invalid bytes to the replacement character, but some to the euro sign or private-use characters.
    """
    has_error_marker = text.contains("\N{REPLACEMENT CHARACTER}") | text.contains(
        "\N{EURO SIGN}"
    )
    return has_error_marker | text.rlike(r"[\x{E000}-\x{F8FF}]")


def _with_decoded_column(df: DataFrame, col_name: str, content: Column) -> DataFrame:
    # The JVM's GBK mapping differs from the standard for this one character.
    text = F.replace(
        F.decode(content, ENCODING), F.lit("\N{EARTH}"), F.lit("\N{CIRCLED PLUS}")
    )
    with session_settings(df.sparkSession, _DECODING_SETTINGS):
        return df.withColumn(col_name, text)


def _strip_carriage_return(line: Column) -> Column:
    """Return the bytes of an undecoded line without the carriage return of a CRLF ending."""
    content = line.cast("binary")
    return F.substring(content, 1, F.length(content) - line.endswith("\r").cast("int"))


class FileTable:
    """Whole files stored in a table of ``file_path`` and ``file_bytes``. ``position`` is the line number."""

    def __init__(self, files: DataFrame):
        self._files = files.select("file_path", "file_bytes")

    def paths(self) -> DataFrame:
        return self._files.select("file_path")

    def open(self, path_filter: Column) -> DataFrame:
        first_line = F.substring_index(F.col("file_bytes").cast("string"), "\n", 1)
        return _with_decoded_column(
            self._files.filter(path_filter),
            "header",
            _strip_carriage_return(first_line),
        )

    def lines(self, opened_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            name for name in opened_df.columns if name not in ("file_bytes", "header")
        ]
        lines = F.split(
            F.replace(F.concat("text", F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
        )
        return (
            _with_decoded_column(opened_df, "text", F.col("file_bytes"))
            .select(
                *passthrough_cols, F.posexplode(lines).alias("position", "line_text")
            )
            .filter((F.col("position") > 0) & (F.col("line_text") != ""))
            .withColumn("position", F.col("position").cast("bigint") + 1)
            # Each file is decoded by one task. Parsing costs more, so rebalance large files across tasks.
            .withColumn("block", F.floor(F.col("position") / _BLOCK_LINES))
            .hint("rebalance", "file_path", "block")
            .drop("block")
        )

    def without_headers(self, invalid_df: DataFrame) -> DataFrame:
        return invalid_df


class FileFolder:
    """Files under a root folder that is either a single feed or has one subfolder per feed.

    Large files are split across tasks, so ``position`` orders the lines but is not a line number.
    """

    def __init__(self, spark: SparkSession, root: str):
        with limit_listing_parallelism(spark):
            scan_df = spark.read.load(str(root), "binaryFile", recursiveFileLookup=True)
            self._text = spark.read.text(
                str(root), lineSep="\n", recursiveFileLookup=True
            )
        self._root = str(root)
        # Materialize the listing so Spark cannot push path filters down to the scan and evaluate them on every line.
        self._listing = materialize(_list_scan_files(scan_df, root))

    def paths(self) -> DataFrame:
        return self._listing.select("file_path")

    def open(self, path_filter: Column) -> DataFrame:
        files = self._listing.filter(path_filter)
        if arrow_can_open(files.sparkSession, self._root):
            headers_df = with_first_line(files, self._root)
        else:
            headers_df = files.join(self._scan_for_first_lines(files), "uri", "left")
        first_line = _strip_carriage_return(F.col("first_line").cast("string"))
        return materialize(
            _with_decoded_column(
                headers_df.withColumn("first_line", first_line),
                "header",
                F.col("first_line"),
            )
        )

    def lines(self, opened_df: DataFrame) -> DataFrame:
        scan_df, file_count = self._scan(opened_df)
        lines_df = (
            scan_df.withColumn("line", _strip_carriage_return(F.col("value")))
            .join(broadcast_if_small(opened_df, file_count), "uri")
            .filter(F.length("line") > 0)
            .withColumn("equals_header", F.col("line") == F.col("first_line"))
        )
        decoded_df = _with_decoded_column(lines_df, "line_text", F.col("line"))
        return decoded_df.drop(
            "uri", "object_key", "header", "first_line", "value", "line"
        )

    def without_headers(self, invalid_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy("file_path").orderBy("position")
        )
        repeated_headers_df = (
            invalid_df.filter("equals_header")
            .withColumn("place", row_number)
            .filter(F.col("place") > 1)
        )
        return invalid_df.filter(~F.col("equals_header")).unionByName(
            repeated_headers_df.drop("place")
        )

    def _scan_for_first_lines(self, files: DataFrame) -> DataFrame:
        """Read header lines from storage that Arrow cannot open.

        A Spark scan cannot stop early, so this reads the entire first split of each file.
        """
        first_splits_df = self._scan(files)[0].filter(F.col("position.block") == 0)
        # Null out lines that cannot be a header so they aggregate to one row per file before the shuffle.
        header_candidate = F.when(
            F.col("value").contains(_HEADER_MARKER), F.col("value")
        ).alias("line")
        return (
            first_splits_df.groupBy("uri", header_candidate)
            .agg(F.min("position.row").alias("row"))
            .groupBy("uri")
            .agg(F.min_by("line", "row").alias("first_line"))
        )

    def _scan(self, files: DataFrame) -> tuple[DataFrame, int]:
        """Return the undecoded lines of ``files`` and the number of rows in ``files``.

        The scan is pruned with min/max bounds on path and name, which avoids a path list that
        would grow with the archive. Other files within those bounds are also included.
        """
        file_name = F.substring_index("uri", "/", -1)
        file_count, min_uri, max_uri, min_name, max_name = files.agg(
            F.count("*"), F.min("uri"), F.max("uri"), F.min(file_name), F.max(file_name)
        ).first()
        position = F.struct(
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        )
        scan_df = self._text.filter(
            F.col("_metadata.file_path").between(min_uri, max_uri)
            & F.col("_metadata.file_name").between(min_name, max_name)
        )
        return (
            scan_df.withColumns(
                {"uri": F.col("_metadata.file_path"), "position": position}
            ),
            file_count,
        )


def _list_scan_files(scan_df: DataFrame, root: str) -> DataFrame:
    """Return the ``uri``, ``object_key`` and ``file_path`` of every input file of ``scan_df``.

    Spark lists zero-byte files but never scans them, so the DataFrame is built from its file listing, within the JVM.
    """
    spark = scan_df.sparkSession
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Strip the empty host from listed URIs to match the URIs that a scan reports.
    uri = F.regexp_replace("value", r"\A([^:/]+):///", "$1:/")
    return DataFrame(uri_dataset.toDF(), spark).select(
        uri.alias("uri"),
        _relative_object_key(spark, root, uri).alias("object_key"),
        _relative_path(spark, root, uri),
    )


def _relative_object_key(spark: SparkSession, root: str, uri: Column) -> Column:
    """Convert a URL-encoded ``uri`` to a path relative to ``root``."""
    decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    absolute_path = F.regexp_replace(decoded_uri, r"\A[^:/]+:(//[^/]*)?", "")
    return F.substr(
        absolute_path,
        F.lit(len(HadoopPath(spark, root).absolute_path().rstrip("/")) + 2),
    )


def _relative_path(spark: SparkSession, root: str, uri: Column) -> Column:
    """Convert a URL-encoded ``uri`` under ``root`` to a ``file_path`` that begins with its feed.

    Files outside a feed folder use the base name of ``root`` as their feed.
    """
    root_path = HadoopPath(spark, root).absolute_path().rstrip("/")
    key = _relative_object_key(spark, root, uri)
    prefixed_key = F.concat(F.lit(f"{posixpath.basename(root_path)}/"), key)
    return (
        F.when(key.rlike(r"\A(raw/|daily_price/|[^/]*\z)"), prefixed_key)
        .otherwise(key)
        .alias("file_path")
    )


def _select_file_columns(scan_df: DataFrame, root: str) -> DataFrame:
    return scan_df.select(
        _relative_path(scan_df.sparkSession, root, F.col("_metadata.file_path")),
        F.col("length").alias("size_bytes"),
        F.col("content").alias("file_bytes"),
    )


def read_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read the files under ``root`` as ``file_path``, ``size_bytes`` and ``file_bytes``.

    Used by jobs that need a file's exact bytes or line numbers.
    """
    scan_df = spark.read.load(str(root), "binaryFile", recursiveFileLookup=True)
    files = _select_file_columns(scan_df, root)
    empty_files = (
        _list_scan_files(scan_df, root)
        .select("file_path")
        .join(files.select("file_path"), "file_path", "left_anti")
    )
    return files.unionByName(
        empty_files.withColumns({"size_bytes": F.lit(0), "file_bytes": F.lit(b"")})
    )


def stream_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream each non-empty file once as it arrives, with the same schema as :func:`read_whole_files`."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    return _select_file_columns(stream_inbox(spark, root, schema, "binaryFile"), root)
