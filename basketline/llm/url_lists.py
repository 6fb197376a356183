"""Point-in-time matching of crawled URLs against blocklists and allowlists, as of each URL's fetch time.

Each list is a changelog of timestamped entries with the columns ``list_name``, ``pattern``, ``action``
(``block``, ``allow`` or ``remove``), ``listed_at`` and ``expires_at``. A pattern is a host, which also
matches its subdomains, with an optional path, which also matches its subpaths.

Host matching is case-insensitive. Scheme, user, port, fragment and empty path segments are ignored,
and a query string is treated as the last path segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import join_annotations
from basketline.llm.skew import settle, with_preceding_totals
from basketline.operators.groups import materialize_lookup
from basketline.scratch import materialize_and_clean_up

# In ascending precedence, to break ties between entries with the same list, pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Capture groups: host, path, query string.
_URL = r"(?s)\A\s*(?:(?:[A-Za-z][\w+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#]*+)([^#]*+)"


def drop_blocked(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the ``captures`` that :func:`with_blocklist_status` marks as blocked, preserving the input columns."""
    wrapped = captures.select("url", "fetched_at", F.struct("*").alias("capture"))
    return (
        with_blocklist_status(wrapped, entries)
        .filter(~F.col("blocked"))
        .select("capture.*")
    )


def with_blocklist_status(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Annotate every row of ``captures`` with the blocklist status of its ``url`` as of ``fetched_at``.

    ``active_entries`` counts the active entries matching the URL. The most specific takes precedence:
    longest host, then longest path, then block over allow, then first list by name. That entry
    populates ``list_name``, ``pattern``, ``valid_from`` and ``valid_to``, and determines ``blocked``.

    Captures with no matching entry, no host or no timestamp are not blocked. URLs may have any
    length, and either table may be empty. Duplicate captures get the same status, and the output
    columns overwrite input columns of the same name.
    """

    def build_status_columns(status: Column) -> dict[str, Column]:
        return {
            "blocked": status["action"].eqNullSafe("block"),
            "active_entries": F.zeroifnull(status["active_entries"]),
            **{
                name: status[name]
                for name in ("list_name", "pattern", "valid_from", "valid_to")
            },
        }

    statuses = materialize_and_clean_up(
        captures.sparkSession,
        lambda: _resolve_blocklist_status(
            captures, settle(validity_intervals(entries))
        ),
    )
    return join_annotations(
        captures, F.struct("url", "fetched_at"), statuses, build_status_columns
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to validity intervals, from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    An interval ends when its entry expires or is superseded for the same list and pattern; otherwise ``valid_to``
    is null. Entries without a host, a timestamp or a known action are ignored, duplicates count once,
    and null is a valid list name. ``shape`` counts the pattern's host labels and path segments.
    """
    precedence = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    ranked_action = F.struct(
        precedence.alias("strength"),
        F.isnull("expires_at").alias("lasting"),
        "expires_at",
        "action",
    )
    shape = F.struct(
        F.size("labels").alias("labels"), F.size("segments").alias("segments")
    )
    changes = (
        entries.select(
            "list_name",
            "action",
            "listed_at",
            "expires_at",
            *_parse_url(F.col("pattern"))
        )
        .filter(
            (F.size("labels") > 0) & F.col("listed_at").isNotNull() & (precedence > 0)
        )
        .groupBy(
            "list_name",
            _url_pattern(shape).alias("pattern"),
            shape.alias("shape"),
            "listed_at",
        )
        .agg(F.max(ranked_action).alias("ruling"))
    )
    with_superseded_at = with_preceding_totals(
        settle(changes),
        ["list_name", "pattern"],
        [F.desc("listed_at")],
        superseded_at=(F.min, "listed_at"),
    )
    intervals = with_superseded_at.select(
        "list_name",
        "pattern",
        "shape",
        "ruling.action",
        F.col("listed_at").alias("valid_from"),
        F.least("superseded_at", "ruling.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (F.col("action") != "remove")
        & _is_before_end(F.col("valid_from"), F.col("valid_to"))
    )


def _resolve_blocklist_status(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Resolve each capture's status with an as-of join, sorting captures and intervals together per pattern and list.

    Each capture takes the latest preceding interval. The work stays linear and distributed
    even if both the captures and the entries are heavily skewed towards one host.
    """
    entry = F.struct("valid_from", "valid_to", "action", "shape").alias("entry")
    timeline = intervals.select(
        "pattern", "list_name", F.col("valid_from").alias("moment"), entry
    ).unionByName(_match_url_patterns(captures, intervals), allowMissingColumns=True)
    order_by = ["moment", F.asc_nulls_first("key")]
    matched = with_preceding_totals(
        settle(timeline), ["pattern", "list_name"], order_by, latest=(F.max, "entry")
    )
    is_active = F.col("latest").isNotNull() & _is_before_end(
        F.col("moment"), F.col("latest.valid_to")
    )
    precedence_keys = (
        -F.col("latest.shape.labels"),
        -F.col("latest.shape.segments"),
        F.col("latest.action") != "block",
    )
    best_match = F.min(F.struct(*precedence_keys, "list_name", "pattern", "latest"))
    return (
        matched.filter(F.col("key").isNotNull() & is_active)
        .groupBy("key")
        .agg(F.count("*").alias("active_entries"), best_match.alias("decisive"))
        .select(
            "key",
            "active_entries",
            "decisive.list_name",
            "decisive.pattern",
            "decisive.latest.*",
        )
    )


def _match_url_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per distinct capture and each pattern and list that has ever matched its URL."""
    shapes = intervals.agg(F.collect_set("shape")).scalar()

    def fits_url(shape: Column) -> Column:
        return (shape["labels"] <= F.size("labels")) & (
            shape["segments"] <= F.size("segments")
        )

    # Join on the pattern hash to keep the lookup table narrow. A hash collision finds no interval in the as-of join.
    pattern_lookup = materialize_lookup(
        intervals.select(F.xxhash64("pattern").alias("listed"), "list_name").distinct()
    )
    return (
        captures.select("url", "fetched_at")
        .dropna()
        .distinct()
        .select(
            F.struct("url", "fetched_at").alias("key"),
            *_parse_url(F.col("url")),
            shapes.alias("shapes")
        )
        .withColumn("shape", F.explode(F.filter("shapes", fits_url)))
        .select(
            "key",
            F.col("key.fetched_at").alias("moment"),
            _url_pattern(F.col("shape")).alias("pattern"),
        )
        .join(pattern_lookup, F.xxhash64("pattern") == F.col("listed"))
        .drop("listed")
    )


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into host ``labels`` and path ``segments``. An IP address is a single label."""
    host, path, query = (F.regexp_extract(url, _URL, group) for group in (1, 2, 3))
    labels = F.regexp_extract_all(
        F.lower(host), F.lit(r"\A[0-9.]*[0-9](?=\.?\z)|\[.*|[^.]+"), 0
    )
    segments = F.array_remove(
        F.array_append(F.split(F.rtrim(path), "/"), F.rtrim(query)), ""
    )
    return labels.alias("labels"), segments.alias("segments")


def _url_pattern(shape: Column) -> Column:
    """Build the pattern of the given ``shape`` that matches the URL in ``labels`` and ``segments``."""
    host = F.array_join(F.slice("labels", -shape["labels"], shape["labels"]), ".")
    return F.concat_ws("/", host, F.slice("segments", 1, shape["segments"]))


def _is_before_end(timestamp: Column, end: Column) -> Column:
    return end.isNull() | (timestamp < end)
