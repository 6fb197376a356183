"""Mix sources to target weights using Pareto order sampling.

A source with a target of 2.4 epochs contributes two guaranteed copies of every document. The remaining
0.4 is a sample with a fixed word budget: documents are ranked by the ratio of random odds to their
inclusion odds, and selected in that order until the budget is reached.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.llm.documents import (
    join_annotations,
    document_key,
    temp_column_name,
    word_count,
)
from basketline.llm.skew import settle, with_preceding_totals
from basketline.operators.groups import materialize_lookup
from basketline.scratch import materialize, materialize_and_clean_up

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` and a ``source_size`` column.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Assign weights by source name. Unlisted sources get a weight of 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0)))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = with_preceding_totals(
            sources, [], [F.asc_nulls_last("source")], place=(F.sum, F.lit(1))
        )
        weight_index = (F.zeroifnull("place") % len(weights)).cast("int")
        return indexed.withColumn(
            "weight", F.get(F.lit(list(weights)), weight_index)
        ).drop("place")

    return add_weights


@dataclass(frozen=True, eq=False)
class MixConfig:
    """Configuration for a mix targeting ``share`` of the corpus size, with each source capped at ``max_epochs``.

    ``size`` is the document size, by default its word count. The probability of an extra copy is proportional
    to ``preference``, such as a quality score. It defaults to the log of the size, which slightly favours
    longer documents over stubs. A null, NaN or negative size, preference or weight is treated as 0.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: int = 3
    size: Column | None = None
    preference: Column | None = None
    seed: int = 0


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs`` by its number of ``copies`` in :func:`plan_mix`, preserving the schema."""
    join_key = F.struct(document_key().alias("document"), "source")
    copies_col = temp_column_name()
    plan = materialize_and_clean_up(
        docs.sparkSession, lambda: _sample_documents(docs, config)
    )
    copy_counts = plan.select(
        F.struct("document", "source").alias("key"), F.col("copies").cast("int")
    )
    annotated = join_annotations(
        docs,
        join_key,
        copy_counts,
        lambda annotation: {copies_col: annotation["copies"]},
    )
    return annotated.withColumn(
        copies_col, F.explode(F.array_repeat(F.lit(0), copies_col))
    ).drop(copies_col)


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each row of ``docs``, which must have a ``source``. Extra columns are ignored.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target``, the ``inclusion``
    probability of an extra copy, ``copies``, and ``taken``, the total size of those copies. Documents are
    never split, and each source is within half a document of its target. The sample depends on the
    seed and the data, not on partitioning or row order.

    A null source is treated like any other. Null or empty texts get only the guaranteed copies. Rows with
    the same id, text and source are sampled together, and rank ties are broken by id, nulls first.
    """
    plan = materialize_and_clean_up(
        docs.sparkSession, lambda: _sample_documents(docs, config)
    )
    return plan.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "inclusion",
        "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` size in proportion to ``weight``, redistributing any excess over the caps by weight.

    This is water-filling: sources reach their caps in order of cap / weight. For each source, assuming that only
    the earlier ones are capped gives a size per unit weight for the rest. The maximum is the actual fill level.
    """
    sources = materialize(
        sources.withColumns(
            {
                "weight": _non_negative(F.col("weight")),
                "cap": F.col("source_size") * max_epochs,
            }
        )
    )
    total_size, capacity = sources.agg(
        F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, F.col("cap")))
    ).first()
    reverse_cap_order = [
        (F.col("cap") / F.col("weight")).desc(),
        F.col("source").desc(),
    ]
    cumulative = with_preceding_totals(
        sources.filter(F.col("weight") > 0),
        [],
        reverse_cap_order,
        caps=(F.sum, "cap"),
        weights=(F.sum, "weight"),
    )
    capped_size = (capacity or 0) - F.zeroifnull("caps") - F.col("cap")
    size_per_weight = ((total_size or 0) * float(share) - capped_size) / (
        F.zeroifnull("weights") + F.col("weight")
    )
    fill_level = cumulative.agg(F.max(size_per_weight)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(F.col("cap").cast("double"), F.col("weight") * fill_level)
    ).drop("cap")


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    units = settle(_sampling_units(docs, config))
    unit_size = F.col("size") * F.col("rows")
    sources = units.groupBy("source").agg(
        F.sum(unit_size).alias("source_size"),
        F.sum(unit_size * F.col("preference")).alias("preferred_size"),
    )
    targets = with_targets(
        config.weighting(materialize(sources)), config.share, config.max_epochs
    )
    targets = materialize_lookup(targets.withColumnRenamed("source", "target_source"))

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    sample_size = F.col("target") - full_epochs * F.col("source_size")
    probability = F.zeroifnull(
        F.try_divide(sample_size * F.col("preference"), "preferred_size")
    )
    ranked = (
        units.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
        .withColumn("inclusion", F.least(probability, F.lit(1.0)))
        .withColumn(
            "rank",
            _pareto_rank(
                F.xxhash64(F.lit(config.seed), "document", "source"), F.col("inclusion")
            ),
        )
    )
    cumulative = with_preceding_totals(
        ranked,
        ["source"],
        [F.asc_nulls_last("rank"), "document"],
        ahead=(F.sum, unit_size),
    )
    is_sampled = (unit_size > 0) & (
        F.zeroifnull("ahead") + unit_size / 2 <= sample_size
    )
    copies = (full_epochs + is_sampled.cast("int")).alias("copies")
    return cumulative.select(
        "document",
        "source",
        "rows",
        "size",
        "source_size",
        "target",
        "inclusion",
        copies,
    )


def _sampling_units(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Aggregate to one row per document and source, with the input row count in ``rows``."""
    size = (
        word_count()
        if config.size is None
        else _non_negative(config.size).cast("bigint")
    )
    preference = (
        F.lit(0.0) if config.preference is None else _non_negative(config.preference)
    )
    units = docs.groupBy(document_key().alias("document"), "source").agg(
        F.count("*").alias("rows"),
        F.max(size).alias("size"),
        F.max(preference).alias("preference"),
    )
    return (
        units.withColumn("preference", F.log1p("size"))
        if config.preference is None
        else units
    )


def _pareto_rank(row_hash: Column, inclusion: Column) -> Column:
    """Return the odds ratio of a uniform value derived from ``row_hash`` to ``inclusion``; null if the latter is 0."""
    uniform = (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52
    return F.try_divide(uniform * (1 - inclusion), (1 - uniform) * inclusion)


def _non_negative(value: Column) -> Column:
    return F.greatest(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0))
