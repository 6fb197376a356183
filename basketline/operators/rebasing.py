"""Annual rebasing of the base date and basket, and chain-linking of the years into one series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketline.operators.basket import as_base_prices, merge_entries
from basketline.operators.calendar import broadcast_calendar, date_window, distinct_days
from basketline.operators.fixed_weight import index_by
from basketline.operators.groups import materialize_lookup
from basketline.scratch import materialize


def yearly_comparisons(
    prices: DataFrame, can_be_base: Column | None = None
) -> DataFrame:
    """Map each day to its base dates, returning ``dt``, ``base_date``, ``is_link`` and ``links_needed``.

    A year's base date is its earliest day with a price that satisfies ``can_be_base``. Every day is compared
    with the most recent base date. A base date is also compared with the previous one, which links the years.
    """
    eligible = F.lit(True) if can_be_base is None else can_be_base
    days = prices.groupBy("dt").agg(F.bool_or(eligible).alias("eligible"))
    year_base = F.min(F.when(F.col("eligible"), F.col("dt"))).over(
        Window.partitionBy(F.year("dt"))
    )
    previous_base = F.max("base").over(
        date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    days_with_base = days.withColumn(
        "base", F.when(F.col("dt") == year_base, F.col("dt"))
    ).select(
        "dt",
        F.max("base").over(date_window()).alias("own"),
        F.when(F.col("base").isNotNull(), previous_base).alias("link"),
        (F.count("base").over(date_window()) - 1).alias("links_needed"),
    )
    comparisons = days_with_base.unpivot(
        ["dt", "links_needed"], ["own", "link"], "role", "base_date"
    ).dropna()
    return materialize(
        comparisons.select(
            "dt",
            "base_date",
            (F.col("role") == "link").alias("is_link"),
            "links_needed",
        )
    )


def yearly_base_prices(
    prices: DataFrame, comparisons: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the base prices for each year. Filters on literal base dates so that scans can prune other days."""
    return as_base_prices(
        prices.filter(F.col("dt").isin(distinct_days(comparisons, "base_date"))),
        *extra_cols,
    )


def join_yearly_baskets(
    prices: DataFrame, comparisons: DataFrame, baskets: DataFrame
) -> DataFrame:
    """Join each price to the ``baskets`` row of every base date that its day is compared with."""
    prices_with_base = prices.join(
        broadcast_calendar(comparisons.select("dt", "base_date")), "dt"
    )
    return prices_with_base.join(baskets, ["base_date", "product_id"])


def chain_years(
    indices: DataFrame, value_cols: Sequence[str], series_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a chain-linked ``chained_<name>`` column for each of ``value_cols`` and drop the link rows.

    ``indices`` has one row per series and comparison. If a link is null or missing, the chained
    values are null from that point on.
    """
    cumulative = (
        Window.partitionBy(*series_keys)
        .orderBy("dt", "base_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def chain_link(name: str) -> Column:
        link = F.when(F.col("is_link"), F.col(name) / 100)
        has_all_links = F.count(link).over(cumulative) == F.col("links_needed")
        return F.when(
            has_all_links,
            F.col(name) * F.coalesce(F.product(link).over(cumulative), F.lit(1.0)),
        )

    return indices.withColumns(
        {f"chained_{name}": chain_link(name) for name in value_cols}
    ).filter(~F.col("is_link"))


def chain_from_own_base(
    indices: DataFrame, value_cols: Sequence[str], series_keys: Sequence[str]
) -> DataFrame:
    """Chain-link like :func:`chain_years`, but allow a series to start at any rebase.

    A series without a link into a year starts a new chain at that year's base date. Each of ``value_cols``
    gets a ``<name>_chained_from`` column with the date on which its chain equals 100.
    Chain factors are computed from the link rows alone to avoid sorting the daily rows. ``indices`` is read twice.
    """
    chain_factors = materialize_lookup(
        _chain_factors(indices.filter("is_link"), value_cols, series_keys)
    )
    # Wrap the join keys in a struct so that null series keys compare as equal.
    daily_indices = indices.filter(~F.col("is_link")).withColumn(
        "_year", F.struct(*series_keys, "base_date")
    )
    chained = daily_indices.join(chain_factors, "_year", "left")
    for name in value_cols:
        chain = F.col(f"_{name}_chain")
        chained = chained.withColumns(
            {
                f"{name}_chained_from": F.coalesce(chain["origin"], "base_date"),
                f"chained_{name}": F.col(name)
                * F.coalesce(chain["factor"], F.lit(1.0)),
            }
        )
    return chained.drop(*chain_factors.columns)


def _chain_factors(
    links: DataFrame, value_cols: Sequence[str], series_keys: Sequence[str]
) -> DataFrame:
    """Return the ``origin`` and cumulative ``factor`` of each unbroken chain, per series and linked year."""
    order_cols = ("dt", "base_date")
    series_window = Window.partitionBy(*series_keys).orderBy(*order_cols)
    for name in value_cols:
        link = F.when(F.col("is_link"), F.col(name) / 100)
        origin_col = f"{name}_chained_from"
        prev_link_date = F.max(F.when(link.isNotNull(), F.col("dt"))).over(
            series_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        chain_window = Window.partitionBy(*series_keys, origin_col).orderBy(*order_cols)
        chain = F.struct(
            F.col(origin_col).alias("origin"),
            F.product(link).over(chain_window).alias("factor"),
        )
        links = (
            links.withColumn(
                origin_col,
                F.when(
                    ~prev_link_date.eqNullSafe(F.col("base_date")), F.col("base_date")
                ),
            )
            .withColumn(origin_col, F.max(origin_col).over(series_window))
            .withColumn(f"_{name}_chain", F.when(link.isNotNull(), chain))
        )
    join_key = F.struct(*series_keys, F.col("dt").alias("base_date")).alias("_year")
    return links.select(join_key, *(f"_{name}_chain" for name in value_cols))


def annually_rebased_index(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute the fixed-weight index for each day with prices, against its year's base and chained to the first."""
    comparisons = yearly_comparisons(prices)
    baskets = yearly_base_prices(prices, comparisons).join(
        merge_entries(weights), "product_id"
    )
    indices = index_by(
        join_yearly_baskets(prices, comparisons, baskets), "dt", "base_date"
    )
    return chain_years(
        comparisons.join(indices, ["dt", "base_date"], "left"), ["index_value"]
    ).select(
        "dt",
        "base_date",
        F.col("index_value").alias("year_index"),
        F.col("chained_index_value").alias("chained_index"),
        F.coalesce("sample_count", F.lit(0)).alias("sample_count"),
    )


def yearly_turnover(prices: DataFrame, weights: DataFrame) -> DataFrame:
    """Aggregate product count and weight by rebase, top-level category and movement (``kept``/``entered``/``left``)."""
    comparisons = yearly_comparisons(prices)
    rebases = comparisons.filter("is_link").select(
        "dt", F.explode(F.array("base_date", "dt")).alias("base_date")
    )
    in_new_basket = F.col("base_date") == F.col("dt")
    movement = (
        F.when(F.bool_and(in_new_basket), "entered")
        .when(F.bool_or(in_new_basket), "kept")
        .otherwise("left")
    )
    return (
        yearly_base_prices(prices, comparisons)
        .join(broadcast_calendar(rebases), "base_date")
        .groupBy("dt", "product_id")
        .agg(movement.alias("movement"))
        .join(merge_entries(weights, "top_category_id"), "product_id")
        .groupBy(F.col("dt").alias("base_date"), "top_category_id", "movement")
        .agg(F.count("*").alias("product_count"), F.sum("weight").alias("total_weight"))
    )
