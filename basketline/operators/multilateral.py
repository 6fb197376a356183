"""Multilateral indices, which compare all periods at once and include products whenever they are available."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketline.functions.aggregates import geometric_mean
from basketline.functions.dates import month_start
from basketline.functions.quotes import units_sold
from basketline.operators.calendar import broadcast_calendar
from basketline.operators.cleaning import traded_quotes
from basketline.operators.outer_sums import outer_sums, product_histories
from basketline.operators.pricing import positive_prices
from basketline.scratch import materialize


def geks_index(quotes: DataFrame) -> DataFrame:
    """Compute the monthly GEKS-Fisher index: the geometric mean over all link months of two chained Fisher indices.

    ``link_months`` counts the months through which a month can be compared with the first.
    """
    price, volume = F.col("price"), F.col("volume")
    monthly_prices = (
        traded_quotes(quotes)
        .groupBy(month_start(F.col("dt")).alias("month"), "product_id")
        .agg(
            geometric_mean(price).alias("price"),
            F.sum(units_sold()).cast("double").alias("volume"),
        )
    )
    histories = product_histories(
        monthly_prices.repartition("product_id"),
        F.col("month"),
        price=price,
        volume=volume,
        sales=price * volume,
        one=F.lit(1.0),
    )
    terms = {
        "shared_products": ("one", "one"),
        "earlier_sales": ("sales", "one"),
        "repriced_sales": ("volume", "price"),
        "later_sales": ("one", "sales"),
        "deflated_sales": ("price", "volume"),
    }
    fisher = F.sqrt(
        F.try_divide("repriced_sales", "earlier_sales")
        * F.try_divide("later_sales", "deflated_sales")
    )
    month_pairs = materialize(
        outer_sums(histories, "history", "history", terms).select(
            "left_at", "right_at", fisher.alias("fisher")
        )
    )
    base_links = month_pairs.filter(
        F.col("left_at") == month_pairs.agg(F.min("left_at")).scalar()
    ).select(F.col("right_at").alias("left_at"), F.col("fisher").alias("first_leg"))
    chained_fisher = F.col("first_leg") * F.col("fisher")
    return (
        month_pairs.join(broadcast_calendar(base_links), "left_at", "left")
        .groupBy(F.date_from_unix_date("right_at").alias("month_start"))
        .agg(
            (geometric_mean(chained_fisher) * 100).alias("index_value"),
            F.count(chained_fisher).alias("link_months"),
        )
    )


def time_product_dummy_index(prices: DataFrame) -> DataFrame:
    """Compute the daily index from the least-squares fit ``ln(price) = product effect + day effect``.

    Demeaning by product removes the product fixed effects exactly. Spark reduces all prices
    to the normal equations for the day effects, a days-by-days system that is then solved
    directly. Days not connected to the first day through shared products get a null index value.
    """
    product_window = Window.partitionBy("product_id")
    demeaned = positive_prices(prices).withColumns(
        {
            "residual": F.log("price") - F.avg(F.log("price")).over(product_window),
            "share": 1 / F.count("*").over(product_window),
        }
    )
    histories = product_histories(
        demeaned,
        F.col("dt"),
        residual=F.col("residual"),
        share=F.col("share"),
        one=F.lit(1.0),
    )
    # A product's shares sum to one, so the row sums of these terms give each day's product count and total residual.
    terms = {"overlap": ("one", "share"), "residual": ("residual", "share")}
    matrix_entries = outer_sums(histories, "history", "history", terms).toArrow()
    return prices.sparkSession.createDataFrame(_solve_day_levels(matrix_entries))


def _solve_day_levels(matrix_entries: pa.Table) -> pa.Table:
    days, row_indices = np.unique(
        matrix_entries["left_at"].to_numpy(), return_inverse=True
    )
    overlap = np.zeros((len(days), len(days)))
    overlap[
        row_indices, np.searchsorted(days, matrix_entries["right_at"].to_numpy())
    ] = matrix_entries["overlap"].to_numpy()
    residuals = np.bincount(
        row_indices, matrix_entries["residual"].to_numpy(), len(days)
    )
    counts = overlap.sum(axis=1)

    is_connected = _connected_to_first(overlap > 0)
    free_indices = np.flatnonzero(is_connected)[1:]
    day_effects = np.zeros(len(days))
    day_effects[free_indices] = np.linalg.solve(
        (np.diag(counts) - overlap)[np.ix_(free_indices, free_indices)],
        residuals[free_indices],
    )
    return pa.table(
        {
            "dt": pa.array(days.astype("int32"), pa.date32()),
            "index_value": pa.array(100 * np.exp(day_effects), mask=~is_connected),
            "product_count": np.rint(counts).astype("int64"),
        }
    )


def _connected_to_first(adjacency: np.ndarray) -> np.ndarray:
    visited = frontier = np.arange(len(adjacency)) == 0
    while frontier.any():
        frontier = adjacency[frontier].any(axis=0) & ~visited
        visited = visited | frontier
    return visited
