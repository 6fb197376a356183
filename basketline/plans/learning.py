"""Train and store the name classifier and the error model, and run batch inference with the stored models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.models.error_scores import (
    DEFAULT_COEFFICIENTS,
    error_score,
    fit_error_model,
    with_deviations,
)
from basketline.models.name_classifier import (
    fit_name_classifier,
    labelled_names,
    predict_categories,
)
from basketline.models.training import assign_split
from basketline.operators.amendments import latest_review_decisions
from basketline.scratch import materialize
from basketline.sources.tables import TableSpec
from basketline.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

NAME_MODEL = TableSpec("name_model", "gram STRING, evidence MAP<BIGINT, BIGINT>")
ERROR_MODEL = TableSpec(
    "error_model", "feature STRING, coefficient DOUBLE, is_trained BOOLEAN"
)

_UNTRAINED_WARNING = "the error model is untrained, as it needs verdicts of both kinds; scores follow a fixed rule"


def train_name_model(
    warehouse: Warehouse, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Fit the name classifier on the training split, store it, and predict each named product's top-level category."""
    names = materialize(labelled_names(products, categories))
    warehouse.table(NAME_MODEL).replace(
        fit_name_classifier(names.filter(F.col("split") == "train"))
    )
    return predict_categories(names, warehouse.read(NAME_MODEL))


def place_products(
    warehouse: Warehouse, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Predict each named product's category with the stored model, without retraining."""
    return predict_categories(
        labelled_names(products, categories), warehouse.read(NAME_MODEL)
    )


def train_error_model(
    warehouse: Warehouse, quotes: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Fit the error model on the reviewed quotes in the training split, store it, and score every valid quote.

    If the training data lacks either errors or genuine quotes, default coefficients are stored and marked as untrained.
    """
    labelled_quotes = with_deviations(quotes).join(
        latest_review_decisions(reviews), "quote_id", "left"
    )
    split = assign_split(F.col("quote_id"), F.col("is_error"))
    fitted = fit_error_model(
        labelled_quotes.filter(F.col("is_error").isNotNull()).filter(split == "train")
    )
    if fitted is None:
        logger.warning(_UNTRAINED_WARNING)
    coefficients = fitted or DEFAULT_COEFFICIENTS
    is_trained = F.lit(fitted is not None).alias("is_trained")
    coefficient_map = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    warehouse.table(ERROR_MODEL).replace(
        warehouse.spark.range(1).select(
            F.explode(coefficient_map).alias("feature", "coefficient"), is_trained
        )
    )
    return labelled_quotes.select(
        "quote_id", split, "is_error", error_score(coefficients)
    )


def score_quotes(warehouse: Warehouse, quotes: DataFrame) -> DataFrame:
    """Score valid quotes with the stored model. ``quotes`` should include a few weeks of history as a baseline."""
    model_rows = warehouse.read(ERROR_MODEL).collect()
    if not model_rows:
        raise LookupError("no error model is stored; train one first")
    if not model_rows[0].is_trained:
        logger.warning(_UNTRAINED_WARNING)
    coefficients = {row.feature: row.coefficient for row in model_rows}
    return with_deviations(quotes).select("quote_id", error_score(coefficients))
