"""Classification of products into top-level categories by name.

The model is complement naive Bayes (Rennie et al., 2003), which is robust to class imbalance.
Chinese has no word delimiters, so the features are character unigrams and bigrams.
The model is a DataFrame with one row per feature; training and prediction are joins and aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketline.functions.quotes import top_category_id
from basketline.models.training import assign_split
from basketline.operators.groups import broadcast_if_small
from basketline.scratch import materialize

# Added to every name so that entirely out-of-vocabulary names still get a prediction.
_BIAS_TOKEN = " "

# Feature weights are stored as integer millionths. Integer sums are order-independent, so ties are deterministic.
_EVIDENCE_SCALE = 1e6


def _explode_ngrams(name: Column) -> Column:
    text = F.lower(name)
    unigrams = F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}])"))
    bigrams = F.regexp_extract_all(text, F.lit(r"(?=([\p{L}\p{N}]{2}))"))
    return F.explode(
        F.array_distinct(F.concat(unigrams, bigrams, F.lit([_BIAS_TOKEN])))
    ).alias("gram")


def labelled_names(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one ``name`` per product with its top-level ``label_id`` (null if unlisted) and its ``split``."""
    top_level = categories.filter(F.col("hierarchy") == 1).select(
        F.col("category_id").alias("label_id")
    )
    return (
        products.groupBy("product_id")
        .agg(
            F.min("name").alias("name"),
            top_category_id(F.min("category_id")).alias("top_category_id"),
        )
        .dropna(subset=["product_id", "name"])
        .join(top_level, F.col("top_category_id") == F.col("label_id"), "left")
        .select(
            "product_id",
            "name",
            assign_split(F.col("product_id"), F.col("label_id")),
            "label_id",
        )
    )


def fit_name_classifier(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit on ``name`` and ``label_id``, returning each n-gram's negative log probability in each label's complement."""
    counts = materialize(
        examples.select("label_id", _explode_ngrams(F.col("name")))
        .groupBy("gram", "label_id")
        .count()
    )
    label_totals = dict(counts.groupBy("label_id").sum("count").collect())
    smoothed_total = (
        sum(label_totals.values())
        + smoothing * counts.select("gram").distinct().count()
    )

    def build_weight_entry(label: int) -> Column:
        complement_count = F.col("total") - F.coalesce(
            F.try_element_at("by_label", F.lit(label)), F.lit(0)
        )
        weight = F.log(
            (smoothed_total - label_totals[label]) / (complement_count + smoothing)
        )
        return F.struct(
            F.lit(label).cast("bigint"),
            F.round(weight * _EVIDENCE_SCALE).cast("bigint"),
        )

    entries = F.array(*map(build_weight_entry, sorted(label_totals))).cast(
        "array<struct<label: bigint, evidence: bigint>>"
    )
    return (
        counts.groupBy("gram")
        .agg(
            F.sum("count").alias("total"),
            F.map_from_entries(F.collect_list(F.struct("label_id", "count"))).alias(
                "by_label"
            ),
        )
        .select("gram", F.map_from_entries(entries).alias("evidence"))
    )


def predict_categories(products: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_id`` to rows with a unique ``product_id`` and a ``name``; null if the model is empty."""
    vocab_size, labels = model.agg(
        F.count("*"), F.first(F.map_keys("evidence"))
    ).first()
    if vocab_size == 0:
        return products.withColumn("predicted_id", F.lit(None).cast("bigint"))
    scores = (
        F.struct(
            F.sum(F.col("evidence")[label]).alias("score"),
            F.lit(label).cast("bigint").alias("label"),
        )
        for label in labels
    )
    predictions = (
        products.select("product_id", _explode_ngrams(F.col("name")))
        .join(broadcast_if_small(model, vocab_size * len(labels)), "gram")
        .groupBy("product_id")
        .agg(F.array_max(F.array(*scores))["label"].alias("predicted_id"))
    )
    return products.join(predictions, "product_id", "left")
