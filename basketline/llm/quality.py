"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Shards are trained in parallel, and their optimizer states are averaged after every epoch.
The model size is fixed by the number of hash bits, so it can be broadcast to the executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm.documents import text_or_empty
from basketline.llm.skew import settle
from basketline.llm.words import PUNCTUATION_SPLIT_TABLE, RollingHash, Words, as_bytes
from basketline.llm.workers import split_batches, ship_library
from basketline.operators.groups import materialize_lookup
from basketline.scratch import scratch_area

# State deltas are quantized to multiples of this step so that their sum is order-independent.
_STATE_STEP = 2.0**-30


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in CSR format. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``features`` and ``values``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, end in zip(self.bounds, self.bounds[1:]):
            yield self.features[start:end], self.values[start:end]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``. Rows must be non-empty."""
        return np.add.reduceat(weights[self.features] * self.values, self.bounds[:-1])


@dataclass(frozen=True)
class HashedNgrams:
    """L2-normalized counts of word n-grams up to length ``longest``, hashed into ``2**bits`` features.

    Case is preserved, and a run of punctuation counts as a word. Feature 0 is the bias, always 1. An n-gram
    that immediately repeats maps to feature n, so the model learns repetition regardless of the words.
    """

    longest: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> SparseRows:
        words = Words.of(as_bytes(texts), PUNCTUATION_SPLIT_TABLE)
        rolling_hash = RollingHash(words.hashes())
        num_reserved = self.longest + 1
        flat_indices = [np.arange(len(texts)) << self.bits]
        for n in range(1, num_reserved):
            text_idx, ngram_starts = words.ngrams(n)
            hashes = rolling_hash.of(ngram_starts, ngram_starts + n)
            features = (hashes % (2**self.bits - num_reserved)).view(
                np.int64
            ) + num_reserved
            features[n:][
                (hashes[n:] == hashes[:-n]) & (text_idx[n:] == text_idx[:-n])
            ] = n
            flat_indices.append(text_idx << self.bits | features)
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        text_idx = flat_indices >> self.bits
        features = flat_indices & (2**self.bits - 1)
        row_starts = np.flatnonzero(features == 0)
        values = (
            counts
            / np.sqrt(np.maximum(np.add.reduceat(counts * counts, row_starts) - 1, 1))[
                text_idx
            ]
        )
        values[row_starts] = 1.0
        return SparseRows(np.append(row_starts, len(flat_indices)), features, values)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularized-leader optimizer with a per-feature learning rate of ``alpha / (beta + sqrt(n))``.

    The state has two rows: ``z``, the adjusted sum of gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradient * gradient
        state[:, features] = (
            z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights,
            new_n,
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Logistic regression model with one weight per hashed n-gram feature."""

    ngrams: HashedNgrams
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _sigmoid(self.ngrams.of(texts).dot(self.weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table."""
        row = {
            "longest": [self.ngrams.longest],
            "bits": [self.ngrams.bits],
            "weights": [self.weights],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(str(path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        row = spark.read.parquet(str(path)).first()
        return cls(HashedNgrams(row.longest, row.bits), np.array(row.weights))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    ngrams: HashedNgrams = HashedNgrams(),
    optimizer: Ftrl = Ftrl(),
    epochs: int = 3,
    shard_examples: int = 2_500,
    max_examples: int | None = 20_000,
) -> QualityModel:
    """Train a classifier on full document text only, using the 0/1 ``label`` per ``doc_id`` in ``labels``.

    Training uses up to ``max_examples`` labeled documents, sampled by id hash, or all of them if ``None``.
    Rows without an id or a valid label are ignored. Conflicting labels resolve to 1, and duplicate ids
    use the text that sorts first. With no training examples, every text scores 0.5.
    """
    ship_library(docs.sparkSession)
    state = np.zeros((2, 2**ngrams.bits))
    with scratch_area(docs.sparkSession):
        examples = settle(_sample_training_examples(docs, labels, max_examples))
        num_shards = math.ceil(examples.count() / shard_examples)
        for epoch in range(epochs if num_shards else 0):
            state = (
                state
                + _train_epoch(examples, num_shards, epoch, state, ngrams, optimizer)
                / num_shards
            )
    return QualityModel(ngrams, optimizer.weights(state))


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a quality ``score`` for each full text, and ``predicted``, which is 1 if ``score >= threshold``.

    Null and empty texts are scored on the bias alone, and identical texts get identical scores. Existing
    columns with these names are overwritten. Empty input gives empty output. Does not shuffle.
    """
    ship_library(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(broadcast_model.value.scores(batch["text"]) for batch in batches),
                ]
            )
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it once for a filter and again for the output.
    scored = docs.withColumn("score", score.asNondeterministic()(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows that score at least ``threshold``, preserving the input columns."""
    wrapped = docs.select("text", F.struct("*").alias("document"))
    return (
        with_quality(wrapped, model, threshold)
        .filter(F.col("predicted") == 1)
        .select("document.*")
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int | None
) -> DataFrame:
    training_labels = (
        labels.select("doc_id", "label")
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    if max_examples is not None:
        matched_labels = training_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        training_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            max_examples
        )
    labeled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
        materialize_lookup(training_labels), "doc_id"
    )
    return labeled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))


def _train_epoch(
    examples: DataFrame,
    num_shards: int,
    epoch: int,
    state: np.ndarray,
    ngrams: HashedNgrams,
    optimizer: Ftrl,
) -> np.ndarray:
    """Reshuffle the examples into shards, train each shard from ``state``, and return the summed state deltas."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        example_stream = (
            example
            for batch in split_batches(batches)
            for example in zip(
                batch["shard"].to_pylist(),
                ngrams.of(batch["text"]),
                batch["label"].to_pylist(),
            )
        )
        for _, shard in groupby(example_stream, lambda example: example[0]):
            local_state = broadcast_state.value.copy()
            for _, (features, values), label in shard:
                optimizer.learn(local_state, features, values, label)
            delta = (
                np.rint((local_state - broadcast_state.value) / _STATE_STEP)
                * _STATE_STEP
            )
            updated_idx = np.flatnonzero(delta.any(axis=0))
            yield pa.record_batch(
                {
                    "feature": updated_idx,
                    "z": delta[0, updated_idx],
                    "n": delta[1, updated_idx],
                }
            )

    shuffle_key = F.xxhash64(F.lit(epoch), "doc_id")
    feature_deltas = (
        examples.withColumn("shard", F.pmod(shuffle_key, F.lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", shuffle_key, "doc_id")
        .mapInArrow(train_shards, "feature BIGINT, z DOUBLE, n DOUBLE")
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, feature_deltas["feature"].to_numpy()] = (
        feature_deltas["z"].to_numpy(),
        feature_deltas["n"].to_numpy(),
    )
    return total_delta


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))
