"""Pipeline that converts raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and
``sf_dir`` is the directory of input tables. All stages but the last preserve their input columns,
regardless of name. Texts are never truncated, null text is treated as empty, null and duplicate ids
are allowed, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm.exact import drop_exact_duplicates
from basketline.llm.jaccard import drop_near_duplicates
from basketline.llm.mixing import mix_sources
from basketline.llm.packing import assemble_sequences, pack_documents
from basketline.llm.quality import drop_low_quality
from basketline.llm.queries import (
    QUALITY_THRESHOLD,
    TRAINING_MIX,
    fit_quality_classifier,
    read_table,
    training_packing_config,
)
from basketline.llm.shingles import ShingleSimilarity
from basketline.scratch import materialize_and_clean_up
from basketline.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows using a classifier trained on ``sf_dir``. Keep all rows if no documents are labelled."""
    return drop_low_quality(
        docs, fit_quality_classifier(spark, sf_dir), QUALITY_THRESHOLD
    )


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% Jaccard similarity of five-word shingles and keep one row with the smallest id per cluster.

    Texts without words never match and are always kept.
    """
    return drop_near_duplicates(docs, ShingleSimilarity(shingle_words=5, percent=80))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words. Rows keep their ids."""
    return mix_sources(docs, TRAINING_MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and assign each of its segments a position in a training sequence."""
    return pack_documents(docs, training_packing_config()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("ngram_jaccard_join", deduplicate_nearly),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline and write the padded sequences as Parquet."""
    parser = ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the sequences")
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session(args.master), args.tables)
    assemble_sequences(
        packed_df, training_packing_config().sequence_tokens
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
