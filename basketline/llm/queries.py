"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``embeddings`` and ``pages``. Each query takes ``(spark, data_dir)``.
The DuckDB statements are brute-force reference implementations used by the tests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketline.llm.archive import ContentArchive
from basketline.llm.exact import find_exact_duplicates
from basketline.llm.jaccard import similarity_components
from basketline.llm.line_chunks import remove_repeated_chunks
from basketline.llm.mixing import MixConfig, cyclic_weights, plan_mix
from basketline.llm.neighbours import nearest_neighbours
from basketline.llm.packing import PackingConfig, pack_documents
from basketline.llm.quality import QualityModel, train_quality_model, with_quality
from basketline.llm.shingles import ShingleSimilarity
from basketline.llm.substrings import remove_duplicate_substrings
from basketline.llm.warc import field_value, page_id_of, page_records, warc_fields
from basketline.scratch import new_scratch_path
from basketline.sources.inputs import input_path

QUALITY_THRESHOLD = 0.3
TRAINING_MIX = MixConfig(cyclic_weights([1, 2, 3]), share=1.0, max_epochs=3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def training_packing_config(tokenizer_dir: str | None = None) -> PackingConfig:
    """Return the config for sequences of 4,096 word-level BPE tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return PackingConfig(path, end_id=2, sequence_tokens=4096, by_word=True)


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the classifier on the documents that have a quality label and are not held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_quality_model(
        docs,
        labels.filter(~is_held_out()).select("doc_id", F.col("quality").alias("label")),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled per document for a corpus-sized mix, with source weights cycling 1, 2, 3."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long substrings seen in an earlier document, returning every document with its removed spans."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.v, c.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original,
           payload_bytes >= 100 AND page_id <> original AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, original, NULL) AS refers_to
FROM payloads
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record, read the records back, and return their metadata."""
    archive = ContentArchive(spark, new_scratch_path(spark, "archive"))
    archive.add(
        page_records(read_table(spark, data_dir, "pages"), min_revisit_bytes=100)
    )
    fields = F.col("fields")
    return (
        archive.records()
        .withColumn("fields", warc_fields(F.col("record")))
        .select(
            page_id_of(field_value(fields, "WARC-Record-ID")).alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.col("digest").alias("payload_digest"),
            field_value(fields, "WARC-Type").alias("record_type"),
            page_id_of(field_value(fields, "WARC-Refers-To")).alias("refers_to"),
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = with_quality(
        docs.select("doc_id", "text"),
        fit_quality_classifier(spark, data_dir),
        QUALITY_THRESHOLD,
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks seen in an earlier document, returning every document with its removed spans."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


_FOLDED_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_FOLDED_TEXT_SQL} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id in its group of exact duplicates, ignoring ASCII case."""
    dedup_results = find_exact_duplicates(spark, input_path(data_dir, "documents"))
    return dedup_results.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


NEAR_COPY_COMPONENTS_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS w FROM documents
), sets AS (
    SELECT doc_id, list_distinct([concat_ws(' ', w[i], w[i + 1], w[i + 2])
                                  FOR i IN generate_series(1, greatest(len(w) - 2, least(len(w), 1)))]) AS shingles
    FROM words
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at 90% Jaccard similarity on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    components = similarity_components(
        docs, ShingleSimilarity(shingle_words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id", "component_size")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), training_packing_config()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )
