"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

Each document's hashed token counts are projected to a few dimensions, and the documents are
concatenated in Hilbert curve order. The resulting token stream is split into sequences of equal
length, so only the last sequence can need padding.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketline.llm.hilbert import hilbert_keys
from basketline.llm.skew import settle, with_preceding_totals
from basketline.llm.tokens import Encoder
from basketline.llm.words import enumerate_runs, mix64
from basketline.llm.workers import map_texts

_BATCH_BYTES = 8 * 2**20
_PIECES_PER_BATCH = 1024


@dataclass(frozen=True)
class DocumentCurve:
    """Maps documents to Hilbert keys by randomly projecting the square roots of their hashed token counts."""

    dimensions: int = 4
    bits: int = 15
    buckets: int = 1024

    def keys(self, documents: list[np.ndarray]) -> np.ndarray:
        """Return the Hilbert key for each array of token ids."""
        points = np.array([self._point(token_ids) for token_ids in documents])
        normalized = (1 + points / (1 + np.abs(points))) / 2
        return hilbert_keys(normalized * 2**self.bits, self.bits)

    def _point(self, token_ids: np.ndarray) -> np.ndarray:
        bucket_ids = (mix64(token_ids.astype(np.uint64)) % self.buckets).view(np.int64)
        # Round to integers so that sums are exact and a retried task computes the same point on any machine.
        vector = np.rint(16 * np.sqrt(np.bincount(bucket_ids, minlength=self.buckets)))
        return self._directions @ vector / max(np.sqrt(vector @ vector), 1)

    @cached_property
    def _directions(self) -> np.ndarray:
        sign_bits = (
            mix64(np.arange(1, self.dimensions * self.buckets + 1, dtype=np.uint64))
            >> 63
        )
        return (2.0 * sign_bits - 1).reshape(self.dimensions, self.buckets)


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Documents are encoded with the JSON tokenizer at ``tokenizer_path`` and end in ``end_id``.

    See :class:`basketline.llm.tokens.Encoder` for ``by_word``.
    """

    tokenizer_path: str
    end_id: int
    sequence_tokens: int = 4096
    by_word: bool = False
    curve: DocumentCurve = DocumentCurve()


def pack_documents(docs: DataFrame, config: PackingConfig) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document in one sequence).

    A piece holds ``length`` of the document's ``doc_tokens`` tokens, beginning at ``start``, and is placed
    at ``offset`` in ``sequence_id``. ``ids`` stores its token ids as little-endian uint32.

    Null or empty text encodes to just the end token, and long text spans multiple sequences. Ties on
    ``curve_key`` are ordered by ``doc_id``, nulls first. Duplicate rows are all packed, each ``copy`` in a
    separate pass over the curve to keep them apart. Other columns are ignored. Empty input gives no rows.
    """
    encoder = _DocumentEncoder(
        Path(config.tokenizer_path).read_text(encoding="utf-8"), config
    )
    encoded_schema = "curve_key BIGINT, doc_tokens BIGINT, ids BINARY"
    id_type = encoder.id_type
    encoded = settle(
        map_texts(
            docs.select("doc_id", "text"), encoder, encoded_schema, _BATCH_BYTES
        ).withColumns(
            {"ids_hash": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        )
    )
    # Sort only the narrow rows. Token ids are shuffled once, in the join with their positions.
    sort_keys = ["curve_key", "doc_id", "ids_hash"]
    copies = settle(
        with_preceding_totals(
            encoded.drop("ids"), sort_keys, ["row"], copy=(F.sum, F.lit(1))
        ).fillna(0, "copy")
    )
    positions = with_preceding_totals(
        copies, [], ["copy", *sort_keys], position=(F.sum, "doc_tokens")
    ).fillna(0, "position")
    positioned_docs = positions.join(encoded.select("row", "ids"), "row")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _split_at_sequence_boundaries(
                batch, config.sequence_tokens, id_type
            )

    return positioned_docs.select(
        "doc_id", "copy", "curve_key", "doc_tokens", "position", "ids"
    ).mapInArrow(
        split_documents,
        f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, copy BIGINT, curve_key BIGINT, "
        "doc_tokens BIGINT, start BIGINT, length BIGINT, sequence_id BIGINT, offset BIGINT, ids BINARY",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return each ``sequence_id`` with its padded ``ids``, unpadded ``tokens`` count, ``doc_ids`` and ``offsets``.

    Sequences are padded to ``sequence_tokens`` unless their length is already a power of two.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", F.hex("ids").alias("ids")))
    )
    pad_length = (
        F.when(F.bit_count("tokens") == 1, 0)
        .otherwise(sequence_tokens - F.col("tokens"))
        .cast("int")
    )
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length)
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            F.unhex(F.concat_ws("", "pieces.ids", padding)).alias("ids"),
            "tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class _DocumentEncoder:
    """Computes each text's curve key, token count and token ids, serialized as uint16 if they fit, else uint32."""

    def __init__(self, definition: str, config: PackingConfig):
        self._job = uuid.uuid4()
        self._definition = definition
        self._packing = config
        max_token_id = max(
            Encoder(definition, config.by_word).largest_id, config.end_id
        )
        self.id_type = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, list[int], list[bytes]]:
        documents = _get_cached_encoder(
            self._job, self._definition, self._packing.by_word
        ).encode(texts)
        end_token = np.array(self._packing.end_id, self.id_type).tobytes()
        serialized = [
            ids.astype(self.id_type).tobytes() + end_token for ids in documents
        ]
        return (
            self._packing.curve.keys(documents),
            [len(ids) + 1 for ids in documents],
            serialized,
        )


@lru_cache(maxsize=1)
def _get_cached_encoder(job: uuid.UUID, definition: str, by_word: bool) -> Encoder:
    """Return this Python worker's encoder, reusing it and its word cache across the tasks of a job."""
    return Encoder(definition, by_word)


def _split_at_sequence_boundaries(
    documents: pa.RecordBatch, sequence_tokens: int, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    """Split documents at sequence boundaries, based on their ``position`` in the token stream."""
    doc_starts = documents["position"].to_numpy()
    doc_ends = doc_starts + documents["doc_tokens"].to_numpy()
    doc_idx, piece_idx = enumerate_runs(
        (doc_ends - 1) // sequence_tokens - doc_starts // sequence_tokens + 1
    )
    sequence_ids = doc_starts[doc_idx] // sequence_tokens + piece_idx
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_ids * sequence_tokens)
    layout = {
        "start": piece_starts - doc_starts[doc_idx],
        "length": np.minimum(doc_ends[doc_idx], (sequence_ids + 1) * sequence_tokens)
        - piece_starts,
        "sequence_id": sequence_ids,
        "offset": piece_starts % sequence_tokens,
    }
    pieces = documents.drop_columns(["position", "ids"]).take(doc_idx)
    for name, values in layout.items():
        pieces = pieces.append_column(name, pa.array(values))
    serialized_ids = documents["ids"]
    for batch_start in range(0, pieces.num_rows, _PIECES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _PIECES_PER_BATCH)
        ids = [
            np.frombuffer(serialized_ids[row].as_buffer(), id_type)[
                start : start + length
            ]
            .astype("<u4")
            .tobytes()
            for row, start, length in zip(
                doc_idx[batch_slice],
                layout["start"][batch_slice],
                layout["length"][batch_slice],
            )
        ]
        yield pieces[batch_slice].append_column("ids", pa.array(ids, pa.binary()))
