"""Tests that sequence packing emits every token exactly once and keeps similar documents adjacent."""

from collections import defaultdict
from itertools import groupby, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from basketline.llm import tokens
from basketline.llm.hilbert import hilbert_keys
from basketline.llm.packing import (
    DocumentCurve,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from basketline.scratch import materialize
from basketline.session import session_settings
from tests.llm.corpus import (
    documents,
    random_text,
    records,
    tokenizer_path,
    with_conflicting_columns,
)

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
TEXTS = {
    **{seed: random_text(seed, seed * 3) for seed in range(30)},
    30: random_text(30, 20_000),
    31: None,
    None: "No id\n 😀",
}
EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "́",
    "e",
    "'",
    "'s",
    "Σ",
    "İ",
    "12",
    "<|endoftext|>",
    "\x00",
]


@pytest.fixture(scope="module")
def encoders():
    path = tokenizer_path(WORD_LEVEL)
    return tokens.Encoder(
        Path(path).read_text("utf-8"), by_word=True
    ), Tokenizer.from_file(path)


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_curve_keys_cluster_documents_by_topic():
    rng = np.random.default_rng(1)
    topics = np.arange(400) % 5
    keys = DocumentCurve().keys(
        [rng.integers(100 * topic, 100 * topic + 100, 600) for topic in topics]
    )
    assert (np.diff(topics[np.argsort(keys)]) == 0).mean() > 0.9


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_full_word_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 0)
    encoder, tokenizer = encoders
    for text in (TEXTS[30], TEXTS[29]):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokens.Encoder(
            Path(tokenizer_path(BYTE_LEVEL)).read_text("utf-8"), by_word=True
        )


@pytest.mark.parametrize(("name", "end_id"), [(WORD_LEVEL, 2), (BYTE_LEVEL, 70_000)])
def test_round_trip(spark, name, end_id):
    config = PackingConfig(
        tokenizer_path(name), end_id, sequence_tokens=50, by_word=name == WORD_LEVEL
    )
    docs = with_conflicting_columns(
        documents(spark, [*TEXTS.items(), (7, TEXTS[7]), (7, TEXTS[7])])
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = materialize(pack_documents(docs, config))
    segments = sorted(
        records(packed_df),
        key=lambda segment: (segment["sequence_id"], segment["offset"]),
    )

    token_stream = []
    rebuilt = defaultdict(list)
    tokenizer = Tokenizer.from_file(config.tokenizer_path)
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for doc_id, text in TEXTS.items()
    }
    for segment in segments:
        ids, doc_tokens = (
            np.frombuffer(segment["ids"], "<u4").tolist(),
            rebuilt[segment["doc_id"], segment["copy"]],
        )
        assert (
            divmod(len(token_stream), 50) == (segment["sequence_id"], segment["offset"])
            and segment["offset"] + len(ids) <= 50
        )
        assert (segment["start"], segment["length"]) == (len(doc_tokens), len(ids))
        assert segment["doc_tokens"] == len(expected[segment["doc_id"]])
        token_stream += ids
        doc_tokens += ids
    assert rebuilt == {
        **{(doc_id, 0): ids for doc_id, ids in expected.items()},
        (7, 1): expected[7],
        (7, 2): expected[7],
    }
    sort_keys = [
        sort_key
        for sort_key, _ in groupby(
            (segment["copy"], segment["curve_key"]) for segment in segments
        )
    ]
    assert sort_keys == sorted(sort_keys)

    sequences = records(
        assemble_sequences(packed_df, 50, pad_id=9).orderBy("sequence_id")
    )
    assert [
        token
        for row in sequences
        for token in np.frombuffer(row["ids"], "<u4")[: row["tokens"]]
    ] == token_stream


def test_pads_only_non_power_of_two_lengths(spark):
    rows = [
        (length, 0, 1, length, np.ones(length, "<u4").tobytes()) for length in (3, 4)
    ]
    packed_df = spark.createDataFrame(
        rows, "sequence_id LONG, offset LONG, doc_id LONG, length LONG, ids BINARY"
    )
    sequences = records(
        assemble_sequences(packed_df, 8, pad_id=300).orderBy("sequence_id")
    )
    assert [np.frombuffer(row["ids"], "<u4").tolist() for row in sequences] == [
        [1] * 3 + [300] * 5,
        [1] * 4,
    ]
