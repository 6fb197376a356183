"""Tests that each pipeline stage correctly transforms the full output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from basketline.scratch import materialize
from tests.llm.corpus import (
    documents,
    replace_words,
    random_text,
    records,
    with_conflicting_columns,
)


def clean(seed: int, num_words: int = 100) -> str:
    return random_text(seed, num_words).replace(" ", " of the ", num_words // 4) + "."


ROWS = [
    *((seed, clean(seed), "news" if seed < 30 else "wiki") for seed in range(40)),
    # Synthetic low-quality documents.
    *(
        (seed, random_text(seed, 50).replace(" ", "!! "), "news")
        for seed in range(40, 60)
    ),
    *[(60, clean(0).replace("of the", "OF THE"), "news")] * 2,
    (61, replace_words(clean(1), 120), "news"),
    (None, clean(62, 5000), None),
    (63, None, "wiki"),
    (64, "", "wiki"),
]


@pytest.fixture
def data_dir(tmp_path):
    labels = {
        "doc_id": range(65),
        "quality": [int(not 40 <= doc_id < 60) for doc_id in range(65)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, data_dir):
    documents(spark, ROWS).write.parquet(f"{data_dir}/documents.parquet")
    docs = with_conflicting_columns(documents(spark, ROWS))
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        stage_outputs.append(records(docs))
    filtered, exact_deduped, near_deduped, mixed = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs[:4]
    )

    assert Counter(row[0] for row in ROWS) - filtered == Counter(range(40, 60))
    assert filtered - exact_deduped == Counter([0, 60, 63])
    assert exact_deduped - near_deduped == Counter([61])
    # The two named sources have 4,500 and 1,500 words, and targets of about 2,250 and 4,500.
    assert sum(mixed[doc_id] for doc_id in (*range(30), 60)) == 15
    assert {mixed[doc_id] for doc_id in range(30, 40)} == {3}
    assert (
        Counter(
            segment["doc_id"] for segment in stage_outputs[4] if segment["start"] == 0
        )
        == mixed
    )


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([data_dir, f"{data_dir}/sequences"])
    assert spark.read.parquet(f"{data_dir}/sequences").collect() == []
