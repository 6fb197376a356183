"""Tests that deduplication sends no per-document data to the driver."""

import re

from basketline.llm.jaccard import drop_near_duplicates
from basketline.scratch import materialize
from basketline.session import session_settings
from tests.llm.corpus import documents, replace_words, random_text
from tests.support import assert_rows


def test_deduplication_does_not_broadcast_document_lists(spark, writes):
    text = random_text(1, 200)
    docs = documents(
        spark,
        [(1, text), (2, text), (3, replace_words(text, 7)), (4, random_text(2, 200))],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            materialize(drop_near_duplicates(docs)).select("doc_id"), [(1,), (4,)]
        )
    broadcast_join_keys = {
        key
        for write in writes
        for key in re.findall(r"BroadcastHashJoin \[(\w+)", write.plan)
    }
    assert broadcast_join_keys == {"pmod", "leader"}
