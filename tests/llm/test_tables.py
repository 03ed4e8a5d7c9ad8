"""Test the row key used to join results back to their source rows."""

from skytally.llm.tables import row_key
from tests.llm.support import collect_multiset, documents


def test_row_keys_are_unique_for_many_texts_with_same_doc_id(spark):
    docs = spark.range(600_000).selectExpr(
        "nullif(id % 2, 0) AS doc_id", "md5(string(id)) AS text"
    )
    assert docs.select(*row_key()).distinct().count() == 600_000


def test_row_keys_match_only_when_id_and_text_match(spark):
    rows = [
        (doc_id, text) for doc_id in (None, -1, 0) for text in (None, "", "\x00" * 8)
    ]
    key_counts = collect_multiset(
        spark.createDataFrame(documents(2 * rows)).select(*row_key())
    )
    assert list(key_counts.values()) == [2] * len(rows)
