"""Stages of the corpus pipeline over small made-up documents."""

import pytest

from corpus_pipeline import drop_unreadable


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_with_letters_stay_with_and_without_labels(spark, lang):
    texts = ["the house is in the garden", "дом", "12 ?!", "", None]
    rows = [(i, t, lang) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = drop_unreadable(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted(tuple(r) for r in found.collect()) == rows[:2]
