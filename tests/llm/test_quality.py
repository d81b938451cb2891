import numpy as np
import pytest

from soilbreath.llm import quality
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    physical_plan,
    make_text,
    with_colliding_columns,
    make_words,
)


def make_document_text(doc_id: int) -> str:
    """Generate document text, applying one of three synthetic corruptions to every third document."""
    words = make_words(30 + doc_id % 70, doc_id)
    if doc_id % 3:
        return " ".join(words)
    return ["!! ".join(words).upper(), " | ".join(words), f"{words[0]} " * 50][
        doc_id // 3 % 3
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents(
        spark, [(i, make_document_text(i)) for i in range(300)] + edge_case_rows()
    )
    edge_case_labels = [
        (None, 1),
        (1, None),
        (905, 1),
        (905, 1),
        (906, 0),
        (906, 1),
        (5000, 0),
    ]
    labels_df = create_labels_df(
        spark, [(i, int(i % 3 > 0)) for i in range(300)] + edge_case_labels
    )
    return quality.train_quality_model(docs, labels_df, max_docs=250)


def test_classifies_held_out_texts(spark, model):
    docs = make_documents(spark, [(i, make_document_text(i)) for i in range(300, 600)])
    scored_df = quality.score_quality(docs, model)
    assert (
        sum(row.predicted == (row.doc_id % 3 > 0) for row in scored_df.collect()) >= 297
    )
    assert "Exchange" not in physical_plan(scored_df)


def test_end_of_long_text_affects_score(model):
    clean_text = make_text(30_000, 0)
    clean_score, corrupted_score = model.scores(
        [clean_text.encode(), f"{clean_text} {make_document_text(0)}".encode()]
    )
    assert corrupted_score < clean_score


def test_features_do_not_depend_on_other_texts_in_batch():
    texts = [b"a a b", b"", b"b", b"b c!", b" "]
    for text, features in zip(texts, quality.ngram_features(texts), strict=True):
        assert features.tolist() == next(quality.ngram_features([text])).tolist()


def test_fit_converges_to_maximum_margin():
    features = [np.array([i % 2, 2 + i], np.uint32) for i in range(40)]
    labels = np.arange(40) % 2 == 0
    svm = quality.fit(features, labels)
    margins = np.array([svm.margin(doc_features) for doc_features in features])
    assert margins == pytest.approx(np.where(labels, 1, -1), abs=0.15)


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    docs = with_colliding_columns(
        make_documents(spark, edge_case_rows()), "score", "predicted"
    )
    rows = quality.score_quality(docs, model).collect()
    assert len(rows) == len(edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.score for row in rows if not (row.text or "").strip()}) == 1
    assert_colliding_columns_preserved(
        quality.drop_low_quality(docs, model), "score", "predicted"
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 1.0), ([(1, 1)], 0.75), ([(1, 0)], 0.25)]
)
def test_score_is_constant_when_a_class_is_missing(spark, known, score):
    model = quality.train_quality_model(
        make_documents(spark, [(1, "a b")]), create_labels_df(spark, known)
    )
    assert model.scores([b"", b"a b"]) == pytest.approx([score, score])


def test_empty_table(spark, model):
    assert quality.drop_low_quality(make_documents(spark, []), model).isEmpty()
