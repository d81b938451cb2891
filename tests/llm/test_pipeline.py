"""End-to-end pipeline tests on a synthetic corpus with one test case per stage."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from soilbreath.llm.queries import VOCABULARY_FILE
from tests.llm.made_up import (
    sorted_tuples,
    edge_case_rows,
    make_text,
    with_colliding_columns,
    make_words,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"
)

ITEM = make_text(30, "item")
PASSAGE = make_text(90, "passage")
CLEAN_DOCS = [(i, make_text(20 + 3 * i, i)) for i in range(60)]
LOW_QUALITY_DOCS = [(i, "!! ".join(make_words(50, i)).upper()) for i in range(100, 130)]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, CLEAN_DOCS[59][1].capitalize().replace(" ", "\n", 3)),
]
SHARED_PASSAGE_DOCS = [
    (i, f"{make_text(150, i)}{i % 10}{PASSAGE}{i % 10}{make_text(150, -i)}")
    for i in (300, 301)
]
CONTAMINATED_DOCS = [(400, f"{make_text(40, 400)} {ITEM} {make_text(40, 401)}")]


def write_corpus(spark, corpus_dir, rows) -> str:
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = [(i, 1) for i, _ in CLEAN_DOCS + edge_case_rows()] + [
        (i, 0) for i, _ in LOW_QUALITY_DOCS[:20]
    ]
    tables = {
        "documents": with_colliding_columns(
            docs.selectExpr("*", "bigint(length(text)) AS n_chars"), "score"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_its_target_content(spark, tmp_path, monkeypatch):
    stage_outputs = []
    original_materialize = corpus_pipeline.materialize

    def capture_stage_output(df):
        stage_outputs.append(original_materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", capture_stage_output)
    high_quality = (
        CLEAN_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS
        + edge_case_rows()
    )
    corpus_dir = write_corpus(spark, tmp_path, high_quality + LOW_QUALITY_DOCS)
    sequences = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()

    blank_duplicates = [
        row for row in high_quality if not (row[1] or "").strip() and row[0] != 900
    ]
    deduplicated = set(high_quality) - {*DUPLICATE_DOCS, *blank_duplicates}
    # This text is a single repeated phrase, so repeat removal drops it entirely.
    [repetitive_row] = [row for row in high_quality if "😀" in (row[1] or "")]
    without_repeats = {
        (doc_id, text and text.replace(PASSAGE, ""))
        for doc_id, text in deduplicated - {repetitive_row}
    }
    decontaminated = without_repeats - set(CONTAMINATED_DOCS)
    for stage_df, expected in zip(
        stage_outputs, [high_quality, deduplicated, without_repeats, decontaminated]
    ):
        assert (
            stage_df.dtypes
            == spark.read.parquet(f"{corpus_dir}/documents.parquet").dtypes
        )
        actual = stage_df.select("doc_id", "text", "n_chars").collect()
        expected_with_lengths = [
            (i, text, None if text is None else len(text)) for i, text in expected
        ]
        assert sorted_tuples(actual) == sorted_tuples(expected_with_lengths)

    tokens_by_doc = {}
    for seq in sequences:
        ids = np.frombuffer(seq.token_ids, "<u4").tolist()
        tokens_by_doc.setdefault((seq.doc_id, seq.doc_tokens), []).extend(ids)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY_FILE}")
    decoded = {
        (doc_id, tokenizer.decode(ids[:-1]))
        for (doc_id, _), ids in tokens_by_doc.items()
    }
    assert decoded == {(doc_id, text or "") for doc_id, text in decontaminated}


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
