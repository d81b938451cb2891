import re

import pytest

from soilbreath.llm.languages import identify_languages, train_language_profiles
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    make_documents,
    edge_case_rows,
    make_text,
    with_colliding_columns,
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no".split(),
    "bb": "sch ung ein ber ta über na".split(),
    "cc": "ка ро ми ту ло же".split(),
}


def labelled(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (lang, make_text(80, i, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(20)
    ]
    return train_language_profiles(
        labelled(spark, [*rows, (None, "x"), ("aa", None), ("dd", "1")])
    )


def test_identifies_held_out_texts_case_insensitively(spark, profiles):
    rows = [
        (lang, make_text(8, i, syllables))
        for lang, syllables in SYLLABLES.items()
        for i in range(50, 90)
    ]
    rows += [(lang, text.upper()) for lang, text in rows]
    rows += [
        (
            "cc",
            f"{make_text(300, 0, SYLLABLES['aa'])} {make_text(30_000, 0, SYLLABLES['cc'])}",
        )
    ]
    predictions = identify_languages(labelled(spark, rows), profiles).collect()
    assert profiles.languages == ["aa", "bb", "cc"]
    assert all(row.lang_pred == row.lang and 0 < row.score <= 1 for row in predictions)


def test_out_of_place_distance_matches_manual_calculation(spark):
    train_df = labelled(
        spark, [("x", "aaa bb c"), ("y", "ccc bb a"), ("z", "aaa bb c")]
    )
    profiles = train_language_profiles(train_df, size=4, max_order=1)
    rows = [(1, "AAA, bb c"), (2, "ccc aa d")]
    predictions = (
        identify_languages(make_documents(spark, rows), profiles)
        .orderBy("doc_id")
        .collect()
    )
    # Rank distances to profile y: 0 for c, 1 for a, and a penalty of the profile size for the missing d.
    assert [(row.lang_pred, row.score) for row in predictions] == [
        ("x", 1.0),
        ("y", pytest.approx(1 - (0 + 1 + 4) / 3 / 4)),
    ]


def test_profile_contains_ngrams_of_padded_words(spark):
    text = "Abc, a-bc  abcd 7 é"
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    ngrams = {
        w[i : i + n]
        for w in padded_words
        for n in (1, 2, 3, 4)
        for i in range(len(w) - n + 1)
    }
    profiles = train_language_profiles(labelled(spark, [("x", text)]), max_order=4)
    assert (profiles.ranks < profiles.size).sum() == len(ngrams - {" "})


def test_edge_case_rows(spark, profiles):
    rows = [*edge_case_rows(), (1, "12 + 3 \u0301")]
    predictions_df = identify_languages(
        with_colliding_columns(make_documents(spark, rows), "guess", "score"), profiles
    )
    assert predictions_df.count() == len(rows)
    for row in predictions_df.collect():
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1
    assert_colliding_columns_preserved(predictions_df, "guess")


def test_empty_tables(spark, profiles):
    empty_profiles = train_language_profiles(labelled(spark, []))
    assert (
        identify_languages(make_documents(spark, [(1, "ka")]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_documents(spark, []), profiles).isEmpty()
