import re

import numpy as np
import pytest

from soilbreath.llm.boosting import fit_boosted_trees
from soilbreath.llm.queries import URL_RULES
from soilbreath.llm.urls import (
    Rule,
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from tests.llm.made_up import (
    assert_colliding_columns_preserved,
    sorted_tuples,
    physical_plan,
    with_colliding_columns,
    make_words,
)


def labelled_url(i: int) -> tuple[str, bool]:
    """Return a synthetic URL and its label. Blocked URLs have a bad TLD, many digits or many query parameters."""
    site, page = make_words(2, i)
    return [
        (f"https://{site}.example/{page}/{i}", False),
        (f"https://www.{site}.example/{page}?page={i}", False),
        (f"https://{site}.invalid/{page}/{i}", True),
        (f"http://{site}{i * 7919}.example/{page}", True),
        (f"https://{site}.example/{page}?a={i}&b=2&c=3&d=4", True),
    ][i % 5]


def labelled(spark, rows):
    return spark.createDataFrame(rows, "url string, blocked boolean")


@pytest.fixture(scope="module")
def lenient_model(spark):
    return train_url_model(labelled(spark, []))


def test_classifies_held_out_urls_without_python_udfs(salting_spark):
    rows = [
        *map(labelled_url, range(600)),
        labelled_url(0),
        (None, True),
        ("http://a", None),
    ]
    model = train_url_model(labelled(salting_spark, rows), max_urls=400)
    classified_df = classify_urls(
        labelled(salting_spark, list(map(labelled_url, range(600, 900)))), model
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in classified_df.collect())
        >= 297
    )
    assert not re.search("EvalPython|InArrow|InPandas", physical_plan(classified_df))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, lenient_model):
    expected = [
        (
            "https://A.Example.ORG/es/x?q=/#f",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x/es/", "example.org", "", None, "allow"),
        ("x://É.com/de/#://b.org/", "É.com", "/de/", "com/de/", "block"),
        ("x://É.com/de/#://b.org/", "É.com", "/de/", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://a/" + "b\n" * 20_000, "a", "/" + "b\n" * 20_000, None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([row[:1] for row in expected], "url string")
    classified_df = classify_urls(
        with_colliding_columns(pages, "host", "score", "best"), lenient_model, URL_RULES
    )
    actual = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)
    assert_colliding_columns_preserved(classified_df, "score", "best")


def test_block_rule_takes_precedence_on_tie(spark, lenient_model):
    rules = [
        Rule("allow", "a.b", "/"),
        Rule("block", "b", "/cd"),
        Rule("allow", "b", "/cd"),
    ]
    pages = labelled(spark, [("http://a.b/cd", None)])
    assert classify_urls(pages, lenient_model, rules).first().verdict == "block"


def test_empty_table(spark, lenient_model):
    assert classify_urls(labelled(spark, []), lenient_model).isEmpty()


def test_weak_labels_match_whole_words_in_host(spark):
    rows = [
        ("http://Casino-1.test/", True),
        ("http://roads.test/casino", False),
        (None, False),
    ]
    assert sorted_tuples(
        label_by_host_words(labelled(spark, rows)).collect()
    ) == sorted_tuples(rows)


def test_boosted_trees_learn_feature_interaction(spark):
    features = np.random.default_rng(0).random((3000, 2))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(float)
    trees = fit_boosted_trees(["x", "y"], features[:2500], labels[:2500])
    held_out_df = spark.createDataFrame(features[2500:].tolist(), "x double, y double")
    probabilities = np.array(held_out_df.select(trees.probability()).collect()).ravel()
    assert ((probabilities > 0.5) == labels[2500:]).mean() > 0.96
