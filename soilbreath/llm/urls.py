"""URL classification with allow/block rules, falling back to boosted trees on lexical features.

Features, suffix statistics and scores are all built-in Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.boosting import BoostedTrees, fit_boosted_trees
from soilbreath.llm.frames import (
    or_empty,
    stable_sample,
    restore_input_columns,
    prefix_input_columns,
)
from soilbreath.scale.salting import BLOCK_SIZE, join_lookup
from soilbreath.scale.scratch import materialize

MAX_TRAINING_URLS = 20_000
# Hostname keywords that indicate gambling, pharmacy spam, pornography, advertising and link farms.
UNWANTED_HOST_WORDS = (
    *("bet", "bets", "betting", "casino", "poker", "slots"),
    *("pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "tracker"),
    *("spam", "warez"),
)
_SUFFIX_LABELS = (1, 2)
_MIN_SUFFIX_URLS = 20
_SUFFIX_SALTS = 1024


class Rule(NamedTuple):
    """An allow/block rule for a lowercase host and its subdomains, matching `path` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees, the `block_rate` of each frequent host `suffix`, and the global block rate."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def label_by_host_words(
    urls: DataFrame, keywords: Sequence[str] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Label each `url` as `blocked` if any word in its host is in `keywords`.

    These are weak labels, for use when manually reviewed ones are unavailable.
    """
    host_words = F.split(_url_parts()[0], "[^a-z]+")
    return urls.select(
        "url", F.arrays_overlap(host_words, F.lit(list(keywords))).alias("blocked")
    )


def train_url_model(
    labelled_urls: DataFrame, max_urls: int = MAX_TRAINING_URLS
) -> UrlModel:
    """Train a model on `url` and the boolean label `blocked`, dropping rows where either is null.

    Suffix statistics use all remaining rows. Rare suffixes fall back to the global block rate to
    prevent target leakage. The trees are fitted on a hash-based sample of at most `max_urls`
    distinct rows. A model trained on empty input blocks nothing.
    """
    labelled_urls = labelled_urls.select(
        "url", F.col("blocked").cast("int"), *_url_parts()
    ).dropna()
    [block_rate] = labelled_urls.agg(F.coalesce(F.avg("blocked"), F.lit(0.0))).first()
    exploded_suffix = F.explode(
        F.array_distinct(F.array(*map(_suffix, _SUFFIX_LABELS)))
    )
    suffix_stats = materialize(
        labelled_urls.select(exploded_suffix.alias("suffix"), "blocked")
        .groupBy("suffix")
        .agg(F.count("*").alias("n_urls"), F.avg("blocked").alias("block_rate"))
        .filter(F.col("n_urls") >= _MIN_SUFFIX_URLS)
    )
    sample = materialize(stable_sample(labelled_urls, max_urls, "url", "blocked"))
    features_df, feature_names = _with_features(sample, suffix_stats, block_rate)
    rows = sorted(features_df.select(*feature_names, "blocked").collect())
    matrix = np.array(rows, np.float64).reshape(len(rows), len(feature_names) + 1)
    return UrlModel(
        fit_boosted_trees(feature_names, matrix[:, :-1], matrix[:, -1]),
        suffix_stats,
        block_rate,
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of `url`, the matching `rule`, a `block_score` and a `verdict`.

    The longest matching rule applies, with block taking precedence on ties. If no rule matches, a
    URL is blocked when its score exceeds `threshold`. A null URL or one without `://` has an empty
    host and path, and is classified by the model. Every URL is checked against all `rules`, so keep
    the list short.
    """
    df = prefix_input_columns(pages, or_empty("url").alias("url"), *_url_parts())
    df, _ = _with_features(df, model.suffixes, model.block_rate)
    df = df.withColumns({"best": _best_rule(rules), "score": model.trees.probability()})
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return restore_input_columns(
        df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best.rule"),
        verdict=F.coalesce("best.verdict", model_verdict),
        block_score=F.col("score"),
    )


def _url_parts() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(or_empty("url"), "://([^/?#]*)([^?#]*)", i) for i in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _suffix(n_labels: int) -> Column:
    return F.substring_index("host", ".", -n_labels)


def _best_rule(rules: Sequence[Rule]) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> tuple[DataFrame, list[str]]:
    def count_matches(column: str, pattern: str) -> Column:
        return F.regexp_count(column, F.lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / F.greatest(F.length(column), F.lit(1))

    features = {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", r"\."),
        "path_depth": count_matches("path", "/[^/]"),
        "host_hyphens": count_matches("host", "-"),
        "host_vowel_ratio": match_ratio("host", "[aeiou]"),
        "host_digit_ratio": match_ratio("host", "[0-9]"),
        "url_digit_ratio": match_ratio("url", "[0-9]"),
        "host_entropy": _entropy("host"),
        "url_entropy": _entropy("url"),
        "n_parameters": F.regexp_count(
            F.regexp_extract("url", r"^[^?#]*\?([^#]*)", 1), F.lit("[^&]+")
        ),
    }
    # Suffixes can be heavily skewed, so salt the join by URL when the lookup can't be broadcast.
    salt = F.pmod(F.xxhash64("url"), F.lit(_SUFFIX_SALTS)) * BLOCK_SIZE
    for n_labels in _SUFFIX_LABELS:
        join_key, count_col, rate_col = (
            f"{name}_{n_labels}" for name in suffix_stats.columns
        )
        keyed_df = df.withColumn(join_key, _suffix(n_labels))
        df = join_lookup(
            keyed_df,
            suffix_stats.toDF(join_key, count_col, rate_col),
            [join_key],
            salt,
            "left",
        )
        features[count_col] = F.coalesce(count_col, F.lit(0))
        features[rate_col] = F.coalesce(rate_col, F.lit(block_rate))
    return df.withColumns(features), list(features)


def _entropy(column: str) -> Column:
    """Compute the Shannon entropy of a string's characters, in bits."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        n_other_chars = F.length(F.replace(F.col(column), character))
        probability = 1 - F.try_divide(n_other_chars, F.length(column))
        return acc - F.coalesce(probability * F.log2(probability), F.lit(0.0))

    return F.aggregate(
        F.array_distinct(F.split(column, "")), F.lit(0.0), add_entropy_term
    )
