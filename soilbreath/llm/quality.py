"""Quality classification using an SVM with Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed n-grams. Each binary feature is scaled by its log-count
ratio between good and bad documents. A linear model with hinge loss is fitted to those vectors by
dual coordinate descent (Hsieh et al., 2008), and its margins are calibrated into probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soilbreath.llm.arrays import (
    SubstringHasher,
    Words,
    run_start_mask,
    combine_hashes,
    concatenated_ranges,
    iter_values,
    iter_chunks,
    sigmoid,
)
from soilbreath.llm.frames import (
    stable_sample,
    restore_input_columns,
    utf8,
    prefix_input_columns,
)
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.7
MAX_TRAINING_DOCS = 6000
_FEATURE_BITS = 20
_CALIBRATION_FOLDS = 3
_MAX_EPOCHS = 30
_TOLERANCE = 0.05
# Added to each text's word count so that one word in a very short text cannot get a high frequency.
_SHRINKAGE_WORDS = 10

# Character class of each byte: digit, uppercase letter or other letter. Symbols map to themselves.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count `ratios` and `weights`. Log odds are `slope * margin + prior`."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    prior: float = 0.0

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ _normalized_vector(self.ratios, features))

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        margins = np.fromiter(map(self.margin, ngram_features(texts)), np.float64)
        return sigmoid(self.slope * margins + self.prior)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the full text of at most `max_docs` documents, sampled by a hash of their ids.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Null ids and labels are ignored.
    A duplicate document counts once, with its majority label, and is dropped on a tie. Unless both
    classes are present, every text gets the same score: the smoothed fraction of good examples,
    or 1 if there are no examples, so that nothing is rejected without evidence.
    `cost` is the hinge loss penalty (the SVM's C parameter).
    """

    @F.arrow_udf("binary")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [indices.tobytes() for indices in ngram_features(iter_values(texts))],
            "binary",
        )

    majority_labels = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("share"))
        .filter("share <> 0.5")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(stable_sample(majority_labels, max_docs, "doc_id")), "doc_id")
        .select("doc_id", "share", features_udf(utf8("text")).alias("features"))
        .groupBy("doc_id", "share")
        .agg(F.min("features").alias("features"))
    )
    rows = sorted(examples.collect())
    features = [np.frombuffer(row.features, np.uint32) for row in rows]
    return fit(features, np.array([row.share > 0.5 for row in rows], bool), cost)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (probability of good quality) and `predicted` (1 if >= `threshold`, else 0).

    The score depends only on the full text and requires no shuffle. A null or empty text has no
    features, so it gets the prior: the fraction of good documents among the training examples.
    """

    @F.arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(iter_values(texts)))

    scored = docs.withColumn("score", score_udf(utf8("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_quality` predicts as good, unchanged."""
    scored = score_quality(prefix_input_columns(docs, "text"), model, threshold)
    return restore_input_columns(scored.filter("predicted = 1"))


def ngram_features(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """Yield each text's distinct hashed n-grams of up to two words and up to three word shapes.

    Word shapes let the model detect all-caps text, symbol noise and repetition in unseen words.
    Each coarse shape also gets one binary feature per percent of the text that it accounts for.
    """
    hasher = SubstringHasher()
    for chunk in iter_chunks(texts):
        words = Words.of(chunk)
        word_hashes = hasher(words.data, words.starts, words.ends)
        doc_prefixes = words.owners.astype(np.uint32) << _FEATURE_BITS
        shapes = _word_shapes(words, word_hashes)
        ngrams = [
            *_ngram_keys(word_hashes, doc_prefixes, 2),
            *_ngram_keys(shapes, doc_prefixes, 3),
        ]
        keys = np.concatenate([*ngrams, _shape_frequency_keys(shapes, words.owners)])
        keys.sort()
        keys = keys[run_start_mask(keys)]
        offsets = np.searchsorted(
            keys, np.arange(1, len(chunk), dtype=np.uint32) << _FEATURE_BITS
        )
        yield from np.split(keys & (2**_FEATURE_BITS - 1), offsets)


def fit(
    features: list[np.ndarray], labels: np.ndarray, cost: float = 1.0
) -> QualityModel:
    """Fit the SVM on all examples and calibrate it on out-of-fold margins."""
    odds = (labels.sum() + 0.5) / ((~labels).sum() + 0.5) if len(labels) else np.inf
    prior = float(np.log(odds))
    if labels.all() or not labels.any():
        zeros = np.zeros(2**_FEATURE_BITS, np.float32)
        return QualityModel(zeros, zeros, prior=prior)
    folds = np.empty(len(labels), int)
    folds[np.argsort(labels, kind="stable")] = (
        np.arange(len(labels)) % _CALIBRATION_FOLDS
    )
    margins = np.empty(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        train_idx, val_idx = np.flatnonzero(folds != fold), np.flatnonzero(
            folds == fold
        )
        fold_model = _fit_svm([features[i] for i in train_idx], labels[train_idx], cost)
        margins[val_idx] = [fold_model.margin(features[i]) for i in val_idx]
    slope = _fit_platt_slope(margins, labels, prior)
    return replace(_fit_svm(features, labels, cost), slope=slope, prior=prior)


def _word_shapes(words: Words, word_hashes: np.ndarray) -> np.ndarray:
    """Encode each word's first and last two byte classes and whether it repeats the prior word."""
    shapes = (~run_start_mask(word_hashes) & ~run_start_mask(words.owners)).astype(
        np.uint64
    )
    for positions in (words.starts, words.starts + 1, words.ends - 2, words.ends - 1):
        shapes = shapes << np.uint64(8) | _BYTE_CLASSES[words.data[positions]]
    return shapes


def _ngram_keys(
    tokens: np.ndarray, doc_prefixes: np.ndarray, max_order: int
) -> Iterator[np.ndarray]:
    hashes = np.full(len(tokens) + 1, max_order, np.uint64)
    for offset in range(max_order):
        hashes = combine_hashes(hashes[:-1], tokens[offset:])
        keys = doc_prefixes[offset:] | (hashes >> np.uint64(64 - _FEATURE_BITS)).astype(
            np.uint32
        )
        yield keys[doc_prefixes[offset:] == doc_prefixes[: len(keys)]]


def _shape_frequency_keys(shapes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    is_repeat = shapes >> 32
    is_uppercase = (shapes >> 16 & 0xFF) == ord("A")
    coarse_shapes = ((is_repeat * 2 + is_uppercase) << 8 | shapes & 0xFF).astype(
        np.int64
    )
    base_keys, counts = np.unique(
        doc_indices << _FEATURE_BITS | coarse_shapes << 7, return_counts=True
    )
    percents = (
        100
        * counts
        // (np.bincount(doc_indices)[base_keys >> _FEATURE_BITS] + _SHRINKAGE_WORDS)
    )
    return concatenated_ranges(base_keys, percents).astype(np.uint32)


def _normalized_vector(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the L2-normalized feature vector, so margins are comparable across text lengths."""
    values = ratios[features]
    return values / (np.linalg.norm(values) or 1.0)


def _log_count_ratios(features: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's relative document frequency, good to bad.

    Both frequencies get the same smoothing, so that an unseen feature has a log ratio of 0.
    """
    counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for indices, label in zip(features, labels):
        counts[int(label)][indices] += 1
    class_sizes = np.maximum(np.bincount(labels, minlength=2), 1).astype(np.float32)
    frequencies = counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(frequencies[1] / frequencies[0])


def _fit_svm(
    features: list[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent, updating the weights with each multiplier."""
    ratios = _log_count_ratios(features, labels)
    vectors = [_normalized_vector(ratios, indices) for indices in features]
    signs = np.where(labels, 1.0, -1.0).tolist()
    weights = np.zeros_like(ratios)
    multipliers = [0.0] * len(features)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(features)).tolist():
            gradient = signs[i] * float(weights[features[i]] @ vectors[i]) - 1
            # The vectors have unit length, so the gradient is also the Newton step.
            step = min(max(multipliers[i] - gradient, 0.0), cost) - multipliers[i]
            if step:
                multipliers[i] += step
                weights[features[i]] += step * signs[i] * vectors[i]
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE * cost:
            break
    return QualityModel(ratios, weights)


def _fit_platt_slope(margins: np.ndarray, labels: np.ndarray, prior: float) -> float:
    """Fit the Platt scaling slope with the intercept fixed at `prior`.

    Soft targets keep the slope finite when the classes are separable.
    """
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))

    def log_loss(slope: float) -> float:
        log_odds = slope * margins + prior
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    return float(min(np.geomspace(0.01, 100, 200), key=log_loss))
