"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of a text or a language. Each text is assigned
the language whose profile has the smallest out-of-place distance to its own.
"""

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soilbreath.llm.arrays import (
    run_start_mask,
    iter_values,
    iter_chunks,
    lengths_to_offsets,
)
from soilbreath.llm.frames import restore_input_columns, utf8, prefix_input_columns
from soilbreath.scale.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
PROFILE_SIZE = 400
MAX_ORDER = 3
_WORD_SEPARATOR = ord(" ")
_GRAM_BITS = 32
_GRAM_MASK = 2**_GRAM_BITS - 1
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_PENDING_GRAMS = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram frequency ranks for each language.

    `ranks[i, j]` is the rank of `grams[i]` in `languages[j]`, or `size` if it is unranked. `grams`
    holds sorted n-gram hashes and ends with an unranked sentinel larger than any valid hash.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    max_order: int


def train_language_profiles(
    docs: DataFrame, size: int = PROFILE_SIZE, max_order: int = MAX_ORDER
) -> LanguageProfiles:
    """Train profiles on n-grams of up to `max_order` characters in `text`, skipping null `lang`.

    Counts are pre-aggregated within tasks before the shuffle, and the top `size` rows per language
    are collected to the driver. Ties are broken by n-gram hash. Input rows are not deduplicated.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _NgramCounter(max_order)
        for batch in batches:
            rows_by_language = defaultdict(list)
            for row, language in enumerate(batch["lang"].to_pylist()):
                rows_by_language[language].append(row)
            for language, rows in rows_by_language.items():
                for grams, counts in counter.totals(batch["text"].take(rows)):
                    labels = pa.repeat(language, len(grams))
                    yield pa.record_batch(
                        {"lang": labels, "gram": grams, "count": counts}
                    )

    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top_ngrams = (
        docs.filter(F.col("lang").isNotNull())
        .select("lang", utf8("text").alias("text"))
        .mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", F.row_number().over(frequency_window).alias("place"))
        .filter(F.col("place") <= size)
        .collect()
    )
    languages = sorted({row.lang for row in top_ngrams})
    grams = np.unique([row.gram for row in top_ngrams] + [_GRAM_MASK + 1])
    ranks = np.full((len(grams), len(languages)), size, np.int32)
    for language, gram, rank in top_ngrams:
        ranks[np.searchsorted(grams, gram), languages.index(language)] = rank - 1
    return LanguageProfiles(languages, grams, ranks, size, max_order)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred` and a `score` from 0 (no n-grams in common) to 1 (all ranks match).

    Each text is classified as a whole. Null texts and texts without letters get `und` with score
    0, as do all texts if `profiles` has no languages. Ties are broken by language name.
    """

    @F.arrow_udf("language string, score double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _NgramCounter(profiles.max_order)
        for texts in batches:
            predictions = [
                prediction
                for chunk in iter_chunks(iter_values(texts))
                for prediction in _nearest_languages(
                    counter.count(chunk), len(chunk), profiles
                )
            ]
            yield pa.array(
                predictions, pa.struct({"language": pa.string(), "score": pa.float64()})
            )

    scored_df = prefix_input_columns(
        docs, predict_language(utf8("text")).alias("guess")
    )
    return restore_input_columns(
        scored_df, lang_pred=F.col("guess.language"), score=F.col("guess.score")
    )


class _NgramCounter:
    """Counts n-grams of lowercased letters and combining marks. Other characters separate words."""

    def __init__(self, max_order: int):
        self._max_order = max_order
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def count(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return arrays of text indices, n-gram hashes and counts, sorted by index and hash."""
        decoded = (text.decode(errors="replace") for text in texts)
        padded = [
            f" {text} " if any(map(str.isalpha, text)) else "" for text in decoded
        ]
        symbols = self._fold(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        text_keys = np.repeat(
            np.arange(len(texts)) << _GRAM_BITS, [len(text) for text in padded]
        )
        keys = np.concatenate(
            [
                (text_keys[: len(grams)] | grams)[valid]
                for grams, valid in self._grams(symbols)
            ]
        )
        keys.sort()
        run_starts = np.flatnonzero(run_start_mask(keys))
        distinct = keys[run_starts]
        return (
            distinct >> _GRAM_BITS,
            distinct & _GRAM_MASK,
            np.diff(run_starts, append=len(keys)),
        )

    def totals(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield n-grams and their partial counts across all texts, in batches of bounded size."""
        pending = []
        for chunk in iter_chunks(iter_values(texts)):
            pending.append(self.count(chunk)[1:])
            if sum(len(grams) for grams, _ in pending) > _MAX_PENDING_GRAMS:
                yield _merge_counts(pending)
                pending = []
        if pending:
            yield _merge_counts(pending)

    def _grams(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield hashes for each order, with a mask of the n-grams within one space-padded word."""
        is_letter = symbols != _WORD_SEPARATOR
        grams = symbols * _GRAM_MULTIPLIER
        yield grams, is_letter
        in_word = np.ones(len(symbols), bool)
        for offset in range(1, self._max_order):
            grams = ((grams ^ (grams >> 15))[:-1] + symbols[offset:]) * _GRAM_MULTIPLIER
            yield grams, (
                (is_letter[:-1] | is_letter[1:])
                if offset == 1
                else in_word[: len(grams)]
            )
            in_word = in_word[: len(grams)] & is_letter[offset:]

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        symbols = self._folded.take(code_points)
        if symbols.all():
            return symbols
        for code_point in np.unique(code_points[symbols == 0]).tolist():
            character = chr(code_point)
            is_letter = unicodedata.category(character)[0] in "LM"
            self._folded[code_point] = (
                ord(character.lower()[0]) if is_letter else _WORD_SEPARATOR
            )
        return self._folded.take(code_points)


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    grams, counts = (np.concatenate(parts) for parts in zip(*partials))
    encoded = pa.array(grams).dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
    return encoded.dictionary.to_numpy(), totals


def _nearest_languages(
    gram_counts: tuple[np.ndarray, np.ndarray, np.ndarray],
    n_texts: int,
    profiles: LanguageProfiles,
) -> Iterator[tuple[str, float]]:
    text_indices, grams, counts = gram_counts
    rows = np.searchsorted(profiles.grams, grams)
    rows[profiles.grams[rows] != grams] = -1
    offsets = lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)).tolist()
    for start, end in zip(offsets, offsets[1:]):
        if start == end or not profiles.languages:
            yield UNDETERMINED, 0.0
            continue
        most_frequent = np.argsort(-counts[start:end], kind="stable")[: profiles.size]
        lang_ranks = profiles.ranks[rows[start:end][most_frequent]].T
        rank_diffs = np.abs(lang_ranks - np.arange(len(most_frequent)))
        distances = np.where(
            lang_ranks < profiles.size, rank_diffs, profiles.size
        ).mean(axis=1)
        yield profiles.languages[
            distances.argmin()
        ], 1 - distances.min() / profiles.size
