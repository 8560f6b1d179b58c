"""Classify text as clean or junk with a linear model trained by weak supervision.

Ten overlapping labelling functions each vote clean or junk, or abstain. Vote patterns are counted
over the whole corpus, and expectation-maximisation (Dawid and Skene, 1979) estimates each
function's per-class accuracy from their agreement. The resulting posteriors are soft labels for a
logistic regression on hashed features, which also learns features correlated with the votes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from orderhouse.llm.batches import (
    add_columns,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    sanitize_text,
)
from orderhouse.llm.logistic import fit_logistic, sigmoid
from orderhouse.llm.stop_words import STOP_WORDS
from orderhouse.llm.words import TokenizedTexts, mix64, hash_spans


class LabellingFunction(NamedTuple):
    """Voting rule for a signal in [0, 1]. Abstains between its thresholds and on short texts."""

    signal: str
    clean_up_to: float
    junk_from: float
    min_words: int


LABELLING_FUNCTIONS = (
    LabellingFunction("words_with_symbols", 0.10, 0.30, 6),
    LabellingFunction("words_without_letters", 0.20, 0.40, 10),
    LabellingFunction("shouted_words", 0.20, 0.50, 6),
    LabellingFunction("exclaimed_words", 0.10, 0.35, 6),
    LabellingFunction("odd_words", 0.25, 0.42, 10),
    LabellingFunction("stuttered_words", 0.10, 0.35, 6),
    LabellingFunction("repeated_phrases", 0.30, 0.60, 15),
    LabellingFunction("small_vocabulary", 0.16, 0.28, 15),
    LabellingFunction("missing_stop_words", 0.88, 0.96, 25),
    LabellingFunction("missing_sentence_ends", 0.975, 0.997, 60),
)

_JUNK, _ABSTAIN, _CLEAN = 0, 1, 2
_VOTE_PLACE_VALUES = 3 ** np.arange(len(LABELLING_FUNCTIONS))
_EM_ITERATIONS = 200
# Prior pseudo-counts for each labelling function, as (correct, incorrect). They identify the
# clean class and prevent a corpus without junk from being split into two classes anyway.
_PRIOR_ON_CLEAN = (19.8, 0.2)
_PRIOR_ON_JUNK = (2.0, 2.0)
_SIGNAL_THRESHOLDS = np.arange(1, 20) / 20
_L2_PENALTY = 0.5
_STOP_WORD_BUCKETS = 1 << 22

# A word's shape is the bitwise OR of its bytes' character classes.
_LOWER, _UPPER, _FOREIGN, _DIGIT, _SYMBOL, _EXCLAIM, _STOP, _PAUSE = (
    1 << bit for bit in range(8)
)


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    checks = {
        _FOREIGN: byte >= 0x80,
        _LOWER: character.islower(),
        _UPPER: character.isupper(),
        _DIGIT: character.isdigit(),
        _EXCLAIM: character == "!",
        _STOP: character in ".?",
        _PAUSE: character in ",;:-'\"()",
        _SYMBOL: not character.isspace(),
    }
    return next((byte_class for byte_class, matches in checks.items() if matches), 0)


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


@dataclass(frozen=True)
class LabelModel:
    """The clean class prior and each labelling function's per-class accuracy."""

    clean_share: float
    accuracy_on_clean: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to vote patterns (0 junk, 1 abstain, 2 clean) and their counts."""
        clean_votes = votes == _CLEAN
        junk_votes = votes == _JUNK
        clean_probs = np.where(junk_votes.sum(axis=1) >= 2, 0.1, 1.0)
        for _ in range(_EM_ITERATIONS):
            clean_counts = counts * clean_probs
            junk_counts = counts * (1 - clean_probs)
            clean_accuracy = _smoothed_accuracy(
                clean_counts @ clean_votes, clean_counts @ junk_votes, _PRIOR_ON_CLEAN
            )
            junk_accuracy = _smoothed_accuracy(
                junk_counts @ junk_votes, junk_counts @ clean_votes, _PRIOR_ON_JUNK
            )
            clean_share = _smoothed_accuracy(
                clean_counts.sum(), junk_counts.sum(), (1.0, 1.0)
            )
            model = cls(
                clean_share,
                clean_accuracy,
                np.maximum(junk_accuracy, 1 - clean_accuracy),
            )
            clean_probs = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is clean, given its votes."""
        clean_log_ratio = np.log(self.accuracy_on_clean / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_clean))
        prior_log_odds = np.log(self.clean_share / (1 - self.clean_share))
        return sigmoid(
            prior_log_odds
            + (votes == _CLEAN) @ clean_log_ratio
            - (votes == _JUNK) @ junk_log_ratio
        )


@dataclass(frozen=True)
class QualityModel:
    """A label model and the hashed-feature weights trained on its soft labels."""

    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    sample_size: int = 8000,
    dimensions: int = 1024,
) -> QualityModel:
    """Fit a quality model on unlabelled texts.

    The label model uses the votes on every non-blank text. The scorer is fitted on at most
    ``sample_size`` of those texts, sampled by hash, with ``dimensions`` features of 4 bytes each.
    Duplicate rows each contribute to the vote counts. If the training data has no words, every
    non-blank text will score 0.5.
    """
    texts = docs.select(sanitize_text(text_col).alias("text")).filter(
        r"text RLIKE '[^\\x09-\\x0D ]'"
    )
    encoded_votes = map_batches(
        texts,
        lambda batch: [_TextFeatures(batch).votes @ _VOTE_PLACE_VALUES],
        "votes int",
    )
    patterns, counts = (
        np.array(sorted(encoded_votes.groupBy("votes").count().collect()))
        .reshape(-1, 2)
        .T
    )
    label_model = LabelModel.fit(patterns[:, None] // _VOTE_PLACE_VALUES % 3, counts)

    def build_examples(batch: pa.Array) -> list:
        text_features = _TextFeatures(batch)
        packed = text_features.features(dimensions).view(np.uint8)
        offsets = np.arange(len(batch) + 1) * packed.shape[1]
        return [
            to_binary_array(offsets, packed.ravel()),
            label_model.posterior(text_features.votes),
        ]

    # Duplicate texts share a hash, so they are sampled together and then deduplicated.
    is_sampled = pmod(xxhash64("text"), lit(max(int(counts.sum()), 1))) < sample_size
    sample = map_batches(
        texts.filter(is_sampled), build_examples, "features binary, label double"
    )
    sample = sample.distinct().limit(sample_size).toArrow().sort_by("features")
    features = to_bytes_and_offsets(sample["features"].combine_chunks())[0].view(
        np.float32
    )
    targets = sample["label"].to_numpy()
    return QualityModel(
        label_model,
        fit_logistic(features.reshape(-1, dimensions), targets, _L2_PENALTY),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``quality_score``, ``weak_label`` (based only on the votes) and a ``keep`` flag.

    Both scores are probabilities that the text is clean; ``keep`` is ``quality_score >= 0.5``. Null
    or blank texts score 0, and texts are never truncated. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Existing columns with those names
    are replaced; others pass through.
    """

    def score_batch(texts: pa.Array) -> list:
        text_features = _TextFeatures(texts)
        has_words = text_features.words.counts > 0
        scores = (
            sigmoid(text_features.features(len(model.weights)) @ model.weights)
            * has_words
        )
        return [
            scores,
            model.labels.posterior(text_features.votes) * has_words,
            scores >= 0.5,
        ]

    score_schema = "quality_score double, weak_label double, keep boolean"
    return add_columns(docs, [sanitize_text(text_col)], score_batch, score_schema)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``keep``, with their original columns."""
    scored = score_quality(
        docs.select(struct("*").alias("row")), model, f"row.{text_col}"
    )
    return scored.filter("keep").select("row.*")


class _TextFeatures:
    """Features of a batch of texts, used by the labelling functions and the scorer."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = TokenizedTexts.between_spaces(texts)
        byte_classes = np.frombuffer(words.raw.translate(_BYTE_CLASSES), np.uint8)
        shapes = np.bitwise_or.reduceat(byte_classes, words.starts)
        self._shapes = self._shares_by(shapes, 256)

    @cached_property
    def signals(self) -> np.ndarray:
        """Signal matrix with one column per labelling function; NaN where it does not apply."""
        words, shapes = self.words, np.arange(256)
        letter_flags = shapes & (_LOWER | _UPPER | _FOREIGN)
        has_symbol = shapes & _SYMBOL > 0
        has_no_letters = letter_flags == 0
        is_uppercase = shapes & (_LOWER | _UPPER) == _UPPER
        # Stop words and sentence terminators are only defined for Latin-script languages.
        latin_mask = np.where(
            self._shapes @ (letter_flags == _FOREIGN) < 0.3, 1, np.nan
        )
        repeat_starts = words.windows(2)
        trigram_starts = words.windows(3)
        repeat_starts = repeat_starts[
            words.hashes[repeat_starts] == words.hashes[repeat_starts + 1]
        ]
        distinct_trigrams = self._distinct(
            hash_spans(words.hashes, trigram_starts, 3), trigram_starts
        )
        distinct_words = self._distinct(words.hashes, slice(None))
        is_stop_word = _build_stop_word_table()[
            _hashes_to_buckets(words.hashes, _STOP_WORD_BUCKETS)
        ]
        values = {
            "words_with_symbols": self._shapes @ has_symbol,
            "words_without_letters": self._shapes @ has_no_letters,
            "shouted_words": self._shapes @ is_uppercase,
            "exclaimed_words": self._shapes @ (shapes & _EXCLAIM > 0),
            "odd_words": self._shapes @ (has_symbol | has_no_letters | is_uppercase),
            "stuttered_words": self._share_of(repeat_starts),
            "repeated_phrases": 1 - distinct_trigrams / np.maximum(words.counts - 2, 1),
            "small_vocabulary": 1
            - np.log1p(distinct_words) / np.log1p(words.counts.clip(1)),
            "missing_stop_words": latin_mask - self._share_of(is_stop_word),
            "missing_sentence_ends": latin_mask
            - self._shapes @ (shapes & (_STOP | _EXCLAIM) > 0),
        }
        return np.column_stack(
            [
                np.where(words.counts >= lf.min_words, values[lf.signal], np.nan)
                for lf in LABELLING_FUNCTIONS
            ]
        )

    @cached_property
    def votes(self) -> np.ndarray:
        _, clean_thresholds, junk_thresholds, _ = zip(*LABELLING_FUNCTIONS)
        conditions = [self.signals <= clean_thresholds, self.signals >= junk_thresholds]
        return np.select(conditions, [_CLEAN, _JUNK], _ABSTAIN)

    def features(self, dimensions: int) -> np.ndarray:
        """Hash words, word shapes, thresholded signals and a bias term into feature vectors."""
        features = np.sqrt(
            self._shares_by(
                _hashes_to_buckets(self.words.hashes, dimensions), dimensions
            )
        )
        indicators = (self.signals[:, :, None] > _SIGNAL_THRESHOLDS).reshape(
            len(features), -1
        )
        engineered = np.hstack(
            [np.sqrt(self._shapes), indicators / 2, np.ones((len(features), 1))]
        )
        buckets = _hashes_to_buckets(mix64(np.arange(engineered.shape[1])), dimensions)
        rows, columns = np.nonzero(engineered)
        np.add.at(
            features.ravel(),
            rows * dimensions + buckets[columns],
            engineered[rows, columns],
        )
        return features.astype(np.float32)

    def _shares_by(self, categories: np.ndarray, num_categories: int) -> np.ndarray:
        """Return the fraction of each text's words in each category."""
        words = self.words
        totals = np.bincount(
            words.owners * num_categories + categories,
            minlength=len(words.counts) * num_categories,
        )
        return totals.reshape(-1, num_categories) / np.maximum(words.counts, 1)[:, None]

    def _share_of(self, selection: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            self.words.owners[selection], minlength=len(self.words.counts)
        )
        return totals / np.maximum(self.words.counts, 1)

    def _distinct(
        self, hashes: np.ndarray, positions: np.ndarray | slice
    ) -> np.ndarray:
        keys = np.sort(
            self.words.owners[positions] << 44 | (hashes >> 20).view(np.int64)
        )
        unique_keys = keys[np.diff(keys, prepend=-1) > 0]
        return np.bincount(unique_keys >> 44, minlength=len(self.words.counts))


def _hashes_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return (hashes >> 33).view(np.int64) * num_buckets >> 31


@cache
def _build_stop_word_table() -> np.ndarray:
    """Build a hashed lookup table of stop words and their capitalised and punctuated variants."""
    case_variants = [*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]
    variants = pa.array(
        [word + suffix for word in case_variants for suffix in ("", ",", ".")]
    )
    table = np.zeros(_STOP_WORD_BUCKETS, bool)
    table[
        _hashes_to_buckets(TokenizedTexts.between_spaces(variants).hashes, len(table))
    ] = True
    return table


def _smoothed_accuracy(
    correct: np.ndarray, incorrect: np.ndarray, prior: tuple[float, float]
) -> np.ndarray:
    return (correct + prior[0]) / (correct + incorrect + sum(prior))
