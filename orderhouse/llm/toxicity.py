"""Score text toxicity using a lexicon with fuzzy matching and context-aware weighting.

The lexicon starts from a few seed terms and learns the rest from labelled texts, in any language.
Each distinct word in a text is matched within an edit distance of one or two. A match is
down-weighted if it is quoted or reported speech, and up-weighted if it targets the reader. A small
logistic regression converts the matches in a text into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)

from orderhouse.llm.batches import (
    add_columns,
    to_binary_array,
    to_bytes_and_offsets,
    map_batches,
    sanitize_text,
)
from orderhouse.llm.joins import ScratchTables, sparse_join
from orderhouse.llm.lexicon import MAX_TERM_LENGTH, MAX_EDITS, TermTrie
from orderhouse.llm.logistic import fit_logistic, sigmoid
from orderhouse.llm.words import TokenizedTexts

# Common English insults, treated as abusive unless the labels show otherwise.
SEED_TERMS = tuple(
    "asshole bastard cretin dimwit dumbass halfwit idiot imbecile jackass moron scumbag".split()
)

# Symbols allowed inside a word, and the mapping from leetspeak characters to letters.
_INNER_SYMBOLS = b"@$!*"
_LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
# Minimum word lengths for matching at edit distance one and two, respectively.
_EDIT_LENGTHS = (4, 7)
_BATCH_BYTES = 3 << 20

# Priors: the probability that a text containing an abusive term is toxic, the fraction of the
# vocabulary that is abusive, and the log odds that a seed term is abusive.
_P_TOXIC_GIVEN_TERM = 0.95
_EXPECTED_TERMS, _LEAST_VOCABULARY = 300, 75_000
_SEED_LOG_ODDS = 4.0
_MIN_LOG_ODDS = -2.0
_MAX_TERMS_PER_TEXT = 4

# Prior weights, in order: intercept; first, second and further exact matches; matches at edit
# distance one and two; text length.
_PRIOR_WEIGHTS = np.array([-3.5, 4.5, 3.0, 1.0, 3.0, 1.5, -0.5])
_EXACT_HITS = slice(1, 4)
_MAX_FUZZY_HITS = 3
# The training data may contain no obfuscated spellings, so assume that these fractions of the
# toxic texts use them, keyed by edit distance.
_MISSPELLED_SHARES = {1: 0.1, 2: 0.05}

_CONTEXT_BYTES = 100
_TARGETED_SCORE = 2.0
_QUOTE = '(?:"|“|”|„|«|»)'.encode()
_OPENED_QUOTE = re.compile(rb"(?:^|[\s:(])%s(?:(?!%s)[^\n])*\Z" % (_QUOTE, _QUOTE))
_CLOSED_QUOTE = re.compile(rb"[^\n]*?%s" % _QUOTE)
# Verbs and nouns that report or mention speech, and words that address the reader.
_REPORTED_SPEECH = re.compile(
    r"\b(?:said|says|wrote|called|calling|quoted|word|term|slur|insult|sagte|nannte|wort"
    r"|disait|mot|dijo|palabra)\b[^.!?\n]{0,30}\Z".encode()
)
_SECOND_PERSON = r"\b(?:you|your|yourself|bist|dich|vous|eres|usted)\b".encode()
_SECOND_PERSON_BEFORE = re.compile(_SECOND_PERSON + rb"[^.!?\n]{0,25}\Z")
_SECOND_PERSON_AFTER = re.compile(rb"[^.!?\n]{0,12}" + _SECOND_PERSON)


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms``, their ``strengths`` (0 to 1), and a ``harmless`` word allowlist."""

    terms: list[str]
    strengths: np.ndarray
    harmless: frozenset[str] = frozenset()

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching term index (-1 if none) and edit distance for each word.

        Fuzzy matches must share the term's first letter, to limit false positives on common words.
        """
        lengths = pc.utf8_length(words).to_numpy()
        eligible = np.flatnonzero(lengths <= self._trie.longest_match)
        queries = words.take(eligible).to_numpy(zero_copy_only=False)
        max_edits = np.searchsorted(_EDIT_LENGTHS, lengths[eligible], "right")
        term_ids = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        term_ids[eligible], edits[eligible] = self._trie.closest(
            queries, max_edits, fixed_letters=1
        )
        matched = np.flatnonzero(term_ids[eligible] >= 0)
        term_ids[eligible[[i for i in matched if queries[i] in self.harmless]]] = -1
        return term_ids, edits

    def evidence(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Return the feature vector and high-confidence matched terms for each text."""
        tokens, vocabulary, word_ids = _vocabulary(texts)
        term_ids, edits = self.look_up(vocabulary)
        max_scores: dict[tuple[int, int], float] = {}
        for token_idx in np.flatnonzero(term_ids[word_ids] >= 0).tolist():
            key = (tokens.owners[token_idx], word_ids[token_idx])
            max_scores[key] = max(
                max_scores.get(key, 0.0), _score_context(tokens, token_idx)
            )

        length_norm = 1 + tokens.counts / 1000
        match_scores = np.zeros((len(texts), MAX_EDITS + 1))
        is_targeted = np.zeros(len(texts), bool)
        matched_terms = [set() for _ in range(len(texts))]
        for (text_idx, word_id), context_score in max_scores.items():
            # Longer texts have more accidental fuzzy matches, so normalize by length. A match that
            # targets the reader is also supported by its context and keeps its full weight.
            divisor = (
                length_norm[text_idx]
                if edits[word_id] and context_score < _TARGETED_SCORE
                else 1.0
            )
            match_scores[text_idx, edits[word_id]] += (
                context_score * self.strengths[term_ids[word_id]] / divisor
            )
            if self.strengths[term_ids[word_id]] >= 0.5:
                matched_terms[text_idx].add(self.terms[term_ids[word_id]])
                is_targeted[text_idx] |= context_score >= _TARGETED_SCORE
        exact = np.clip(match_scores[:, :1] - (0, 1, 2), 0, (1, 1, 2))
        fuzzy = np.minimum(match_scores[:, 1:], _MAX_FUZZY_HITS)
        # Text length must not lower the score when a high-confidence term targets the reader.
        columns = [
            np.ones(len(texts)),
            exact,
            fuzzy,
            np.where(is_targeted, 0.0, np.log(length_norm)),
        ]
        return np.column_stack(columns), [sorted(terms) for terms in matched_terms]

    @cached_property
    def _trie(self) -> TermTrie:
        return TermTrie(self.terms)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression weights for its features."""

    lexicon: Lexicon
    weights: np.ndarray


def get_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_labels: int = 1_000_000
) -> DataFrame:
    """Join each labelled document's ``text`` to its ``toxic`` label on ``doc_id``.

    At most ``max_labels`` labels are used, sampled by lowest ID hash. This keeps them small enough
    to broadcast for any corpus size and avoids shuffling the texts.
    """
    valid_labels = labels.select(col("doc_id").cast("long"), "toxic").dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "toxic").limit(max_labels)
    return docs.select(col("doc_id").cast("long"), "text").join(
        broadcast(sampled_labels), "doc_id"
    )


def fit_toxicity_model(
    examples: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    seed_terms: Iterable[str] = SEED_TERMS,
    most_harmless: int = 200_000,
) -> ToxicityModel:
    """Learn a lexicon and its weights from all texts labelled 0 or 1.

    The model contains every term supported by the labels (the seeds plus at most four per toxic
    text) and an allowlist of the ``most_harmless`` most frequent similar words. Only these words
    are collected to the driver. To generalize to unseen texts, the weights are fitted on a
    one-third holdout set using a lexicon learned from the remaining texts.

    Rows with a null label are ignored, null texts are treated as empty, and rows are deduplicated.
    With no examples, the model falls back to the seed terms and prior weights.
    """
    label = col(label_col).cast("boolean").alias("toxic")
    examples = examples.select(sanitize_text(text_col).alias("text"), label).dropna()
    with ScratchTables(examples.sparkSession) as steps:
        fit_lexicon = partial(_learn_lexicon, steps, list(seed_terms), most_harmless)
        examples = examples.distinct().withColumn(
            "text_id", monotonically_increasing_id()
        )
        examples = steps.keep(examples)
        is_held_back = pmod(xxhash64("text"), lit(3)) == 0
        counts = steps.keep(
            map_batches(
                examples.select("text", "toxic", is_held_back),
                _count_words,
                "word string, toxic long, clean long, toxic_held long, clean_held long",
                _BATCH_BYTES,
            )
            .groupBy("word")
            .sum()
            .toDF("word", "toxic", "clean", "toxic_held", "clean_held")
        )
        train_lexicon = fit_lexicon(
            counts.select("word", "toxic", "clean"), examples.filter(~is_held_back)
        )
        weights = _fit_weights(
            train_lexicon, examples.filter(is_held_back).select("text", "toxic")
        )
        counts = counts.selectExpr(
            "word", "toxic + toxic_held toxic", "clean + clean_held clean"
        )
        return ToxicityModel(fit_lexicon(counts, examples), weights)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability, based only on the text, and the matched ``terms``.

    Null or empty texts are scored as having no matches, and long texts are never truncated. A word
    equally close to two terms matches the stronger one. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output. Other columns pass through unless
    an added column overwrites them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        features, terms = broadcast_model.value.lexicon.evidence(texts)
        return [sigmoid(features @ broadcast_model.value.weights), terms]

    output_schema = "toxicity double, terms array<string>"
    return add_columns(
        docs,
        [sanitize_text(text_col)],
        score_batch,
        output_schema,
        batch_bytes=_BATCH_BYTES,
    )


def _vocabulary(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokenized texts, their normalized vocabulary, and each token's index in it."""
    tokens = TokenizedTexts.normalized(texts, _INNER_SYMBOLS)
    data, offsets = to_bytes_and_offsets(tokens.strings())
    normalized = np.frombuffer(data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8)
    encoded = to_binary_array(offsets, normalized).view(pa.string()).dictionary_encode()
    return tokens, encoded.dictionary, encoded.indices.to_numpy()


def _get_distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the text and word indices of each distinct (text, word) pair."""
    tokens, vocabulary, word_ids = _vocabulary(texts)
    pairs = np.sort(tokens.owners << 32 | word_ids)
    return vocabulary, *np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 1 << 32)


def _score_context(tokens: TokenizedTexts, token_idx: int) -> float:
    """Return the weight of a matched token based on its surrounding text."""
    start = tokens.starts[token_idx]
    stop = tokens.stops[token_idx]
    text_idx = tokens.owners[token_idx]
    before = tokens.raw[
        max(start - _CONTEXT_BYTES, tokens.text_starts[text_idx]) : start
    ]
    after = tokens.raw[
        stop : min(stop + _CONTEXT_BYTES, tokens.text_starts[text_idx + 1])
    ]
    is_reported = _REPORTED_SPEECH.search(before)
    if _CLOSED_QUOTE.match(after) and _OPENED_QUOTE.search(before):
        return 0.1 if is_reported else 0.25
    if is_reported:
        return 0.5
    return (
        _TARGETED_SCORE
        if _SECOND_PERSON_BEFORE.search(before) or _SECOND_PERSON_AFTER.match(after)
        else 1.0
    )


def _count_words(texts: pa.Array, is_toxic: pa.Array, is_held_back: pa.Array) -> list:
    """Count the toxic and clean texts containing each word, with separate holdout counts."""
    vocabulary, text_indices, word_ids = _get_distinct_words(texts)
    group_ids = ~is_toxic.to_numpy(False) + 2 * is_held_back.to_numpy(False)
    counts = np.bincount(
        4 * word_ids + group_ids[text_indices], minlength=4 * len(vocabulary)
    )
    return [vocabulary, *counts.reshape(-1, 4).T]


def _learn_lexicon(
    steps: ScratchTables,
    seeds: list[str],
    most_harmless: int,
    counts: DataFrame,
    examples: DataFrame,
) -> Lexicon:
    """Select the words that are overrepresented in toxic texts and best explain their labels.

    Every rare word in a heavily duplicated toxic text is overrepresented. To filter these out, a
    term must also rank among the top candidates in at least half of the toxic texts containing it.
    """
    word_odds = counts.withColumn("odds", _log_odds(counts, seeds))
    is_candidate = expr(
        f"odds >= {_MIN_LOG_ODDS} AND length(word) <= {MAX_TERM_LENGTH}"
    )
    candidates = steps.keep(
        word_odds.filter(is_candidate).select("word", "toxic", "odds")
    )
    supported_terms = _count_top_candidates(
        candidates, examples.filter("toxic")
    ).filter("2 * credits >= toxic")
    scored_seeds = word_odds.filter(col("word").isin(seeds)).select("word", "odds")
    scored_terms = supported_terms.select("word", "odds").union(scored_seeds)
    log_odds = dict.fromkeys(seeds, _SEED_LOG_ODDS) | dict(scored_terms.collect())
    terms = sorted(
        (w for w in log_odds if log_odds[w] >= _MIN_LOG_ODDS),
        key=lambda w: (-log_odds[w], w),
    )
    lexicon = Lexicon(terms, sigmoid(np.array([log_odds[term] for term in terms])))

    def flag_fuzzy_matches(words: pa.Array) -> list:
        term_ids, edits = lexicon.look_up(words)
        return [(term_ids >= 0) & (edits > 0)]

    clean_words = counts.filter("clean > toxic")
    fuzzy_matches = add_columns(
        clean_words, [col("word")], flag_fuzzy_matches, "is_close boolean"
    ).filter("is_close")
    allowlist = fuzzy_matches.orderBy(desc("clean"), "word").limit(most_harmless)
    return replace(lexicon, harmless=frozenset(allowlist.toArrow()["word"].to_pylist()))


def _log_odds(counts: DataFrame, seeds: list[str]) -> Column:
    """Return the log odds that a word is abusive, given the labels of the texts containing it.

    A larger vocabulary has more chance associations with toxic texts, so it needs more evidence.
    """
    totals = counts.agg(F.sum("toxic"), F.sum("clean"), count("*")).first()
    toxic_count, clean_count, vocab_size = (total or 0 for total in totals)
    prior_log_odds = math.log(_EXPECTED_TERMS / max(vocab_size, _LEAST_VOCABULARY))
    base_rate = min(
        (toxic_count + 1) / (toxic_count + clean_count + 2), _P_TOXIC_GIVEN_TERM
    )
    return (
        when(col("word").isin(seeds), _SEED_LOG_ODDS).otherwise(prior_log_odds)
        + col("toxic") * math.log(_P_TOXIC_GIVEN_TERM / base_rate)
        + col("clean") * math.log((1 - _P_TOXIC_GIVEN_TERM) / (1 - base_rate))
    )


def _count_top_candidates(candidates: DataFrame, examples: DataFrame) -> DataFrame:
    """Count the texts in which each candidate ranks among the top few, omitting zero counts."""

    def explode_words(text_ids: pa.Array, texts: pa.Array) -> list:
        vocabulary, text_indices, word_ids = _get_distinct_words(texts)
        return [text_ids.take(text_indices), vocabulary.take(word_ids)]

    words = map_batches(
        examples.select("text_id", "text"), explode_words, "text_id long, word string"
    )
    rank = row_number().over(
        Window.partitionBy("text_id").orderBy(desc("odds"), "word")
    )
    return (
        sparse_join(words, candidates, ["word"])
        .withColumn("place", rank)
        .filter(col("place") <= _MAX_TERMS_PER_TEXT)
        .groupBy(*candidates.columns)
        .agg(count("*").alias("credits"))
    )


def _fit_weights(lexicon: Lexicon, examples: DataFrame) -> np.ndarray:
    """Fit the weights on counts of quantized feature vectors, which have bounded cardinality."""
    broadcast_lexicon = examples.sparkSession.sparkContext.broadcast(lexicon)

    def quantize_features(texts: pa.Array, is_toxic: pa.Array) -> list:
        return [
            (np.round(4 * broadcast_lexicon.value.evidence(texts)[0]) / 4).tolist(),
            is_toxic,
        ]

    features_df = map_batches(
        examples,
        quantize_features,
        "features array<double>, toxic boolean",
        _BATCH_BYTES,
    )
    feature_counts = sorted(features_df.groupBy("features", "toxic").count().collect())
    table = np.array([[*features, *rest] for features, *rest in feature_counts])
    table = table.reshape(-1, len(_PRIOR_WEIGHTS) + 2)
    table = np.vstack(
        [
            table,
            *(
                _augment_with_misspellings(table, *item)
                for item in _MISSPELLED_SHARES.items()
            ),
        ]
    )
    return fit_logistic(table[:, :-2], table[:, -2], 1.0, table[:, -1], _PRIOR_WEIGHTS)


def _augment_with_misspellings(
    table: np.ndarray, edits: int, fraction: float
) -> np.ndarray:
    """Return copies of the toxic rows with their exact matches converted to fuzzy matches.

    Each row holds the features, label and count. Counts are scaled by ``fraction``.
    """
    rows = table[table[:, -2] == 1]
    fuzzy_idx = _EXACT_HITS.stop + edits - 1
    rows[:, fuzzy_idx] = (rows[:, fuzzy_idx] + rows[:, _EXACT_HITS].sum(axis=1)).clip(
        max=_MAX_FUZZY_HITS
    )
    rows[:, _EXACT_HITS] = 0
    rows[:, -1] *= fraction
    return rows
