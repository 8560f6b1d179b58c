"""Detect benchmark contamination in training documents, including lightly reworded copies.

Items and documents are compared as sequences of lower-cased words without punctuation. Items of
similar length share a CGK index, which is broadcast to the executors. Each item-sized window of a
document is looked up in the index, unless it shares too few bigrams or trigrams with the items to
match any of them (a lossless filter, by the q-gram lemma). Every candidate is verified by exact
edit distance. Documents are never shuffled.

Scripts written without spaces are tokenized by character. Items with only a few long words are
matched exactly, by the hash of their words.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise
from typing import NamedTuple
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orderhouse.llm.batches import map_batches, sanitize_text
from orderhouse.llm.cgk import CgkIndex, max_allowed_edits, find_closest_passage
from orderhouse.llm.joins import exclude_keys
from orderhouse.llm.words import TokenizedTexts, lookup_sorted, hash_spans
from orderhouse.session import materialize

# Longer items are indexed in sections. At least one section matches as closely as the whole item.
_SECTION_WORDS = 64
# Section lengths within one index differ by less than this factor.
_SIZE_BUCKET_RATIO = 1.25
_NGRAM_SIZES = (2, 3)
_NGRAM_HASH_BITS = 22
_NON_ASCII_PUNCTUATION = r"[^\P{P}\x00-\x7F]"
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}ー\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
# Letters in a typical word, and the weight in letters of a Chinese, Japanese or Korean character.
_WORD_LETTERS, _SYLLABLE_LETTERS = 5, 3
_LEAK_SCHEMA = (
    "doc_id long, text_hash int, item_id long, edits int, start long, stop long"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = 0.2,
    target_recall: float = 0.99,
    min_words: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
    index_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    A document contains an item if one of its passages is within ``edit_rate`` word edits per item
    word. Exact copies are always found; recall at the edit limit is about ``target_recall``. The
    output columns are ``doc_id``, ``text_hash``, ``item_id``, the exact edit distance ``edits``,
    and the ``start`` and ``stop`` word offsets of the closest passage found (the first on a tie).

    In scripts without spaces, such as Chinese, Japanese and Thai, edits and offsets are counted in
    characters. An item that still has fewer than ``min_words`` tokens must match exactly.

    An item is too short to indicate contamination, and never matches, if it has fewer than
    ``min_words`` runs of letters and fewer than ``5 * min_words`` letters; a Chinese, Japanese or
    Korean character counts as three. Null and empty items and documents never match. Texts are
    never truncated. Null ids are passed through, duplicate rows in either input produce duplicate
    results, other columns are ignored, and the result is empty if either input is empty.

    ``index_chars`` limits the amount of item text per broadcast. A larger benchmark is split into
    shards, each of which takes one pass over the documents.
    """
    if not 0 <= edit_rate <= 0.3 or min_words < 1:
        raise ValueError(
            "The edit rate must be between 0 and 0.3, and an item needs a word"
        )
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        F.hash(text_col).alias("text_hash"),
        sanitize_text(text_col).alias("text"),
    )
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    num_shards = (
        items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    ) // index_chars + 1
    shard_leaks = []
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        index = _BenchmarkIndex(shard_items, edit_rate, target_recall, min_words)
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        shard_leaks.append(
            materialize(
                map_batches(texts, partial(_scan_batch, index_bc), _LEAK_SCHEMA)
            )
        )
        index_bc.unpersist()
    return reduce(DataFrame.union, shard_leaks)


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, the matched ``item_ids``, and the
    minimum edit distance to any of them as ``fewest_edits`` (null if there is no match).

    ``leaks`` comes from ``find_leaks``. Rows with the same id, including null, get the same result.
    """
    leaks_by_doc = leaks.groupBy(col("doc_id").alias("leaking_id")).agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.min("edits").alias("edits"),
    )
    ids = docs.select(col(id_col).cast("long").alias("doc_id"))
    return ids.join(leaks_by_doc, expr("doc_id <=> leaking_id"), "left").selectExpr(
        "doc_id",
        "edits IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "edits AS fewest_edits",
    )


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop the rows reported by ``find_leaks`` and return the rest unchanged.

    The join key includes the text hash, so a clean row is kept even if a leak shares its id.
    """
    key = struct(
        col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("text_hash")
    )
    return exclude_keys(docs, key, leaks.select(struct("doc_id", "text_hash")))


class _Section(NamedTuple):
    item: int
    offset: int
    symbols: np.ndarray


class _SizeBucket(NamedTuple):
    """Similar-length sections. A match has at least ``least_grams`` shared n-grams in ``span``."""

    sections: list[_Section]
    index: CgkIndex
    span: int
    least_grams: dict[int, int]


class _BenchmarkIndex:
    """Index over one benchmark shard, used to search batches of texts for its items."""

    def __init__(
        self, items: list[Row], edit_rate: float, target_recall: float, min_words: int
    ) -> None:
        texts = pa.array([item.text for item in items], pa.string())
        tokens = _tokenize(texts)
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        self._items = [
            tokens.hashes[start:stop] for start, stop in pairwise(tokens.bounds)
        ]
        self._edit_rate = edit_rate
        self._min_words = min_words
        is_eligible = _has_min_words(texts, min_words)

        short_items = np.flatnonzero(is_eligible & (tokens.counts < min_words))
        hashes = hash_spans(
            tokens.hashes, tokens.bounds[short_items], tokens.counts[short_items]
        )
        order = np.argsort(hashes)
        self._short_items = short_items[order]
        self._short_hashes = hashes[order]
        self._short_lengths = np.unique(tokens.counts[short_items]).tolist()

        buckets = defaultdict(list)
        for item_idx, symbols in enumerate(self._items):
            if is_eligible[item_idx] and len(symbols) >= min_words:
                num_sections = math.ceil(len(symbols) / _SECTION_WORDS)
                boundaries = [
                    len(symbols) * i // num_sections for i in range(num_sections + 1)
                ]
                for start, stop in pairwise(boundaries):
                    size = int(math.log(stop - start, _SIZE_BUCKET_RATIO))
                    buckets[size].append(_Section(item_idx, start, symbols[start:stop]))

        # Bit ``c`` of an n-gram's slot is set if a section in size bucket ``c`` contains it.
        self._grams = np.zeros(
            1 << _NGRAM_HASH_BITS, np.min_scalar_type((1 << len(buckets)) - 1)
        )
        self._classes = []
        for bit, sections in enumerate(buckets.values()):
            sequences = [section.symbols for section in sections]
            edit_limits = {
                len(seq): max_allowed_edits(len(seq), edit_rate) for seq in sequences
            }
            min_ngrams = {}
            for size in _NGRAM_SIZES:
                self._grams[_hash_ngrams(np.concatenate(sequences), size)] |= 1 << bit
                min_ngrams[size] = min(
                    length + 1 - size * (1 + edits)
                    for length, edits in edit_limits.items()
                )
            index = CgkIndex(sequences, edit_rate, target_recall)
            self._classes.append(
                _SizeBucket(
                    sections, index, max(map(sum, edit_limits.items())), min_ngrams
                )
            )

    def leaks(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, edits, start, stop) for each verified leak."""
        candidates = sorted(
            {*self._proposals(tokens), *self._verbatim_proposals(tokens)}
        )
        for (text_idx, item_idx), group in groupby(
            candidates, lambda candidate: candidate[:2]
        ):
            symbols = tokens.hashes[
                tokens.bounds[text_idx] : tokens.bounds[text_idx + 1]
            ]
            starts = (start for _, _, start in group)
            if closest := min(
                self._verified(self._items[item_idx], symbols, starts), default=None
            ):
                yield text_idx, item_idx, *closest

    def _proposals(self, tokens: TokenizedTexts) -> Iterator[tuple[int, int, int]]:
        """Yield fuzzy-match candidates as (text index, item index, item start in the text)."""
        bucket_masks = {
            size: self._grams[_hash_ngrams(tokens.hashes, size)]
            for size in _NGRAM_SIZES
        }
        for bit, (sections, index, span, min_ngrams) in enumerate(self._classes):
            passes_filter = np.ones(len(tokens), bool)
            for size, min_count in min_ngrams.items():
                in_bucket = np.pad(bucket_masks[size] >> bit & 1, (1, span + size))
                prefix_sum = np.cumsum(in_bucket, dtype=np.int32)
                passes_filter &= (prefix_sum[span:] - prefix_sum[:-span])[
                    : len(tokens)
                ] >= min_count
            candidates = index.candidates(tokens.hashes, np.flatnonzero(passes_filter))
            for section_idx, start in zip(*candidates):
                item_idx, offset, _ = sections[section_idx]
                text_idx = tokens.owners[start]
                yield int(text_idx), item_idx, int(
                    start - tokens.bounds[text_idx]
                ) - offset

    def _verbatim_proposals(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, int, int]]:
        """Yield exact-match candidates for short items, in the same format as ``_proposals``."""
        for length in self._short_lengths:
            starts = tokens.windows(length)
            hashes = hash_spans(tokens.hashes, starts, length)
            lower_bounds = lookup_sorted(self._short_hashes, hashes)
            hits = np.flatnonzero(lower_bounds >= 0)
            upper_bounds = np.searchsorted(self._short_hashes, hashes[hits], "right")
            for start, lower, upper in zip(
                starts[hits], lower_bounds[hits], upper_bounds
            ):
                text_idx = tokens.owners[start]
                for item_idx in self._short_items[lower:upper].tolist():
                    yield int(text_idx), item_idx, int(start - tokens.bounds[text_idx])

    def _verified(
        self, item: np.ndarray, text: np.ndarray, starts: Iterable[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the best match (edits, start, stop) near each cluster of ascending ``starts``."""
        max_edits = (
            max_allowed_edits(len(item), self._edit_rate)
            if len(item) >= self._min_words
            else 0
        )
        margin = len(item) // 2 + max_edits
        regions: list[list[int]] = []
        for start in starts:
            if not regions or start - margin > regions[-1][1]:
                regions.append([max(start - margin, 0), 0])
            regions[-1][1] = start + len(item) + margin
        pattern = item.tolist()
        for region_start, region_stop in regions:
            region = text[region_start:region_stop].tolist()
            edits, stop = find_closest_passage(pattern, region)
            if edits <= max_edits:
                _, length = find_closest_passage(pattern[::-1], region[:stop][::-1])
                yield edits, region_start + stop - length, region_start + stop


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split texts into normalised words, with one token per character in unspaced scripts."""
    texts = pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION, " ")
    return TokenizedTexts.normalized(
        pc.replace_substring_regex(texts, _UNSPACED_SCRIPTS, r" \0 ")
    )


def _has_min_words(texts: pa.Array, min_words: int) -> np.ndarray:
    """Return whether each text has at least ``min_words`` words, or the equivalent in letters."""
    is_eligible = TokenizedTexts.normalized(texts).counts >= min_words
    tokens = _tokenize(texts)
    token_strings = tokens.strings()
    for i in np.flatnonzero(~is_eligible):
        letters = "".join(
            token_strings[tokens.bounds[i] : tokens.bounds[i + 1]].to_pylist()
        )
        weighted_len = sum(
            _SYLLABLE_LETTERS if east_asian_width(ch) == "W" else 1 for ch in letters
        )
        is_eligible[i] = weighted_len >= min_words * _WORD_LETTERS
    return is_eligible & (tokens.counts > 0)


def _hash_ngrams(symbols: np.ndarray, size: int) -> np.ndarray:
    num_ngrams = max(len(symbols) - size + 1, 0)
    hashes = sum(
        symbols[i : i + num_ngrams] * np.uint64(2 * i + 1) for i in range(size)
    )
    return (hashes >> (64 - _NGRAM_HASH_BITS)).view(np.int64)


def _scan_batch(
    index: Broadcast, ids: pa.Array, hashes: pa.Array, texts: pa.Array
) -> list:
    leaks = np.array(list(index.value.leaks(_tokenize(texts))), np.int64).reshape(-1, 5)
    rows, items, *match_cols = leaks.T
    return [
        ids.take(rows),
        hashes.take(rows),
        index.value.item_ids.take(items),
        *match_cols,
    ]
