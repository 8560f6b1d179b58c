"""Exact Jaccard similarity self-join of documents over their word shingles.

A set of ``n`` shingles can only match sets that share at least ``T = ceil(threshold * n)`` of
them, so finding its matches is a T-occurrence search over an inverted index:

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets with more than ``n - T`` shingles found in no other set. This removes most sets.
3. Prefix filter: drop each set's ``T - 1`` longest posting lists. Matches share a remaining one.
4. Group sets by shared prefix shingles and compare blocks of them with the sets in their posting
   lists. The work is split into bounded-size tiles, where DivideSkip counts the overlaps.
5. Emit one edge and one match count per set and tile, then compute connected components.

No step loses a match or emits all pairs in a group. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
)
from xxhash import xxh3_128_digest

from orderhouse.llm.batches import (
    add_columns,
    to_list_array,
    sizes_to_offsets,
    map_batches,
    map_groups,
    concat_ranges,
    sanitize_text,
)
from orderhouse.llm.components import (
    LocalComponents,
    make_node_key,
    find_connected_components,
)
from orderhouse.llm.divide_skip import InvertedIndex
from orderhouse.llm.joins import ScratchTables, sparse_join, salt_groups, exclude_keys
from orderhouse.llm.words import TokenizedTexts, hash_spans
from orderhouse.operators.skew import join_aggregate
from orderhouse.session import materialize

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
# Fixed per-set overhead added to the shingle count, which caps the number of tiny sets in a tile.
_SET_WEIGHT = 128
# Posting lists at least this long that cover most of a tile are replaced by their complement.
_INVERTED_INDEX_THRESHOLD = 32


def find_jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    tile_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. Its shingles are the distinct n-grams
    of ``shingle_words`` words, or the whole word sequence if it is shorter. Two rows match if the
    Jaccard similarity of their shingle sets is at least ``threshold``. ``n_links`` counts a row's
    direct matches, excluding itself; ``component_id`` is the minimum id in its connected component.

    Null or blank texts have no shingles and never match, nor do rows with a null id. Rows that
    share an id are compared by their own text, so duplicate rows match each other. Texts are never
    truncated, other columns are ignored, and empty input gives empty output.
    ``tile_shingles`` bounds per-task memory and does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be over 0 and at most 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    texts = docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    with ScratchTables(docs.sparkSession) as scratch:
        fingerprints = _with_shingle_sets(texts, shingle_words, with_shingles=False)
        doc_rows = scratch.keep(
            fingerprints.withColumn("row", monotonically_increasing_id())
        )
        is_eligible = expr("doc_id IS NOT NULL AND size > 0")
        distinct_sets = scratch.keep(
            doc_rows.filter(is_eligible)
            .groupBy(*_FINGERPRINT_COLUMNS, "size")
            .agg(
                *map(expr, ("min(row) set_id", "min(doc_id) doc_id", "count(*) copies"))
            )
        )
        candidates = scratch.keep(
            _filter_candidate_sets(distinct_sets, texts, shingle_words, ratio)
        )
        shingle_sets = scratch.keep(
            _get_candidate_shingles(candidates, texts, shingle_words)
        )
        tiles = _assign_tiles(
            _build_prefix_index(shingle_sets, ratio, scratch),
            ratio,
            tile_shingles,
            scratch,
        )
        tile_results = scratch.keep(
            map_groups(
                tiles.join(shingle_sets, "set_id"),
                ["home", "block", "part"],
                partial(_search_tile, ratio),
                "doc_id long, set_id long, lowest_doc_id long, lowest_set_id long, links long",
            )
        )
        edge_cols = (
            make_node_key("doc_id", "set_id"),
            make_node_key("lowest_doc_id", "lowest_set_id"),
        )
        components = find_connected_components(tile_results.select(*edge_cols), scratch)
        match_counts = tile_results.groupBy("set_id").agg(F.sum("links").alias("links"))
        set_results = (
            distinct_sets.join(match_counts, "set_id", "left")
            .join(components, edge_cols[0] == col("node"), "left")
            .selectExpr(
                *_FINGERPRINT_COLUMNS,
                "coalesce(component.id, doc_id) AS component_id",
                "copies - 1 + coalesce(links, 0) AS n_links",
            )
        )
        doc_results = join_aggregate(
            doc_rows.filter(is_eligible), set_results, _FINGERPRINT_COLUMNS
        )
        return materialize(
            doc_results.selectExpr(
                "doc_id", "size AS n_shingles", "component_id", "n_links"
            ).union(
                doc_rows.filter(~is_eligible).selectExpr(
                    "doc_id", "size", "doc_id", "0L"
                )
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each ``find_jaccard_groups`` group, keeping the row with the minimum id unchanged.

    Ties on id are broken by the smallest text. Rows without a match are always kept, including
    those with blank text or a null id.
    """
    duplicates = find_jaccard_groups(
        docs, shingle_words, threshold, id_col, text_col
    ).filter("n_links > 0")
    key = col(id_col).cast("long")
    packed = docs.select(key.alias("doc_id"), struct("*").alias("row"))
    representatives = (
        sparse_join(
            packed, duplicates.filter("doc_id = component_id"), ["doc_id"], "semi"
        )
        .groupBy("doc_id")
        .agg(min_by("row", sanitize_text(f"row.{text_col}")).alias("row"))
    )
    return exclude_keys(docs, key, duplicates.select("doc_id")).union(
        representatives.select("row.*")
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's sorted distinct shingle hashes and both halves of their 128-bit digest."""
    tokens = TokenizedTexts.between_spaces(pc.ascii_lower(texts))
    lengths = np.minimum(tokens.counts, shingle_words)
    counts = np.where(tokens.counts > 0, tokens.counts - lengths + 1, 0)
    hashes = hash_spans(
        tokens.hashes,
        concat_ranges(tokens.bounds[:-1], counts),
        np.repeat(lengths, counts),
    )
    shingle_sets = []
    for start, stop in pairwise(sizes_to_offsets(counts).tolist()):
        ordered = np.sort(hashes[start:stop].view(np.int64))
        shingle_sets.append(
            np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
        )
    return (
        shingle_sets,
        np.frombuffer(b"".join(map(xxh3_128_digest, shingle_sets)), np.int64)
        .reshape(-1, 2)
        .T,
    )


def _with_shingle_sets(
    texts: DataFrame, shingle_words: int, with_shingles: bool
) -> DataFrame:
    def shingle_batch(column: pa.Array) -> list:
        shingle_sets, fingerprints = _build_shingle_sets(column, shingle_words)
        sizes = np.fromiter(map(len, shingle_sets), np.int64)
        shingles = (
            [to_list_array(sizes_to_offsets(sizes), np.concatenate(shingle_sets))]
            if with_shingles
            else []
        )
        return [*fingerprints, sizes, *shingles]

    added_schema = (
        "print_high long, print_low long, size long"
        + ", shingles array<long>" * with_shingles
    )
    return add_columns(
        texts, [col("text")], shingle_batch, added_schema, without=["text"]
    )


def _min_overlap(size_col: str, ratio: Fraction) -> Column:
    return expr(
        f"({size_col} * {ratio.numerator} + {ratio.denominator - 1}) DIV {ratio.denominator}"
    )


def _filter_candidate_sets(
    distinct_sets: DataFrame, texts: DataFrame, shingle_words: int, ratio: Fraction
) -> DataFrame:
    """Prune sets that provably have too many unshared shingles to match any other set.

    A lower bound on the unshared count is sufficient, so only one hash range is compared across
    all documents. The range is slightly wider than the fraction of a set that may be unshared.
    """
    range_width = 256 * (1.15 - float(ratio))

    def sample_postings(column: pa.Array) -> list:
        shingle_sets, (_, fingerprint_low) = _build_shingle_sets(column, shingle_words)
        shingles = np.concatenate(shingle_sets)
        in_range = (shingles & 0xFF) < range_width
        # Truncation is safe: a collision only makes a shingle look shared, so it never prunes a set.
        truncated_hashes = shingles[in_range].view(np.uint64) >> 16
        return [
            truncated_hashes.view(np.int64),
            np.repeat(fingerprint_low, list(map(len, shingle_sets)))[in_range],
        ]

    unshared_counts = (
        map_batches(texts.select("text"), sample_postings, "shingle long, holder long")
        .groupBy("shingle")
        .agg(F.min("holder").alias("print_low"), F.max("holder").alias("last"))
        .filter("print_low = last")
        .groupBy("print_low")
        .agg(count("*").alias("own"))
    )
    is_candidate = expr("size - coalesce(own, 0)") >= _min_overlap("size", ratio)
    return (
        distinct_sets.join(unshared_counts, "print_low", "left")
        .filter(is_candidate)
        .drop("own")
    )


def _get_candidate_shingles(
    candidates: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    lookup_df = candidates.selectExpr(
        "doc_id", "set_id", "copies", "print_low AS wanted_print"
    )
    return (
        _with_shingle_sets(
            sparse_join(texts, lookup_df, ["doc_id"]), shingle_words, with_shingles=True
        )
        .filter("print_low = wanted_print")
        .select("set_id", "doc_id", "copies", "size", "shingles")
        .dropDuplicates(["set_id"])
    )


def _build_prefix_index(
    shingle_sets: DataFrame, ratio: Fraction, scratch: ScratchTables
) -> DataFrame:
    """Return (``shingle``, ``set_id``, ``size``) postings without each set's most frequent shingles.

    All sets use the same shingle order, so the rarest shingle that two matching sets share is in
    both prefixes. ``holders`` is the number of sets whose prefix contains the shingle.
    """

    def filter_shared_postings(postings: DataFrame) -> DataFrame:
        frequencies = postings.groupBy("shingle").agg(count("*").alias("holders"))
        return join_aggregate(postings, frequencies.filter("holders > 1"), ["shingle"])

    frequency_window = Window.partitionBy("set_id").orderBy(desc("holders"), "shingle")
    prefix_postings = (
        filter_shared_postings(
            shingle_sets.select("set_id", "size", explode("shingles").alias("shingle"))
        )
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= _min_overlap("size", ratio))
        .select("shingle", "set_id", "size")
    )
    return scratch.keep(filter_shared_postings(scratch.keep(prefix_postings)))


def _assign_tiles(
    prefix_index: DataFrame, ratio: Fraction, tile_shingles: int, scratch: ScratchTables
) -> DataFrame:
    """Assign sets to tiles as probes (``asks``), index entries (``is_indexed``), or both.

    Each set probes under one blocking key, ``home``, its most frequent prefix shingle, so near
    duplicates fetch each other once rather than once per posting list. A hot key is salted into
    blocks, and the indexed sets of each block are split into parts.
    """
    weight = col("size") + _SET_WEIGHT
    blocking_key = max_by("shingle", struct("holders", "shingle")).alias("home")
    keyed_sets = scratch.keep(prefix_index.groupBy("set_id", "size").agg(blocking_key))
    probes = scratch.keep(
        salt_groups(keyed_sets, ["home"], "set_id", weight, tile_shingles).selectExpr(
            "set_id", "home", "part AS block"
        )
    )
    probe_shingles = (
        prefix_index.join(probes, "set_id")
        .groupBy("home", "block", "shingle")
        .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    )
    indexed = scratch.keep(
        prefix_index.join(probe_shingles, "shingle")
        .filter(col("size") >= _min_overlap("smallest", ratio))
        .filter(col("largest") >= _min_overlap("size", ratio))
        .select("home", "block", "set_id", "size")
        .distinct()
    )
    indexed = salt_groups(indexed, ["home", "block"], "set_id", weight, tile_shingles)
    tile_keys = ["home", "block", "part"]
    tile_probes = probes.join(indexed.select(*tile_keys).distinct(), ["home", "block"])
    roles = tile_probes.select(*tile_keys, "set_id", lit(True).alias("asks")).union(
        indexed.select(*tile_keys, "set_id", lit(False))
    )
    return roles.groupBy(*tile_keys, "set_id").agg(
        bool_or("asks").alias("asks"), bool_or(~col("asks")).alias("is_indexed")
    )


def _search_tile(ratio: Fraction, tile: pa.Table) -> list:
    """Count each probe's matches and map every set to the minimum id in its tile-local component."""
    tile = tile.sort_by("doc_id")
    ids = [tile[name].to_numpy() for name in ("doc_id", "set_id")]
    copies, sizes, is_probe, is_indexed = (
        tile[name].to_numpy() for name in ("copies", "size", "asks", "is_indexed")
    )
    terms, set_indices = _terms(pc.list_flatten(tile["shingles"]).to_numpy(), sizes)
    term_counts = np.bincount(set_indices, minlength=len(tile))
    offsets = sizes_to_offsets(term_counts)

    # Two sets match iff ``scale`` times their shared term count is at least the sum of their bounds.
    p, q = ratio.as_integer_ratio()
    overlap_bounds = (q + p) * term_counts - (q - p) * sizes
    scale = 2 * (q + p)
    indexed = np.flatnonzero(is_indexed)[
        np.argsort(overlap_bounds[is_indexed], kind="stable")
    ]
    posting_terms = terms[concat_ranges(offsets[indexed], term_counts[indexed])]
    posting_ids = np.repeat(np.arange(len(indexed)), term_counts[indexed])
    inverted_index = InvertedIndex(posting_terms, posting_ids, len(indexed))

    components = LocalComponents(len(tile))
    match_counts = np.zeros(len(tile), np.int64)
    for probe in np.flatnonzero(is_probe):
        min_overlaps = -(-(overlap_bounds[indexed] + overlap_bounds[probe]) // scale)
        is_match = min_overlaps <= 0
        may_match = min_overlaps <= np.minimum(term_counts[indexed], term_counts[probe])
        candidates = np.flatnonzero(may_match & ~is_match & (indexed != probe))
        if len(candidates):
            search_range = range(candidates[0], candidates[-1] + 1)
            probe_terms = terms[offsets[probe] : offsets[probe + 1]]
            hits, overlaps = inverted_index.search(
                probe_terms, min_overlaps[search_range.start], search_range
            )
            is_match[hits] = overlaps >= min_overlaps[hits]
        matches = indexed[is_match & (indexed != probe)]
        match_counts[probe] = copies[matches].sum()
        components.merge(probe, matches)
    return [*ids, *(column[components.lowest] for column in ids), match_counts]


def _terms(shingles: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's postings as term ids and set indices, sorted by set index.

    A shingle present in most sets is encoded by its absence instead. This preserves the symmetric
    difference of any two sets and keeps posting lists short even with thousands of near duplicates.
    """
    _, terms, frequencies = np.unique(shingles, return_inverse=True, return_counts=True)
    set_indices = np.arange(len(sizes))
    keys = np.repeat(set_indices, sizes) * len(frequencies) + terms
    common_terms = np.flatnonzero(
        (2 * frequencies > len(sizes)) & (frequencies >= _INVERTED_INDEX_THRESHOLD)
    )
    keys = np.setxor1d(
        keys,
        (set_indices[:, None] * len(frequencies) + common_terms).ravel(),
        assume_unique=True,
    )
    return keys % len(frequencies), keys // len(frequencies)
