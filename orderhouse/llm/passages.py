"""Remove passages that an earlier document already holds, with sharded Aho-Corasick automata.

One automaton of all recurring passages would outgrow any machine, and streaming the corpus past
each of many would read it many times. So the text goes to the automata instead:

1. Every window of words gets an anchor, the lowest hash of a shorter phrase in it. Equal windows
   have equal anchors. Neighbouring windows with the same anchor form a stretch.
2. A stretch whose anchor is in no other document cannot repeat, and is left out.
3. Each distinct stretch goes once to the shard of its anchor. The shard confirms which passages
   recur, compiles them into an automaton, and streams its stretches through it.
4. An anchor with too many different stretches for one shard is dealt over several. What repeats
   within such a part is found there, so only a part's earliest copy of each window has to meet
   the other parts. These single windows spread evenly over a second set of shards.
5. What the automata find in a stretch becomes one row, which is joined back to every place where
   that stretch stands. So the join never has more rows than there are such places.
"""

from __future__ import annotations

import math
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    struct,
)
from xxhash import xxh3_64_intdigest

from orderhouse.llm.batches import (
    add_columns,
    to_list_array,
    sizes_to_offsets,
    map_batches,
    map_groups,
    sanitize_text,
)
from orderhouse.llm.joins import ScratchTables, sparse_join
from orderhouse.llm.words import TokenizedTexts, mix64, hash_spans
from orderhouse.operators.skew import join_aggregate
from orderhouse.session import materialize

# ``version`` is a hash of the text, which tells apart different rows with the same id.
_DOCUMENT_KEYS = ["doc_id", "version"]
# Together these are a 128-bit identity of a stretch's words.
_SEGMENT_KEYS = ["anchor", "digest"]
_SEGMENT_SCHEMA = (
    "doc_id long, version int, start int, length int, anchor long, digest long"
)
_WINDOWS_PER_SEGMENT = 64


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_words: int = 1 << 16,
) -> DataFrame:
    """Remove each word of a run of ``window`` words that a document with a smaller id has too.

    Words are the runs between ASCII white space, compared exactly, and all documents are judged as
    they came in. The text keeps its remaining words and the white space after them. Added are
    ``n_words`` (before), ``n_removed`` and ``removed``: the ``start`` and ``stop`` of each gap, in
    words from 0. They replace columns of those names; other columns pass through.

    Every row comes back, and no rows give no rows. A null text stays null and has no words. A
    repeat within a document, or between rows with the same id, stays. A row with a null id neither
    loses words nor takes them from others. Texts of any length are used whole. ``shard_words``
    bounds the size of an automaton and has no effect on the result.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    key = [col(id_col).cast("long").alias("doc_id"), F.hash(text_col).alias("version")]
    texts = docs.select(*key, sanitize_text(text_col).alias("text")).filter(
        "doc_id IS NOT NULL"
    )
    with ScratchTables(docs.sparkSession) as steps:
        stretches = _find_shared_segments(
            map_batches(texts, partial(_segment_documents, window), _SEGMENT_SCHEMA),
            steps,
        )
        located = _locate_passages(stretches, texts, window, shard_words, steps)
        seen_earlier = expr(
            "transform(filter(found, hit -> hit.source_id < doc_id), "
            "hit -> struct(start + hit.start AS start, start + hit.stop AS stop))"
        )
        repeats = materialize(
            stretches.join(located, _SEGMENT_KEYS)
            .filter("first_source_id < doc_id")
            .groupBy(*_DOCUMENT_KEYS)
            .agg(flatten(collect_set(seen_earlier)).alias("spans"))
        )

    packed = sparse_join(
        docs.select(*key, struct("*").alias("row")), repeats, _DOCUMENT_KEYS, "left"
    )
    spans = "spans of remove_repeated_passages"
    return add_columns(
        packed.select("row.*", col("spans").alias(spans)),
        [make_valid_utf8(col(text_col).cast("string")), col(spans)],
        _remove_spans,
        f"{text_col} string, n_words long, n_removed long, "
        "removed array<struct<start: long, stop: long>>",
        without=[spans],
    )


def _find_shared_segments(stretches: DataFrame, steps: ScratchTables) -> DataFrame:
    """Where the stretches stand whose anchor is in more than one document."""
    stretches = steps.keep(stretches)
    spread = stretches.groupBy("anchor").agg(
        expr("min(doc_id) < max(doc_id) AS is_shared")
    )
    return steps.keep(
        join_aggregate(stretches, spread.filter("is_shared"), ["anchor"], "semi")
    )


def _locate_passages(
    stretches: DataFrame,
    texts: DataFrame,
    window: int,
    shard_words: int,
    steps: ScratchTables,
) -> DataFrame:
    """One row for each distinct stretch that holds recurring passages.

    ``found`` lists their spans in the stretch, each with a document that has it. Wherever the
    stretch stands, the spans of smaller ids cover all the windows that an earlier document has.
    """

    def scan(distinct: DataFrame) -> DataFrame:
        shards = (distinct.agg(F.sum("length")).first()[0] or 0) // shard_words + 1
        shard = ((pmod("anchor", lit(shards)) + col("part")) % shards).alias("shard")
        quoted = _with_segment_text(distinct, texts, steps)
        sharded = quoted.select(shard, *_SEGMENT_KEYS, "doc_id", "last_id", "text")
        schema = (
            "anchor long, digest long, first_source_id long, "
            "found array<struct<start: long, stop: long, source_id: long>>"
        )
        return steps.keep(
            map_groups(sharded, ["shard"], partial(_scan_shard, window), schema)
        )

    distinct = _distinct(stretches, steps)
    parts = ceil(F.sum("length") / shard_words).alias("parts")
    crowded = steps.keep(distinct.groupBy("anchor").agg(parts).filter("parts > 1"))
    if crowded.isEmpty():
        return scan(distinct.withColumn("part", lit(0)))

    part = expr("pmod(digest, coalesce(parts, 1))")
    dealt = distinct.join(crowded, "anchor", "left").withColumn("part", part)
    within_parts = scan(dealt)

    earliest = map_groups(
        _with_segment_text(dealt.filter("parts > 1"), texts, steps),
        ["anchor", "part"],
        partial(_find_earliest_windows, window),
        f"{_SEGMENT_SCHEMA}, shift int, stretch_anchor long, stretch_digest long",
    )
    windows = _find_shared_segments(earliest, steps)
    across_parts = (
        windows.join(
            scan(_distinct(windows, steps).withColumn("part", lit(0))), _SEGMENT_KEYS
        )
        .filter("first_source_id < doc_id")
        .selectExpr(
            "stretch_anchor AS anchor",
            "stretch_digest AS digest",
            "first_source_id",
            "transform(found, hit -> struct(shift + hit.start AS start, "
            "shift + hit.stop AS stop, hit.source_id AS source_id)) AS found",
        )
    )
    return steps.keep(
        within_parts.unionByName(across_parts)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            F.min("first_source_id").alias("first_source_id"),
            flatten(collect_list("found")).alias("found"),
        )
    )


def _distinct(stretches: DataFrame, steps: ScratchTables) -> DataFrame:
    """Each distinct stretch at a place in its first document, with the id of its last one."""
    # Version and start are packed into one number, which keeps the aggregate a hash aggregate.
    place = min_by(expr("shiftleft(bigint(version), 32) + start"), "doc_id").alias(
        "place"
    )
    return steps.keep(
        stretches.groupBy(*_SEGMENT_KEYS, "length")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"), place)
        .selectExpr(
            "* EXCEPT (place)",
            "int(shiftright(place, 32)) AS version",
            "int(place & 4294967295) AS start",
        )
    )


def _with_segment_text(
    stretches: DataFrame, texts: DataFrame, steps: ScratchTables
) -> DataFrame:
    """Add the ``text`` of each stretch: its words with one space between them."""

    def quote(column: pa.Array, wanted: pa.ListArray) -> list:
        words = TokenizedTexts.between_spaces(column)
        flat = wanted.flatten()
        firsts = np.repeat(words.bounds[:-1], wanted.value_lengths()) + flat.field(
            "start"
        )
        return [*flat.flatten(), words.spaced(firsts, flat.field("length").to_numpy())]

    listed = collect_list(struct(*stretches.columns)).alias("wanted")
    wanted = steps.keep(stretches.groupBy(*_DOCUMENT_KEYS).agg(listed))
    # A row that repeats with its id would otherwise give each of its stretches once per copy.
    sources = sparse_join(texts, wanted, _DOCUMENT_KEYS).dropDuplicates(_DOCUMENT_KEYS)
    schema = stretches.withColumn("text", lit("")).schema
    return map_batches(sources.select("text", "wanted"), quote, schema)


def _segment_documents(
    window: int, ids: pa.Array, versions: pa.Array, texts: pa.Array
) -> list:
    """Where the stretches of whole documents stand."""
    owners, *stretches = _split_into_segments(window, math.ceil(0.4 * window), texts)
    return [ids.take(owners), versions.take(owners), *stretches]


def _find_earliest_windows(window: int, part: pa.Table) -> list:
    """The single windows of a part's stretches, each only where no smaller id in the part has it.

    A window's place is followed by its shift within its stretch, and by that stretch's identity.
    """
    texts = part["text"].combine_chunks()
    owners, shifts, lengths, *identity = _split_into_segments(window, window, texts)
    ids, versions, starts, *stretch = (
        part[name].to_numpy()[owners]
        for name in (*_DOCUMENT_KEYS, "start", *_SEGMENT_KEYS)
    )
    kinds = np.unique(np.column_stack(identity), axis=0, return_inverse=True)[1].ravel()
    first_ids = np.full(len(ids), ids.max())
    np.minimum.at(first_ids, kinds, ids)
    is_earliest = ids == first_ids[kinds]
    columns = (ids, versions, starts + shifts, lengths, *identity, shifts, *stretch)
    return [column[is_earliest] for column in columns]


def _split_into_segments(
    window: int, anchor_words: int, texts: pa.Array
) -> list[np.ndarray]:
    """For each stretch: the number of its text, its start there, its length, anchor and digest."""
    words = TokenizedTexts.between_spaces(texts)
    phrases = hash_spans(
        words.hashes, np.arange(len(words) - anchor_words + 1), anchor_words
    )
    firsts = words.windows(window)
    anchors = _sliding_minimum(phrases, window - anchor_words + 1)[firsts]
    owners = words.owners[firsts]

    opens = np.ones(len(firsts), bool)
    opens[1:] = (anchors[1:] != anchors[:-1]) | (owners[1:] != owners[:-1])
    places = np.arange(len(firsts))
    since_opened = places - np.maximum.accumulate(places * opens)
    heads = np.flatnonzero(since_opened % _WINDOWS_PER_SEGMENT == 0)
    lengths = np.diff(heads, append=len(firsts)) + window - 1
    firsts, owners = firsts[heads], owners[heads]
    digests = np.fromiter(
        map(xxh3_64_intdigest, words.spaced(firsts, lengths)), np.uint64
    )
    return [
        owners,
        firsts - words.bounds[owners],
        lengths,
        anchors[heads].view(np.int64),
        digests.view(np.int64),
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _scan_shard(window: int, shard: pa.Table) -> list:
    """Compile the recurring passages of a shard and find every occurrence in its stretches."""
    words = TokenizedTexts.between_spaces(shard["text"].combine_chunks())
    numbers = words.strings().dictionary_encode().indices.to_numpy()
    first_ids = shard["doc_id"].to_numpy()
    last_ids = shard["last_id"].to_numpy()
    starts, lengths = _find_repeated_passages(
        words, mix64(numbers), window, first_ids, last_ids
    )
    if not len(starts):
        return [[]] * 4

    # Each word becomes two characters from separate ranges. Matches then start and end at word
    # boundaries, and the automaton has fewer states with fewer branches than one over letters.
    pairs = np.column_stack([1 + numbers % 127, 128 + numbers // 127]).astype("<u4")
    stream = pairs.tobytes().decode("utf-32-le", "surrogatepass")
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for passage, (start, length) in enumerate(zip(starts.tolist(), lengths.tolist())):
        automaton.add_word(stream[2 * start : 2 * (start + length)], passage)
    automaton.make_automaton()

    ends, passages = np.array(list(automaton.iter(stream))).T
    owners = words.owners[ends // 2]
    offsets = ends // 2 + 1 - lengths[passages] - words.bounds[owners]
    owners, passages, offsets = (
        values[offsets >= 0] for values in (owners, passages, offsets)
    )
    sources = np.full(len(starts), first_ids.max())
    np.minimum.at(sources, passages, first_ids[owners])
    holders, *found = _group_hits_by_segment(
        owners, offsets, offsets + lengths[passages], sources[passages]
    )
    return [*(shard[name].to_numpy()[holders] for name in _SEGMENT_KEYS), *found]


def _group_hits_by_segment(
    owners: np.ndarray, starts: np.ndarray, stops: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
    """The stretches with hits, their lowest source and their spans, from hits in reading order.

    A passage that stands in many surroundings is found in many overlapping pieces. Neighbouring
    pieces with the same source become one span.
    """
    opens = np.ones(len(owners), bool)
    opens[1:] = (
        (owners[1:] != owners[:-1])
        | (sources[1:] != sources[:-1])
        | (starts[1:] > stops[:-1])
    )
    heads = np.flatnonzero(opens)
    spans = pa.StructArray.from_arrays(
        [
            np.minimum.reduceat(starts, heads),
            np.maximum.reduceat(stops, heads),
            sources[heads],
        ],
        ["start", "stop", "source_id"],
    )
    holders, counts = np.unique(owners[heads], return_counts=True)
    bounds = sizes_to_offsets(counts)
    return (
        holders,
        np.minimum.reduceat(sources[heads], bounds[:-1]),
        to_list_array(bounds, spans),
    )


def _find_repeated_passages(
    words: TokenizedTexts,
    hashes: np.ndarray,
    window: int,
    first_ids: np.ndarray,
    last_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of one occurrence of each passage that is in two documents or more.

    A passage is a longest chain of windows that never occur without each other, so each window
    belongs to one passage and stands exactly where that passage stands.
    """
    firsts = words.windows(window)
    owners = words.owners[firsts]
    _, examples, kinds, counts = np.unique(
        hash_spans(hashes, firsts, window),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    example_ids = first_ids[owners[examples]][kinds]
    is_elsewhere = (first_ids[owners] != example_ids) | (
        last_ids[owners] != example_ids
    )
    recurs = np.bincount(kinds, is_elsewhere) > 0

    followers = np.append(np.where(owners[1:] == owners[:-1], kinds[1:], -1), -1)
    branches = np.bincount(kinds, followers != followers[examples][kinds]) > 0
    is_last = (followers < 0) | branches[kinds] | (counts[followers] != counts[kinds])
    lasts = np.flatnonzero(is_last)
    heads = np.append(0, lasts[:-1] + 1)
    chosen = recurs[kinds[heads]] & (examples[kinds[heads]] == heads)
    return firsts[heads[chosen]], (lasts - heads)[chosen] + window


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    """Merge each text's overlapping spans of words, and cut them out."""
    words = TokenizedTexts.between_spaces(texts.fill_null(""))
    flat = spans.flatten()
    # One spare place after each text keeps a gap at its end from joining one in the next text.
    bases = sizes_to_offsets(words.counts + 1)
    span_bases = np.repeat(bases[:-1], pc.list_value_length(spans).fill_null(0))
    opened, closed = (
        np.bincount(span_bases + flat.field(edge).to_numpy(), minlength=bases[-1])
        for edge in ("start", "stop")
    )
    edges = np.flatnonzero(np.diff(np.cumsum(opened - closed) > 0, prepend=False))
    gap_bounds = np.searchsorted(edges[::2], bases)
    owners = np.repeat(np.arange(len(texts)), np.diff(gap_bounds))
    starts = edges[::2] - bases[owners]
    stops = edges[1::2] - bases[owners]

    changed = np.diff(gap_bounds) > 0
    remainders = []
    for text in np.flatnonzero(changed):
        begin = words.text_starts[text]
        end = words.text_starts[text + 1] - 1
        places = np.append(
            words.starts[words.bounds[text] : words.bounds[text + 1]], end
        )
        gaps = slice(gap_bounds[text], gap_bounds[text + 1])
        kept = zip([begin, *places[stops[gaps]]], [*places[starts[gaps]], end])
        remainders.append(b"".join(words.raw[start:stop] for start, stop in kept))
    return [
        pc.replace_with_mask(
            texts, pa.array(changed), pa.array(remainders, texts.type)
        ),
        words.counts,
        np.bincount(owners, stops - starts, len(texts)).astype(np.int64),
        to_list_array(
            gap_bounds, pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        ),
    ]
