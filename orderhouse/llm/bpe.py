"""Byte-level BPE encoding and decoding over Arrow batches, using the tokenizers library.

Byte-level vocabularies represent each of the 256 byte values as a printable character. Encoding
maps a text's UTF-8 bytes to those characters and applies the library's BPE model. Decoding reverses
the mapping and concatenates the bytes before reading them as UTF-8, since a token may end in the
middle of a character.

Because text is repetitive, each batch is split at guaranteed pre-tokenization boundaries and each
distinct chunk is encoded only once. No shuffle is required.
"""

from __future__ import annotations

import base64
import codecs
import json
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models, pre_tokenizers

from orderhouse.llm.batches import (
    add_columns,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    sanitize_text,
)

# Printable bytes map to themselves; the rest map to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHARACTER_OF_BYTE = "".join(
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
)
_BYTE_OF_CHARACTER = {
    ord(character): byte for byte, character in enumerate(_CHARACTER_OF_BYTE)
}
# Sentinels outside the byte alphabet. They never merge, so one call can encode many pre-tokens.
_END_OF_PIECE, _END_OF_CHUNK = "\x01", "\x02"

# Larger than the default, since larger batches have a higher share of duplicate chunks.
BATCH_BYTES = 3 << 20
_MAX_CACHED_CHUNKS = 300_000
_MAX_CACHED_CHUNK_BYTES = 32


def _build_byte_mask(byte_values: bytes) -> bytes:
    return bytes(byte in byte_values for byte in range(256))


_IS_LETTER = _build_byte_mask(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
_IS_PUNCTUATION = _build_byte_mask(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')
# Possible leading bytes of a Unicode whitespace character in UTF-8.
_MAY_BE_SPACE = _build_byte_mask(bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]))


class ByteLevelBpe:
    """A BPE tokenizer built from a vocabulary, merges and the library's byte-level pre-tokenizer.

    Special token strings are treated as ordinary text, so documents cannot inject special tokens.
    """

    def __init__(
        self, vocabulary: dict[str, int], merges: Sequence[tuple[str, str]]
    ) -> None:
        # Two JSON strings use far less executor memory than one Python object per token.
        self._vocabulary = json.dumps(vocabulary)
        self._merges = json.dumps(merges)
        self.size = max(vocabulary.values()) + 1
        self._remembered: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        """Return the state to pickle for executors, excluding caches and derived data."""
        state = {name: vars(self)[name] for name in ("_vocabulary", "_merges", "size")}
        return state | {"_remembered": {}}

    @classmethod
    def from_json(cls, path: str) -> ByteLevelBpe:
        """Load a JSON file saved by the tokenizers library. Only the driver needs the file."""
        config = json.loads(Tokenizer.from_file(path).to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        expected = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if (
            config["normalizer"]
            or model.get("ignore_merges")
            or expected.items() - pre_tokenizer.items()
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(model["vocab"], model["merges"])

    @classmethod
    def from_ranks(cls, path: str) -> ByteLevelBpe:
        """Load a tiktoken file with one base64 token and its rank per line.

        Any pair of tokens whose concatenation is also a token becomes a merge rule.
        """
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {
            _bytes_to_unicode(base64.b64decode(line[0])): int(line[1])
            for line in lines
            if line
        }
        merges = [
            (token[:i], token[i:])
            for token in sorted(ranks, key=ranks.get)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        return cls(ranks, merges)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text in a batch as a list of token ids."""
        data, text_offsets = to_bytes_and_offsets(texts)
        split_offsets = _find_safe_split_offsets(data, text_offsets)
        chunks = to_binary_array(split_offsets, data).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed_ids = pa.array(self._packed_ids(distinct_chunks), pa.binary())
        id_bytes, id_offsets = to_bytes_and_offsets(packed_ids.take(chunks.indices))
        return to_list_array(
            id_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
            id_bytes.view(np.int32),
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Null and unknown ids decode to U+FFFD."""
        data, byte_offsets = to_bytes_and_offsets(
            self._token_bytes.take(self._known(ids))
        )
        return to_binary_array(byte_offsets[_get_list_offsets(ids)], data)

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return the start and end offsets of each token, in code points.

        A character split across tokens is included in the span of each of those tokens.
        """
        flat_ids = self._known(ids)
        list_offsets = _get_list_offsets(ids)
        char_counts, starts_mid_char = self._characters
        char_offsets = sizes_to_offsets(char_counts[flat_ids])
        stops = (
            char_offsets[1:]
            - np.repeat(char_offsets[list_offsets[:-1]], np.diff(list_offsets))
        ).astype(np.int32)
        return to_list_array(
            list_offsets, stops - (char_counts + starts_mid_char)[flat_ids]
        ), to_list_array(list_offsets, stops)

    def _packed_ids(self, chunks: list[bytes]) -> list[bytes]:
        """Return each chunk's token ids as packed 32-bit integers.

        Short chunks are cached until the cache is full, since frequent chunks tend to appear early.
        """
        packed_ids = list(map(self._remembered.get, chunks))
        uncached_indices = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            uncached_indices, self._merge([chunks[i] for i in uncached_indices])
        ):
            packed_ids[i] = ids
        remaining_capacity = _MAX_CACHED_CHUNKS - len(self._remembered)
        for i in uncached_indices[:remaining_capacity]:
            if len(chunks[i]) <= _MAX_CACHED_CHUNK_BYTES:
                self._remembered[chunks[i]] = packed_ids[i]
        return packed_ids

    def _merge(self, chunks: list[bytes]) -> list[bytes]:
        # Encode in small batches to keep the BPE model's merge queue short.
        sequences = (
            _END_OF_CHUNK.join([*map(self._pieces, batch), ""])
            for batch in batched(chunks, 32)
        )
        encoded = (
            self._merger.encode_batch_fast([sequence])[0].ids for sequence in sequences
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        is_token = ids < self.size
        byte_offsets = np.append(0, 4 * np.cumsum(is_token)[ids == self.size])
        packed_ids = ids[is_token].tobytes()
        return [
            packed_ids[start:stop] for start, stop in pairwise(byte_offsets.tolist())
        ]

    def _pieces(self, chunk: bytes) -> str:
        text = chunk.decode()
        if text.removeprefix(" ").isalpha():
            return _bytes_to_unicode(chunk)
        return _END_OF_PIECE.join(
            piece for piece, _ in self._splitter.pre_tokenize_str(text)
        )

    def _known(self, ids: pa.ListArray) -> np.ndarray:
        flat_ids = ids.flatten().fill_null(self.size).to_numpy()
        return np.where((flat_ids >= 0) & (flat_ids < self.size), flat_ids, self.size)

    @cached_property
    def _splitter(self) -> pre_tokenizers.ByteLevel:
        return pre_tokenizers.ByteLevel(add_prefix_space=False)

    @cached_property
    def _merger(self) -> Tokenizer:
        sentinels = {_END_OF_CHUNK: self.size, _END_OF_PIECE: self.size + 1}
        merges = [tuple(pair) for pair in json.loads(self._merges)]
        return Tokenizer(
            models.BPE(
                json.loads(self._vocabulary) | sentinels, merges, cache_capacity=0
            )
        )

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        tokens = ["\ufffd".encode()] * (self.size + 1)
        for token, token_id in json.loads(self._vocabulary).items():
            tokens[token_id] = token.translate(_BYTE_OF_CHARACTER).encode("latin-1")
        return pa.array(tokens, pa.binary())

    @cached_property
    def _characters(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of characters that start in each token, and whether it starts mid-character."""
        data, byte_offsets = to_bytes_and_offsets(self._token_bytes)
        is_continuation = data & 0xC0 == 0x80
        return (
            np.diff(sizes_to_offsets(~is_continuation)[byte_offsets]).astype(np.int32),
            is_continuation[byte_offsets[:-1]],
        )


def encode(
    docs: DataFrame,
    tokenizer: ByteLevelBpe,
    text_col: str = "text",
    offsets: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Replace the text column with ``token_ids``. Special tokens are neither added nor recognized.

    ``offsets`` adds ``token_starts`` and ``token_stops`` as code point offsets into the text.
    ``round_trip`` decodes the ids in the same pass and adds the bytes as ``decoded``.

    Null or empty text produces no ids, and text is never truncated. Rows are encoded independently,
    so duplicates are preserved and empty input produces empty output. Other columns pass through
    unless an added column has the same name.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(texts: pa.Array) -> list:
        ids = broadcast_tokenizer.value.encode(texts)
        spans = broadcast_tokenizer.value.offsets(ids) if offsets else ()
        return [
            ids,
            *spans,
            *([broadcast_tokenizer.value.decode(ids)] if round_trip else []),
        ]

    added_ddl = "token_ids array<int>"
    if offsets:
        added_ddl += ", token_starts array<int>, token_stops array<int>"
    if round_trip:
        added_ddl += ", decoded binary"
    return add_columns(
        docs,
        [sanitize_text(text_col)],
        encode_batch,
        added_ddl,
        [text_col],
        BATCH_BYTES,
    )


def decode(
    df: DataFrame, tokenizer: ByteLevelBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, adding the raw bytes as ``decoded`` and the UTF-8 string as ``text``.

    Characters split across tokens are reassembled. Incomplete characters at either end of a list
    become U+FFFD, as do null and unknown ids. A null list decodes to an empty string.
    """
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)
    ids = col(ids_col).cast("array<long>")
    decoded_df = add_columns(
        df, [ids], lambda ids: [broadcast_tokenizer.value.decode(ids)], "decoded binary"
    )
    return decoded_df.withColumn("text", sanitize_text("decoded"))


def _bytes_to_unicode(data: bytes) -> str:
    return codecs.charmap_decode(data, "strict", _CHARACTER_OF_BYTE)[0]


def _get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the pre-tokenizer always splits, regardless of context.

    These are text boundaries, the last space before a word, and punctuation right after a letter.
    """
    raw_bytes = data.tobytes()
    is_letter, is_punctuation, may_be_space = (
        np.frombuffer(raw_bytes.translate(table), bool)
        for table in (_IS_LETTER, _IS_PUNCTUATION, _MAY_BE_SPACE)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == 0x20) & ~may_be_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
