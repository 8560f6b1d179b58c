"""Tokenize batches of texts into NumPy arrays of word offsets and 64-bit hashes."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from orderhouse.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_LETTER_OR_DIGIT = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to 64-bit hashes using the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(_HASH_MULTIPLIER)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ (values >> 31)


def hash_spans(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive, position-independent rolling hash of each span of ``hashes``."""
    powers, inverses = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (_HASH_MULTIPLIER, pow(_HASH_MULTIPLIER, -1, 1 << 64))
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
    )


def lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word ``i`` is ``raw[starts[i]:stops[i]]``. Text ``t`` starts at byte ``text_starts[t]``, ends
    with an appended newline, and contains words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(
        self, raw: bytes, text_starts: np.ndarray, in_word: np.ndarray
    ) -> None:
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        self.raw = raw
        self.text_starts = text_starts
        self.starts = edges[::2].copy()
        self.stops = edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_starts)
        self.counts = np.diff(self.bounds)
        self._in_word = in_word

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace without normalization."""
        raw, text_starts = _join_lines(texts)
        return cls(raw, text_starts, np.frombuffer(raw.translate(_NOT_SPACE), bool))

    @classmethod
    def normalized(cls, texts: pa.Array, inner: bytes = b"") -> TokenizedTexts:
        """Tokenize into lowercase alphanumeric runs. A symbol in ``inner`` can join two runs."""
        raw, text_starts = _join_lines(pc.utf8_lower(texts))
        data = np.frombuffer(raw, np.uint8)
        in_word = np.frombuffer(raw.translate(_LETTER_OR_DIGIT), bool).copy()
        # Non-ASCII whitespace and punctuation are in U+0080-00BF, U+2000-207F and U+3000-303F.
        lead_offsets = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
        for separator_offsets, width in (
            (lead_offsets[prefixes < 0xC300], 2),
            (lead_offsets[np.isin(prefixes, (0xE280, 0xE281, 0xE380))], 3),
        ):
            in_word[separator_offsets[:, None] + np.arange(width)] = False
        if inner:
            is_inner = raw.translate(bytes(byte in inner for byte in range(256)))
            symbol_offsets = np.flatnonzero(np.frombuffer(is_inner, bool))
            in_word[symbol_offsets] = (
                in_word[symbol_offsets - 1] & in_word[symbol_offsets + 1]
            )
        return cls(raw, text_starts, in_word)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Words of up to 16 bytes are read as two overlapping integers."""
        uint64_view = np.ndarray(
            len(self.raw), "<u8", self.raw + bytes(8), strides=(1,)
        )
        sizes = self.stops - self.starts
        prefixes = uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = mix64(prefixes + sizes.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER))
        over_8_bytes = np.flatnonzero(sizes > 8)
        hashes[over_8_bytes] = mix64(
            hashes[over_8_bytes] ^ uint64_view[self.stops[over_8_bytes] - 8]
        )
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        spans = zip(
            self.starts[over_16_bytes].tolist(), self.stops[over_16_bytes].tolist()
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxh3_64_intdigest(self.raw[a:b]) for a, b in spans), "u8"
        )
        return hashes

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def strings(self) -> pa.StringArray:
        """Return the words as an Arrow string array."""
        word_bytes = np.frombuffer(self.raw, np.uint8)[self._in_word]
        return to_binary_array(
            sizes_to_offsets(self.stops - self.starts), word_bytes
        ).view(pa.string())

    def spaced(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each span of one or more words, joined by single spaces."""
        mask = self._in_word.copy()
        mask[self.stops] = True
        joined = np.frombuffer(self.raw, np.uint8)[mask].tobytes()
        joined = joined.translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
        offsets = sizes_to_offsets(self.stops - self.starts + 1)
        spans = zip(
            offsets[start_indices].tolist(),
            (offsets[start_indices + lengths] - 1).tolist(),
        )
        return [joined[start:stop] for start, stop in spans]


def _join_lines(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    data, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
    )
    return data.tobytes(), offsets
