"""Hashed words of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``A``-``Z`` count as lower case.  Other tables of breaks
and letters give other kinds of words.  Words become 64-bit hashes, so a batch of
texts is one flat array plus one offset per text and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
"""Texts are hashed in slices of about this many bytes, which bounds memory and fits the cache."""

_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = np.isin(_BYTES, list(b" \t\n\v\f\r"))
_LOWER = np.where((_BYTES >= ord("A")) & (_BYTES <= ord("Z")), _BYTES + 32, _BYTES)
AS_WRITTEN = np.random.default_rng(20).integers(1, 2**63, 256).astype(np.uint64)
LOWER_CASE = AS_WRITTEN[_LOWER]
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text column into runs of rows of about ``max_bytes``; yields (first row, slice).

    A longer text is a slice of its own.  Nulls become empty texts.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, texts.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice of :func:`text_slices` and where each text begins and ends in them."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or ends[0] == ends[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def _run_sums(data: np.ndarray, ends: np.ndarray, breaks: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The hash of every word before its bits are spread, the offsets of each text's words and the last word's length."""
    filled = ~breaks[data]
    if not filled.any():
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), 0
    starts = filled.copy()
    starts[1:] &= ~filled[:-1]
    firsts = ends[:-1][ends[:-1] < ends[1:]]
    starts[firsts] = filled[firsts]
    begins = np.flatnonzero(starts)
    offsets = np.searchsorted(begins, ends)
    where = np.cumsum(filled)[begins] - 1
    values = letters[data[filled]]
    lengths = np.diff(np.append(where, len(values)))
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    values *= powers[np.arange(len(values)) - np.repeat(where, lengths)]
    return np.add.reduceat(values, where), offsets, int(lengths[-1])


def word_hashes(
    texts: pa.Array, breaks: np.ndarray = _IS_SPACE, letters: np.ndarray = LOWER_CASE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, in order, and the offsets of each text's words.

    ``breaks`` tells which bytes part words, ``letters`` gives each byte its value.
    One long text is hashed piece by piece, so it needs little more memory than its hashes.
    """
    data, ends = text_bytes(texts)
    if len(texts) != 1 or len(data) <= 2 * SLICE_BYTES:
        sums, offsets, _ = _run_sums(data, ends, breaks, letters)
        return mix(sums), offsets
    pieces, open_length = [np.zeros(0, np.uint64)], 0
    for start in range(0, len(data), SLICE_BYTES):
        piece = data[start : start + SLICE_BYTES]
        sums, _, length = _run_sums(piece, np.array([0, len(piece)]), breaks, letters)
        if open_length and not breaks[piece[0]]:  # the last word goes on
            pieces[-1][-1:] += sums[:1] * np.uint64(pow(int(_BASE), open_length, 1 << 64))
            length += open_length if len(sums) == 1 else 0
            sums = sums[1:]
        open_length = 0 if breaks[piece[-1]] else length
        if len(sums):
            pieces.append(sums)
    hashes = mix(np.concatenate(pieces))
    return hashes, np.array([0, len(hashes)])


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the offsets of each text's runs.

    A text of fewer words, but not none, has one run: all its words.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(runs)])
    first = np.arange(out[-1]) - np.repeat(out[:-1], runs) + np.repeat(offsets[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    total = np.zeros(len(first), np.uint64)
    for k in range(size):
        at = first + k
        inside = at < last
        word = np.where(inside, words[np.minimum(at, len(words) - 1)], np.uint64(0)) if len(words) else total
        total = mix(total * _BASE + word + np.uint64(1))
    return total, out
