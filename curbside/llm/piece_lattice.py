"""Batch tokenization into SentencePiece pieces, using suffix-array matching.

1. Split the texts wherever no piece can span two adjacent characters, then deduplicate and concatenate the
   fragments, so that a frequent word is indexed only once per batch.
2. Build a suffix array of the result by prefix doubling, up to the length of the longest piece.
3. Find each piece's range of occurrences with two binary searches. Each occurrence is an edge of the lattice.
4. Sort the edges by their end offset within the fragment and relax them in that order, vectorised across
   fragments. Then backtrack from the end of each fragment to recover the path.

For a unigram model the best path has the highest total score. BPE scores are merge ranks, so their sum is
meaningless. Instead, a sequence of pieces is a valid BPE encoding if and only if every adjacent pair re-encodes
to the same two pieces, so an edge is relaxed only if it can follow the piece that ends at its start.
"""

from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from curbside.errors import SizeLimitError
from curbside.llm.piece_model import BPE, PieceModel

_SEPARATOR, _LAST_SYMBOL = 0, 0xFFFF
_NO_PIECE = -1
_TABLE_BITS = 21
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class _Edges(NamedTuple):
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class PieceEncoder:
    """Text encoder for a single model. Its lookup tables are built lazily and have a fixed size."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._spellings = list(model.spellings)
        self._ids = np.array(list(model.spellings.values()), np.int32)
        self._scores = np.array(model.scores)[self._ids]
        self._lengths = np.array(list(map(len, self._spellings)), np.int32)
        if np.count_nonzero(self._lengths == 1) >= _LAST_SYMBOL:
            raise SizeLimitError(
                f"More than {_LAST_SYMBOL - 1:,} characters in the vocabulary"
            )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Return the token ids of each text."""
        preprocessed = [self.model.spelled(text) for text in texts]
        text_bounds = np.cumsum([0, *map(len, preprocessed)])
        if not text_bounds[-1]:
            return [np.zeros(0, np.int32) for _ in texts]
        symbols = self._symbols("".join(preprocessed))
        bounds = self._fragment_bounds(symbols, text_bounds)
        fragments, fragment_indices = _deduplicate_fragments(symbols, bounds)
        pieces, counts = self._segment(fragments)
        offsets = np.cumsum(counts, dtype=np.int32) - counts
        ids = self._ids[pieces][
            _concatenated_ranges(offsets[fragment_indices], counts[fragment_indices])
        ]
        id_bounds = np.append(0, np.cumsum(counts[fragment_indices]))[
            np.searchsorted(bounds, text_bounds)
        ]
        return [ids[start:end] for start, end in pairwise(id_bounds)]

    def _symbols(self, text: str) -> np.ndarray:
        return self._alphabet[
            np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        ]

    def _fragment_bounds(
        self, symbols: np.ndarray, text_bounds: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._spanned_pairs[_hash_slots(symbols[:-1], symbols[1:])]
        is_boundary[text_bounds] = True
        return np.flatnonzero(is_boundary)

    def _segment(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment separator-terminated fragments, returning all their pieces and the piece count per fragment."""
        ends = np.flatnonzero(fragments == _SEPARATOR)
        starts = np.append(0, ends[:-1] + 1)
        depths = _concatenated_ranges(np.zeros_like(starts), ends + 1 - starts)
        last_piece = self._relax(
            self._occurrences(fragments),
            depths.astype(np.min_scalar_type(depths.max())),
        )

        on_path = np.zeros(len(fragments), bool)
        positions = ends
        while len(positions):
            on_path[positions] = True
            positions = positions - self._lengths[last_piece[positions]]
            positions = positions[depths[positions] > 0]
        return last_piece[on_path], np.add.reduceat(on_path, starts, dtype=np.int32)

    def _occurrences(self, fragments: np.ndarray) -> _Edges:
        lower_keys, upper_keys = self._search_keys
        depth = lower_keys.itemsize // 2
        order = _suffix_array(fragments, depth)
        suffixes = _to_sort_keys(
            sliding_window_view(np.pad(fragments, (0, depth)).astype(">u2"), depth)[
                order
            ]
        )
        range_starts = np.searchsorted(suffixes, lower_keys, "left")
        counts = np.searchsorted(suffixes, upper_keys, "right") - range_starts
        starts = order[_concatenated_ranges(range_starts, counts)]
        pieces = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        return _Edges(starts, starts + np.repeat(self._lengths, counts), pieces)

    def _relax(self, edges: _Edges, depths: np.ndarray) -> np.ndarray:
        """Return, for each position, the last piece of the best path from the start of its fragment."""
        last_piece = np.full(len(depths), _NO_PIECE, np.int32)
        best_scores = np.where(depths == 0, 0.0, -np.inf)
        edge_depths = depths[edges.ends]
        order = np.argsort(edge_depths, kind="stable")
        for lo, hi in pairwise(np.cumsum(np.bincount(edge_depths)).tolist()):
            starts, ends, pieces = (column[order[lo:hi]] for column in edges)
            if self.model.algorithm == BPE:
                selected = self._can_follow(last_piece[starts], pieces)
            else:
                path_scores = best_scores[starts] + self._scores[pieces]
                ranked = np.lexsort((starts, -path_scores, ends))
                selected = ranked[np.diff(ends[ranked], prepend=-1) > 0]
                best_scores[ends[selected]] = path_scores[selected]
            last_piece[ends[selected]] = pieces[selected]
        return last_piece

    def _can_follow(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Check whether BPE preserves each pair. Each cache slot stores its latest entry as `2 * pair_key + result`."""
        pair_keys = (lefts.astype(np.int64) + 1) * len(self._ids) + rights
        slots = _hash_slots(lefts, rights)
        entries = self._remembered[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_lefts, new_rights = np.divmod(new_keys, len(self._ids))
            results = list(
                map(self._stays_apart, (new_lefts - 1).tolist(), new_rights.tolist())
            )
            entries[misses] = self._remembered[slots[misses]] = (
                2 * new_keys + results
            )[inverse]
        return entries & 1 == 1

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check whether two pieces re-encode to themselves, merging by highest score and then leftmost position."""
        expected = [
            self._spellings[piece] for piece in (left, right) if piece != _NO_PIECE
        ]
        parts = list("".join(expected))
        while len(parts) > 1:
            scores = [self._score_of.get(a + b, -np.inf) for a, b in pairwise(parts)]
            if (best_score := max(scores)) == -np.inf:
                break
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == expected

    @cached_property
    def _score_of(self) -> dict[str, float]:
        return dict(zip(self._spellings, self._scores.tolist(), strict=True))

    @cached_property
    def _remembered(self) -> np.ndarray:
        return np.full(1 << _TABLE_BITS, -1, np.int64)

    @cached_property
    def _alphabet(self) -> np.ndarray:
        """Lookup table from the code point of each single-character piece to its 1-based symbol."""
        code_points = [ord(piece) for piece in self._spellings if len(piece) == 1]
        symbols = np.zeros(max(code_points) + 1, np.uint16)
        symbols[code_points] = np.arange(1, len(code_points) + 1)
        return symbols

    @cached_property
    def _spanned_pairs(self) -> np.ndarray:
        """Hashed set of the adjacent symbol pairs within pieces. A collision only makes a fragment longer."""
        pairs = self._symbols(
            "".join(a + b for piece in self._spellings for a, b in pairwise(piece))
        )
        spanned = np.zeros(1 << _TABLE_BITS, bool)
        spanned[_hash_slots(pairs[::2], pairs[1::2])] = True
        return spanned

    @cached_property
    def _search_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper binary search keys for the suffixes that start with each piece."""
        mask = np.arange(self._lengths.max()) < self._lengths[:, None]
        lower = np.full(mask.shape, _SEPARATOR, ">u2")
        upper = np.full(mask.shape, _LAST_SYMBOL, ">u2")
        lower[mask] = upper[mask] = self._symbols("".join(self._spellings))
        return _to_sort_keys(lower), _to_sort_keys(upper)


def _deduplicate_fragments(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct fragments, separator-terminated and concatenated, and each input's index among them."""
    buffers = [None, pa.py_buffer(bounds * symbols.itemsize), pa.py_buffer(symbols)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    _, offsets, content = encoded.dictionary.buffers()
    ends = (
        np.frombuffer(offsets, np.int64, len(encoded.dictionary) + 1)[1:]
        // symbols.itemsize
    )
    return (
        np.insert(np.frombuffer(content, symbols.dtype, ends[-1]), ends, _SEPARATOR),
        encoded.indices.to_numpy(),
    )


def _suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by the first `depth` symbols of each suffix."""
    keys, width = symbols.astype(np.uint64), 1
    while width < depth:
        if keys.max() >> 32:
            keys = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        next_keys = keys[width:]
        keys = keys << np.uint64(int(keys.max()).bit_length())
        keys[: len(next_keys)] |= next_keys
        width *= 2
    return np.argsort(keys).astype(np.int32)


def _to_sort_keys(rows: np.ndarray) -> np.ndarray:
    """View rows of big-endian symbols as byte strings, which preserves their sort order."""
    return rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel()


def _concatenated_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    shifts = (starts - (np.cumsum(counts) - counts)).astype(np.int32)
    return np.repeat(shifts, counts) + np.arange(counts.sum(), dtype=np.int32)


def _hash_slots(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    hashes = lefts.astype(np.uint32)
    hashes *= _HASH_MULTIPLIER
    hashes += rights.astype(np.uint32)
    hashes *= _HASH_MULTIPLIER
    return hashes >> (32 - _TABLE_BITS)
