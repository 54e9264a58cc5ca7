"""Vectorised SentencePiece encoding of words, using a suffix array of their concatenation.

1. Concatenate the words, with a separator after each, and build the suffix array.
2. Binary search for the suffixes that start with each piece. Each match is a lattice edge.
3. Sort the edges by offset within their *segment*: the range between two boundaries that no edge
   crosses. Every path goes through those boundaries, so segments are independent.
4. Relax the edges in that order, one offset at a time across all segments. Text without spaces,
   such as Chinese or base64, therefore needs only as many steps as its longest segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from condolake.llm.piece_model import PieceModel
from condolake.llm.workers import flatten_bytes, index_ranges, chunk_texts

Edges = Iterator[tuple[np.ndarray, np.ndarray]]

_INDEX_BYTES = 1 << 17


def encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    """Encode each normalised word as a list of piece ids."""
    return pa.concat_arrays(
        [_encode(model, chunk) for chunk in chunk_texts(words, _INDEX_BYTES)]
    )


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first ``depth`` symbols."""
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_len = 1
    while True:
        # Pack as many ranks as fit into one integer sort key.
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = min(63 // rank_bits, -(-depth // prefix_len))
        padded = np.pad(ranks, (0, ranks_per_key * prefix_len))
        keys = np.zeros(len(ranks), np.int64)
        for i in range(ranks_per_key):
            keys = keys << rank_bits | padded[i * prefix_len :][: len(ranks)]
        order = np.argsort(keys)
        prefix_len = prefix_len * ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=-1) > 0)


def occurrences(
    patterns: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and start positions of all matches of ``patterns`` in ``symbols``."""
    depth = patterns.shape[1]
    suffix_array = build_suffix_array(symbols, depth)

    def to_byte_strings(rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, ">u2").view(f"S{2 * depth}").ravel()

    suffixes = to_byte_strings(
        sliding_window_view(np.pad(symbols, (0, depth)), depth)[suffix_array]
    )
    low = np.searchsorted(suffixes, to_byte_strings(patterns))
    high = np.searchsorted(
        suffixes, to_byte_strings(np.where(patterns, patterns, 0xFFFF)), "right"
    )
    return (
        np.repeat(np.arange(len(patterns)), high - low),
        suffix_array[index_ranges(low, high - low)],
    )


def _encode(model: PieceModel, words: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(words)
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    char_symbols = model.symbol_of[code_points]
    # Separators and unknown characters are both symbol 0, which no piece contains.
    word_ends = np.searchsorted(char_starts, offsets[1:])
    symbols = np.insert(char_symbols, word_ends, 0)
    path_pieces = _find_best_paths(model, symbols)

    id_at_byte = np.full(len(data), -1, np.int32)
    id_at_byte[char_starts] = np.delete(
        path_pieces, word_ends + np.arange(len(word_ends))
    )
    is_unknown = np.repeat(char_symbols == 0, np.diff(char_starts, append=len(data)))
    if len(model.byte_ids):
        id_at_byte[is_unknown] = model.byte_ids[data[is_unknown]]
    else:
        follows_unknown = np.append(False, is_unknown)
        follows_unknown[offsets] = False
        id_at_byte[is_unknown & ~follows_unknown[:-1]] = model.unknown_id
    piece_starts = np.flatnonzero(id_at_byte >= 0)
    return pa.ListArray.from_arrays(
        np.searchsorted(piece_starts, offsets), id_at_byte[piece_starts]
    )


def _find_best_paths(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """Return the id of the best-path piece starting at each position, or -1 if there is none."""
    rows, starts = occurrences(model.spellings, symbols)
    pieces = model.matchable[rows]
    positions = np.arange(len(symbols))
    max_ends = np.zeros(len(symbols), np.intp)
    np.maximum.at(max_ends, starts + 1, starts + model.lengths[pieces])
    is_boundary = np.maximum.accumulate(max_ends) <= positions
    last_piece = _relax_edges(
        model, _edges_by_position(pieces, starts, is_boundary), is_boundary
    )
    return _backtrack(model, last_piece, is_boundary)


def _edges_by_position(
    pieces: np.ndarray, starts: np.ndarray, is_boundary: np.ndarray
) -> Edges:
    """Yield the piece ids and start positions of the edges, grouped by offset in their segment."""
    positions = np.arange(len(is_boundary))
    offsets = positions - np.maximum.accumulate(np.where(is_boundary, positions, 0))
    offsets = offsets.astype(np.min_scalar_type(offsets.max()))[starts]
    order = np.argsort(offsets, kind="stable")
    pieces, starts = pieces[order], starts[order]
    for low, high in pairwise([0, *np.cumsum(np.bincount(offsets)).tolist()]):
        yield pieces[low:high], starts[low:high]


def _relax_edges(
    model: PieceModel, edges: Edges, is_boundary: np.ndarray
) -> np.ndarray:
    """Return the last piece of the best path to each position from the preceding boundary.

    For a unigram model, an edge is selected if it improves the path score. For BPE, it is selected
    if it can follow the piece ending at its start, which holds for exactly one incoming edge.
    """
    last_piece = np.full(len(is_boundary), model.no_piece, np.int32)
    best_scores = np.full(len(is_boundary), -np.inf)
    for offset, (pieces, starts) in enumerate(edges):
        ends = starts + model.lengths[pieces]
        if not offset:
            selected, best_scores[ends] = slice(None), model.scores[pieces]
        elif model.merges:
            selected = model.merges.stay_apart(last_piece[starts], pieces)
        else:
            path_scores = best_scores[starts] + model.scores[pieces]
            selected = path_scores > best_scores[ends]
            best_scores[ends[selected]] = path_scores[selected]
        last_piece[ends[selected]] = pieces[selected]
    return last_piece


def _backtrack(
    model: PieceModel, last_piece: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Backtrack from the end of every segment, recording each piece at its start position."""
    path_pieces = np.full(len(last_piece), -1, np.int32)
    positions = np.flatnonzero(is_boundary & (last_piece != model.no_piece))
    while len(positions):
        pieces = last_piece[positions]
        positions = positions - model.lengths[pieces]
        path_pieces[positions] = pieces
        positions = positions[~is_boundary[positions]]
    return path_pieces
