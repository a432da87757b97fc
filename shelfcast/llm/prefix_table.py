"""Byte-pair encoding (BPE) by dynamic programming over a table of each prefix's last token, with no merge loop.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, meaning that
the pair's concatenated text encodes to those same two tokens (Berglund and van der Merwe 2023). So of the
pieces that end at a position, exactly one is compatible with the last token of the preceding prefix, and that
piece is the last token of the current prefix. An Aho-Corasick automaton lists the pieces that end at each
position. Once the table is filled, the tokens are recovered by backtracking.

Filling the table is vectorized across all distinct segments in a batch of texts, one byte position per step.
"""

from __future__ import annotations

from collections import deque
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shelfcast.llm.batches import binary_array, get_bytes_and_offsets
from shelfcast.llm.piece_model import PieceType, PieceModel

_NO_MERGE = np.float32(-np.inf)
_MEMO_BITS = 20
# With fewer active segments than this, a vectorized step is slower than a plain Python loop.
_MIN_VECTORIZED_SEGMENTS = 24


class PieceAutomaton:
    """A byte-level Aho-Corasick automaton that matches vocabulary pieces."""

    def __init__(self, pieces: dict[bytes, int], sentinel_id: int):
        children: list[dict[int, int]] = [{}]
        token_by_state = {}
        for piece, token in pieces.items():
            state = 0
            for byte in piece:
                state = children[state].setdefault(byte, len(children))
                if state == len(children):
                    children.append({})
            token_by_state[state] = token
        self.next_state = np.zeros(
            (len(children), 256), np.min_scalar_type(len(children))
        )
        # The longest piece matched in each state and, for each piece, the longest piece that is its proper suffix.
        self.longest = np.full(len(children), sentinel_id, np.int32)
        self.shorter = np.full(sentinel_id + 1, sentinel_id, np.int32)
        queue = deque([(0, 0)])
        while queue:
            state, failure_link = queue.popleft()
            self.next_state[state] = self.next_state[failure_link]
            self.longest[state] = token_by_state.get(state, self.longest[failure_link])
            if state in token_by_state:
                self.shorter[token_by_state[state]] = self.longest[failure_link]
            for byte, child in children[state].items():
                queue.append((child, self.next_state[state, byte]))
                self.next_state[state, byte] = child


class PairCompatibilityChecker:
    """Checks whether two tokens remain separate when their concatenated text is encoded.

    Each piece is built from its characters by a fixed sequence of merges. The check replays both tokens' merges
    in score order, leftmost first, and fails if the two symbols at the token boundary would ever merge instead.
    """

    def __init__(self, model: PieceModel):
        self._ids = {
            surface.decode(): token
            for surface, token in model.ids_of(PieceType.NORMAL).items()
        }
        self._scores = model.scores
        self._n_ids = len(model.surfaces) + 1
        shape = (self._n_ids, max(map(len, self._ids)))
        # Indexed by (token, step): the score of the next merge, and the first and last symbols before that merge.
        self._next_score = np.full(shape, _NO_MERGE)
        self._first, self._last = np.full((2, *shape), self._n_ids - 1, np.int32)
        self.reachable = {
            text.encode(): token
            for text, token in self._ids.items()
            if self._record(text, token)
        }
        merges = {
            self._ids[text[:split_idx]] * self._n_ids
            + self._ids[text[split_idx:]]: model.scores[token]
            for text, token in self._ids.items()
            for split_idx in range(1, len(text))
            if text[:split_idx] in self._ids and text[split_idx:] in self._ids
        } | {self._n_ids**2: _NO_MERGE}
        self._merge_pairs = np.array(sorted(merges))
        self._merge_scores = np.array(
            [merges[pair] for pair in sorted(merges)], np.float32
        )
        self._memo = np.full(1 << _MEMO_BITS, -1, np.int64)

    def _record(self, text: str, token: int) -> bool:
        """Record a piece's merge sequence. Return False if the merges never produce it, making it unreachable."""
        symbols = list(text)
        for step in range(len(text)):
            self._first[token, step], self._last[token, step] = (
                self._ids[symbols[0]],
                self._ids[symbols[-1]],
            )
            merged_ids = (
                self._ids.get(left + right) for left, right in zip(symbols, symbols[1:])
            )
            candidates = [
                (-self._scores[merged_id], idx)
                for idx, merged_id in enumerate(merged_ids)
                if merged_id is not None
            ]
            if not candidates:
                break
            cost, idx = min(candidates)
            self._next_score[token, step] = -cost
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
        return len(symbols) == 1

    def _play(self, pairs: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(pairs), bool)
        rows, (left, right) = np.arange(len(pairs)), np.divmod(pairs, self._n_ids)
        left_step = right_step = np.zeros(len(pairs), np.int64)
        while len(rows):
            boundary_pair = (
                self._last[left, left_step].astype(np.int64) * self._n_ids
                + self._first[right, right_step]
            )
            merge_idx = self._merge_pairs.searchsorted(boundary_pair)
            boundary_score = np.where(
                self._merge_pairs[merge_idx] == boundary_pair,
                self._merge_scores[merge_idx],
                _NO_MERGE,
            )
            left_score = self._next_score[left, left_step]
            right_score = self._next_score[right, right_step]
            merges_at_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_compatible[rows[merges_at_boundary]] = False
            active = np.flatnonzero(
                ~merges_at_boundary & (np.maximum(left_score, right_score) > _NO_MERGE)
            )
            advance_left = (left_score >= right_score)[active]
            rows = rows[active]
            left = left[active]
            right = right[active]
            left_step = left_step[active] + advance_left
            right_step = right_step[active] + ~advance_left
        return is_compatible

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check a batch of token pairs. Results go in a fixed-size cache, where a collision evicts the old entry."""
        pairs = left.astype(np.int64) * self._n_ids + right
        slots = (pairs * 2654435761 >> 16) & (len(self._memo) - 1)
        entries = self._memo.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            entries[misses] = self._memo[slots[misses]] = pairs[
                misses
            ] << 1 | self._play(pairs[misses])
        return (entries & 1).astype(bool)


class PrefixTableEncoder:
    """Encodes normalized UTF-8 text with the given model. Out-of-vocabulary characters fall back to byte tokens."""

    def __init__(self, model: PieceModel):
        # The first id past the vocabulary is a "no piece" sentinel. It is compatible with every token and spans one byte.
        self._none = len(model.surfaces)
        self._pairs = PairCompatibilityChecker(model)
        self._automaton = PieceAutomaton(self._pairs.reachable, self._none)
        self._lengths = np.array([*map(len, model.surfaces), 1])
        byte_ids = model.ids_of(PieceType.BYTE)
        self._byte_ids = np.array(
            [byte_ids[bytes([byte])] for byte in range(256)], np.int32
        )
        self._parted = np.ones(1 << 16, bool)
        self._parted[
            list(
                {
                    a << 8 | b
                    for piece in self._pairs.reachable
                    for a, b in zip(piece, piece[1:])
                }
            )
        ] = False
        self._is_compatible = lru_cache(1 << 16)(
            lambda a, b: self._pairs.compatible(np.array([a]), np.array([b]))[0]
        )

    def _last_tokens(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Build the prefix table: for each byte of each segment, the last token of the prefix ending at that byte."""
        table = np.empty(len(data), np.int32)
        automaton = self._automaton
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths)
        starts = offsets[longest_first]
        lengths = lengths[longest_first]
        states, depth = np.zeros(len(starts), np.int64), 0
        while (
            n_active := len(starts) - lengths[::-1].searchsorted(depth, "right")
        ) >= _MIN_VECTORIZED_SEGMENTS:
            positions = starts[:n_active] + depth
            states = automaton.next_state.take(
                states[:n_active] << 8 | data.take(positions)
            ).astype(np.int64)
            candidates = automaton.longest.take(states)
            while len(positions):
                table[positions] = candidates
                token_lengths = self._lengths.take(candidates)
                prev_tokens = np.where(
                    token_lengths > depth,
                    self._none,
                    table.take(positions - token_lengths),
                )
                incompatible = np.flatnonzero(
                    ~self._pairs.compatible(prev_tokens, candidates)
                )
                positions = positions.take(incompatible)
                candidates = automaton.shorter.take(candidates.take(incompatible))
            depth += 1
        for start, length, state in zip(starts[:n_active], lengths, states):
            self._finish(
                data[start : start + length],
                table[start : start + length],
                depth,
                state,
            )
        return table

    def _finish(
        self, data: np.ndarray, table: np.ndarray, depth: int, state: int
    ) -> None:
        """Fill the remaining table entries of one long segment with a scalar loop."""
        automaton = self._automaton
        for position, byte in enumerate(data[depth:].tobytes(), depth):
            state = automaton.next_state.item(state, byte)
            token = automaton.longest.item(state)
            while (prev_position := position - self._lengths.item(token)) >= 0:
                if self._is_compatible(table.item(prev_position), token):
                    break
                token = automaton.shorter.item(token)
            table[position] = token

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        data, offsets = get_bytes_and_offsets(segments)
        table = self._last_tokens(data, offsets)
        is_token_end = np.zeros(len(data), bool)
        starts, positions = offsets[:-1], offsets[1:] - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths.take(table.take(positions))
            active = np.flatnonzero(positions >= starts)
            starts = starts.take(active)
            positions = positions.take(active)
        token_ends = np.flatnonzero(is_token_end)
        tokens = table.take(token_ends)
        tokens = np.where(
            tokens == self._none, self._byte_ids.take(data.take(token_ends)), tokens
        )
        return pa.ListArray.from_arrays(
            token_ends.searchsorted(offsets).astype(np.int32), tokens
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and each text's offset into it."""
        data, text_offsets = get_bytes_and_offsets(texts)
        # No token spans a byte pair that occurs in no piece, so split there and encode the segments independently.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = binary_array(data, segment_offsets).dictionary_encode()
        encoded = self._encode_stretches(segments.dictionary).take(segments.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[segment_offsets.searchsorted(text_offsets)],
        )
