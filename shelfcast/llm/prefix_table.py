"""Linear-time BPE encoding that uses dynamic programming over prefixes instead of applying merges to each word.

A token sequence is the encoding of a word if and only if every adjacent pair is *compatible*: encoding the pair on its
own yields the same two tokens. Of all pieces that are suffixes of a prefix, exactly one is therefore compatible with
the last token of the preceding prefix. An Aho-Corasick automaton enumerates those pieces, a table stores the last
token of each prefix, and backtracking through the table recovers the ids. Runtime is linear in the word length.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from shelfcast.llm.ragged import lengths_to_offsets, ranges

# Sentinel for the start of a word and for out-of-vocabulary characters. It never merges with another token.
NO_TOKEN = -1

# Cache size (a prime). A collision evicts the earlier entry, which costs time but does not affect the output.
_VERDICT_SLOTS = 2_097_143

# Words are processed in lockstep, one character per step, while enough remain for vectorization to pay off.
_MIN_VECTORIZED_BATCH = 32


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class PieceAutomaton:
    """Aho-Corasick automaton with failure links resolved. ``moves`` maps (state, character class) to the next state.

    ``longest`` holds the longest piece matched at each state, and ``shorter`` links each piece to the next shorter
    match. Single-character pieces are looked up in ``single`` instead, so only characters of longer ones need a class.
    """

    def __init__(self, pieces: Mapping[int, str]):
        tokens, lengths = np.array(list(pieces)), np.array(
            list(map(len, pieces.values()))
        )
        characters, starts = (
            code_points("".join(pieces.values())),
            lengths_to_offsets(lengths)[:-1],
        )
        self.sizes = np.ones(tokens.max() + 2, np.int64)
        self.sizes[tokens] = lengths
        self.single = np.full(sys.maxunicode + 1, NO_TOKEN, np.int32)
        self.single[characters[starts[lengths == 1]]] = tokens[lengths == 1]
        tokens, starts, lengths = (
            column[lengths > 1] for column in (tokens, starts, lengths)
        )
        alphabet = np.unique(characters[ranges(starts, lengths)])
        self.classes = np.zeros(sys.maxunicode + 1, np.int32)
        self.classes[alphabet] = np.arange(1, len(alphabet) + 1)

        piece_states = np.zeros(len(tokens), np.int64)
        levels = []
        num_states = 1
        for depth in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > depth)
            edges, edge_indices = np.unique_inverse(
                piece_states[active] << 32 | characters[starts[active] + depth]
            )
            piece_states[active] = num_states + edge_indices
            levels.append(
                (num_states + np.arange(len(edges)), edges >> 32, edges & 0xFFFFFFFF)
            )
            num_states += len(edges)
        self.moves = np.zeros(
            (num_states, len(alphabet) + 1), np.min_scalar_type(num_states)
        )
        self.longest = np.full(num_states, NO_TOKEN)
        failure_links = np.zeros(num_states, np.int64)
        self.longest[piece_states] = tokens
        for states, parents, edge_chars in levels:
            failure_links[states] = self.moves[
                failure_links[parents], self.classes[edge_chars]
            ]
            self.moves[parents, self.classes[edge_chars]] = states
            self.moves[states] = self.moves[failure_links[states]]
            non_terminal = states[self.longest[states] == NO_TOKEN]
            self.longest[non_terminal] = self.longest[failure_links[non_terminal]]
        self.shorter = np.full(len(self.sizes), NO_TOKEN)
        self.shorter[tokens] = self.longest[failure_links[piece_states]]


class PairCompatibilityCache:
    """Lazily computed cache of token pair compatibility. Lower ``ranks`` merge first."""

    def __init__(self, pieces: Mapping[int, str], ranks: Mapping[str, float]):
        self._spellings = pieces
        self._ranks = ranks
        self._histories = {}
        self._stride = max(pieces) + 2
        self._slots = np.full(_VERDICT_SLOTS, -1)

    def _history(self, token: int) -> list[tuple[float, str, str]]:
        """Return a token's merge history as one (next merge rank, first symbol, last symbol) tuple per step."""
        if token not in self._histories:
            symbols, states = list(self._spellings[token]), []
            while not states or states[-1][0] < math.inf:
                merges = (
                    (self._ranks.get(a + b, math.inf), pos)
                    for pos, (a, b) in enumerate(pairwise(symbols))
                )
                rank, pos = min(merges, default=(math.inf, 0))
                states.append((rank, symbols[0], symbols[-1]))
                symbols[pos : pos + 2] = ["".join(symbols[pos : pos + 2])]
            self._histories[token] = states
        return self._histories[token]

    def _judge(self, left: int, right: int) -> bool:
        """Replay both merge histories by rank, leftmost first on ties; return False if a cross-boundary merge wins."""
        history = self._history(right)
        if history[-1][1] != self._spellings[right]:
            return False
        if left == NO_TOKEN:
            return True
        left_steps = iter(self._history(left))
        right_steps = iter(history)
        (left_rank, _, left_symbol), (right_rank, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while True:
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank > right_rank:
                right_rank, right_symbol, _ = next(right_steps)
            elif left_rank < math.inf:
                left_rank, _, left_symbol = next(left_steps)
            else:
                return True

    def of_pair(self, left: int, right: int) -> bool:
        key = right * self._stride + left - NO_TOKEN
        entry = self._slots.item(key % len(self._slots))
        if entry >> 1 != key:
            self._slots[key % len(self._slots)] = entry = key << 1 | self._judge(
                left, right
            )
        return bool(entry & 1)

    def of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = right * self._stride + left - NO_TOKEN
        entries = self._slots[keys % len(self._slots)]
        misses = np.flatnonzero(entries >> 1 != keys)
        new_keys, first_indices, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        results = map(
            self._judge,
            left[misses[first_indices]].tolist(),
            right[misses[first_indices]].tolist(),
        )
        self._slots[new_keys % len(self._slots)] = new_entries = (
            new_keys << 1 | np.fromiter(results, bool)
        )
        entries[misses] = new_entries[inverse]
        return entries & 1 == 1


class PrefixTables:
    """BPE encoder. Every character of a piece must also be a piece, used as the fallback when no longer one fits."""

    def __init__(self, pieces: Mapping[int, str], ranks: Mapping[str, float]):
        self._automaton = PieceAutomaton(pieces)
        self._verdicts = PairCompatibilityCache(pieces, ranks)

    def _fill_abreast(
        self, table: np.ndarray, positions: np.ndarray, states: np.ndarray, depth: int
    ) -> None:
        tokens = self._automaton.longest[states]
        while len(matched := np.flatnonzero(tokens != NO_TOKEN)):
            positions = positions[matched]
            tokens = tokens[matched]
            sizes = self._automaton.sizes[tokens]
            is_compatible = self._verdicts.of_pairs(
                np.where(sizes > depth, NO_TOKEN, table[positions - sizes]), tokens
            )
            table[positions[is_compatible]] = tokens[is_compatible]
            tokens = np.where(is_compatible, NO_TOKEN, self._automaton.shorter[tokens])

    def _fill_alone(
        self, table: np.ndarray, classes: np.ndarray, state: int, first: int
    ) -> None:
        automaton = self._automaton
        for depth in range(first, len(table)):
            state = automaton.moves.item(state, classes.item(depth))
            token = automaton.longest.item(state)
            while token != NO_TOKEN:
                size = automaton.sizes.item(token)
                if self._verdicts.of_pair(
                    NO_TOKEN if size > depth else table.item(depth - size), token
                ):
                    table[depth] = token
                    break
                token = automaton.shorter.item(token)

    def last_tokens(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the last token of the prefix ending at each character, for a batch of words."""
        table = self._automaton.single[characters]
        classes = self._automaton.classes[characters]
        starts = offsets[:-1]
        ends = offsets[1:]
        states = np.zeros(len(offsets) - 1, np.int64)
        depth = 0
        while (
            len(active := np.flatnonzero(starts + depth < ends))
            >= _MIN_VECTORIZED_BATCH
        ):
            starts, ends = starts[active], ends[active]
            states = self._automaton.moves[states[active], classes[starts + depth]]
            self._fill_abreast(table, starts + depth, states, depth)
            depth += 1
        for start, end, state in zip(
            starts[active], ends[active], states[active].tolist()
        ):
            self._fill_alone(table[start:end], classes[start:end], state, depth)
        return table

    def encode(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of a batch of words and the index of each token's last character."""
        table = self.last_tokens(characters, offsets)
        is_end = np.zeros(len(characters), bool)
        token_lengths = self._automaton.sizes[table]
        starts = offsets[:-1]
        positions = offsets[1:] - 1
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            is_end[positions] = True
            positions = positions - token_lengths[positions]
        return table[is_end], np.flatnonzero(is_end)
