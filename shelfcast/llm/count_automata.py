"""Weighted acyclic automata that map symbol paths to counts, vectorised one depth at a time.

Each automaton is a deterministic prefix tree (trie), so every state except the start state has exactly one incoming
arc and is identified by that arc's index. An arc's weight is the count of the path that ends with it. Arcs of weight 0
only serve as prefixes of longer paths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from shelfcast.llm.ragged import list_array, lengths_to_offsets, parent_indices, ranges
from shelfcast.llm.words import string_array, text_bytes

# Padding label for positions past the end of a shorter path in a path matrix.
END_OF_PATH = -1


def encode_symbols(words: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Dictionary-encode words, returning the distinct words in byte order and each word's index into them."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]


def _argsort_paths(paths: np.ndarray, num_symbols: int) -> np.ndarray:
    bits, keys = max(num_symbols.bit_length(), 1), []
    for depths in batched(paths, 63 // bits):
        keys.append(np.zeros(paths.shape[1], np.int64))
        for labels in depths:
            keys[-1] = keys[-1] << bits | labels - END_OF_PATH
    return np.lexsort(keys[::-1])


def _search_positions(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return ``2 * i + 1`` for a query found at index ``i``, or ``2 * i`` for a missing one inserted at ``i``."""
    return sorted_values.searchsorted(queries, "left") + sorted_values.searchsorted(
        queries, "right"
    )


class Arcs(NamedTuple):
    """The arcs at one depth, sorted by ``source`` state and then by label."""

    source: np.ndarray
    label: np.ndarray
    weight: np.ndarray


class CountAutomaton(NamedTuple):
    """A trie of path counts. Labels index the sorted ``symbols``, so the states at each depth are sorted by path."""

    symbols: pa.StringArray
    depths: list[Arcs]

    @classmethod
    def counting_prefixes(
        cls, symbols: pa.StringArray, paths: np.ndarray
    ) -> CountAutomaton:
        """Build an automaton that counts every prefix of ``paths``, a label matrix with one path per column.

        Paths are inserted in sorted order. Each one increments the weights along its common prefix with the previous
        path and appends new arcs for the remainder, so no arc lookups are needed.
        """
        order = _argsort_paths(paths, len(symbols))
        depths = []
        is_new_prefix = np.arange(len(order)) == 0
        states = np.zeros(len(order), np.int32)
        for unsorted_labels in paths:
            labels = unsorted_labels[order]
            is_new_prefix[1:] |= labels[1:] != labels[:-1]
            run_starts = np.flatnonzero(is_new_prefix)
            has_arc = labels[run_starts] != END_OF_PATH
            run_lengths = np.diff(run_starts, append=len(order))
            depths.append(
                Arcs(
                    states[run_starts[has_arc]],
                    labels[run_starts[has_arc]],
                    run_lengths[has_arc],
                )
            )
            states = np.repeat(np.cumsum(has_arc, dtype=np.int32) - 1, run_lengths)
        return cls(symbols, depths)

    @classmethod
    def accepting(cls, paths: pa.ListArray, depth: int) -> CountAutomaton:
        """Build an automaton that counts complete paths of at most ``depth`` symbols, but not their prefixes."""
        symbols, labels = encode_symbols(paths.flatten())
        lengths = paths.value_lengths().to_numpy()
        matrix = np.full((depth, len(paths)), END_OF_PATH, np.int32)
        matrix[ranges(0, lengths), parent_indices(lengths_to_offsets(lengths))] = labels
        automaton = cls.counting_prefixes(symbols, matrix)
        for arcs, next_arcs in pairwise(automaton.depths):
            np.subtract.at(arcs.weight, next_arcs.source, next_arcs.weight)
        return automaton

    @classmethod
    def union(cls, automata: Sequence[CountAutomaton]) -> CountAutomaton:
        """Merge the automata, summing the weights of identical paths."""
        symbols, label_map = encode_symbols(
            pa.concat_arrays([automaton.symbols for automaton in automata])
        )
        label_offsets = lengths_to_offsets(
            [len(automaton.symbols) for automaton in automata]
        )[:-1]
        state_offsets = np.zeros(len(automata), np.int64)
        merged_states = np.zeros(1, np.int64)
        depths = []
        for parts in zip(*(automaton.depths for automaton in automata)):
            sizes = [len(arcs.label) for arcs in parts]
            source, label, weight = (
                np.concatenate(column, dtype=np.int64, casting="unsafe")
                for column in zip(*parts)
            )
            source = merged_states[source + np.repeat(state_offsets, sizes)]
            keys, merged_states = np.unique_inverse(
                source << 32 | label_map[label + np.repeat(label_offsets, sizes)]
            )
            sums = np.zeros(len(keys), np.int64)
            np.add.at(sums, merged_states, weight)
            depths.append(
                Arcs((keys >> 32).astype(np.int32), keys.astype(np.int32), sums)
            )
            state_offsets = lengths_to_offsets(sizes)[:-1]
        return cls(symbols, depths)

    def _with_only(self, depths: list[Arcs]) -> CountAutomaton:
        """Build an automaton from a subset of the arcs, dropping unused symbols."""
        used, labels = np.unique_inverse(
            np.concatenate([arcs.label for arcs in depths])
        )
        by_depth = np.split(
            labels, lengths_to_offsets([len(arcs.label) for arcs in depths])[1:-1]
        )
        return CountAutomaton(
            self.symbols.take(used),
            [a._replace(label=new) for a, new in zip(depths, by_depth)],
        )

    def pruned(self, min_weight: int) -> CountAutomaton:
        """Return an automaton containing only the paths with a weight of at least ``min_weight``."""
        masks = [arcs.weight >= min_weight for arcs in self.depths]
        for depth in range(len(masks) - 1, 0, -1):
            masks[depth - 1][self.depths[depth].source[masks[depth]]] = True
        states, depths = np.zeros(1, np.int64), []
        for (source, label, weight), mask in zip(self.depths, masks):
            depths.append(
                Arcs(
                    states[source[mask]],
                    label[mask],
                    weight[mask] * (weight[mask] >= min_weight),
                )
            )
            states = np.cumsum(mask) - 1
        return self._with_only(depths)

    def _follow(self, other: CountAutomaton) -> list[np.ndarray]:
        """Traverse both automata in lockstep, returning the ``_search_positions`` of ``other``'s states per depth."""
        labels = _search_positions(
            *(
                automaton.symbols.to_numpy(zero_copy_only=False)
                for automaton in (self, other)
            )
        )
        positions = [np.ones(1, np.int64)]
        for arcs, other_arcs in zip(self.depths, other.depths):
            keys = (2 * arcs.source.astype(np.int64) + 1) << 32 | 2 * arcs.label.astype(
                np.int64
            ) + 1
            positions.append(
                _search_positions(
                    keys,
                    positions[-1][other_arcs.source] << 32 | labels[other_arcs.label],
                )
            )
        return positions[1:]

    def composed_with(self, acceptor: CountAutomaton) -> CountAutomaton:
        """Return the paths with nonzero weight in ``acceptor``, using their weights from this automaton."""
        depths = []
        for arcs, acceptor_arcs, positions in zip(
            self.depths, acceptor.depths, self._follow(acceptor)
        ):
            in_both = (positions % 2 == 1) & (acceptor_arcs.weight > 0)
            weight = np.zeros(len(positions), np.int64)
            weight[in_both] = arcs.weight[positions[in_both] // 2]
            depths.append(acceptor_arcs._replace(weight=weight))
        return CountAutomaton(acceptor.symbols, depths)

    def split(
        self, borders: Sequence[Sequence[str]]
    ) -> Iterator[tuple[int, CountAutomaton]]:
        """Range-partition the paths at ``borders``, yielding the index and automaton of each non-empty partition.

        A partition's index is the number of boundaries that sort before its paths.
        """
        depth = len(self.depths)
        # The empty symbol sorts first and is never a word, so padding cannot move a boundary past a path.
        padded = pa.array(
            ([*border, *[""] * (depth - len(border))] for border in borders),
            pa.list_(pa.string()),
        )
        bounds = CountAutomaton.accepting(padded, depth)
        positions = self._follow(bounds)
        states = np.arange(len(bounds.depths[-1].label))
        cuts = []
        for self_arcs, arcs, depth_positions in zip(
            self.depths[::-1], bounds.depths[::-1], positions[::-1]
        ):
            cuts.insert(
                0, [0, *depth_positions[states].tolist(), 2 * len(self_arcs.label)]
            )
            states = arcs.source[states]
        for index, (lows, highs) in zip(
            lengths_to_offsets(bounds.depths[-1].weight).tolist(), pairwise(zip(*cuts))
        ):
            depths, source_offset = [], 0
            for (source, label, weight), low, high in zip(self.depths, lows, highs):
                arc_slice = slice(low // 2, (high + 1) // 2)
                depths.append(
                    Arcs(
                        source[arc_slice] - source_offset,
                        label[arc_slice],
                        weight[arc_slice].copy(),
                    )
                )
                # A state on the boundary is counted in the previous partition and only serves as a prefix in this one.
                depths[-1].weight[: low % 2] = 0
                source_offset = arc_slice.start
            if any(arcs.weight.any() for arcs in depths):
                yield index, self._with_only(depths)

    def entries(self) -> pa.Table:
        """Return a table with one row per ``path`` that has a nonzero ``weight``."""
        tables = []
        for length, arcs in enumerate(self.depths, start=1):
            states = final_states = np.flatnonzero(arcs.weight)
            labels = np.empty((len(final_states), length), np.int64)
            for depth in reversed(range(length)):
                labels[:, depth], states = (
                    self.depths[depth].label[states],
                    self.depths[depth].source[states],
                )
            paths = list_array(
                self.symbols.take(labels.ravel()),
                np.arange(len(final_states) + 1) * length,
            )
            tables.append(
                pa.table(
                    {
                        "path": paths,
                        "weight": arcs.weight[final_states].astype(np.int64),
                    }
                )
            )
        return pa.concat_tables(tables)

    def to_bytes(self) -> bytes:
        """Serialise and compress the automaton.

        The layout is the number of arrays, each array's length and item size, then the arrays in their narrowest dtype.
        """
        data, offsets = text_bytes(self.symbols)
        arrays = [data, np.diff(offsets)]
        for source, label, weight in self.depths:
            arrays += [np.diff(source, prepend=0), label, weight]
        arrays = [
            array.astype(f"<u{np.min_scalar_type(array.max(initial=0)).itemsize}")
            for array in arrays
        ]
        header = np.array(
            [
                len(arrays),
                *(size for array in arrays for size in (len(array), array.itemsize)),
            ],
            "<u4",
        )
        return zstandard.compress(b"".join([header, *arrays]), 1)

    @classmethod
    def from_bytes(cls, compressed: bytes) -> CountAutomaton:
        content = zstandard.decompress(compressed)
        header = np.frombuffer(
            content, "<u4", 2 * int.from_bytes(content[:4], "little"), 4
        )
        arrays, offset = [], 4 + header.nbytes
        for length, itemsize in batched(header.tolist(), 2):
            arrays.append(np.frombuffer(content, f"<u{itemsize}", length, offset))
            offset += length * itemsize
        depths = [
            Arcs(np.cumsum(deltas, dtype=np.int32), *rest)
            for deltas, *rest in batched(arrays[2:], 3)
        ]
        return cls(string_array(arrays[0], lengths_to_offsets(arrays[1])), depths)
