"""Pre-tokenization at safe token boundaries and a word cache, so that each distinct word is tokenized only once."""

from __future__ import annotations

import os
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.words import WHITESPACE, byte_lookup_table, string_array, text_bytes

# Each lookup scans the whole lexicon, so use large chunks of text to amortize the cost.
LOOKUP_CHUNK_BYTES = 4 << 20

_IS_LETTER = byte_lookup_table(string.ascii_letters.encode())
_IS_NON_LETTER = byte_lookup_table(range(128)) & ~_IS_LETTER
_IS_SPACE = byte_lookup_table(WHITESPACE)
# Every non-ASCII whitespace character starts with one of these four UTF-8 lead bytes.
_IS_NON_SPACE = ~byte_lookup_table(WHITESPACE + b"\xc2\xe1\xe2\xe3")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file. ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class PretokenizedTexts(NamedTuple):
    """Dictionary-encoded words: ``numbers`` indexes into ``distinct``, and ``offsets`` marks where each text starts."""

    distinct: pa.StringArray
    numbers: np.ndarray
    offsets: np.ndarray


def pretokenize(texts: pa.StringArray) -> PretokenizedTexts:
    """Split texts losslessly, only where splitting into runs of letters, digits, symbols and spaces would also split.

    Boundaries fall after the last letter of a run, before the last whitespace character of a run, and after that
    character unless it is a space, which attaches to the next word. Boundaries that cannot be determined from two
    adjacent bytes are left to the tokenizer.
    """
    data, text_offsets = text_bytes(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    is_last_space = (
        _IS_SPACE[prev_bytes] & _IS_NON_SPACE[next_bytes] & ~is_boundary[1:-1]
    )
    is_boundary[1:-1] |= _IS_LETTER[prev_bytes] & _IS_NON_LETTER[
        next_bytes
    ] | is_last_space & (prev_bytes != ord(" "))
    is_boundary[:-2] |= is_last_space
    boundaries = np.flatnonzero(is_boundary)
    words = string_array(data, boundaries).dictionary_encode()
    return PretokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


class Lexicon(NamedTuple):
    """A lookup table from distinct words to their token ids."""

    words: pa.StringArray = pa.array([], pa.string())
    ids: pa.ListArray = pa.array([], pa.list_(pa.int32()))

    @property
    def nbytes(self) -> int:
        return self.words.nbytes + self.ids.nbytes

    def find(self, distinct_words: pa.StringArray) -> np.ndarray:
        """Return the lexicon index of each word, or -1 if it is missing."""
        query_indices = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        matched = np.flatnonzero(query_indices >= 0)
        indices = np.full(len(distinct_words), -1)
        indices[query_indices[matched]] = matched
        return indices

    def ids_at(self, indices: np.ndarray) -> tuple[pa.Int32Array, np.ndarray]:
        """Return the flattened token ids and offsets for the given lexicon indices. An index of -1 yields no ids."""
        id_lists = self.ids.take(pa.array(indices, mask=indices < 0))
        return id_lists.values, id_lists.offsets.to_numpy()

    def extended(self, words: pa.StringArray, ids: pa.ListArray) -> Lexicon:
        return Lexicon(
            pa.concat_arrays([self.words, words]), pa.concat_arrays([self.ids, ids])
        )
