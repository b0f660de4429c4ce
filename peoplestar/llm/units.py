"""Cut texts where a subword tokenizer always cuts them, and handle each distinct piece once.

A subword tokenizer never joins a character with white space after it, so a text
can be cut there and the pieces encoded on their own: the results, put together,
equal the encoding of the whole text. Long texts thus never reach a tokenizer as
one string, and pieces that repeat are encoded once per batch and worker.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from .words import _BASE, _BASE_INVERSE, _power_table, mix

#: Distinct pieces that a worker remembers before it starts afresh.
REMEMBERED = 400_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
# Last bytes of the non-ASCII characters that Unicode counts as white space.
_WIDE_SPACE_END = np.zeros(256, bool)
_WIDE_SPACE_END[[*range(0x80, 0x8B), 0x85, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_SPACE_LEAD = np.zeros(256, bool)
_WIDE_SPACE_LEAD[[0xE1, 0xE2, 0xE3]] = True


class Units(NamedTuple):
    """Pieces of a slice of documents; those of document ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opening: np.ndarray


def find_units(data: np.ndarray, offsets: np.ndarray, only_blanks: bool = False, joined: np.ndarray | None = None) -> Units:
    """Cut documents before each run of white space that follows another character.

    ``only_blanks`` cuts before the plain blank alone, for tokenizers that treat
    other white space as ordinary characters. ``joined`` says which two bytes stand side
    by side in some entry of the vocabulary, and cuts between characters wherever none
    does, as no merge can cross there. Pieces that open a document are
    marked, and hash differently from equal pieces elsewhere.
    """
    if joined is not None:
        cut = np.flatnonzero(~joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)) + 1
    else:
        space = data == 0x20 if only_blanks else _SPACE[data]
        cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    if joined is None and not only_blanks:
        before = data[cut - 1]
        wide = _WIDE_SPACE_END[before] & (
            (data[cut - 2] == 0xC2) | _WIDE_SPACE_LEAD[data[np.maximum(cut - 3, 0)]])
        cut = cut[~wide]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    starts = np.union1d(cut, filled)
    first = np.searchsorted(starts, offsets)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    opening = np.zeros(len(starts), bool)
    opening[np.searchsorted(starts, filled)] = True
    if not len(starts):
        return Units(np.zeros(0, np.uint64), first, starts, ends, opening)
    codes = (data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data))[: len(data)]
    hashes = np.add.reduceat(codes, starts) * _power_table(_BASE_INVERSE, len(data))[starts]
    return Units(mix(hashes + opening * np.uint64(0xD6E8FEB86659FD93)), first, starts, ends, opening)


class Remembered:
    """Results for distinct pieces, kept by a worker from batch to batch."""

    def __init__(self) -> None:
        self._results: dict = {}

    def look_up(self, keys: np.ndarray, make: Callable[[np.ndarray], list]) -> tuple[list, np.ndarray]:
        """Results of the distinct keys, and for each key its place among them.

        ``make`` gets the positions of one instance of each key not met before.
        """
        distinct, at, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self._results) > REMEMBERED:
            self._results.clear()
        known = self._results
        names = distinct.tolist()
        missing = [i for i, key in enumerate(names) if key not in known]
        if missing:
            known.update(zip([names[i] for i in missing], make(at[missing]), strict=True))
        return [known[key] for key in names], place
