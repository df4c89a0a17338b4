"""Order of the suffixes of a text by induced sorting.

Only the suffixes that start a rise after a fall are sorted outright; the rest
follow from them in two sweeps over the alphabet.  Each letter has a queue of
suffixes that are due when the sweep reaches it.  A queue keeps its order and
moves to disk when the queues outgrow their memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

MEMORY = 256 << 20


class Queues:
    """One first-in first-out queue of positions per letter, on disk beyond ``memory`` bytes."""

    def __init__(self, memory: int = MEMORY) -> None:
        self.memory, self.held, self.file = memory, 0, None
        self.parts: list[list] = [[] for _ in range(256)]

    def add(self, letter: int, positions: np.ndarray) -> None:
        self.held += positions.nbytes
        self.parts[letter].append(positions)
        if self.held > self.memory:
            self.file = self.file or tempfile.TemporaryFile()
            for parts in self.parts:
                for i, part in enumerate(parts):
                    if isinstance(part, np.ndarray):
                        parts[i] = (self.file.seek(0, 2), len(part))
                        self.file.write(part.tobytes())
            self.held = 0

    def take(self, letter: int) -> np.ndarray:
        out = []
        for part in self.parts[letter]:
            if isinstance(part, np.ndarray):
                self.held -= part.nbytes
                out.append(part)
            else:
                self.file.seek(part[0])
                out.append(np.frombuffer(self.file.read(8 * part[1]), np.int64))
        self.parts[letter] = []
        return np.concatenate(out) if out else np.empty(0, np.int64)


def _sweep(text: np.ndarray, wanted: np.ndarray, due: Queues, seeds: dict[int, np.ndarray], letters: range) -> dict[int, np.ndarray]:
    """Visit letters in order; each visited suffix puts the one before it in line if that is ``wanted``.

    ``seeds`` are visited after the letter's queue but are not part of the result.
    """
    out = {}

    def visit(letter: int, now: np.ndarray) -> np.ndarray:
        before = now[now > 0] - 1
        before = before[wanted[before]]
        found = text[before]
        others = before[found != letter]
        order = np.argsort(text[others], kind="stable")
        others = others[order]
        for part in np.split(others, np.flatnonzero(np.diff(text[others])) + 1) if len(others) else []:
            due.add(int(text[part[0]]), part)
        return before[found == letter]

    for letter in letters:
        waves, now = [], due.take(letter)
        while len(now):
            waves.append(now)
            now = visit(letter, now)
        if letter in seeds:
            visit(letter, seeds[letter])
        if waves:
            out[letter] = np.concatenate(waves)
    return out


def _induce(text: np.ndarray, rising: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """All suffixes in order, from the rise starts in order."""
    letters = text[starts]
    seeds = {int(c): starts[letters == c] for c in np.unique(letters)}
    falls = _sweep(text, ~rising, Queues(), seeds, range(256))
    back = {c: v[::-1] for c, v in falls.items()}
    rises = _sweep(text, rising, Queues(), back, range(255, -1, -1))
    last = np.array([len(text) - 1])
    return np.concatenate([last] + [x for c in range(256) for x in (falls.get(c), rises[c][::-1] if c in rises else None) if x is not None])


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text``, ordered by at least their first ``depth`` letters.

    ``text`` holds letters from 1 to 255 and ends in its only 0.
    """
    n = len(text)
    step = np.flatnonzero(text[1:] != text[:-1])
    after = step[np.searchsorted(step, np.arange(n - 1))]
    rising = np.append(text[after] < text[after + 1], True)
    starts = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if len(starts) < 2:
        return _induce(text, rising, starts)
    # A first induction orders the stretches between rise starts; equal stretches get one name.
    rough = _induce(text, rising, starts)
    is_start = np.zeros(n, bool)
    is_start[starts] = True
    rough = rough[is_start[rough]]
    place = np.searchsorted(starts, rough)
    length = np.append(np.diff(starts), 0)[place] + 1
    same = length[1:] == length[:-1]
    left = np.flatnonzero(same)
    offset = 0
    while len(left):  # compare neighbours letter by letter, only those still equal
        equal = text[rough[left] + offset] == text[rough[left + 1] + offset]
        same[left[~equal]] = False
        offset += 1
        left = left[equal]
        left = left[length[left] > offset]
    names = np.empty(len(starts), np.int64)
    names[place] = np.append(0, np.cumsum(~same))
    # The names form a shorter text; its suffixes are ordered by doubling the compared length.
    span = 1
    while names.max() + 1 < len(names) and span <= depth:
        following = np.append(names[span:] + 1, np.zeros(min(span, len(names)), np.int64))[: len(names)]
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        span *= 2
    return _induce(text, rising, starts[np.argsort(names, kind="stable")])
