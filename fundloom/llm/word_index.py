"""An FM-index over delimited words, searched from their ends with one error.

The suffixes of all words are ranked.  A row holds the character before one suffix, so the suffixes that begin with a
string are a range of rows, and putting a character in front of the string gives the next range by counting.
"""

from __future__ import annotations

from itertools import count

import numpy as np

State = tuple[np.ndarray, ...]  # word asked for, place in the text before which characters are still to match, range of rows


def _joined(parts: list[State]) -> State:
    return tuple(np.concatenate(columns) for columns in zip(*parts, strict=True))


class WordIndex:
    """Index of different words, none of them empty."""

    def __init__(self, words: list[str]):
        data = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        letters, text = np.unique(data, return_inverse=True)  # the delimiter is 0
        self.text, self.letters = text.astype(np.int64), len(letters)
        self.ends = np.flatnonzero(self.text == 0)
        self.starts = np.r_[0, self.ends[:-1] + 1]
        self.size = len(self.text) + 1
        suffixes = self._ranked()
        self.owner = np.searchsorted(self.ends, suffixes)
        self.before = self.text[suffixes - 1]  # the first word, like all others, follows a delimiter
        # Characters and rows as one sorted array: counting and stepping are the same search.
        self.rows = np.sort(self.before * self.size + np.arange(len(suffixes)))

    def _ranked(self) -> np.ndarray:
        """Places of the suffixes in their order up to the delimiter; equal ones in the order of their words."""
        n, bits = len(self.text), int(self.letters - 1).bit_length() or 1
        left = self.ends[np.searchsorted(self.ends, np.arange(n))] - np.arange(n)  # characters before the delimiter
        known = 62 // bits
        padded = np.r_[self.text, np.zeros(known, np.int64)]
        key = np.zeros(n, np.int64)
        for i in range(known):
            key = key << bits | np.where(left > i, padded[i : i + n], 0)
        while True:
            order = np.argsort(key, kind="stable")
            if known >= left.max():
                return order
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[0]]) != 0)
            longer = np.flatnonzero(left > known)
            key = rank * self.size
            key[longer] += rank[longer + known] + 1
            known *= 2

    def _step(self, states: State, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after ``letter`` is put in front."""
        _, _, low, high = states
        return np.searchsorted(self.rows, letter * self.size + low), np.searchsorted(self.rows, letter * self.size + high)

    def _match(self, states: State) -> State:
        """Match one more character of each word, and drop those that no row has."""
        word, at, _, _ = states
        low, high = self._step(states, self.text[at - 1])
        found = low < high
        return word[found], at[found] - 1, low[found], high[found]

    def _others(self, states: State) -> tuple[np.ndarray, np.ndarray]:
        """Positions of states, with each character that stands before a row of their range."""
        _, _, low, high = states
        few = high - low <= self.letters
        few_at, many_at = np.flatnonzero(few), np.flatnonzero(~few)
        size = (high - low)[few_at]
        row = np.arange(size.sum()) + np.repeat(low[few_at] - np.cumsum(size) + size, size)
        seen = np.unique(np.repeat(few_at, size) * self.letters + self.before[row])
        every = (many_at[:, None] * self.letters + np.arange(self.letters)).ravel()
        both = np.r_[seen, every]
        both = both[both % self.letters > 0]
        return both // self.letters, both % self.letters

    def near(self, asked: np.ndarray, exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of words that differ by one inserted, deleted or replaced character before their last ``exact`` ones.

        ``asked`` are positions of words, with as many ``exact``; each pair names the word asked for first.
        """
        clean = asked, self.ends[asked], np.zeros(len(asked), np.int64), np.full(len(asked), len(self.ends))
        border = np.zeros(len(self.ends), np.int64)
        border[asked] = self.ends[asked] - exact
        ready = []
        while len(clean[0]):
            there = clean[1] <= border[clean[0]]
            ready.append(tuple(c[there] for c in clean))
            clean = self._match(tuple(c[~there] for c in clean))
        clean = _joined(ready) if ready else clean

        pairs = [(clean[0][:0], clean[0][:0])]
        wrong: State = tuple(c[:0] for c in clean)
        for step in count(1):
            if not len(clean[0]) and not len(wrong[0]):
                break
            if step % 16 == 0:  # in a long run of one character, errors in different places come to the same
                wrong = tuple(np.unique(np.stack(wrong), axis=1))
            whole = wrong[1] == self.starts[wrong[0]]
            word, _, low, high = (c[whole] for c in wrong)
            first, last = np.searchsorted(self.rows, low), np.searchsorted(self.rows, high)  # delimiters come first
            found = first < last
            pairs.append((word[found], self.owner[self.rows[first[found]]]))
            parts = [self._match(tuple(c[~whole] for c in wrong))]

            word, at, low, high = clean
            more = at > self.starts[word]
            parts.append((word[more], at[more] - 1, low[more], high[more]))  # the other word lacks this character
            i, letter = self._others(clean)
            branch = tuple(c[i] for c in clean)
            low, high = self._step(branch, letter)
            word, at = branch[:2]
            parts.append(tuple(c[low < high] for c in (word, at, low, high)))  # the other word has one more
            changed = (low < high) & (at > self.starts[word])
            changed &= letter != self.text[at - 1]
            parts.append((word[changed], at[changed] - 1, low[changed], high[changed]))
            wrong = _joined(parts)
            clean = self._match(tuple(c[more] for c in clean))
        word, other = (np.concatenate(c) for c in zip(*pairs, strict=True))
        both = np.unique(word * len(self.ends) + other)
        return both // len(self.ends), both % len(self.ends)
