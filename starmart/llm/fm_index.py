"""A full-text index of a delimited vocabulary that finds words one error away.

The words stand in one string, each between line feeds.  Matching a word from
its end keeps the range of suffixes, by rank, that start with what is matched so
far, and each further letter to the left narrows that range.  An index of the
reversed words matches in the other direction.
"""

from __future__ import annotations

import numpy as np

from starmart.llm.suffixes import suffix_array

DELIMITER = 10  # sorts before every letter
# Words searched for at a time, which bounds the open states.
BLOCK_WORDS = 20_000


class WordIndex:
    """Index of distinct ``words``, given as Latin-1 bytes in ascending order."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\n" + b"\n".join(words) + b"\n", np.uint8)
        self.size = len(text)
        # The symbol before each suffix, in suffix order.
        self.before = text[suffix_array(text) - 1]
        self.places = np.sort(self.before.astype(np.int64) * self.size + np.arange(self.size))

    def extend(self, symbol: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """How many suffixes sort before ``symbol`` followed by the suffix of each rank."""
        return np.searchsorted(self.places, symbol.astype(np.int64) * self.size + rank)

    def branches(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each range, the letters that stand before its suffixes: range number and letter."""
        ranges, which = np.unique(low * (self.size + 1) + high, return_inverse=True)
        low, high = ranges // (self.size + 1), ranges % (self.size + 1)
        width = high - low
        owner = np.repeat(np.arange(len(ranges)), width)
        at = np.arange(width.sum()) - np.repeat(np.cumsum(width) - width, width) + low[owner]
        pairs = np.unique(owner * 256 + self.before[at])
        pairs = pairs[pairs % 256 != DELIMITER]
        first = np.searchsorted(pairs, np.arange(len(ranges)) * 256)
        count = np.searchsorted(pairs, (np.arange(len(ranges)) + 1) * 256) - first
        states = np.repeat(np.arange(len(which)), count[which])
        nth = np.arange(len(states)) - np.repeat(np.cumsum(count[which]) - count[which], count[which])
        return states, pairs[first[which[states]] + nth] % 256


def _one_block(index: WordIndex, words: list[bytes], middle: int) -> tuple[np.ndarray, np.ndarray]:
    letters = np.frombuffer(b"\n".join(words) + b"\n", np.uint8)
    length = np.array([len(w) for w in words])
    start = np.cumsum(length + 1) - length - 1
    exact = (length + middle) // 2  # letters left of the half that must match
    # A state: the word, how many of its letters are still to match, and the range matched so far.
    word, left = np.arange(len(words)), length.copy()
    ends = index.extend(np.full(2, DELIMITER), np.array([0, index.size]))
    low, high = np.full(len(words), ends[0]), np.full(len(words), ends[1])
    hits: list[np.ndarray] = []
    erred = [np.empty(0, np.int64)] * 4
    while len(word) or len(erred[0]):
        # Words with an error behind them must match exactly on to their beginning.
        e_word, e_left, e_low, e_high = erred
        symbol = np.where(e_left > 0, letters[start[e_word] + np.maximum(e_left - 1, 0)], DELIMITER)
        e_low, e_high = index.extend(symbol, e_low), index.extend(symbol, e_high)
        whole = (e_left == 0) & (e_low < e_high)
        hits.append(e_word[whole] * index.size + e_low[whole] - 1)
        going = (e_left > 0) & (e_low < e_high)
        erred = [e_word[going], e_left[going] - 1, e_low[going], e_high[going]]
        # Words without one may err here, once their half has matched.
        at = np.flatnonzero(left <= exact[word])
        state, letter = index.branches(low[at], high[at])
        state = at[state]
        own = np.where(left[state] > 0, letters[start[word[state]] + np.maximum(left[state] - 1, 0)], DELIMITER)
        other = letter != own  # the same letter again is an error further left
        state, letter = state[other], letter[other]
        b_low, b_high = index.extend(letter, low[state]), index.extend(letter, high[state])
        replaced = left[state] > 0
        dropped = at[left[at] > 0]
        erred = [np.concatenate(parts) for parts in zip(
            erred,
            (word[state], left[state], b_low, b_high),
            (word[state[replaced]], left[state[replaced]] - 1, b_low[replaced], b_high[replaced]),
            (word[dropped], left[dropped] - 1, low[dropped], high[dropped]),
            strict=True,
        )]
        going = left > 0
        word, left, low, high = word[going], left[going] - 1, low[going], high[going]
        symbol = letters[start[word] + left]
        low, high = index.extend(symbol, low), index.extend(symbol, high)
        going = low < high
        word, left, low, high = word[going], left[going], low[going], high[going]
    found = np.unique(np.concatenate(hits))
    return found // index.size, found % index.size


def one_error_away(index: WordIndex, words: list[bytes], middle_errs: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a place in ``words`` and the place of an indexed word one error away.

    An error is a letter inserted, deleted or replaced.  The later half of
    the word matches exactly and the error lies before it; for errors in the
    later half, reverse all words.  ``middle_errs`` tells to which half the
    middle letter of an odd number belongs.  Each pair comes once.
    """
    found = [_one_block(index, words[i : i + BLOCK_WORDS], int(middle_errs)) for i in range(0, len(words), BLOCK_WORDS)]
    asked = [a + i * BLOCK_WORDS for i, (a, _) in enumerate(found)]
    none = np.empty(0, np.int64)
    return np.concatenate([none, *asked]), np.concatenate([none, *[b for _, b in found]])
