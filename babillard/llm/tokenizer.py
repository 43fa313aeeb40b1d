"""Byte-level BPE by batched merge rounds in numpy.

A slice of texts is split into words without a Python loop.  The new words of
a slice lie in one flat array of symbols; each round looks up adjacent pairs in
the sorted merge table by binary search and merges, in every word at once, the
pair that was learned first.  The ids of words are kept for later slices.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

import numpy as np
import regex

from babillard.llm import flat

NEVER = np.iinfo(np.int64).max
OTHER, LETTER, NUMBER, SPACE = range(4)
#: Endings that split off a word with their apostrophe.
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")


def _byte_names() -> dict[str, int]:
    """Vocabulary files name printable bytes by themselves and the others by
    the code points from 256 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Vocabulary:
    """Merge table, byte strings and special tokens of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names, vocab = _byte_names(), spec["model"]["vocab"]
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.strings = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.strings[i] = bytes(names[c] for c in token)
        for token, i in self.special.items():
            self.strings[i] = token
        self.classes = _classes()
        self.symbols = np.zeros(256, np.int64)
        for name, b in names.items():
            self.symbols[b] = vocab[name]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _classes() -> np.ndarray:
    """Letter, number, space or other for every code point."""
    table = np.zeros(0x110000, np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text = "".join(map(chr, points))
    at = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, text):
            table[at[m.start() : m.end()]] = kind
    return table


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte, code point) of every character of valid UTF-8."""
    first = np.flatnonzero((data & 0xC0) != 0x80)
    lead = data[first]
    point = lead.astype(np.int32)
    for size, low, high in ((2, 0xC0, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF8)):
        at = np.flatnonzero((lead >= low) & (lead < high))
        value = point[at] - low
        for k in range(1, size):
            value = value << 6 | data[first[at] + k] & 0x3F
        point[at] = value
    return first, point


def split(data: np.ndarray, bounds: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Byte positions at which words begin.  ``bounds``: sorted positions that
    no word crosses, 0 first and the length last.

    A word is a run of letters, of numbers or of other characters with the
    blank before it, an apostrophe ending, or white space: of a longer white
    space the last character stands apart from the rest."""
    if not len(data):
        return np.empty(0, np.int64)
    first, point = code_points(data)
    kind = classes[point]
    n = len(first)
    begins = np.ones(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(first, bounds)] = True
    begins |= edge
    run = np.flatnonzero(begins)  # the last one is the end
    start, end, what = run[:-1], run[1:], kind[run[:-1]]
    space = (what == SPACE) & ~edge[end]
    begins[end[space] - 1] = True
    begins[end[space & (point[end - 1] == 32)]] = False
    # A lone apostrophe without a blank before it may take an ending.
    lone = start[(what == OTHER) & (end - start == 1) & (point[start] == 39) & begins[start] & ~edge[end]]
    padded = np.concatenate((point, [0, 0]))
    inner = ~edge[np.minimum(lone + 2, n)]
    for ending in ENDINGS:
        hit = padded[lone + 1] == ord(ending[0])
        if len(ending) == 2:
            hit &= (padded[lone + 2] == ord(ending[1])) & inner
        begins[lone[hit] + 1] = False
        begins[lone[hit] + 1 + len(ending)] = True
    return first[begins[:n]]


class Encoder:
    """Encodes and decodes slices of texts with a vocabulary."""

    MOST_WORDS = 1_000_000  # then the store of words starts afresh

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.sizes = np.array([len(s) for s in vocabulary.strings])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(vocabulary.strings), np.uint8)
        # What the search gives for any two bytes, with which every word begins.
        left, right = np.divmod(np.arange(1 << 16), 256)
        self.byte_ranks = self._ranks(vocabulary.symbols[left], vocabulary.symbols[right])
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.empty(0, np.uint32)  # of all known words, end to end
        self.at = np.zeros(1, np.int64)
        special = list(self.v.special.items())
        for token, i in special:
            data = np.frombuffer(token, np.uint8)
            name = flat.Hasher(data).between(np.array([0]), np.array([len(data)]))
            self._add(name, np.array([i], np.uint32), np.array([1]))

    def _add(self, names: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> None:
        base = len(self.known)
        self.known.update(zip(names.tolist(), range(base, base + len(names)), strict=True))
        self.ids = np.concatenate((self.ids, ids))
        self.at = np.concatenate((self.at, self.at[-1] + np.cumsum(counts)))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.v.keys, keys), len(self.v.keys) - 1)
        return np.where(self.v.keys[at] == keys, self.v.ranks[at], NEVER)

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids end to end, ids per word) of non-empty words end to end."""
        symbol = self.v.symbols[data]
        word = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.full(len(symbol), NEVER)
        inner = np.flatnonzero(word[:-1] == word[1:])
        rank[inner] = self.byte_ranks[data[inner].astype(np.int64) << 8 | data[inner + 1]]
        done_words, done_symbols = [word[:0]], [symbol[:0]]
        while len(symbol):
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            active = lowest != NEVER
            if not active.all():
                done_words.append(word[~active])
                done_symbols.append(symbol[~active])
                symbol, word, rank, lowest = symbol[active], word[active], rank[active], lowest[active]
            hit = np.flatnonzero(rank == lowest)
            if not len(hit):
                break
            # Of overlapping hits (a a a) every second one merges.
            order = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, order, 0))
            hit = hit[(order - run) % 2 == 0]
            symbol[hit] = self.v.merged[rank[hit]]
            stay = np.ones(len(symbol), bool)
            stay[hit + 1] = False
            at = hit - np.arange(len(hit))
            symbol, word, rank = symbol[stay], word[stay], rank[stay]
            near = np.concatenate((at, at[at > 0] - 1))
            rank[near] = NEVER
            near = near[near + 1 < len(word)]
            near = near[word[near] == word[near + 1]]
            rank[near] = self._ranks(symbol[near], symbol[near + 1])
        word = np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order].astype(np.uint32), np.bincount(word, minlength=len(sizes))

    def _specials(self, data: np.ndarray) -> np.ndarray:
        """(start, end) of the special tokens in the bytes."""
        found = []
        for token in self.v.special:
            if token[0] in data:
                found += [m.span() for m in regex.finditer(regex.escape(token), data.tobytes())]
        return np.array(sorted(found), np.int64).reshape(-1, 2)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids end to end as uint32, id offsets per row) of the texts that lie
        end to end in ``data``.  Special tokens in a text keep their own id."""
        if len(self.known) > self.MOST_WORDS:
            self._forget()
        special = self._specials(data)
        # A token never reaches over a row's end.
        special = special[np.searchsorted(offsets, special[:, 0], "right") == np.searchsorted(offsets, special[:, 1], "left")]
        start = split(data, np.unique(np.concatenate((offsets, special.ravel()))), self.v.classes)
        if len(special):
            before = np.searchsorted(special[:, 0], start, "right") - 1
            inside = (before >= 0) & (start > special[before, 0]) & (start < special[before, 1])
            start = start[~inside]
        end = np.append(start[1:], len(data))
        names, sample, which = np.unique(
            flat.Hasher(data).between(start, end), return_index=True, return_inverse=True
        )
        where = np.array([self.known.get(x, -1) for x in names.tolist()], np.int64)
        fresh = np.flatnonzero(where < 0)
        if len(fresh):
            where[fresh] = np.arange(len(fresh)) + len(self.known)
            a, b = start[sample[fresh]], end[sample[fresh]]
            self._add(names[fresh], *self.merge(data[_spread(a, b - a)], b - a))
        where = where[which]
        counts = self.at[where + 1] - self.at[where]
        ids = self.ids[_spread(self.at[where], counts)]
        totals = np.concatenate(([0], np.cumsum(counts)))
        return ids, totals[np.searchsorted(start, offsets)]

    def encode_texts(self, texts: Iterable[str]) -> list[list[int]]:
        """The ids of each text, as lists."""
        raw = [t.encode() for t in texts]
        offsets = np.cumsum([0, *map(len, raw)])
        ids, at = self.encode(np.frombuffer(b"".join(raw), np.uint8), offsets)
        return [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD."""
        return self.bytes[_spread(self.starts[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all stretches, end to end."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - ends + sizes, sizes) + np.arange(total)
