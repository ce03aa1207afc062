"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Merging pairs in rank order gives each prefix of a word exactly one encoding, and the
encoding of a longer prefix extends that of a shorter one by a single last token. So the
encoder keeps one token per prefix: among the vocabulary's tokens that end there (found by an
automaton in one pass), the only one *compatible* with the last token of the prefix before it.
Following these tokens back from the end gives the ids. Two tokens are compatible if merging
their joined bytes gives these two tokens again.

Texts are split into words first, as the tokenizer file's byte-level splitter does. Splitting
and looking up words is array work on whole slices of a batch; each task encodes a word once and
reuses its ids wherever it occurs again.

Null and empty texts have no ids. Strings of special tokens inside a text become those tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import regex

from topicpulse.llm.arrays import prefix_hashes, ranges, span_hashes

LETTER, NUMBER, OTHER, WHITE = 1, 2, 3, 4
LONG_WORD = 512  # longer words are encoded each time, not remembered
MOST_WORDS = 1 << 21  # remembered by a task before it starts anew
NEVER = 1 << 60
ENDINGS = ("s", "t", "m", "d", "re", "ve", "ll")  # English contractions are words of their own

_encoders: dict[str, Encoder] = {}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def character_kinds() -> np.ndarray:
    """Kind of each code point: letter, number, white space or other."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, everything):
            start, end = (x + 0x800 * (x >= 0xD800) for x in (m.start(), m.end() - 1))
            kinds[start:end + 1] = kind
    return kinds


def word_starts(codes: np.ndarray, firsts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the words of texts start; ``firsts`` are the texts' first places in ``codes``.

    A word is a run of letters, numbers or other characters, with one space before it if there is
    one. The rest of the white space before it is a word, and so is a contraction such as 's.
    """
    kind = kinds[codes]
    white = kind == WHITE
    new = np.zeros(len(codes) + 1, bool)
    new[firsts] = True
    new[-1] = True
    before = np.concatenate([[OTHER], kind[:-1]])
    after_space = np.concatenate([[False], codes[:-1] == 32])
    start = np.where(white, (before != WHITE) | ~(new[1:] | np.concatenate([white[1:], [True]])),
                     (kind != before) & ~after_space)
    start |= new[:-1]
    marks = np.flatnonzero((codes == 39) & start)
    if len(marks):
        edges = np.flatnonzero(new)
        room = edges[np.searchsorted(edges, marks, "right")] - marks - 1
        padded = np.concatenate([codes, [0, 0]])
        size = np.zeros(len(marks), np.int64)
        for ending in ENDINGS:
            fits = room >= len(ending)
            for i, letter in enumerate(ending):
                fits &= padded[np.minimum(marks + 1 + i, len(codes))] == ord(letter)
            size = np.where((size == 0) & fits, len(ending), size)
        marks, size = marks[size > 0], size[size > 0]
        start[marks + 1] = False
        rest = marks + 1 + size
        start[rest[rest < len(codes)]] = True
    return np.flatnonzero(start)


class WordTable:
    """Words' numbers by hash: open addressing, looked up for whole arrays at once."""

    def __init__(self, size: int = 1 << 16):
        self.keys, self.numbers, self.used = np.zeros(size, np.uint64), np.full(size, -1, np.int32), 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        found = self.numbers[slots]
        open_ = np.flatnonzero((found >= 0) & (self.keys[slots] != hashes))
        while len(open_):
            slots[open_] = (slots[open_] + np.uint64(1)) & mask
            at = slots[open_]
            found[open_] = self.numbers[at]
            open_ = open_[(found[open_] >= 0) & (self.keys[at] != hashes[open_])]
        return found

    def add(self, hashes: np.ndarray, numbers: np.ndarray) -> None:
        """Enter distinct new hashes."""
        self.used += len(hashes)
        if self.used * 2 > len(self.keys):
            full = self.numbers >= 0
            hashes, numbers = np.concatenate([self.keys[full], hashes]), np.concatenate([self.numbers[full], numbers])
            size = 1 << (self.used * 3).bit_length()
            self.keys, self.numbers = np.zeros(size, np.uint64), np.full(size, -1, np.int32)
        mask = np.uint64(len(self.keys) - 1)
        slots = hashes & mask
        while len(hashes):
            free = self.numbers[slots] < 0
            self.numbers[slots[free]], self.keys[slots[free]] = numbers[free], hashes[free]
            left = self.keys[slots] != hashes
            left |= self.numbers[slots] != numbers
            hashes, numbers, slots = hashes[left], numbers[left], (slots[left] + np.uint64(1)) & mask


class Encoder:
    """Encodes and decodes with the vocabulary and merges of a byte-level BPE tokenizer file (its JSON text)."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        names = {name: bytes(byte_of[x] for x in name) for name in spec["model"]["vocab"]
                 if all(x in byte_of for x in name)}
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        size = 1 + max([*ids.values(), *self.special.values()])
        self.token_bytes = [b""] * size
        for name, raw in names.items():
            self.token_bytes[ids[name]] = raw
        for text, i in self.special.items():
            self.token_bytes[i] = text.encode()
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.made_at = [-1] * size
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            a, b, whole = ids[left], ids[right], ids[left + right]
            self.merge_rank[a, b] = rank
            self.parts.setdefault(whole, (a, b))
            if self.made_at[whole] < 0:
                self.made_at[whole] = rank
        self.automaton = ahocorasick.Automaton()
        for name, raw in names.items():
            if name not in self.special:
                self.automaton.add_word(raw.decode("latin-1"), (ids[name], len(raw)))
        self.automaton.make_automaton()
        self.left_edges: dict[int, list[tuple[int, int]]] = {}
        self.right_edges: dict[int, list[tuple[int, int]]] = {}
        self.known_pairs: dict[tuple[int, int], bool] = {}
        self.kinds = character_kinds()
        self.forget()

    def forget(self) -> None:
        self.table, self.flat, self.filled = WordTable(), np.zeros(1 << 16, np.uint32), 0
        self.begin, self.count = np.zeros(1 << 14, np.int64), np.zeros(1 << 14, np.int64)

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens along a token's left (0) or right (1) edge, smallest first, each with the rank of the merge that ends it."""
        edges = self.right_edges if side else self.left_edges
        if token not in edges:
            chain, end = [], NEVER
            while token >= 0:
                chain.append((token, end))
                end = self.made_at[token]
                token = self.parts[token][side] if token in self.parts else -1
            edges[chain[0][0]] = chain[::-1]
            return chain[::-1]
        return edges[token]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives these tokens: no merge ever crosses their border first."""
        pair = left, right
        if pair not in self.known_pairs:
            if len(self.known_pairs) > MOST_WORDS:
                self.known_pairs.clear()
            a, b, i, j = self.edge(left, 1), self.edge(right, 0), 0, 0
            fits = True
            while True:
                (x, x_end), (y, y_end) = a[i], b[j]
                rank = self.merge_rank.get((x, y), NEVER)
                if rank < x_end and rank <= y_end and rank < NEVER:  # equal merges go from left to right
                    fits = False
                    break
                if x_end == y_end == NEVER:
                    break
                if x_end <= y_end:
                    i += 1
                else:
                    j += 1
            self.known_pairs[pair] = fits
        return self.known_pairs[pair]

    def encode_word(self, raw: bytes) -> list[int]:
        last = [-1] * (len(raw) + 1)
        known = self.known_pairs
        for end, (token, size) in self.automaton.iter(raw.decode("latin-1")):
            end += 1
            if last[end] < 0:
                start = end - size
                if start:
                    before = last[start]
                    if before < 0:
                        continue
                    fits = known.get((before, token))
                    if not (self.compatible(before, token) if fits is None else fits):
                        continue
                last[end] = token
        ids, at = [], len(raw)
        while at:
            ids.append(last[at])
            at -= len(self.token_bytes[last[at]])
        return ids[::-1]

    def remember(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        counts = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for word in found for i in word), np.uint32, int(counts.sum()))
        number = self.table.used
        while len(self.begin) < number + len(found):
            self.begin, self.count = np.resize(self.begin, 2 * len(self.begin)), np.resize(self.count, 2 * len(self.count))
        while len(self.flat) < self.filled + len(ids):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.begin[number:number + len(found)] = self.filled + np.cumsum(counts) - counts
        self.count[number:number + len(found)] = counts
        self.flat[self.filled:self.filled + len(ids)] = ids
        self.filled += len(ids)
        self.table.add(hashes, np.arange(number, number + len(found), dtype=np.int32))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as arrays of unsigned 32-bit integers."""
        cut = [i for i, text in enumerate(texts) if self.special_pattern.search(text)]
        if not cut:
            return self.encode_plain(texts)
        ids = self.encode_plain(["" if i in set(cut) else text for i, text in enumerate(texts)])
        for i in cut:
            plain = self.encode_plain(self.special_pattern.split(texts[i]))
            marks = [np.array([self.special[x]], np.uint32) for x in self.special_pattern.findall(texts[i])]
            ids[i] = np.concatenate([x for pair in zip(plain, [*marks, np.zeros(0, np.uint32)]) for x in pair])
        return ids

    def encode_plain(self, texts: list[str]) -> list[np.ndarray]:
        joined = "".join(texts)
        if not joined:
            return [np.zeros(0, np.uint32) for _ in texts]
        if self.table.used > MOST_WORDS:
            self.forget()
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        starts = word_starts(codes, offsets[:-1][sizes > 0], self.kinds)
        ends = np.concatenate([starts[1:], [len(codes)]])
        hashes = span_hashes(prefix_hashes(codes), starts, ends)
        numbers = self.table.find(hashes)
        long = np.flatnonzero(ends - starts > LONG_WORD)
        numbers[long] = 0
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh, first = np.unique(hashes[new], return_index=True)
            at = new[first]
            self.remember(fresh, [self.encode_word(joined[s:e].encode()) for s, e in zip(starts[at].tolist(), ends[at].tolist())])
            numbers[new] = self.table.find(hashes[new])
        counts = self.count[numbers]
        whole = {int(i): np.array(self.encode_word(joined[starts[i]:ends[i]].encode()), np.uint32) for i in long}
        for i, ids in whole.items():
            counts[i] = len(ids)
        begins = self.begin[numbers]
        if whole:
            begins[long] = 0
        places = ranges(begins, counts)
        if whole:
            places = np.minimum(places, len(self.flat) - 1)
        ids = self.flat[places]
        total = np.concatenate([[0], np.cumsum(counts)])
        for i, own in whole.items():
            ids[total[i]:total[i + 1]] = own
        cuts = total[np.searchsorted(starts, offsets)]
        return [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, special tokens included; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def encoder(spec: str) -> Encoder:
    """The process's encoder for a tokenizer file's text, made on first use."""
    if spec not in _encoders:
        _encoders.clear()
        _encoders[spec] = Encoder(spec)
    return _encoders[spec]


def text_slices(texts: list[str | None], size: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``size`` characters; null becomes empty."""
    part, chars = [], 0
    for text in texts:
        part.append(text or "")
        chars += len(part[-1])
        if chars >= size:
            yield part
            part, chars = [], 0
    if part:
        yield part
