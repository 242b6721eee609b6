"""A byte-level BPE tokenizer compiled to finite-state transducers.

Two machines run one after the other:

1. The *splitter* reads character classes and marks where each pretoken (word
   with its leading blank, number, punctuation run, blank run, contraction)
   begins. A text is cut into chunks, each chunk yields its state map (the end
   state for every possible start state), and a parallel prefix scan composes
   the maps, which gives every chunk its true start state.
2. The *merger* reads the bytes of one pretoken. It is the automaton of all
   vocabulary entries (its state is the longest suffix read that can begin an
   entry), and each transition is annotated with the tokens that may end there.
   The token that the merge list puts last is the longest of them that stays
   whole after the last token of the text before it, so the number of tokens
   emitted so far is one more than before that token. The distinct pretokens of
   a slice advance together, one byte a step.

Transitions, and which tokens stay whole after which, are compiled when they
are first needed and kept for the life of the process. The result equals that
of applying the merge list.
"""

from __future__ import annotations

import functools
import json
import unicodedata

import numpy as np

from wavekit.llm.spans import ragged_index, span_hashes

SLICE_BYTES = 1 << 21
MAX_PAIRS = 1 << 20

# Character symbols of the splitter.
LETTER, NUMBER, OTHER, QUOTE1, QUOTE2, BLANK_MORE, SPACE_LAST, BLANK_LAST = range(8)
N_SYMBOLS = 8
# States of the splitter: what the next character can continue.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHER, AFTER_SPACE, IN_BLANKS, TAKE1, TAKE2 = range(8)
N_STATES = 8
CHUNK = 256

# White space as the split pattern's \s sees it.
BLANKS = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _splitter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Next state and "a pretoken begins here" for symbol * N_STATES + state.

    Symbols from N_SYMBOLS on are the same symbols at the start of a text.
    """
    goes_to = [IN_LETTERS, IN_NUMBERS, IN_OTHER, TAKE1, TAKE2, IN_BLANKS, AFTER_SPACE, FRESH]
    continues = {
        LETTER: {IN_LETTERS: IN_LETTERS, AFTER_SPACE: IN_LETTERS, TAKE2: TAKE1, TAKE1: FRESH},
        NUMBER: {IN_NUMBERS: IN_NUMBERS, AFTER_SPACE: IN_NUMBERS},
        **{s: {IN_OTHER: IN_OTHER, AFTER_SPACE: IN_OTHER} for s in (OTHER, QUOTE1, QUOTE2)},
        BLANK_MORE: {IN_BLANKS: IN_BLANKS},
        SPACE_LAST: {},
        BLANK_LAST: {},
    }
    step = np.zeros((2 * N_SYMBOLS, N_STATES), np.uint8)
    begins = np.ones((2 * N_SYMBOLS, N_STATES), bool)
    for symbol in range(N_SYMBOLS):
        step[symbol] = step[symbol + N_SYMBOLS] = goes_to[symbol]
        for state, target in continues[symbol].items():
            step[symbol, state] = target
            begins[symbol, state] = False
    return step.ravel(), begins.ravel()


@functools.cache
def _char_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or BLANK_MORE of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[BLANKS] = BLANK_MORE
    return table


def byte_letters() -> dict[str, int]:
    """The printable stand-in for each byte in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Transducer:
    """Token counts and ids of texts under the tokenizer file at `path`."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = {t: bytes(letters[c] for c in t) for t in spec["model"]["vocab"] if all(c in letters for c in t)}
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        self.ids = {b: spec["model"]["vocab"][t] for t, b in as_bytes.items() if b not in self.special}
        vocab = spec["model"]["vocab"]
        self.rank = np.full(max(vocab.values()) + 2, -1).tolist()  # of the merge that makes a token; bytes: -1
        self.halves: dict[int, tuple[int, int]] = {}
        self.merges: dict[tuple[int, int], int] = {}
        for rank, m in enumerate(spec["model"]["merges"]):
            a, b = m if isinstance(m, list) else m.split(" ")
            self.merges[vocab[a], vocab[b]] = rank
            self.rank[vocab[a + b]], self.halves[vocab[a + b]] = rank, (vocab[a], vocab[b])
        self.step, self.begins = _splitter_tables()
        self._build_automaton()
        self._forget_pairs()

    def _build_automaton(self) -> None:
        """Nodes are the beginnings of vocabulary entries; node 0 is the empty one.

        The others get their numbers when they are first reached, so that the used
        part of the transition table stays small and in one piece.
        """
        self.nodes: dict[bytes, int | None] = dict.fromkeys(token[:n] for token in self.ids for n in range(1, len(token) + 1))
        self.nodes[b""] = 0
        self.strings = [b""]
        self.longest = np.zeros(len(self.nodes), np.int64)  # entry that is a suffix of the node
        self.goto = np.zeros(len(self.nodes) * 256, np.int32)  # next node + 1; pages never used take no memory
        self.token_len = np.zeros(len(self.rank), np.int64)
        self.shorter = np.zeros(len(self.rank), np.int64)  # the longest entry that is a proper suffix
        for token, i in self.ids.items():
            self.token_len[i] = len(token)
            self.shorter[i] = next((self.ids[token[k:]] for k in range(1, len(token)) if token[k:] in self.ids), i)

    def _compile(self, node: int, byte: int) -> None:
        grown = self.strings[node] + bytes([byte])
        target = next(grown[k:] for k in range(len(grown) + 1) if grown[k:] in self.nodes)
        if self.nodes[target] is None:
            self.nodes[target] = len(self.strings)
            self.longest[len(self.strings)] = next((self.ids[target[k:]] for k in range(len(target)) if target[k:] in self.ids), 0)
            self.strings.append(target)
        self.goto[node * 256 + byte] = self.nodes[target] + 1

    def _forget_pairs(self) -> None:
        self.n_pairs = 0
        self.pairs = np.zeros(MAX_PAIRS * 2, np.int64)  # open addressing: pair * 2 + whether it fits

    def _stays(self, left: int, right: int) -> bool:
        """Whether the merge list leaves `right` whole after `left` (-1: at the start).

        A merge across the border happens if both its parts stand there before
        either is taken up into a larger part of its own token.
        """
        if left < 0:
            return right in self.halves or self.token_len[right] == 1
        taken_left = 1 << 60
        while True:
            part, taken_right = right, 1 << 60
            while True:
                rank = self.merges.get((left, part))
                if rank is not None and rank < taken_left and rank <= taken_right:
                    return False
                if part not in self.halves:
                    break
                taken_right, part = self.rank[part], self.halves[part][0]
            if left not in self.halves:
                return True
            taken_left, left = self.rank[left], self.halves[left][1]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """_stays for arrays, through a table of the pairs seen so far."""
        pair = ((left.astype(np.int64) + 1) << 17 | right) + 1
        mask = len(self.pairs) - 1
        slot = (pair * 0x9E3779B97F4A7C1 >> 20) & mask
        held = self.pairs[slot]
        fits = (held & 1).astype(bool)
        open_ = np.flatnonzero(held >> 1 != pair)
        while len(open_):
            at, want = slot[open_], pair[open_]
            held = self.pairs[at]
            new = open_[held == 0]
            for i in new[np.unique(pair[new], return_index=True)[1]]:
                self._add_pair(int(pair[i]), int(slot[i]), int(left[i]), int(right[i]))
            held = self.pairs[at]
            hit = held >> 1 == want
            fits[open_[hit]] = held[hit] & 1
            open_ = open_[~hit]
            slot[open_] = (slot[open_] + 1) & mask
        return fits

    def _add_pair(self, pair: int, slot: int, left: int, right: int) -> None:
        if self.pairs[slot] == 0:
            self.pairs[slot] = pair * 2 + self._stays(left, right)
            self.n_pairs += 1

    def _pretokens(self, data: bytes, first: np.ndarray) -> np.ndarray:
        """Byte offsets at which pretokens begin; `first` holds the offsets at which texts begin."""
        codes = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
        if len(codes) == len(data):
            at = None
            heads = first
        else:
            at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            heads = np.searchsorted(at, first)
        n = len(codes)
        symbols = _char_classes()[codes]
        blank = symbols == BLANK_MORE
        last = blank.copy()  # the blank stands right before another character of its text
        last[:-1] &= ~blank[1:]
        last[-1:] = False
        last[heads[heads > 0] - 1] = False
        symbols[last] = np.where(codes[last] == 0x20, SPACE_LAST, BLANK_LAST)
        self._mark_contractions(codes, symbols, heads)
        symbols[heads] += N_SYMBOLS

        chunks = -(-n // CHUNK)
        padded = np.zeros(chunks * CHUNK, np.uint8)
        padded[:n] = symbols
        rows = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T) * N_STATES
        maps = np.repeat(np.arange(N_STATES, dtype=np.uint8)[None, :], chunks, axis=0)
        for row in rows:
            maps = self.step[row[:, None] + maps]
        shift = 1
        while shift < chunks:  # prefix scan: maps[i] becomes the map of chunks 0..i
            maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].astype(np.intp), axis=1)
            shift *= 2
        state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
        begins = np.empty((CHUNK, chunks), bool)
        for j, row in enumerate(rows):
            key = row + state
            begins[j] = self.begins[key]
            state = self.step[key]
        starts = np.flatnonzero(begins.T.ravel()[:n])
        return starts if at is None else at[starts]

    @staticmethod
    def _mark_contractions(codes: np.ndarray, symbols: np.ndarray, heads: np.ndarray) -> None:
        """Give apostrophes before s, t, m, d (one letter) and re, ve, ll (two) their own symbols."""
        quotes = np.flatnonzero(codes == 0x27)
        if not len(quotes):
            return
        ends = np.append(heads, len(codes))
        room = ends[np.searchsorted(ends, quotes, side="right")] - quotes - 1
        ahead = np.concatenate([codes, np.zeros(2, np.uint32)])
        one, two = ahead[quotes + 1], ahead[quotes + 2]
        symbols[quotes[(room >= 1) & np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE1
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        symbols[quotes[(room >= 2) & pair]] = QUOTE2

    def _run(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of each pretoken, and for each byte the last token of its pretoken up to there."""
        lengths = ends - starts
        order = np.argsort(-lengths, kind="stable")
        begin = starts[order]
        active = len(starts) - np.cumsum(np.bincount(lengths))
        node = np.zeros(len(starts), np.int64)
        last = np.full(len(data) + 1, -1, np.int32)  # shifted by one: last[0] stands before the data
        count = np.zeros(len(data) + 1, np.int32)
        for j, n in enumerate(active[:-1]):
            at = begin[:n] + j
            key = node[:n] * 256 + data[at]
            found = self.goto[key]
            if not found.all():
                for k in np.unique(key[found == 0]).tolist():
                    self._compile(k >> 8, k & 255)
                found = self.goto[key]
            found -= 1
            node[:n] = found
            token = self.longest[found]
            before = at + 1 - self.token_len[token]
            todo = np.flatnonzero(~self._fit(np.where(before > begin[:n], last[before], -1), token))
            while len(todo):
                token[todo] = self.shorter[token[todo]]
                before[todo] = at[todo] + 1 - self.token_len[token[todo]]
                left = np.where(before[todo] > begin[todo], last[before[todo]], -1)
                todo = todo[~self._fit(left, token[todo])]
            last[at + 1] = token
            count[at + 1] = np.where(before > begin[:n], count[before], 0) + 1
        return count[ends], last[1:]

    def _slice(self, texts: list[bytes], want_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        if self.n_pairs > MAX_PAIRS // 2:
            self._forget_pairs()
        joined = b"".join(texts)
        sizes = np.array([len(t) for t in texts], np.int64)
        edges = np.concatenate([[0], np.cumsum(sizes)])
        special = self._find_special(joined, edges)
        heads = np.unique(np.concatenate([edges[:-1], *([s, e] for s, e, _ in special)]).astype(np.int64))
        heads = heads[heads < len(joined)]
        counts = np.zeros(len(texts), np.int64)
        if not len(joined):
            return counts, np.zeros(0, np.int32) if want_ids else None
        starts = self._pretokens(joined, heads)
        ends = np.append(starts[1:], len(joined))
        data = np.frombuffer(joined, np.uint8)
        if special:
            inside = np.zeros(len(starts), bool)
            for s, e, _ in special:
                inside[np.searchsorted(starts, s) : np.searchsorted(starts, e)] = True
            starts, ends = starts[~inside], ends[~inside]
        _, example, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        word_tokens, last = self._run(data, starts[example], ends[example])
        tokens = word_tokens[word]
        owner = np.searchsorted(edges, starts, side="right") - 1
        counts += np.bincount(owner, tokens, len(texts)).astype(np.int64)
        for s, _, _ in special:
            counts[np.searchsorted(edges, s, side="right") - 1] += 1
        return counts, self._ids(starts, tokens, word, ends[example], word_tokens, last, special) if want_ids else None

    def _ids(self, starts, tokens, word, ends, word_tokens, last, special) -> np.ndarray:
        """Read each distinct pretoken's tokens from its end backwards, then lay them out in text order."""
        first = np.cumsum(word_tokens) - word_tokens
        ids = np.empty(int(word_tokens.sum()), np.int32)
        at, left, slot = ends - 1, word_tokens, first
        while len(at):
            ids[slot + left - 1] = last[at]
            go = left > 1
            at, left, slot = (at - self.token_len[last[at]])[go], left[go] - 1, slot[go]
        out = ids[ragged_index(first[word], tokens)]
        if special:
            before = np.concatenate([[0], np.cumsum(tokens)])
            out = np.insert(out, [before[np.searchsorted(starts, s)] for s, _, _ in special], [t for _, _, t in special])
        return out

    def _find_special(self, joined: bytes, edges: np.ndarray) -> list[tuple[int, int, int]]:
        """Places of special strings that lie within one text."""
        found = []
        for word, token in self.special.items():
            at = joined.find(word)
            while at >= 0:
                if edges[np.searchsorted(edges, at, side="right")] >= at + len(word):
                    found.append((at, at + len(word), token))
                    at += len(word) - 1
                at = joined.find(word, at + 1)
        return found

    def _sliced(self, texts: list[bytes], want_ids: bool):
        begin, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= SLICE_BYTES or i == len(texts) - 1:
                yield self._slice(texts[begin : i + 1], want_ids)
                begin, size = i + 1, 0

    def counts(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each UTF-8 text."""
        return np.concatenate([np.zeros(0, np.int64), *(c for c, _ in self._sliced(texts, False))])

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Token ids of each UTF-8 text."""
        out: list[np.ndarray] = []
        for counts, ids in self._sliced(texts, True):
            out += np.split(ids, np.cumsum(counts)[:-1])
        return out


_compiled: dict[str, Transducer] = {}


def transducer(path: str) -> Transducer:
    """One compiled tokenizer a process."""
    if path not in _compiled:
        _compiled.clear()
        _compiled[path] = Transducer(path)
    return _compiled[path]


def forget_tokenizers() -> None:
    """Free the memory of compiled tokenizers, which outlive their tasks in workers that are used again."""
    _compiled.clear()
