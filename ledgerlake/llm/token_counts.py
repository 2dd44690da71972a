"""Token counts of a byte-level BPE tokenizer from finite-state transducers.

The tokenizer file is compiled into two deterministic transducers whose
transitions carry what they emit:

* The splitter reads character kinds and marks where a word begins. Texts are
  cut into chunks. Each chunk is a map from the state before it to the state
  after it; a parallel prefix scan composes these maps, so all chunks are then
  read at once from their true state.
* The merger reads the bytes of a word and emits how many tokens each byte adds
  or, if a merge swallows earlier tokens, takes away. Its states are built as
  words need them. A state keeps every split of the bytes read so far that can
  still end in a token, with the last token before it.

Counts equal those of the tokenizers library without begin and end tokens. The
strings of special tokens inside a text count as one token each.
"""

from __future__ import annotations

import json
import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm import words
from ledgerlake.llm.columns import append_column

#: Kinds of characters. Single letters that end a contraction have kinds of their own: 's 't 'm 'd, 're, 've, 'll.
LETTER, STMD, R, V, L, E, NUMBER, SPACE, BLANK, APOSTROPHE, OTHER, END = range(12)
#: States of the splitter: what the characters before the next one are.
FRESH, LETTERS, NUMBERS, OTHERS, ONE_SPACE, TO_SPACE, ONE_BLANK, TO_BLANK, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L = range(12)
HERE, BEFORE = 1, 2  # a word begins at this character, or at the one before it
CHUNK = 256


def _step(state: int, kind: int) -> tuple[int, int]:
    """Next state of the splitter and the marks it emits."""
    if state in (QUOTE_R, QUOTE_V, QUOTE_L):
        if kind == (L if state == QUOTE_L else E):
            return FRESH, 0
        after, marks = _step(LETTERS, kind)
        return after, marks | BEFORE
    if kind == END:
        return FRESH, 0
    if state == QUOTE:
        if kind in (STMD, R, V, L):
            return {STMD: FRESH, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind], 0
        state = OTHERS
    space = {SPACE: (ONE_SPACE, TO_SPACE), BLANK: (ONE_BLANK, TO_BLANK)}.get(kind)
    if space:
        return (space[1], 0) if ONE_SPACE <= state <= TO_BLANK else (space[0], HERE)
    run = LETTERS if kind < NUMBER else NUMBERS if kind == NUMBER else OTHERS
    if state in (ONE_SPACE, TO_SPACE):  # one space belongs to the word after it
        return run, BEFORE if state == TO_SPACE else 0
    if state == run:
        return run, 0
    return (QUOTE if kind == APOSTROPHE else run), HERE | (BEFORE if state == TO_BLANK else 0)


_STEPS = np.array([[_step(s, k) for k in range(12)] for s in range(12)], np.uint8)
_NEXT, _MARKS = np.ascontiguousarray(_STEPS[:, :, 0]), np.ascontiguousarray(_STEPS[:, :, 1])


@cache
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\p{White_Space}", BLANK)):
        table[[ord(c) for c in regex.findall(pattern, every)]] = kind
    for letters, kind in (("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E), (" ", SPACE), ("'", APOSTROPHE)):
        table[[ord(c) for c in letters]] = kind
    return table


def word_starts(kinds: np.ndarray) -> np.ndarray:
    """Positions at which words begin in a run of texts, each followed by END."""
    count = -(-len(kinds) // CHUNK)
    chunks = np.full((count, CHUNK), END, np.uint8)
    chunks.reshape(-1)[: len(kinds)] = kinds
    steps = np.ascontiguousarray(chunks.T)
    maps = np.tile(np.arange(12, dtype=np.uint8), (count, 1))
    for k, kind in enumerate(steps):
        maps = _NEXT[maps, kind[:, None]]
        if (maps == maps[:, :1]).all():  # the entry state no longer matters
            state = maps[:, 0]
            for kind in steps[k + 1 :]:
                state = _NEXT[state, kind]
            maps = np.repeat(state[:, None], 12, 1)
            break
    gap = 1
    while gap < count:  # prefix scan: after it, a map covers all chunks up to its own
        maps[gap:] = np.take_along_axis(maps[gap:], maps[:-gap].astype(np.int64), 1)
        gap *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    marks = np.empty_like(steps)
    for k, kind in enumerate(steps):
        marks[k] = _MARKS[state, kind]
        state = _NEXT[state, kind]
    marks = marks.T.reshape(-1)
    begins = (marks & HERE).astype(bool)
    begins[:-1] |= (marks[1:] & BEFORE).astype(bool)
    return np.flatnonzero(begins)


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others as code points from 256 on."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class Merger:
    """Counts the tokens of words; ``most_steps`` bounds the transitions that are kept in memory."""

    def __init__(self, merges: list[tuple[str, str]], most_steps: int = 1_500_000) -> None:
        byte = _byte_of_symbol()
        number = {c: b for c, b in byte.items()}
        self.parts: list[tuple[int, int]] = [(-1, -1)] * 256
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = number[left], number[right]
            token = number.setdefault(left + right, len(self.parts))
            self.merged.setdefault(pair, token)
            if token == len(self.parts):
                self.parts.append(pair)
        self.trie: dict[int, int] = {}
        self.token: dict[int, int] = {}
        self.inner: set[int] = {0}
        for text, token in number.items():
            node = 0
            for c in text:
                self.inner.add(node)
                node = self.trie.setdefault(node << 8 | byte[c], len(self.trie) + 1)
            self.token[node] = token
        self.most_steps = most_steps
        self._forget()

    def _forget(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.known, self.steps = [start], {start: 0}, {}

    def _apart(self, a: int, b: int) -> bool:
        """Whether no merge ever joins these neighbours: walk back through the merges that made them, latest first."""
        until = len(self.parts)
        while self.merged.get((a, b), until) >= until:
            if max(a, b) < 256:
                return True
            if a > b:
                until, a = a, self.parts[a][1]
            else:  # equal merges run from left to right, so one across the border would come first
                until, b = b + 1, self.parts[b][0]
        return False

    def _build(self, state: int, byte: int) -> int:
        alive, last, added = [], -1, 0
        for node, before, count in self.states[state]:
            child = self.trie.get(node << 8 | byte)
            if child is None:
                continue
            token = self.token.get(child, -1)
            if last < 0 <= token and (before < 0 or self._apart(before, token)):
                last, added = token, count + 1
            if child in self.inner:
                alive.append((child, before, count))
        key = (*((node, before, count - added) for node, before, count in alive), (0, last, 0))
        after = self.known.setdefault(key, len(self.states))
        if after == len(self.states):
            self.states.append(key)
        made = self.steps[state << 8 | byte] = after << 16 | added + 0x8000
        return made

    def count(self, word: bytes) -> int:
        state = tokens = 0
        for byte in word:
            step = self.steps.get(state << 8 | byte) or self._build(state, byte)
            state = step >> 16
            tokens += (step & 0xFFFF) - 0x8000
        if len(self.steps) > self.most_steps:
            self._forget()
        return tokens


class TokenCounter:
    """Counts the tokens of texts as a byte-level BPE file of the tokenizers library defines them."""

    def __init__(self, path: str, most_words: int = 3_000_000) -> None:
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        self.merger = Merger(merges)
        special = sorted((t["content"] for t in file["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.values = words.byte_values(lower=False)
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def _word_counts(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of each word. Counts of words seen before are kept by their 64-bit hash."""
        found = words.span_hash(words.prefix_hash(data, self.values), start, end)
        distinct, first, which = np.unique(found, return_index=True, return_inverse=True)
        at = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == distinct[inside]
        counts = np.zeros(len(distinct), np.int32)
        counts[known] = self.counts[at[known]]
        new = np.flatnonzero(~known)
        raw = data.tobytes()
        counts[new] = [self.merger.count(raw[a:b]) for a, b in zip(start[first[new]].tolist(), end[first[new]].tolist())]
        if len(self.hashes) + len(new) > self.most_words:
            self._forget()
            at, new = np.zeros(len(distinct), np.int64), np.arange(len(distinct))
        self.hashes = np.insert(self.hashes, at[new], distinct[new])
        self.counts = np.insert(self.counts, at[new], counts[new])
        return counts[which]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each whole text; NULL and empty texts have none."""
        out = np.zeros(len(texts), np.int64)
        for part in words.slices(texts):
            if len(part.data) == 0:
                continue
            code = np.frombuffer(part.data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
            lead = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
            kinds = np.insert(_kinds()[code], lead[part.bounds[1:]], END)
            begin = word_starts(kinds)
            row = np.searchsorted(lead[part.bounds[1:]] + np.arange(len(part)), begin)
            at = np.concatenate([np.flatnonzero((part.data & 0xC0) != 0x80), [len(part.data)]])
            start = at[begin - row]
            end = np.minimum(np.append(start[1:], len(part.data)), part.bounds[row + 1])
            counts = self._word_counts(part.data, start, end)
            out[part.first : part.first + len(part)] = np.bincount(row, counts, len(part))
        if self.special:
            for row in np.flatnonzero(pc.match_substring_regex(texts, self.special.pattern).fill_null(False)):
                pieces = self.special.split(texts[int(row)].as_py())
                out[row] = len(pieces) - 1 + self.count(pa.array(pieces)).sum()
        return out


@cache
def token_counter(path: str) -> TokenCounter:
    """One compiled tokenizer for each worker process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add each whole text's number of tokens; ``tokenizer`` is the path of a byte-level BPE file on every machine."""
    return append_column(docs, text, into, T.LongType(), lambda column: pa.array(token_counter(tokenizer).count(column)))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 512 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
