"""Token counts that follow edits without encoding a whole text again.

A text is cut where a word ends and white space begins, where no token can reach across. Segment
trees hold the characters and tokens of the pieces; an edit encodes only the pieces it
touches and their neighbours, and updates the sums above them. The tokens of a piece are those
of its words, which are remembered, as most words come again and again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Least number of characters in a piece.
PIECE = 256
CUT = re.compile(r"(?<=\S)(?=\s)")
#: Between two words of a piece; only white space on which every tokenizer agrees.
WORD_CUT = re.compile(r"(?<=\S)(?=[ \t-\r])")
#: Words whose token counts a worker remembers, and the length of the longest, to bound memory. The first ones hold all common words.
KNOWN_WORDS, LONGEST_KNOWN = 300_000, 64


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordCounter:
    """Token counts of texts from the counts of their words, each of which is encoded once as far as it is remembered."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.known: dict[str, int] = {}

    def __call__(self, parts: list[str]) -> list[int]:
        words = [WORD_CUT.split(part) for part in parts]
        known = self.known
        new = list({w for some in words for w in some if w not in known})
        if not new:
            return [sum(map(known.__getitem__, some)) for some in words]
        found = dict(zip(new, (len(e.ids) for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        counts = [sum(known[w] if w in known else found[w] for w in some) for some in words]
        if len(known) < KNOWN_WORDS:
            known.update((w, n) for w, n in found.items() if len(w) <= LONGEST_KNOWN)
        return counts


@lru_cache(maxsize=1)
def word_counter(definition: str) -> WordCounter:
    return WordCounter(definition)


def pieces(text: str, size: int = PIECE) -> list[str]:
    found, start = [], 0
    while (cut := CUT.search(text, start + size)) is not None:
        found.append(text[start : cut.start()])
        start = cut.start()
    return [*found, text[start:]]


class CountedText:
    """A text's pieces with trees of their lengths and token counts."""

    def __init__(self, text: str, count):
        self.count, self.pieces = count, pieces(text)
        self.leaves = 1 << (len(self.pieces) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.leaves), [0] * (2 * self.leaves)
        for i, (piece, n) in enumerate(zip(self.pieces, count(self.pieces))):
            self.chars[self.leaves + i], self.tokens[self.leaves + i] = len(piece), n
        for tree in (self.chars, self.tokens):
            for node in range(self.leaves - 1, 0, -1):
                tree[node] = tree[2 * node] + tree[2 * node + 1]
        self.encoded = 0

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _find(self, place: int) -> tuple[int, int]:
        """The piece that holds a character, and the characters before the piece."""
        node, before = 1, 0
        while node < self.leaves:
            node *= 2
            if place - before >= self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - self.leaves, before

    def _set(self, i: int, piece: str, n: int) -> None:
        self.pieces[i] = piece
        node = self.leaves + i
        more_chars, more_tokens = len(piece) - self.chars[node], n - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def replace(self, start: int, end: int, new: str) -> None:
        """Put new in place of the characters from start to end; places beyond the text mean its end."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        first, before = self._find(start)
        last, _ = self._find(end)
        # Whole neighbours, so that the outer cuts stay between the same characters.
        first = next((i for i in range(first - 1, -1, -1) if self.pieces[i]), first)
        last = next((i for i in range(last + 1, len(self.pieces)) if self.pieces[i]), last)
        before = self._find(start)[1] - len("".join(self.pieces[first : self._find(start)[0]]))
        old = "".join(self.pieces[first : last + 1])
        changed = old[: start - before] + new + old[end - before :]
        self.encoded += len(changed)
        # The region's pieces are dealt over its old places; the last place takes what is left.
        parts = pieces(changed)
        room = last - first + 1
        parts = parts[: room - 1] + ["".join(parts[room - 1 :])] + [""] * (room - len(parts))
        for i, (piece, n) in enumerate(zip(parts[:room], self.count(parts[:room]))):
            self._set(first + i, piece, n)


def recount(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document: n_tokens of text, n_tokens_after its edits, and the characters that these made encode again.

    edits is an array of (start, end, new), applied in turn, each to the result of those before. A missing text
    is empty; missing edits change nothing. Every row is kept.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_tokens long, n_tokens_after long, n_chars_encoded long")
    def count(texts: pd.Series, edits: pd.Series) -> pd.DataFrame:
        lengths, rows = word_counter(shared.value), []
        for text, changes in zip(texts, edits):
            counted = CountedText(text or "", lengths)
            before = counted.n_tokens
            for change in [] if changes is None else changes:
                counted.replace(change["start"], change["end"], change["new"] or "")
            rows.append((before, counted.n_tokens, counted.encoded))
        return pd.DataFrame(rows, columns=["n_tokens", "n_tokens_after", "n_chars_encoded"])

    return docs.select("doc_id", count.asNondeterministic()("text", "edits").alias("c")).select("doc_id", "c.*")
