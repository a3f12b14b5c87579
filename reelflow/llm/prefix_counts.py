"""Exact token counts of every prefix of a text.

How many tokens does a text have, and where must it be cut to fit a budget?  Encoding it again for
each such question is slow, and cutting its token ids can split a character.  Here each text is
encoded once, and the number of tokens after each of its characters is stored.

A byte-level BPE encodes a prefix by one rule: of all tokens that end at a place, exactly one
may follow the last token of the prefix before it.  So counts are found from left to right,
``count[end] = count[start of that token] + 1``, and each distinct word is worked through only once.
Two tokens may follow each other if no merge across their border comes before the merges that
formed them.

Counts are stored as differences between neighbouring characters.  Null and empty texts have no
tokens; repeated ids are counted each; an empty table gives no rows; other columns are ignored.
Strings of special tokens count as one token, as the tokenizers library has it by default.
"""

from __future__ import annotations

import json
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelflow.llm.storage import keyed_text
from reelflow.llm.tokens import SPACES, TokenEncoder, byte_symbols, default_tokenizer, written
from reelflow.session import checkpointed

# How a byte-level BPE splits a text into words before it merges bytes.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# White space and what follows it up to the next: merges and words never reach across.
_PIECES = regex.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
_SPACES = regex.compile(f"[{SPACES}]*")
_STEP = np.dtype(np.int16)
_REMEMBERED_PAIRS = 1_000_000


class PrefixCounter(TokenEncoder):
    """Gives the change in the number of tokens at each character of a text, as 16-bit numbers."""

    def __init__(self, path: str, remembered: int = 250_000):
        super().__init__(path, remembered)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not self._by_piece or config["model"]["type"] != "BPE":
            raise ValueError("prefix counts need a byte-level BPE that splits words at white space")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in config["model"]["merges"]]
        self._rank = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self._parts = {a + b: (a, b) for a, b in reversed(merges)}
        self._edges: tuple[dict, dict] = {}, {}
        self._symbols = byte_symbols()
        self._tokens = ahocorasick.Automaton()
        for token in [*self._symbols.values(), *self._parts]:
            if self._forms(token):
                self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._pairs: dict[tuple[str, str], bool] = {}
        special = [token["content"] for token in config["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that the token has at one end while it forms, and the rank of the merge that ends each."""
        found = self._edges[side].get(token)
        if found is None:
            found, inner = [(token, math.inf)], token
            while inner in self._parts:
                rank = self._rank[self._parts[inner]]
                inner = self._parts[inner][side]
                found.append((inner, rank))
            self._edges[side][token] = found
        return found

    def _apart(self, left: str, right: str, until: float = math.inf) -> bool:
        """Whether two tokens side by side stay two: no merge across their border comes first."""
        for a, a_ends in self._edge(left, 1):
            for b, b_ends in self._edge(right, 0):
                rank = self._rank.get((a, b), math.inf)
                # Of equal merges that overlap, the left one is made.
                if rank < until and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _forms(self, token: str) -> bool:
        """Whether the token's own bytes are merged into it."""
        if token not in self._parts:
            return True
        left, right = self._parts[token]
        return self._apart(left, right, self._rank[left, right])

    def _word_counts(self, word: str) -> list[int]:
        """Tokens after each character of a word, which merges never leave."""
        raw = word.encode()
        symbols = raw.decode("latin-1").translate(self._symbols)
        counts, last, pairs = [0] * (len(symbols) + 1), [""] * (len(symbols) + 1), self._pairs
        for at, token in self._tokens.iter(symbols):
            end = at + 1
            if counts[end]:
                continue
            start = end - len(token)
            if start:
                pair = last[start], token
                follows = pairs.get(pair)
                if follows is None:
                    follows = pairs[pair] = self._apart(*pair)
                if not follows:
                    continue
            counts[end], last[end] = counts[start] + 1, token
        if len(pairs) > _REMEMBERED_PAIRS:
            pairs.clear()
        if len(raw) == len(word):
            return counts[1:]
        return [counts[end] for end in np.cumsum([len(c.encode()) for c in word]).tolist()]

    def _counts(self, text: str) -> list[int]:
        """Tokens after each character of a text without special tokens."""
        words = _WORDS.findall(text)
        if len(words) == 1:
            return self._word_counts(text)
        if len(text.split()) > 1:
            counts = []
            for piece in _PIECES.findall(text):
                before = counts[-1] if counts else 0
                counts += [before + n for n in self._counts(piece)]
            return counts
        counts, before = [], 0
        for word in words:
            own = self._word_counts(word)
            if len(word) == 3 and word[0] == "'" and word[1].isalpha():
                own[1] = 2  # the first two characters of 're, 've and 'll are not kept together
            counts += [before + n for n in own]
            before = counts[-1]
        spaces = _SPACES.match(text).end()
        if spaces > 1:
            counts[:spaces] = self._word_counts(text[:spaces])  # the last space joins the next word only once that begins
        return counts

    def _steps(self, text: str) -> bytes:
        found, at, before = [], 0, 0
        for special in self._special.finditer(text) if self._special else ():
            part = text[at:special.start()]
            counts = [*self._counts(part + special[0][:-1]), (self._counts(part)[-1] if part else 0) + 1]
            found += [before + n for n in counts]
            at, before = special.end(), found[-1]
        if at < len(text):
            found += [before + n for n in self._counts(text[at:])]
        return array("h", map(sub, found, [0, *found])).tobytes()

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        return [self._steps(written(piece)) for piece in pieces]


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """One counter for each Python worker, kept between tasks."""
    return PrefixCounter(path)


def prefix_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``steps``, from which all questions about prefixes are answered."""
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            steps = counter.encode(batch.column("text").to_pylist())
            tokens = [int(np.frombuffer(one, _STEP).sum(dtype=np.int64)) for one in steps]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(tokens, pa.int64()), pa.array(steps, pa.binary())],
                ["doc_id", "n_bytes", "n_tokens", "steps"])

    texts = keyed_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    return texts.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, steps binary")


def longest_prefix(steps: Column | str, max_tokens: int) -> Column:
    """Characters of the longest prefix that has at most ``max_tokens`` tokens when encoded by itself."""
    @F.pandas_udf(T.LongType())
    def fitting(all_steps: pd.Series) -> pd.Series:
        def of(one: bytes) -> int:
            fits = np.frombuffer(one, _STEP).cumsum(dtype=np.int64) <= max_tokens
            return len(fits) - int(fits[::-1].argmax()) if fits.any() else 0
        return all_steps.map(of).astype("int64")

    return fitting(steps)


def tokens_of_prefix(steps: Column | str, characters: Column | str) -> Column:
    """Tokens of the first so many characters; of the whole text when it has fewer."""
    @F.pandas_udf(T.LongType())
    def counted(all_steps: pd.Series, lengths: pd.Series) -> pd.Series:
        return pd.Series([int(np.frombuffer(one, _STEP)[:max(0, n)].sum(dtype=np.int64))
                          for one, n in zip(all_steps, lengths)], dtype="int64")

    return counted(steps, characters)


def token_budgets(docs: DataFrame, max_tokens: int = 512) -> DataFrame:
    """Tokens of every document, whether they exceed the budget, and how many characters fit in it."""
    counts = checkpointed(prefix_counts(docs), "prefix_counts")
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"),
                         longest_prefix("steps", max_tokens).alias("fitting_chars"))
