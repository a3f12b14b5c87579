"""Removing passages that an earlier document already has.

A window is ``WINDOW`` consecutive words.  A word goes if a window over it also
starts in a document with a smaller id.  Documents are judged as they came in,
not by what is left of others.

1. Each document is cut into runs of windows that share their smallest hashed
   phrase of ``PHRASE`` words.  Equal windows have the same smallest phrase
   wherever they stand, so only runs with a phrase in common can repeat each
   other.  A run of words seen in an earlier document goes as a whole.
2. Of runs with a common phrase but different words, one of each kind is a
   reference.  A phrase's references are streamed in order of their documents
   through a suffix automaton, which holds all earlier ones: the longest match
   ending at each word shows the spans to remove.  Automata are kept in the task
   that has the phrase instead of sent to all, since references grow with the corpus.
3. A phrase with more than ``MOST_REFERENCES`` references, such as a common line,
   would make one task's automaton too large.  Its references are cut again, by the next
   longer phrases of ``LONGER_PHRASES``, which tell apart what stands around the line.  Only
   windows of phrases that are still too common then are compared by their hashes, over all tasks.

Counts are stored before rows are joined to them, so that adaptive execution can split the rows of
phrases, runs and windows that very many documents have.

Hashes have 64 bits.  Words are what white space of ``[\\x20\\x09-\\x0D]`` separates.
Null, empty and short texts keep all their words; ids must be unique; an empty
table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import keyed_text
from reelflow.session import checkpointed

WINDOW = 50
PHRASE = 12
LONGER_PHRASES = (36, 46)
MOST_REFERENCES = 200
_BASE = 0x9E3779B97F4A7C15
_REMEMBERED = 500_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


@lru_cache(maxsize=1)
def _known_words() -> _WordHashes:
    return _WordHashes()


def word_hashes(text: str) -> np.ndarray:
    words, known = text.encode().split(), _known_words()
    if len(known) > _REMEMBERED:
        known.clear()
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


class PhraseHashes:
    """Hashes of any stretch of a text's words, from running sums of a polynomial modulo 2^64."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        powers[0] = 1
        inverse = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        inverse[0] = 1
        self._inverse = np.multiply.accumulate(inverse)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * np.multiply.accumulate(powers)[:-1])))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64)
        value ^= value >> np.uint64(29)
        value *= np.uint64(0xBF58476D1CE4E5B9)
        return value ^ value >> np.uint64(32)


def window_runs(words: np.ndarray, window: int = WINDOW, phrase: int = PHRASE) -> tuple[np.ndarray, ...]:
    """Runs of window starts with the same smallest phrase: first start, number, phrase and hash of all their words."""
    hashes, count = PhraseHashes(words), len(words) - window + 1
    smallest = hashes(np.arange(len(words) - phrase + 1), np.arange(phrase, len(words) + 1))
    covered, wanted = 1, window - phrase + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        covered += step
    first = np.flatnonzero(np.concatenate(([True], smallest[1:] != smallest[:-1])))
    length = np.diff(np.append(first, count))
    return first, length, smallest[first], hashes(first, first + length + window - 1)


class SuffixAutomaton:
    """All stretches of the word sequences added so far."""

    def __init__(self):
        self._next: list[dict[int, int]] = [{}]
        self._link, self._length = [-1], [0]

    def add(self, words: list[int]) -> None:
        following, link, length = self._next, self._link, self._length
        last = 0
        for word in words:
            new, at = len(length), last
            following.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                known = following[at][word]
                if length[known] == length[at] + 1:
                    link[new] = known
                else:
                    copy = len(length)
                    following.append(dict(following[known]))
                    link.append(link[known])
                    length.append(length[at] + 1)
                    while at >= 0 and following[at].get(word) == known:
                        following[at][word] = copy
                        at = link[at]
                    link[known] = link[new] = copy
            last = new

    def spans(self, words: list[int], least: int) -> list[tuple[int, int]]:
        """Maximal stretches of ``words`` covered by matches of at least ``least`` words."""
        following, link, lengths = self._next, self._link, self._length
        state = matched = 0
        found: list[tuple[int, int]] = []
        for end, word in enumerate(words, 1):
            while state and word not in following[state]:
                state = link[state]
                matched = lengths[state]
            if word in following[state]:
                state = following[state][word]
                matched += 1
            if matched >= least:
                start = end - matched
                if found and start <= found[-1][1]:
                    start = min(start, found.pop()[0])
                found.append((start, end))
        return found


_RANGE = "doc_id long, start long, end long"


def _batch(columns, names, kinds) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _all_runs(texts: DataFrame) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = [], []
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(text)
                if len(words) >= WINDOW:
                    parts.append(window_runs(words))
                    ids.append(np.full(len(parts[-1][0]), key, np.int64))
            if parts:
                start, n, phrase, run = (np.concatenate(part) for part in zip(*parts))
                yield _batch((np.concatenate(ids), start.astype(np.int32), n.astype(np.int32), phrase.view(np.int64),
                              run.view(np.int64)), ["doc_id", "start", "n", "phrase", "run"],
                             [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])

    return texts.mapInArrow(cut, "doc_id long, start int, n int, phrase long, run long")


def _reference_words(texts: DataFrame, references: DataFrame) -> DataFrame:
    """The references with the hashes of their words."""
    by_doc = references.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct(
        "start", "n", "phrase", "many")).alias("runs"))
    names = ["doc_id", "start", "phrase", "many", "hashes"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, runs in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "runs"))):
                words = word_hashes(text).view(np.int64)
                rows = [(key, run["start"], run["phrase"], run["many"],
                         words[run["start"]:run["start"] + run["n"] + WINDOW - 1]) for run in runs]
                yield _batch(zip(*rows), names, [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.list_(pa.int64())])

    return texts.join(by_doc, "id").mapInArrow(
        look_up, "doc_id long, start long, phrase long, many boolean, hashes array<long>")


def _matches_of_references(references: DataFrame) -> DataFrame:
    """Repeated word ranges in references of phrases that have few, by one suffix automaton for each phrase."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            hashes = batch.column("hashes")
            for n, key in enumerate(zip(*(batch.column(c).to_pylist() for c in ("phrase", "doc_id", "start")))):
                yield *key, hashes[n].as_py()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for _, alike in groupby(rows(batches), key=lambda row: row[0]):
            earlier = SuffixAutomaton()
            for doc, own in groupby(alike, key=lambda row: row[1]):
                own = list(own)
                found += [(doc, start + a, start + b) for _, _, start, words in own for a, b in earlier.spans(words, WINDOW)]
                for row in own:
                    earlier.add(row[3])
            if len(found) > 10_000:
                yield _batch(zip(*found), ["doc_id", "start", "end"], [pa.int64()] * 3)
                found = []
        if found:
            yield _batch(zip(*found), ["doc_id", "start", "end"], [pa.int64()] * 3)

    return references.filter("NOT many").repartition("phrase").sortWithinPartitions("phrase", "doc_id", "start") \
        .mapInArrow(match, _RANGE)


def _with_words(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
    hashes = batch.column("hashes")
    for n, (doc, start) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("start").to_pylist())):
        yield doc, start, hashes[n].values.to_numpy(zero_copy_only=False).view(np.uint64)


def _pieces(references: DataFrame, phrase_words: int) -> DataFrame:
    """References cut into runs of windows that share their smallest phrase of the given length."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, start, words in _with_words(batch):
                first, count, phrase, run = window_runs(words, WINDOW, phrase_words)
                rows += [(doc, start + a, n, p, r, words[a:a + n + WINDOW - 1].view(np.int64)) for a, n, p, r in zip(
                    first.tolist(), count.tolist(), phrase.view(np.int64).tolist(), run.view(np.int64).tolist())]
            if rows:
                yield _batch(zip(*rows), ["doc_id", "start", "n", "phrase", "run", "hashes"],
                             [pa.int64()] * 5 + [pa.list_(pa.int64())])

    return references.mapInArrow(cut, "doc_id long, start long, n long, phrase long, run long, hashes array<long>")


def _told_apart(runs: DataFrame) -> DataFrame:
    """Runs that can repeat others or be repeated, with ``first``, the smallest document that has the same words.

    ``many`` tells whether their phrase has too many references for one automaton.
    """
    phrases = checkpointed(runs.groupBy("phrase").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").select("phrase"), "phrases")
    shared = checkpointed(runs.join(phrases, "phrase"), "runs")
    kinds = checkpointed(shared.groupBy("phrase", "run").agg(F.min("doc_id").alias("first")), "kinds")
    references = checkpointed(kinds.groupBy("phrase").agg(F.count("*").alias("references")), "phrases")
    counted = checkpointed(kinds.join(references, "phrase"), "kinds")
    return checkpointed(shared.join(counted, ["phrase", "run"]).filter("first < doc_id OR references > 1")
                        .withColumn("many", F.col("references") > MOST_REFERENCES).drop("references"), "runs")


def _whole_runs(told: DataFrame) -> DataFrame:
    """Word ranges of runs whose words an earlier document has."""
    return told.filter("first < doc_id").select("doc_id", F.col("start").cast("long").alias("start"),
                                                (F.col("start") + F.col("n") + WINDOW - 1).cast("long").alias("end"))


def _repeated_in(references: DataFrame, longer: tuple[int, ...]) -> DataFrame:
    """Word ranges of references that also stand in references of earlier documents with the same phrase."""
    found, common = _matches_of_references(references), references.filter("many")
    if not longer:
        return found.union(_matches_of_windows(common))
    told = _told_apart(checkpointed(_pieces(common, longer[0]), "pieces"))
    return found.union(_whole_runs(told)).union(_repeated_in(told.filter("first = doc_id"), longer[1:]))


def _matches_of_windows(pieces: DataFrame) -> DataFrame:
    """Repeated word ranges by the smallest document of each window."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, words in _with_words(batch):
                at = np.arange(len(words) - WINDOW + 1)
                yield _batch((np.full(len(at), doc), start + at, PhraseHashes(words)(at, at + WINDOW).view(np.int64)),
                             ["doc_id", "start", "window"], [pa.int64()] * 3)

    windows = checkpointed(pieces.mapInArrow(hashed, "doc_id long, start long, window long"), "windows")
    first = checkpointed(windows.groupBy("window").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last"), "windows")
    return windows.join(first, "window").filter("first < doc_id").select(
        "doc_id", "start", (F.col("start") + WINDOW).alias("end"))


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word ranges, with exclusive ends, that earlier documents have too; ranges may overlap."""
    texts = keyed_text(docs, id_col, text_col)
    told = _told_apart(checkpointed(_all_runs(texts), "runs"))
    references = checkpointed(_reference_words(texts, told.filter("first = doc_id")), "references")
    return _whole_runs(told).union(_repeated_in(references, LONGER_PHRASES))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its number of words, the number removed, and the words kept, joined by spaces."""
    ranges = repeated_ranges(docs, id_col, text_col).groupBy(F.col("doc_id").alias("id")).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "ranges"))):
                words, kept, at = text.encode().split(), [], 0
                for span in sorted(spans or (), key=lambda span: span["start"]):
                    kept += words[at:max(at, span["start"])]
                    at = max(at, span["end"])
                kept += words[at:]
                rows.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield _batch(zip(*rows), ["doc_id", "n_words", "n_removed", "kept_text"],
                         [pa.int64(), pa.int64(), pa.int64(), pa.string()])

    return keyed_text(docs, id_col, text_col).join(ranges, "id", "left").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_text string")


def kept_text_digests(docs: DataFrame) -> DataFrame:
    """Every document with its numbers of words and the SHA-256 of the words that stay."""
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
