"""A positional inverted index of a corpus, and the search for benchmark passages in it.

The corpus is indexed in segments of whole documents.  A segment holds, for
each of its terms, the sorted positions where it stands; positions count
through the segment's documents with a gap between them, so no phrase crosses
a border.  Only phrases whose rarest word a segment has are looked up there:
starting with the positions of the term that is rarest in the segment, shifted
by its place in the phrase, and intersecting them with the shifted positions of
the next rarest until none are left.  With ``slop`` above 0, a term may also stand
that many places away, which gives proximity matches.

Words are runs of A-Z (taken as lower case), a-z, 0-9 and all characters
beyond ASCII.  A benchmark item is searched for by every window of ``window``
consecutive words; an item with fewer words is one window; an item without
words matches nothing.  Null and empty texts have no words.  Repeated ids are
separate documents or items, reported each; other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, KeysView
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import giving_back_memory, keyed_text, sha256_of_list, without_ids
from reelflow.operators.relational import stack
from reelflow.session import checkpointed, scratch_path

# Every byte that is no part of a word becomes a space, and capitals become small.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                    for b in range(256))
# Words after which a segment is closed; a longer document is a segment of its own.
SEGMENT_WORDS = 500_000
# Segments in a file, which a task may have to read at once.
_FILE_SEGMENTS = 8
# Parquet by default measures its pages and row groups first after 100 rows.  A segment is megabytes, and a page is
# held whole, packed and unpacked, in memory that the C library keeps, so these are measured after each segment.
_WRITE_OPTIONS = {"maxRecordsPerFile": _FILE_SEGMENTS, "parquet.page.size.row.check.min": 1,
                  "parquet.page.size.row.check.max": 1, "parquet.block.size.row.check.min": 1,
                  "parquet.block.size.row.check.max": 1, "parquet.block.size": 4 * 1024 * 1024}
_SEGMENT_COLUMNS = ("doc_ids", "doc_starts", "doc_lengths", "terms", "term_starts", "positions")
# Windows of the benchmark that are searched for at once; they take some 300 bytes each in every Python worker.
MOST_WINDOWS = 200_000


def words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored index of all documents, a row per segment."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        ids: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def segment() -> pa.RecordBatch:
            lengths = np.array([len(part) for part in parts], np.int64)
            starts = np.concatenate(([0], np.cumsum(lengths + 1)[:-1]))
            terms = np.concatenate(parts)
            places = (np.arange(len(terms)) + np.repeat(np.arange(len(parts)), lengths)).astype(np.int32)
            # Terms are numbered from 0 in order of appearance, so sorting by number groups their positions.
            order = np.argsort(terms, kind="stable")
            term_starts = np.concatenate(([0], np.cumsum(np.bincount(terms, minlength=len(numbers)))))
            columns = (np.array(ids, np.int64), starts, lengths, b" ".join(numbers), term_starts, places[order])
            return pa.RecordBatch.from_arrays(
                [pa.array([c if isinstance(c, bytes) else c.tobytes()], pa.binary()) for c in columns],
                list(_SEGMENT_COLUMNS))

        for batch in batches:
            for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                found = words(text)
                for word in set(found).difference(numbers):
                    numbers[word] = len(numbers)
                ids.append(key)
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                held += len(found) + 1
                if held >= SEGMENT_WORDS:
                    yield segment()
                    numbers, ids, parts, held = {}, [], [], 0
        if ids:
            yield segment()

    schema = ", ".join(f"{name} binary" for name in _SEGMENT_COLUMNS)
    path = scratch_path(docs.sparkSession, "phrase-index")
    segments = keyed_text(docs, id_col, text_col).mapInArrow(giving_back_memory(index), schema)
    segments.write.options(**_WRITE_OPTIONS).parquet(path)
    return docs.sparkSession.read.parquet(path)


class Segment:
    """One segment, opened for searching."""

    def __init__(self, row: dict[str, bytes]):
        self.doc_ids, self.doc_starts, self.doc_lengths, self._starts = (
            np.frombuffer(row[name], np.int64) for name in ("doc_ids", "doc_starts", "doc_lengths", "term_starts"))
        self._positions = np.frombuffer(row["positions"], np.int32)
        self._numbers = {word: n for n, word in enumerate(row["terms"].split())}

    def terms(self) -> KeysView[bytes]:
        return self._numbers.keys()

    def postings(self, word: bytes) -> np.ndarray | None:
        number = self._numbers.get(word)
        return None if number is None else self._positions[self._starts[number]:self._starts[number + 1]]

    def find(self, phrase: list[bytes], slop: int = 0) -> np.ndarray:
        """Positions where the phrase starts; each word may be up to ``slop`` places off, in the same document."""
        lists = []
        for offset, word in enumerate(phrase):
            found = self.postings(word)
            if found is None:
                return np.empty(0, np.int64)
            lists.append((len(found), offset, found))
        lists.sort(key=lambda entry: entry[:2])
        _, offset, rarest = lists[0]
        starts = rarest.astype(np.int64) - offset
        for size, offset, found in lists[1:]:
            at = np.searchsorted(found, starts + offset - slop)
            inside = at < size
            starts, at = starts[inside], at[inside]
            starts = starts[found[at] <= starts + offset + slop]
            if not len(starts):
                break
        if slop and len(starts):
            # All words lie within slop of these bounds, which must be in one document.
            first, last = self.document(starts), self.document(starts + len(phrase) - 1)
            starts = starts[first == last]
        return starts

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_starts, positions, side="right") - 1


def _windows(items: DataFrame, window: int, id_col: str, text_col: str, short_items: bool,
             most: int) -> Iterator[dict[tuple, list[str]]]:
    """Windows of the benchmark with the ids of their items, as strings; about ``most`` at a time."""
    found: dict[tuple, list[str]] = {}
    for key, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        all_words = words(text or "")
        for start in range(max(1 if all_words and short_items else 0, len(all_words) - window + 1)):
            owners = found.setdefault(tuple(all_words[start:start + window]), [])
            if not owners or owners[-1] != key:
                owners.append(key)
            if len(found) >= most:
                yield found
                found = {}
    yield found


def search_benchmark(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0, id_col: str = "item_id",
                     text_col: str = "text", short_items: bool = True, most_windows: int = MOST_WINDOWS) -> DataFrame:
    """Every indexed document with its number of words, the benchmark items found in it and where.

    ``hits`` lists the covered word ranges, joined where they overlap, with exclusive ends.  With
    ``slop``, a hit is as long as the phrase although its words may stand a little outside.  Without
    ``short_items``, items of fewer than ``window`` words are not searched for.  A benchmark with more
    than ``most_windows`` windows is searched for in parts of that size, whose hits are then put together.
    """
    parts = _windows(items, window, id_col, text_col, short_items, most_windows)
    found, following = _search(index, next(parts), slop), next(parts, None)
    if following is None:
        return found
    results = [checkpointed(found, "benchmark-hits")]
    while following is not None:
        results.append(checkpointed(_search(index, following, slop), "benchmark-hits"))
        following = next(parts, None)
    return stack(results).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        _joined_column(F.array_sort(F.flatten(F.collect_list("hits")))).alias("hits"))


def _joined_column(spans: Column) -> Column:
    """Sorted ranges, joined where they overlap or touch."""
    def add(joined: Column, span: Column) -> Column:
        last = F.get(joined, F.size(joined) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when(F.size(joined) == 0, F.array(span))
                 .when(span["start"] <= last["end"],
                       F.concat(F.slice(joined, 1, F.size(joined) - 1), F.array(longer)))
                 .otherwise(F.concat(joined, F.array(span))))
    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def _by_rarest_word(windows: dict[tuple, list[str]]) -> dict[bytes, list[tuple[tuple, list[str]]]]:
    """The windows under that of their words which the fewest windows have."""
    frequency = Counter(word for phrase in windows for word in set(phrase))
    found: dict[bytes, list[tuple[tuple, list[str]]]] = {}
    for phrase, owners in windows.items():
        found.setdefault(min(phrase, key=lambda word: (frequency[word], word)), []).append((phrase, owners))
    return found


def _search(index: DataFrame, windows: dict[tuple, list[str]], slop: int) -> DataFrame:
    """Search every segment for those windows whose rarest word it has."""
    phrases = index.sparkSession.sparkContext.broadcast(_by_rarest_word(windows))
    schema = "doc_id long, n_words long, items array<string>, hits array<struct<start: long, end: long>>"
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                segment = Segment(row)
                items_of: dict[int, set[str]] = {}
                spans_of: dict[int, list[tuple[int, int]]] = {}
                present = segment.terms() & phrases.value.keys()
                for phrase, owners in chain.from_iterable(phrases.value[word] for word in present):
                    starts = segment.find(list(phrase), slop)
                    for doc, start in zip(segment.document(starts + len(phrase) // 2).tolist(), starts.tolist()):
                        items_of.setdefault(doc, set()).update(owners)
                        spans_of.setdefault(doc, []).append((start, start + len(phrase)))
                numbers = range(len(segment.doc_ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment.doc_ids), pa.array(segment.doc_lengths),
                     pa.array([sorted(items_of.get(doc, ())) for doc in numbers], pa.list_(pa.string())),
                     pa.array([[{"start": max(0, a - first), "end": min(length, b - first)}
                                for a, b in _joined(spans_of.get(doc, ()))]
                               for doc, first, length in zip(numbers, segment.doc_starts.tolist(),
                                                             segment.doc_lengths.tolist())], span)],
                    ["doc_id", "n_words", "items", "hits"])

    return index.mapInArrow(giving_back_memory(search), schema)


def _joined(spans) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def benchmark_contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Every document with the number of its words inside benchmark windows and a digest of the items met."""
    found = search_benchmark(build_index(docs), items, window)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, hit: total + hit["end"] - hit["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256_of_list(F.col("items")).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id") -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns; ids must be unique.

    Only windows of the full ``window`` words count.  An item with fewer, such as a one-word answer, also
    stands in many documents that have nothing to do with the benchmark, so it drops none.
    """
    hit = search_benchmark(build_index(docs, id_col), items, window, short_items=False).filter(F.size("hits") > 0)
    return without_ids(docs, hit.select(F.col("doc_id").alias(id_col)), id_col)
