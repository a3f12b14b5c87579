"""Selecting documents by an ordinal quality model.

Ratings are grades 0 (worst) to K.  The model gives a text one score, shared by
all grades, and ordered thresholds turn it into the probability of each grade
(a cumulative-link model): P(grade <= k) = sigmoid(threshold_k - score).  A
text's expected grade and the probability that it reaches a wanted grade then
decide on its selection.

The score sums hashed features: each distinct word and its first letters count
once, and the shapes of all words (capitals, digits, marks) count by their share.
It is fitted on a bounded sample of rated documents and applied to every
document in full.  Null and empty texts are scored like any other, by the
thresholds alone; repeated ids are scored each; a rating without a document, or
with a null, is left out; grades that no rating has are possible but unlikely;
other columns are ignored in scoring and kept by ``select_documents``.  An empty
table of documents gives no rows.  Without usable ratings nothing tells documents apart:
all grades are equally likely, and no document is selected.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import arrow_batches_by_size, giving_back_memory, keyed_text

_FEATURES = 1 << 18
_PREFIX = 4
_SHAPE_WEIGHT = 4.0
_REPEATED_MARKS = re.compile(r"[^\w\s]{2,}")
_LETTERS = re.compile(r"[^\W\d_]+")
_REMEMBERED = 200_000
# Rated documents that the model is fitted on at most, chosen by a hash of their ids.
MAX_RATED = 20_000


def _hashed(kind: str, value: str) -> int:
    return zlib.crc32((kind + value).encode("utf-8", "surrogatepass")) % _FEATURES


def word_features(word: str) -> tuple[int, int, int]:
    """Features of the word itself, its beginning, and its shape."""
    letters = "".join(_LETTERS.findall(word))
    case = "A" if letters.isupper() and len(letters) > 1 else "a"
    shape = _REPEATED_MARKS.sub("!!", re.sub(r"\d+", "0", _LETTERS.sub(case, word)))
    shape = re.sub(r"[^\w!]", ".", shape)[:6]
    small = letters.lower() or word
    return _hashed("word ", small), _hashed("start ", small[:_PREFIX]), _hashed("shape ", shape)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text."""
    words = text.split()
    distinct = set(words)
    known = {word: word_features(word) for word in distinct}
    once = [feature for word in distinct for feature in known[word][:2]]
    shapes, counts = np.unique([known[word][2] for word in words], return_counts=True) if words else ([], [])
    repeated = _hashed("repeated ", str(10 * len(distinct) // max(1, len(words))))
    numbers = np.array([*once, *shapes, repeated], np.int32)
    values = np.concatenate((np.ones(len(once)), _SHAPE_WEIGHT * np.asarray(counts, float) / max(1, len(words)), [1.0]))
    return numbers, values.astype(np.float32)


@dataclass
class GradeModel:
    """Weights of the features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def grade_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """A row per score: the probabilities of all grades from 0."""
        below = _sigmoid(self.thresholds[None, :] - scores[:, None])
        return np.diff(np.pad(below, ((0, 0), (1, 1)), constant_values=(0, 1)), axis=1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def fit_grades(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, levels: int, steps: int = 2000,
               batch: int = 128, rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> GradeModel:
    """Fit grades from 0 to ``levels`` by stochastic gradients with a step size for each weight (Adagrad).

    This takes ``steps`` steps or 8 passes, whichever is more.
    """
    if not texts:
        return GradeModel(np.zeros(_FEATURES, np.float32), np.log(np.arange(1, levels + 1) / np.arange(levels, 0, -1)))
    shares = np.array([(grades <= k).mean() for k in range(levels)]).clip(0.001, 0.999)
    thresholds = np.log(shares / (1 - shares))
    weights, seen, seen_thresholds = np.zeros(_FEATURES), np.full(_FEATURES, 1e-2), np.full(levels, 1e-2)
    order = np.random.default_rng(seed)
    for _ in range(max(8, -(-steps * batch // len(texts)))):
        mixed = order.permutation(len(texts))
        for at in range(0, len(mixed), batch):
            chosen = mixed[at:at + batch]
            numbers = np.concatenate([texts[i][0] for i in chosen])
            values = np.concatenate([texts[i][1] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(texts[i][0]) for i in chosen])
            score = np.bincount(row, weights[numbers] * values, len(chosen))
            y = grades[chosen]
            edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
            above, below = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
            chance = np.maximum(above - below, 1e-9)
            # Derivatives of the log likelihood by score and by the two thresholds around each grade.
            by_score = above + below - 1
            touched, place = np.unique(numbers, return_inverse=True)
            step = np.bincount(place, by_score[row] * values) / len(chosen) - decay * weights[touched]
            seen[touched] += step ** 2
            weights[touched] += rate * step / np.sqrt(seen[touched])
            move = (np.bincount(y, above * (1 - above) / chance, levels + 1)[:levels]
                    - np.bincount(y, below * (1 - below) / chance, levels + 1)[1:]) / len(chosen)
            seen_thresholds += move ** 2
            thresholds = np.maximum.accumulate(thresholds + rate * move / np.sqrt(seen_thresholds))
    return GradeModel(weights.astype(np.float32), thresholds)


def fit_quality_model(docs: DataFrame, ratings: DataFrame, levels: int, max_rated: int = MAX_RATED,
                      id_col: str = "doc_id", text_col: str = "text") -> GradeModel:
    """Fit on documents with a ``grade`` from 0 to ``levels`` in ``ratings``, on ``max_rated`` of them at most."""
    sample = (ratings.filter(F.col("grade").between(0, levels) & F.col(id_col).isNotNull())
              .select(F.col(id_col).cast("long").alias("id"), F.col("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("id"), "id", "grade").limit(max_rated))
    rated = keyed_text(docs, id_col, text_col).join(F.broadcast(sample), "id")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grade"),
                 *(pa.array([one[k].tobytes() for one in found], pa.binary()) for k in (0, 1))],
                ["id", "grade", "numbers", "values"])

    rows = rated.mapInArrow(giving_back_memory(extract), "id long, grade int, numbers binary, values binary").toArrow().sort_by(
        [("id", "ascending"), ("grade", "ascending")])
    texts = [(np.frombuffer(a.as_buffer(), np.int32), np.frombuffer(b.as_buffer(), np.float32))
             for a, b in zip(rows["numbers"], rows["values"])]
    return fit_grades(texts, rows["grade"].to_numpy(), levels)


class _WordScores(dict):
    """Scores of words by the model: of the word where it first occurs, and of its shape."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> tuple[float, float]:
        own, start, shape = (float(self._weights[feature]) for feature in word_features(word))
        self[word] = own + start, _SHAPE_WEIGHT * shape
        return self[word]


class _Scorer:
    """Grade probabilities of texts, with the scores of words met before."""

    def __init__(self, model: GradeModel):
        self._model, self._words = model, _WordScores(model.weights)
        self._repeated = [float(model.weights[_hashed("repeated ", str(tenth))]) for tenth in range(11)]

    def __call__(self, texts: list[str]) -> np.ndarray:
        of, scores = self._words, []
        for text in texts:
            words = text.split()
            distinct = set(words)
            total = self._repeated[10 * len(distinct) // max(1, len(words))]
            total += sum([of[word][0] for word in distinct])
            scores.append(total + sum([of[word][1] for word in words]) / max(1, len(words)))
            if len(of) > _REMEMBERED:
                of.clear()
        return self._model.grade_probabilities(np.array(scores, float))


def _reached(chances: np.ndarray) -> np.ndarray:
    """The probabilities of reaching grade 1, 2 and so on."""
    return chances[:, ::-1].cumsum(axis=1)[:, ::-1][:, 1:]


def score_documents(docs: DataFrame, model: GradeModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its expected grade and ``grade_chances``: that of reaching grade 1, 2 and so on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            chances = scorer(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(chances @ np.arange(chances.shape[1])),
                 pa.array(list(_reached(chances)), pa.list_(pa.float64()))], ["doc_id", "expected_grade", "grade_chances"])

    return keyed_text(docs, id_col, text_col).mapInArrow(
        giving_back_memory(score), "doc_id long, expected_grade double, grade_chances array<double>")


def grades_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from two labels: 0 toxic, 1 of low quality, 2 of good quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def selected_documents(docs: DataFrame, labels: DataFrame, wanted_grade: int = 2, least_chance: float = 0.5) -> DataFrame:
    """The documents that probably reach the wanted grade, with expected grade and that probability."""
    model = fit_quality_model(docs, grades_from_labels(labels), levels=2)
    return score_documents(docs, model).select(
        "doc_id", "expected_grade", F.col("grade_chances")[wanted_grade - 1].alias("chance")) \
        .filter(F.col("chance") >= least_chance)


def select_documents(docs: DataFrame, labels: DataFrame, wanted_grade: int = 2, least_chance: float = 0.5,
                     text_col: str = "text") -> DataFrame:
    """The selected documents with all their columns, in one pass: documents are judged where they are read."""
    shared = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, grades_from_labels(labels), levels=2))
    arrow_batches_by_size(docs.sparkSession)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            chances = _reached(scorer([text or "" for text in batch.column(text_col).to_pylist()]))
            yield batch.filter(pa.array(chances[:, wanted_grade - 1] >= least_chance))

    return docs.mapInArrow(giving_back_memory(select), docs.schema)
