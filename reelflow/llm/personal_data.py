"""Finding personal data by fixed patterns and by a classifier trained without hand-made labels.

Fixed patterns give the base findings: mail addresses, IP addresses, payment
cards and phone numbers.  They always stay.  For everything else that looks
like data rather than prose, three kinds of labelers vote on what it is, or
abstain: patterns, gazetteers of known endings and prefixes, and words nearby.
Expectation-maximisation estimates how reliable each labeler is from how they
agree on the candidates of all documents, and with that the probable kind of each
candidate; a classifier trained on those judges all candidates and adds sure
findings.

Positions count characters, with exclusive ends.  Null and empty texts have no
findings; repeated ids are searched each; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import keyed_text, sha256_of_list
from reelflow.session import checkpointed

KINDS = ("email", "ip", "card", "phone", "secret")
NOTHING = len(KINDS)
# Distinct candidates that the classifier is trained on for each combination of votes, about, and the most
# candidates that a combination counts for.  Frequent combinations so never outweigh rare ones without bound.
FITTED_PER_BALLOT = 2_000
LEAST_CHANCE = 0.95

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  # number of the kind, start, end


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their @ sign so that long words cost no more than their length."""
    free = 0
    while (at := text.find("@", free)) >= 0:
        start = at
        while start > free and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if start < at and domain:
            yield 0, start, domain.end()
            free = domain.end()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """What the fixed patterns find, by kind and start."""
    found = list(_emails(text))
    for match in _IP.finditer(text):
        parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((3, *match.span()))
    return found


_AT_SIGNS = re.compile(r"[\[(](?:at|AT)[\])]")
_MAIL_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "de", "fr", "es", "it", "uk", "io", "eu")
_CARD_STARTS = ("4", "51", "52", "53", "54", "55", "6011", "65")
# Cards with these starts have 15 digits, all others 16 or more.
_SHORT_CARD_STARTS = ("34", "37")
_KEY_STARTS = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_", "AIza", "glpat-", "eyJ")
_SECRET_NAME = re.compile(r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|api_?key)[=:]")
# What may be personal data: written-out addresses, grouped digits, and words of any length that have a digit,
# start like a known key or name a secret.
_CANDIDATE = re.compile(
    r"[\w.+-]{1,64} ?[\[(](?:at|AT)[\])] ?[\w-]{1,64}(?: ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[\w-]{1,64})+"
    r"|(?<![0-9])3[47][0-9]{2}([ -])[0-9]{6}\1[0-9]{5}(?![0-9])"
    r"|\(?[0-9]{2,4}\)?[ ./-][0-9]{3}[ ./-][0-9]{3,4}(?![0-9])"
    rf"|(?<!\S)(?=[^\s0-9]*+[0-9]|{'|'.join(_KEY_STARTS)}|{_SECRET_NAME.pattern}[^\s.,;:!?])\S{{8,}}+")
_CUES = {
    0: re.compile(r"(?i)\b(e-?mail|write to|contact|correo|courriel)\W*$"),
    2: re.compile(r"(?i)\b(card|visa|credit|karte|tarjeta|carte)( number| no\.?)?\W*$"),
    3: re.compile(r"(?i)\b(call|phone|tel|telephone|mobile|fax|telefon|tel[eé]fono)\W*$"),
    4: re.compile(r"(?i)\b(password|passwort|secret|token|api key|login)( is)?\W*$"),
    NOTHING: re.compile(r"(?i)\b(version|isbn|issn|doi|page|chapter|section|order|ticket|article|licen[sc]ed?)\W*$"),
}
LABELERS = ("pattern", "plain pattern", "gazetteer", "context")
# What a labeler may say: a kind, nothing, or no vote.
_CHOICES = len(KINDS) + 2


def _is_card(word: str) -> bool:
    return (len(word) == 15 and word.startswith(_SHORT_CARD_STARTS) or len(word) >= 16 and word.startswith(_CARD_STARTS)) \
        and word.isascii() and word.isdigit() and passes_luhn(word)


def votes(text: str, start: int, end: int) -> tuple[int, ...]:
    """Each labeler's kind for a candidate; ``NOTHING`` for no personal data, -1 for no vote."""
    word, before = text[start:end].rstrip(".,;:!?"), text[max(0, start - 30):start]
    digits = sum(map(str.isdigit, word))
    name = _SECRET_NAME.match(word)
    pattern = (0 if _AT_SIGNS.search(word) else 4 if name or re.fullmatch(r"[A-Z0-9]{16,40}", word) and digits < len(word)
               else 3 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", word) else -1)
    plain = (NOTHING if re.fullmatch(r"[0-9.,:/%$€£-]+|[A-Za-z]+[0-9]{1,4}|https?://\S+", word) else
             4 if len(word) >= 16 and digits >= 4 and len(set(word)) >= 10 and " " not in word else -1)
    last = re.split(r"\W+", word)[-1].lower()
    gazetteer = (4 if word.startswith(_KEY_STARTS) else
                 0 if _AT_SIGNS.search(word) and last in _MAIL_ENDINGS else
                 2 if _is_card(word.replace(" ", "").replace("-", "")) else -1)
    context = next((kind for kind, cue in _CUES.items() if cue.search(before)), 4 if name else -1)
    return pattern, plain, gazetteer, context


def estimate_kinds(ballots: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Probable kinds of candidates from votes, and each labeler's reliability (Dawid and Skene, 1979).

    ``ballots`` are distinct combinations of votes, cast for ``counts`` candidates each.  Returns a row
    of chances per combination, and per labeler the chances of its votes for each true kind.
    """
    kinds = len(KINDS) + 1
    cast = np.stack([(ballots == kind) for kind in range(kinds)], axis=2).astype(float)
    # Without a vote a candidate starts as nothing.
    belief = cast.sum(axis=1) + 0.01
    belief[:, NOTHING] += 0.3
    belief /= belief.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        share = (counts @ belief + 1) / (counts.sum() + kinds)
        agreed = np.einsum("n,nk,nlv->lkv", counts, belief, cast) + 0.1 + 2 * np.eye(kinds)
        reliability = agreed / agreed.sum(axis=2, keepdims=True)
        logs = np.log(share) + np.einsum("nlv,lkv->nk", cast, np.log(reliability))
        belief = np.exp(logs - logs.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
    return belief, reliability


_FEATURES = 1 << 12


def span_features(text: str, start: int, end: int) -> list[int]:
    """Hashed features of a candidate: its shape, beginning, length and the word before it."""
    word = text[start:end].rstrip(".,;:!?")
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"\d+", "0", word))
    cased = "upper" if word.isupper() else "mixed"
    mixed = len(re.findall(r"\d+", word))
    before = text[max(0, start - 30):start].split()
    # Long words are alike if their lengths have as many binary digits.
    length = len(word) // 4 if len(word) <= 100 else f"long {len(word).bit_length()}"
    found = (f"shape {shape[:12]}", f"start {re.split(r'[^A-Za-z]', word)[0][:4].lower()}", f"{cased} {length}",
             f"runs {min(mixed, 5)}", f"before {before[-1].lower().strip('.,:') if before else ''}",
             f"signs {''.join(sorted(set(re.sub(r'[^=@()+/:_]', '', word))))}", "any")
    return [zlib.crc32(one.encode("utf-8", "surrogatepass")) % _FEATURES for one in found]


@dataclass
class SpanModel:
    """The span classifier's weights, by feature and kind, and what was learned about the labelers."""

    weights: np.ndarray
    reliability: np.ndarray

    def chances(self, features: np.ndarray) -> np.ndarray:
        scores = self.weights[features].sum(axis=-2)
        powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return powers / powers.sum(axis=-1, keepdims=True)


def fit_span_model(belief: np.ndarray, reliability: np.ndarray, features: np.ndarray, weights: np.ndarray,
                   steps: int = 300, rate: float = 0.5) -> SpanModel:
    """Train the classifier on candidates' probable kinds; each counts by its weight."""
    model = SpanModel(np.zeros((_FEATURES, len(KINDS) + 1)), reliability)
    seen = np.full_like(model.weights, 1e-3)
    shares = (weights / weights.sum())[:, None]
    for _ in range(steps):
        missing = np.repeat((belief - model.chances(features)) * shares, features.shape[1], axis=0)
        step = np.stack([np.bincount(features.ravel(), column, _FEATURES) for column in missing.T], axis=1)
        step -= 1e-6 * model.weights
        seen += step ** 2
        model.weights += rate * step / np.sqrt(seen)
    return model


def _candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Candidates that touch no base finding."""
    taken = sorted(span[1:] for span in known)
    found, at = [], 0
    for match in _CANDIDATE.finditer(text):
        while at < len(taken) and taken[at][1] <= match.start():
            at += 1
        if at == len(taken) or taken[at][0] >= match.end():
            found.append((match.start(), match.start() + len(match[0].rstrip(".,;:!?"))))
    return found


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The stored base findings and candidates of every document, so that its text is searched once.

    A candidate has its votes as one number, a digit to base 7 for each labeler, and its packed features.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, rest, base_ends, rest_ends = [], [], [0], [0]
            for text in batch.column("text").to_pylist():
                known = base_spans(text)
                base += known
                for start, end in _candidates(text, known):
                    ballot = sum((vote + 1) * _CHOICES ** n for n, vote in enumerate(votes(text, start, end)))
                    rest.append((start, end, ballot, np.array(span_features(text, start, end), np.uint16).tobytes()))
                base_ends.append(len(base))
                rest_ends.append(len(rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _lists(base, base_ends, {"kind": pa.int32(), "start": pa.int64(), "end": pa.int64()}),
                 _lists(rest, rest_ends, {"start": pa.int64(), "end": pa.int64(), "ballot": pa.int32(), "features": pa.binary()})],
                ["doc_id", "base", "candidates"])

    return checkpointed(keyed_text(docs, id_col, text_col).mapInArrow(
        search, "doc_id long, base array<struct<kind: int, start: long, end: long>>, "
                "candidates array<struct<start: long, end: long, ballot: int, features: binary>>"), "personal-data")


def _lists(rows: list[tuple], ends: list[int], fields: dict[str, pa.DataType]) -> pa.Array:
    columns = [pa.array([row[n] for row in rows], kind) for n, kind in enumerate(fields.values())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(fields)))


def train_span_model(found: DataFrame, per_ballot: int = FITTED_PER_BALLOT) -> SpanModel | None:
    """Fit on the result of ``find_candidates``; None without candidates.

    The labelers' reliabilities come from the votes on all candidates.  The classifier is trained on about
    ``per_ballot`` distinct candidates, chosen by a hash, for each combination of votes, and on all of them
    where there are fewer.
    """
    alike = checkpointed(found.select(F.explode("candidates").alias("c")).groupBy("c.ballot", "c.features")
                         .agg(F.count("*").alias("n")), "personal-data")
    # At most one row for each combination of votes.
    cast = alike.groupBy("ballot").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).orderBy("ballot")
    ballots, counts, distinct = (column.to_numpy() for column in cast.toArrow().columns)
    if not len(ballots):
        return None
    belief, reliability = estimate_kinds(ballots[:, None] // _CHOICES ** np.arange(len(LABELERS)) % _CHOICES - 1,
                                         counts.astype(float))
    parts = 1 << 40
    kept = found.sparkSession.createDataFrame(
        [(int(b), int(min(1.0, per_ballot / d) * parts)) for b, d in zip(ballots, distinct)], "ballot int, kept long")
    rows = alike.join(F.broadcast(kept), "ballot").filter(F.pmod(F.xxhash64("features"), F.lit(parts)) < F.col("kept")) \
        .select("ballot", "features", "n").orderBy("ballot", "features").toArrow()
    at = np.searchsorted(ballots, rows["ballot"].to_numpy())
    n = rows["n"].to_numpy()
    drawn = np.bincount(at, n, len(ballots))
    return fit_span_model(belief[at], reliability, _unpacked(rows["features"]),
                          n * (np.minimum(counts, per_ballot) / np.maximum(drawn, 1))[at])


def _unpacked(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.uint16).reshape(len(features), -1)


def judge_candidates(found: DataFrame, model: SpanModel | None, least_chance: float = LEAST_CHANCE) -> DataFrame:
    """Every document with its findings: kind, start, end, and whether a fixed pattern found it."""
    shared = found.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted = shared.value
        for batch in batches:
            spans = [[(*one.values(), True) for one in base] for base in batch.column("base").to_pylist()]
            rest = batch.column("candidates")
            flat = rest.flatten()
            if fitted and len(flat):
                chances = fitted.chances(_unpacked(flat.field("features")))
                kinds = chances.argmax(axis=1)
                sure = np.flatnonzero((kinds != NOTHING) & (chances.max(axis=1) >= least_chance))
                owners, starts, ends = (column.to_numpy()[sure].tolist() for column in (
                    pc.list_parent_indices(rest), flat.field("start"), flat.field("end")))
                for owner, *one in zip(owners, kinds[sure].tolist(), starts, ends):
                    spans[owner].append((*one, False))
            findings = [[dict(kind=KINDS[k], start=a, end=b, base=by_pattern) for k, a, b, by_pattern in sorted(own)]
                        for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(findings, pa.list_(span))],
                                             ["doc_id", "findings"])

    return found.select("doc_id", "base", "candidates").mapInArrow(
        judge, "doc_id long, findings array<struct<kind: string, start: long, end: long, base: boolean>>")


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """Every document with its numbers of base findings, a digest of them, and all findings as text."""
    def written(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    base = F.filter("findings", lambda s: s["base"])
    base_kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(base_kinds) - F.size(F.array_remove(base_kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in KINDS[:4]]
    found = find_candidates(docs)
    return judge_candidates(found, train_span_model(found)).select(
        "doc_id", *counts, sha256_of_list(written(base)).alias("base_sha256"),
        F.array_join(written(F.col("findings")), ",").alias("spans"))
