"""Packing examples into training sequences by vector bin packing.

A sequence has limits on its tokens, on its segments (the examples in it) and
on its loss-bearing tokens (those the model is trained to predict).  Examples
are vectors in these three dimensions, and the next one for a sequence is that
with the largest dot product with the room left, so long answers meet long
prompts and many short examples don't use up the segments early.

Each task packs the rows it reads, with a bounded pool of waiting examples, so
nothing is shuffled and one source holding most rows changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.storage import giving_back_memory, keyed_text
from reelflow.llm.tokens import default_tokenizer, token_encoder

# Sequence numbers of one task start at its partition number times this.
_SEQUENCES_PER_TASK = 1 << 40


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most; ``waiting`` bounds a task's pool of unplaced examples."""

    tokens: int = 1024
    segments: int = 256
    loss_tokens: int = 1024
    waiting: int = 1024


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of an example, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int = 0
    offset: int = 0


class SequencePacker:
    """Places examples one by one; ``cut`` allows an example to continue in another sequence.

    With ``cut``, every token bears loss, full sequences have no padding, and what is left at the
    end goes into sequences whose lengths are powers of two, which need none either.
    """

    def __init__(self, limits: Limits, cut: bool, first_sequence: int = 0):
        self._limits, self._cut, self._next = limits, cut, first_sequence
        self._most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        self._size = min(limits.tokens, limits.loss_tokens) if cut else limits.tokens
        self._pool: list[Piece] = []
        self._needs = np.empty((limits.waiting, 3))

    def add(self, example: int, tokens: int, loss_tokens: int) -> list[Piece]:
        """Take an example; returns pieces of the sequences this completes."""
        done, start = [], 0
        if self._cut:
            while tokens - start >= self._size:
                done += self._number([Piece(example, start, self._size)])
                start += self._size
            loss_tokens = tokens - start
        elif (np.array([tokens, 1, loss_tokens]) > self._most).any():
            raise ValueError(f"example {example} alone is over a limit")
        if tokens > start:
            self._needs[len(self._pool)] = tokens - start, 1, loss_tokens
            self._pool.append(Piece(example, start, tokens - start))
            if len(self._pool) == self._limits.waiting:
                done += self._fill()
        return done

    def finish(self) -> list[Piece]:
        """Place all that is waiting."""
        done = []
        while self._pool:
            done += self._fill()
        return done

    def _take(self, at: int) -> Piece:
        piece, last = self._pool[at], len(self._pool) - 1
        self._pool[at], self._needs[at] = self._pool[last], self._needs[last]
        self._pool.pop()
        return piece

    def _fill(self) -> list[Piece]:
        """One sequence from the pool."""
        room, chosen = self._most.copy(), []
        while self._pool:
            needs = self._needs[:len(self._pool)]
            fits = (needs[:, 0] <= room[0]) & (needs[:, 1] <= room[1]) & (needs[:, 2] <= room[2])
            if not fits.any():
                break
            fit = np.where(fits, needs @ (room / self._most ** 2), -1.0)
            at = int(fit.argmax())
            room -= needs[at]
            chosen.append(self._take(at))
        gap = int(min(room[0], room[2]))
        if self._cut and gap and room[1] and self._pool:
            at = int(self._needs[:len(self._pool), 0].argmax())
            piece = self._pool[at]
            chosen.append(Piece(piece.example, piece.start, gap))
            self._pool[at] = Piece(piece.example, piece.start + gap, piece.length - gap)
            self._needs[at] -= gap, 0, gap
        elif self._cut and gap:
            return self._powers_of_two(chosen)
        return self._number(chosen)

    def _powers_of_two(self, pieces: list[Piece]) -> list[Piece]:
        """Deal the pieces to sequences with as many tokens as each binary digit of their sum."""
        total, done = sum(piece.length for piece in pieces), []
        for power in reversed(range(total.bit_length())):
            part, room = [], total & 1 << power
            while room:
                piece = pieces.pop()
                length = min(room, piece.length)
                part.append(Piece(piece.example, piece.start, length))
                if length < piece.length:
                    pieces.append(Piece(piece.example, piece.start + length, piece.length - length))
                room -= length
            if part:
                done += self._number(part)
        return done

    def _number(self, pieces: list[Piece]) -> list[Piece]:
        offset, placed = 0, []
        for piece in pieces:
            placed.append(Piece(piece.example, piece.start, piece.length, self._next, offset))
            offset += piece.length
        self._next += 1
        return placed


def _packer(limits: Limits, cut: bool) -> SequencePacker:
    return SequencePacker(limits, cut, TaskContext.get().partitionId() * _SEQUENCES_PER_TASK)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 0, limits: Limits = Limits(),
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole documents, end each with ``end_id`` and pack them, cut where that avoids padding.

    Returns a row per piece: the document, the piece's start and length in it, the document's number
    of tokens, the sequence and the offset there, and ``token_ids`` as little-endian unsigned 32-bit
    numbers.  Null and empty texts are one end id; repeated documents are packed again; an empty table
    gives no rows; other columns are ignored.
    """
    path = tokenizer or default_tokenizer()
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer, end = token_encoder(path), _packer(limits, cut=True), np.array([end_id], "<u4").tobytes()
        waiting: dict[int, list] = {}  # by row: document, its ids, tokens not yet placed
        row = 0

        def rows(pieces: list[Piece]) -> pa.RecordBatch:
            out = []
            for piece in pieces:
                held = waiting[piece.example]
                doc, ids, _ = held
                out.append((doc, piece.start, piece.length, len(ids) // 4, piece.sequence, piece.offset,
                            ids[4 * piece.start:4 * (piece.start + piece.length)]))
                held[2] -= piece.length
                if not held[2]:
                    del waiting[piece.example]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

        for batch in batches:
            ready: list[Piece] = []
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                waiting[row] = [doc, ids + end, len(ids) // 4 + 1]
                ready += packer.add(row, len(ids) // 4 + 1, len(ids) // 4 + 1)
                row += 1
            if ready:
                yield rows(ready)
        if rest := packer.finish():
            yield rows(rest)

    return keyed_text(docs, id_col, text_col).mapInArrow(
        giving_back_memory(pack, keeps=True), ", ".join(f"{name} long" for name in names[:-1]) + ", token_ids binary")


def pack_examples(examples: DataFrame, limits: Limits = Limits(), id_col: str = "example_id",
                  tokens_col: str = "n_tokens", loss_col: str = "n_loss_tokens") -> DataFrame:
    """Pack uncut instruction examples of known size; returns example, sequence and offset.

    An example without tokens has no place and gives no row, a null count is 0, and one that alone
    is over a limit fails the job, so nothing is cut or lost silently.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, keys = _packer(limits, cut=False), {}

        def rows(pieces: list[Piece]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([keys.pop(p.example) for p in pieces], pa.int64()),
                 pa.array([p.sequence for p in pieces], pa.int64()),
                 pa.array([p.offset for p in pieces], pa.int64())], ["example_id", "sequence_id", "offset"])

        row = 0
        for batch in batches:
            ready = []
            for key, tokens, loss in zip(*(batch.column(c).to_pylist() for c in ("id", "tokens", "loss"))):
                if tokens:
                    keys[row] = key
                    ready += packer.add(row, tokens, loss)
                    row += 1
            if ready:
                yield rows(ready)
        if rest := packer.finish():
            yield rows(rest)

    counts = [F.coalesce(examples[c].cast("long"), F.lit(0)).alias(name)
              for c, name in ((tokens_col, "tokens"), (loss_col, "loss"))]
    return examples.select(examples[id_col].cast("long").alias("id"), *counts).mapInArrow(
        pack, "example_id long, sequence_id long, offset long")


def packed_document_pieces(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Every piece of the packed corpus with a checksum of its ids instead of the ids."""
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
