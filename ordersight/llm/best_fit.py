"""Packs tokenised documents into sequences as they come, with a fixed number of sequences open.

Each piece goes into the open sequence with the least free space that still holds
it. If none does, a new one is opened, and if too many are open, the fullest is
closed first. A task therefore holds a bounded number of pieces, however many it
packs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.packing import word_tokenizer
from ordersight.llm.tables import stored

#: Texts that are tokenised together.
_TEXTS_AT_ONCE = 512
_ROWS_AT_ONCE = 20_000
#: What one task of the second step, which packs what the first left open, takes on average.
_SEQUENCES_A_TASK, _PIECES_A_TASK = 2048, 500_000


class OpenSequences:
    """At most ``most`` open sequences of ``length`` tokens, found by their free space.

    Bit n of ``free`` is set if a sequence with n free tokens is open, so the
    tightest fit is the lowest set bit from the piece's length on.
    """

    def __init__(self, length: int, most: int):
        self.length, self.most = length, most
        self.free, self.count = 0, 0
        self.by_free: list[list[list]] = [[] for _ in range(length + 1)]

    def _take(self, free: int) -> list:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.count -= 1
        return found

    def add(self, size: int, piece: tuple) -> list | None:
        """Place a piece of 1 to ``length`` tokens; returns the pieces of the sequence that this closes, if any."""
        fits, closed = self.free >> size, None
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            pieces = self._take(free)
        else:
            free, pieces = self.length, []
            if self.count == self.most:
                closed = self._take((self.free & -self.free).bit_length() - 1)
        pieces.append(piece)
        free -= size
        if not free and closed is None:
            return pieces
        self.by_free[free].append(pieces)
        self.free |= 1 << free
        self.count += 1
        return closed

    def rest(self) -> Iterator[list]:
        """The pieces of every sequence that is still open."""
        for sequences in self.by_free:
            yield from sequences


_PIECE = ["id", "piece", "start", "length", "ids_crc32"]
_PLACED = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"


def _placed(pieces: Iterable[tuple], length: int, most: int, step: int, close_all: bool) -> Iterator[pd.DataFrame]:
    """Pack the pieces of one task. Those of sequences still open at the end get no ``sequence_id`` unless all are closed."""
    opened, rows, number = OpenSequences(length, most), [], 0
    first = step << 62 | TaskContext.get().partitionId() << 32

    def close(sequence: list, number: int | None) -> None:
        offset = 0
        for piece in sequence:
            rows.append((*piece, number, offset))
            offset += piece[3]

    def table() -> pd.DataFrame:
        made = pd.DataFrame(rows, columns=[*_PIECE, "sequence_id", "offset"])
        return made.astype({"sequence_id": "Int64"})

    for piece in pieces:
        closed = opened.add(piece[3], piece)
        if closed:
            close(closed, first + number)
            number += 1
            if len(rows) >= _ROWS_AT_ONCE:
                yield table()
                rows.clear()
    for sequence in opened.rest():
        close(sequence, first + number if close_all else None)
        number += 1
    yield table()


def _cut(batches: Iterator[pd.DataFrame], tokenizer_path: str, length: int, end_id: int) -> Iterator[tuple]:
    """The pieces of each text: its key, the piece's number, its first id, its length and the checksum of its ids."""
    tokenizer = word_tokenizer(tokenizer_path)
    for batch in batches:
        for at in range(0, len(batch), _TEXTS_AT_ONCE):
            some = batch.iloc[at : at + _TEXTS_AT_ONCE]
            for key, ids in zip(some["id"], tokenizer.encode(list(some["text"])), strict=True):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for number, start in enumerate(range(0, len(ids), length)):
                    part = ids[start : start + length]
                    yield key, number, start, len(part), zlib.crc32(part)


def pack_online(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 4096,
    end_id: int = 1,
    open_sequences: int = 256,
) -> DataFrame:
    """Pack the tokens of all documents into few sequences of at most ``length`` ids, with no shuffle.

    Only texts longer than a sequence are cut, into pieces of ``length`` ids and a
    rest. Each task packs its documents in the order in which it reads them and
    holds ``open_sequences`` sequences open. What is in those at its end is packed
    again with what other tasks left, longest pieces first, so that few sequences
    stay part empty however many tasks there are.

    Returns a row for each piece: the id, ``piece`` (its number in the document),
    ``start``, ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``sequence_id`` and ``offset``. A null or empty text is the end id
    alone; repeated rows are packed one by one; an empty table packs nothing.
    ``tokenizer_path`` must be readable on every executor.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _placed(_cut(batches, tokenizer_path, length, end_id), length, open_sequences, 0, False)

    def again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        yield from _placed(pieces, length, 2 * _SEQUENCES_A_TASK, 1, True)

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    packed = stored(texts.mapInPandas(first, f"id {kind}, {_PLACED}"), "packed_online")
    left = packed.where("sequence_id is null").select(_PIECE)
    count, tokens = left.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = 1 + max(tokens // (length * _SEQUENCES_A_TASK), count // _PIECES_A_TASK)
    in_order = left.coalesce(tasks).sortWithinPartitions(F.desc("length"), "id", "piece", "ids_crc32")
    repacked = in_order.mapInPandas(again, packed.schema)
    return packed.where("sequence_id is not null").unionByName(repacked).withColumnRenamed("id", id_col)
