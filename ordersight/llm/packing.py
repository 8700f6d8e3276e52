"""Packs tokenised documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import stored
from ordersight.llm.words import kept_in_worker

#: Distinct words whose ids a worker remembers; about 130 MB.
REMEMBERED_WORDS = 700_000
#: Texts that are split before their new words are tokenised together.
_TEXTS_AT_ONCE = 512
_ASCII_WORD = frozenset(b"abcdefghijklmnopqrstuvwxyz0123456789")
#: Signs that the vocabulary always splits off a letter or digit before them.
_SIGNS = b"!#$%&()*,./:;?|"


class _Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number


class WordTokenizer:
    """Token ids of texts under a vocabulary that never joins characters across white space.

    Each distinct word is tokenised once while it is remembered; a text's ids are
    those of its words in a row.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        self.remembered = remembered
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # Special tokens are told by their strings in the raw text, whatever the case folding does.
        self.tokenizer.encode_special_tokens = True
        self.special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.parted = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.starts, self.sizes, self.ids = (np.empty(0, t) for t in (np.int64, np.int64, np.uint32))

    def _learn(self) -> None:
        """Tokenise the new words. Signs at the end of a word are tokenised by themselves."""
        known, new, parts, whole, special = len(self.sizes), self.numbers.new, {}, [], {}
        for i, word in enumerate(new):  # the list grows by the parts of its words
            if word.startswith(b" "):
                special[i] = self.special[word[1:].decode()]
                continue
            core = word.rstrip(_SIGNS)
            if core and len(core) < len(word) and core[-1] in _ASCII_WORD:
                parts[i] = self.numbers[core], self.numbers[word[len(core) :]]
            else:
                whole.append(i)
        found: list = [None] * len(new)
        texts = [new[i].decode("utf-8", "replace") for i in whole]
        for i, encoded in zip(whole, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            found[i] = encoded.ids
        for i, number in special.items():
            found[i] = [number]
        for i, numbers in parts.items():
            found[i] = [x for n in numbers for x in (found[n - known] if n >= known else self._ids_of(n))]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.numbers.new = []

    def _ids_of(self, number: int) -> list[int]:
        start = self.starts[number]
        return self.ids[start : start + self.sizes[number]].tolist()

    def _words(self, text: str) -> list[bytes]:
        """The words of a text in lower case. A special token is a word by itself, with a space that no other holds."""
        if not any(map(text.__contains__, self.special)):
            return text.encode("utf-8", "replace").lower().split()
        words = []
        for i, part in enumerate(self.parted.split(text)):
            part = part.encode("utf-8", "replace")
            words += [b" " + part] if i % 2 else part.lower().split()
        return words

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; none for a null one."""
        if len(self.numbers) > self.remembered:
            self._forget()
        numbered = []
        for text in texts:
            words = self._words(text or "")
            numbered.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
        if self.numbers.new:
            self._learn()
        for at in numbered:
            sizes = self.sizes[at]
            ends = np.cumsum(sizes)
            places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + sizes, sizes)
            yield self.ids[places]


def word_tokenizer(path: str, remembered: int = REMEMBERED_WORDS) -> WordTokenizer:
    """The tokenizer of a worker, which keeps up to about ``remembered`` words from task to task."""
    return kept_in_worker(WordTokenizer, path, remembered)


def cut_pieces(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    tokenizer_path: str,
    length: int,
    end_id: int,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Tokenise texts, end each with ``end_id`` and cut it into pieces of at most ``length`` ids.

    Returns ``id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``, and
    ``task`` and ``nth``: the piece is the nth of its length in that task.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, seen, task = word_tokenizer(tokenizer_path, remembered_words), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for at in range(0, len(batch), _TEXTS_AT_ONCE):
                some = batch.iloc[at : at + _TEXTS_AT_ONCE]
                for key, ids in zip(some["id"], tokenizer.encode(list(some["text"])), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), length):
                        part = ids[start : start + length]
                        rows.append((key, start, len(part), zlib.crc32(part), len(ids), task, seen[len(part)]))
                        seen[len(part)] += 1
            yield pd.DataFrame(rows, columns=names)

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "task", "nth"]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).mapInPandas(
        cut, f"id {kind}, " + ", ".join(f"{name} bigint" for name in names[1:])
    )


def pack_histogram(counts: dict[int, int], length: int) -> dict[tuple[int, ...], int]:
    """How many packs of each pattern hold ``counts[n]`` pieces of every length n.

    Lengths are placed longest first, each into the packs with the least in them;
    pieces that fit nowhere open packs. Packs with the same contents are counted,
    not listed, so the work follows the number of lengths, not that of pieces.
    """
    packs: dict[tuple[int, ...], int] = defaultdict(int)
    shortest: list[tuple[int, tuple[int, ...]]] = []

    def add(pattern: tuple[int, ...], count: int) -> None:
        if pattern not in packs:
            heapq.heappush(shortest, (sum(pattern), pattern))
        packs[pattern] += count

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            if not shortest or shortest[0][0] + size > length:
                each = length // size
                if left >= each:
                    add((size,) * each, left // each)
                if left % each:
                    add((size,) * (left % each), 1)
                break
            pattern = heapq.heappop(shortest)[1]
            there = packs.pop(pattern)
            fit = min((length - sum(pattern)) // size, -(-left // there))
            used = min(there, left // fit)
            if there > used:
                add(pattern, there - used)
            add(pattern + (size,) * fit, used)
            left -= used * fit
    return dict(packs)


def slots_of(packs: dict[tuple[int, ...], int]) -> pd.DataFrame:
    """Where the pieces of each length go, in order of their rank among that length.

    A row stands for one place in all packs of a pattern: pieces of ``length``
    with ranks from ``rank`` on go to sequences from ``sequence`` on, at ``offset``.
    """
    rows, ranks, sequence = [], Counter(), 0
    for pattern, count in sorted(packs.items()):
        offset = 0
        for size in pattern:
            rows.append((size, ranks[size], sequence, offset))
            ranks[size] += count
            offset += size
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"]).sort_values(["length", "rank"])


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 2048,
    end_id: int = 1,
    remembered_words: int = REMEMBERED_WORDS,
) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``length`` ids.

    Texts longer than a sequence fill whole ones; the rests, and shorter texts,
    are packed by their length histogram. Only that histogram, at most ``length``
    rows, reaches the driver.

    Returns a row for each piece: the id, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``
    and ``offset``. A null or empty text is the end id alone; repeated rows are
    packed one by one; an empty table packs nothing. ``tokenizer_path`` must be
    readable on every executor, and its vocabulary must fold ASCII case and not
    join characters across white space. A worker remembers the ids of up to about
    ``remembered_words`` words; fewer take less memory and more time.
    """
    pieces = stored(cut_pieces(docs, id_col, text_col, tokenizer_path, length, end_id, remembered_words), "token_pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    firsts = stored(by_task.withColumn("first", before), "piece_ranks")
    histogram = firsts.groupBy("length").agg(F.sum("n").alias("n")).toPandas()
    packs = pack_histogram(dict(zip(histogram["length"].tolist(), histogram["n"].tolist(), strict=True)), length)
    shared = docs.sparkSession.sparkContext.broadcast(slots_of(packs))

    @F.pandas_udf("struct<sequence_id:bigint,offset:bigint>")
    def placed(sizes: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        slots = shared.value
        keys = slots["length"].to_numpy() << 48 | slots["rank"].to_numpy()
        at = np.searchsorted(keys, sizes.to_numpy() << 48 | ranks.to_numpy(), side="right") - 1
        slot = slots.iloc[at]
        sequence = slot["sequence"].to_numpy() + ranks.to_numpy() - slot["rank"].to_numpy()
        return pd.DataFrame({"sequence_id": sequence, "offset": slot["offset"].to_numpy()})

    ranked = pieces.join(firsts.drop("n"), ["length", "task"])
    return ranked.withColumn("place", placed(F.col("length"), F.col("first") + F.col("nth"))).select(
        F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", "place.*"
    )
