"""Finds and removes benchmark passages in documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import set_aside, stored
from ordersight.llm.words import codes_of, plain_words, window_codes

#: Benchmark windows in one broadcast set; about 100 MB in a Python worker.
WINDOWS_AT_ONCE = 500_000
#: Bits of a window's code that are looked up in a small table before the set itself.
_FILTER_BITS = 20
_FILTER_MASK = np.uint64((1 << _FILTER_BITS) - 1)
#: The same words as :func:`plain_words` splits off, with their places.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

_HITS = "struct<n_words:bigint,starts:array<bigint>,ends:array<bigint>,items:array<string>,cuts:array<array<int>>>"
_FIELDS = ["n_words", "starts", "ends", "items", "cuts"]


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """Every distinct window of every item: ``item`` and ``words``.

    An item with fewer words than ``width`` is one window; one without words has none.
    """

    @F.pandas_udf("array<string>")
    def windows(texts: pd.Series) -> pd.Series:
        split = (plain_words(text) for text in texts)
        return pd.Series(
            [
                list({b" ".join(w[i : i + width]).decode("utf-8", "replace") for i in range(max(1, len(w) - width + 1))})
                if w
                else []
                for w in split
            ]
        )

    return benchmark.select(
        F.col(id_col).cast("string").alias("item"), F.explode(windows(F.col(text_col))).alias("words")
    )


class WindowSet:
    """A set of benchmark windows that finds its members in a document's words."""

    def __init__(self, windows: pd.DataFrame):
        self.items: dict[bytes, list[str]] = defaultdict(list)
        for item, words in zip(windows["item"], windows["words"], strict=True):
            self.items[words.encode()].append(item)
        self.by_code: dict[int, dict[int, list[bytes]]] = defaultdict(lambda: defaultdict(list))
        for window in self.items:
            words = window.split(b" ")
            self.by_code[len(words)][int(window_codes(codes_of(words), len(words))[0])].append(window)
        self.by_code = {n: dict(codes) for n, codes in self.by_code.items()}
        self.filters = {}
        for n, codes in self.by_code.items():
            self.filters[n] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[n][np.fromiter(codes, np.uint64, len(codes)) & _FILTER_MASK] = True

    def scan(self, text: str | None) -> tuple[int, list[int], list[int], list[str], list[list[int]]]:
        """Word count, starts and ends (exclusive) of merged hit spans in words, items found, and the spans in characters."""
        words = plain_words(text)
        codes = codes_of(words)
        spans, items = [], set()
        for n, wanted in self.by_code.items():
            found = window_codes(codes, n)
            for at in np.flatnonzero(self.filters[n][found & _FILTER_MASK]).tolist():
                for window in wanted.get(int(found[at]), ()):
                    if window == b" ".join(words[at : at + n]):
                        spans.append((at, at + n))
                        items.update(i for i in self.items[window] if i is not None)
        merged = merge_spans(spans)
        return len(words), [s for s, _ in merged], [e for _, e in merged], sorted(items), places_of(text, merged)


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; touching ones are joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def places_of(text: str | None, spans: list[tuple[int, int]]) -> list[list[int]]:
    """Where spans of words begin and end in ``text``, in characters."""
    if not spans:
        return []
    data = (text or "").encode("utf-8", "replace")
    words = [m.span() for m in _WORD.finditer(data)]
    places, at, characters = [], 0, 0
    for edge in (x for start, end in spans for x in (words[start][0], words[end - 1][1])):
        characters += len(data[at:edge].decode("utf-8", "replace"))
        at = edge
        places.append(characters)
    return [places[i : i + 2] for i in range(0, len(places), 2)]


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    width: int = 10,
    windows_at_once: int = WINDOWS_AT_ONCE,
) -> DataFrame:
    """Add ``hits`` to ``docs``: the words of each text that lie in a benchmark window.

    ``hits`` holds ``n_words``, ``starts`` and ``ends`` of the hit spans (in
    words, ends exclusive), ``items``, the ids of items found, and ``cuts``, the
    spans in characters. A window is
    ``width`` consecutive words of an item, or a whole shorter item. Codes find
    candidates, and every candidate is compared word by word. A null text has no
    words; an item without an id marks words but isn't listed; an empty benchmark
    hits nothing. A column of ``docs`` named ``hits`` is replaced.

    The windows are broadcast in sets of at most about ``windows_at_once``. A
    benchmark beyond that is scanned for set by set, each pass adding to the hits
    of the ones before.
    """
    spark = docs.sparkSession
    windows = stored(benchmark_windows(benchmark, item_col, item_text_col, width), "benchmark_windows")
    sets = max(1, -(-windows.count() // windows_at_once))
    numbered = windows.withColumn("part", F.pmod(F.xxhash64("item", "words"), F.lit(sets)))
    out = docs.drop("hits")
    for part in range(sets):
        known = spark.sparkContext.broadcast(numbered.where(F.col("part") == part).select("item", "words").toPandas())
        hits = _scanner(known)(F.col(text_col))
        out = out.withColumn("hits", F.pandas_udf(_join_hits, _HITS)(F.col("hits"), hits) if part else hits)
        if part + 1 < sets:
            out = stored(out, "benchmark_hits")
    return out


def _scanner(windows: Broadcast):
    """A column function that scans texts for one broadcast set of windows."""

    @F.pandas_udf(_HITS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WindowSet(windows.value)
        for texts in batches:
            yield pd.DataFrame([known.scan(text) for text in texts], columns=_FIELDS)

    return scan


def _join_hits(one: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
    """One result of two that different window sets gave for the same texts."""
    rows = []
    for a, b in zip(one.itertuples(index=False), other.itertuples(index=False), strict=True):
        spans = merge_spans([*zip(a.starts, a.ends, strict=True), *zip(b.starts, b.ends, strict=True)])
        cuts = [list(c) for c in merge_spans([tuple(c) for c in [*a.cuts, *b.cuts]])]
        rows.append((a.n_words, [s for s, _ in spans], [e for _, e in spans], sorted({*a.items, *b.items}), cuts))
    return pd.DataFrame(rows, columns=_FIELDS)


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """One row for each document: its words, hit words and benchmark items.

    Returns the id, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256`` (of the
    item ids sorted as text and joined by commas) and ``contaminated``. Options
    and odd rows are as for :func:`with_hits`.
    """
    hits = F.col("hits")
    n_hit = F.aggregate(
        F.zip_with(hits["starts"], hits["ends"], lambda s, e: e - s), F.lit(0).cast("bigint"), lambda a, x: a + x
    )
    return with_hits(docs, benchmark, **options).select(
        id_col,
        hits["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (F.size(hits["starts"]) > 0).alias("contaminated"),
    )


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Cut benchmark passages out of the texts; drop documents that hold nothing else.

    Columns, and documents without a hit, stay as they are.
    """
    text, cuts = F.col(text_col), F.col("hits.cuts")

    def step(state: Column, cut: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, cut[0] - state["at"])
        return F.struct(F.concat(state["out"], kept).alias("out"), cut[1].alias("at"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.when(F.size(cuts) > 0, F.aggregate(cuts, start, step, finish)).otherwise(text)
    given, columns = set_aside(docs, "hits")
    marked = with_hits(given, benchmark, text_col=text_col, **options)
    first, last = F.get("hits.starts", F.lit(0)), F.get("hits.ends", F.lit(0))
    whole = F.coalesce((first == 0) & (last == F.col("hits.n_words")), F.lit(False))
    return marked.where(~whole).withColumn(text_col, clean).select(*columns)
