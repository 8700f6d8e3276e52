"""Removes long passages that an earlier document already holds, found by seeds and codes of word windows.

Every document is cut into stretches, one around each *seed*, a short run of
words that its surroundings choose, so that equal passages choose equal seeds. A
stretch that an earlier document holds as a whole is a repeat as it stands. Where
stretches around a seed differ, a repeat ends somewhere between; only there are
single windows looked up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.tables import stored
from ordersight.llm.words import codes_of, spaced_words, window_codes

_OTHER_CODES = np.uint64(0x165667B19E3779F9)


def window_seeds(codes: np.ndarray, window: int, seed_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all seeds, and for each window the place of its least seed.

    The place depends on the window's words alone, so equal windows share their
    seed wherever they stand.
    """
    seeds = window_codes(codes, seed_words)
    span, size = window - seed_words + 1, 1
    least = np.arange(len(seeds))

    def lesser(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(seeds[left] <= seeds[right], left, right)

    while size * 2 <= span:
        least = lesser(least[:-size], least[size:])
        size *= 2
    if size < span:
        least = lesser(least[: size - span], least[span - size :])
    return seeds, least


def stretches(text: str | None, window: int, seed_words: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a seed: ``start``, ``n`` windows, seed code and two codes of the text.

    The first and the last window of a run overlap, so their codes and ``n`` tell
    the whole text of the run.
    """
    codes = codes_of(spaced_words(text))
    if len(codes) < window:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    whole = window_codes(codes, window).view(np.int64)
    seeds, least = window_seeds(codes, window, seed_words)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    last = np.append(starts[1:], len(least)) - 1
    return starts, last - starts + 1, seeds[least[starts]].view(np.int64), whole[starts], whole[last]


def _stretch_table(texts: DataFrame, window: int, seed_words: int) -> DataFrame:
    names = ["start", "n", "seed", "head", "tail"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [stretches(text, window, seed_words) for text in batch["text"]]
            ids = np.repeat(batch["id"].to_numpy(), [len(p[0]) for p in parts])
            yield pd.DataFrame({"id": ids} | {c: np.concatenate([p[i] for p in parts]) for i, c in enumerate(names)})

    return texts.mapInPandas(parse, "id bigint, start int, n int, seed bigint, head bigint, tail bigint")


def _boundary_windows(texts: DataFrame, unsettled: DataFrame, window: int) -> DataFrame:
    """``id``, ``start`` and two codes of every single window in the given stretches."""

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text, places in zip(batch["id"], batch["text"], batch["places"], strict=True):
                codes = codes_of(spaced_words(text))
                at = np.unique(np.concatenate([np.arange(p["start"], p["start"] + p["n"]) for p in places]))
                one, other = window_codes(codes, window), window_codes(codes * _OTHER_CODES, window)
                at = at[at < len(one)]
                yield pd.DataFrame(
                    {"id": key, "start": at, "code": one[at].view(np.int64), "other": other[at].view(np.int64)}
                )

    places = unsettled.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("places"))
    return texts.join(places, "id").mapInPandas(look_up, "id bigint, start int, code bigint, other bigint")


def repeated_spans(texts: DataFrame, window: int = 50, seed_words: int = 20) -> DataFrame:
    """Spans of words (``id``, ``start``, ``end``) covered by windows that start in an earlier document too.

    ``texts`` has ``id`` (bigint) and ``text``.
    """
    parsed = stored(_stretch_table(texts.where("id is not null"), window, seed_words), "text_stretches")
    shared = parsed.groupBy("seed").agg(F.count("*").alias("times")).where("times > 1").select("seed")
    met = stored(parsed.join(shared, "seed"), "shared_stretches")

    same = ["seed", "head", "tail", "n"]
    indexed = stored(met.groupBy(*same).agg(F.min(F.struct("id", "start")).alias("first")), "indexed_stretches")
    factors = met.join(indexed, same).where("id > first.id").select("id", "start", (F.col("start") + F.col("n")).alias("end"))

    differ = indexed.groupBy("seed").agg(F.count("*").alias("texts")).where("texts > 1").select("seed")
    # A document may hold a stretch more than once; its windows repeat earlier ones at every such place.
    held = met.join(indexed.join(differ, "seed"), same).where("id = first.id")
    unsettled = stored(held.select("id", "start", "n"), "factor_boundaries")
    windows = _boundary_windows(texts, unsettled, window)
    earliest = windows.groupBy("code", "other").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    at_boundaries = (
        windows.join(earliest.where("first < last"), ["code", "other"])
        .where("id > first")
        .select("id", "start", (F.col("start") + 1).alias("end"))
    )
    return factors.unionByName(at_boundaries).withColumn("end", F.col("end") + (window - 1))


def kept_words(text: str | None, spans: list | None) -> tuple[list[bytes], int]:
    """The words outside ``spans``, and how many words there were."""
    words = spaced_words(text)
    if spans is None or not len(spans):
        return words, len(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for span in spans:
        edges[min(span["start"], len(words))] += 1
        edges[min(span["end"], len(words))] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0).tolist()], len(words)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50, seed_words: int = 20
) -> DataFrame:
    """Remove each word in a window of ``window`` words that also starts in a document with a smaller id.

    Returns a row for each document: the id, ``n_words``, ``n_removed`` and
    ``kept``, the words left, joined by spaces. Windows are judged on the texts as
    given. Null, empty and short texts lose nothing, nor do rows without an id.
    Ids should be unique; of repeated rows, none counts as the earlier one.
    """

    @F.pandas_udf("struct<n_words:bigint,n_removed:bigint,kept:string>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            words, total = kept_words(text, found)
            rows.append((total, total - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = repeated_spans(texts, window, seed_words).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return (
        texts.join(spans, "id", "left").select(F.col("id").alias(id_col), cut("text", "spans").alias("cut")).select(id_col, "cut.*")
    )
