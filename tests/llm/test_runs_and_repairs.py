"""Periodic runs, online packing and conversation repair against plain searches, on rows made up here."""

from __future__ import annotations

import heapq
import os
import zlib

import numpy as np
import pytest

from ordersight.llm import best_fit, conversations, periodic


def _runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """Every run by trying all periods: start, length, period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("at_once", [1 << 16, 5])
def test_runs_match_all_periods(monkeypatch, at_once):
    monkeypatch.setattr(periodic, "WORDS_AT_ONCE", at_once)
    draw = np.random.default_rng(4)
    for least in (2, 12):
        for _ in range(25):
            texts = []
            for size in draw.integers(0, 80, 4):
                words = [b"%d" % w for w in draw.integers(0, draw.integers(1, 5), size)]
                start, period = draw.integers(0, size + 1), draw.integers(1, size // 3 + 2)
                texts.append([words[i if i < start + period else start + (i - start) % period] for i in range(size)])
            got = [[tuple(run) for run in runs.T.tolist()] for runs in periodic.runs_of(texts, least)]
            assert got == [_runs(words, least) for words in texts]


def test_collapsed_texts_keep_one_period(spark):
    texts = {1: "x " + "a b c " * 5 + "y", 2: None, 3: " \n", 4: "é " * 20, 5: "no repeats here", 6: "a b " * 5}
    rows = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, None)], "doc_id int, text string")
    got = {r.doc_id: r for r in periodic.collapse_runs(rows).collect()}
    assert [tuple(r) for r in got[1].runs] == [(1, 15, 3)] and got[1].n_words == 17
    assert {i: r.collapsed for i, r in got.items()} == {
        1: "x a b c y", 2: "", 3: "", 4: "é", 5: texts[5], 6: texts[6].strip(), None: ""
    }
    assert periodic.collapse_runs(rows.limit(0)).count() == 0


def test_pieces_fill_few_sequences(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    sizes = np.random.default_rng(6).integers(0, 90, 400)
    texts = {i: " ".join(["stone"] * n) for i, n in enumerate(sizes.tolist())}
    texts |= {900: None, 901: "old <|endoftext|>bridges.<|startoftext|>", 902: "<|ENDOFTEXT|> 's", 903: "tea " * 700}
    rows = spark.createDataFrame(list(texts.items()), "doc_id int, text string").repartition(5)
    got = best_fit.pack_online(rows, path, length=128, open_sequences=8).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc, pieces in got.sort_values("piece").groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        assert pieces.start.tolist() == list(range(0, len(ids), 128)) and pieces.length.sum() == len(ids)
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[at : at + 128]) for at in pieces.start]
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 128
    assert set(got.doc_id) == set(texts)
    assert got.sequence_id.nunique() <= 1.05 * got.length.sum() / 128
    assert best_fit.pack_online(rows.limit(0), path).count() == 0


def test_the_fullest_sequence_closes_first():
    opened = best_fit.OpenSequences(10, 2)
    assert opened.add(6, ("a",)) is None and opened.add(7, ("b",)) is None
    assert opened.add(3, ("c",)) == [("b",), ("c",)]
    assert opened.add(9, ("d",)) is None and opened.add(5, ("e",)) == [("d",)]
    assert sorted(opened.rest()) == [[("a",)], [("e",)]]


def _cheapest(rows: list[tuple]) -> tuple[int, str, list[tuple]]:
    """Cost, edits and turns of the cheapest repair, by trying edits in order of cost and then letters."""
    seen, faults = set(), []
    for _, role, text in rows:
        short = text.strip(conversations.WHITE_SPACE)
        faults.append("unwanted" if not short or (role, text) in seen else "" if short[-1] in ".!?" else "truncated")
        seen.add((role, text))
    ways, done = [(0, "", 0, "", ())], set()
    while True:
        cost, letters, at, last, turns = heapq.heappop(ways)
        if at == len(rows) and last in ("", "a"):
            return cost, letters, list(turns)
        if (at, last) in done:
            continue
        done.add((at, last))
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        steps = [(2, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(rows):
            heapq.heappush(ways, (cost + 3, letters + "D", at + 1, last, turns))
            if faults[at] != "unwanted":
                more, (_, role, text) = faults[at] == "truncated", rows[at]
                steps += [(more, "K", at + 1, role, text)]
                steps += [(2 + more, "R", at + 1, role, text) for role in ("user", "assistant")]
        for more, letter, to, role, text in steps:
            if role and role[0] in follows:
                heapq.heappush(ways, (cost + more, letters + letter, to, role[0], (*turns, (role, text))))


@pytest.mark.parametrize("partitions", [1, 13])
def test_repairs_are_cheapest(spark, partitions):
    # Chat turns made up for this test, most of them faulty.
    draw = np.random.default_rng(8)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "Why?", "and then", " ", "", "Hm. \n"]
    given = {
        i: [(turn, roles[draw.integers(0, 5)], f"{turn} {texts[draw.integers(0, 7)]}" if draw.random() < 0.7 else texts[draw.integers(0, 7)])
            for turn in range(size)]
        for i, size in enumerate([0, 1, 2, 3, 60, 9, 5, 4, 7])
    }
    given[4] += [(70, "user", "Again."), (71, "user", "Again."), (71, "user", "Again.")]
    rows = spark.createDataFrame([(i, *row) for i, some in given.items() for row in some], "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        report, turns = conversations.repair_conversations(rows.repartition(3))
        found = {r.conv_id: r for r in report.collect()}
        mended = turns.orderBy("at").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert set(found) == {i for i, some in given.items() if some}
    for i, row in found.items():
        cost, letters, kept = _cheapest(given[i])
        assert (row.cost, row.audit) == (cost, letters)
        assert [(r.role, r.text) for r in mended if r.conv_id == i] == kept
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(given[i], given[i][1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
    assert (found[4].gaps, found[1].gaps) == (10, 0)


def test_odd_conversations(spark):
    schema = "conv_id int, turn int, role string, text string, audit string"
    rows = [(1, None, None, None, "x"), (1, None, "user", "Hi.", "x"), (1, None, "user", "Hi.", "x"), (None, 1, "user", "Hi.", "x")]
    report, turns = conversations.repair_conversations(spark.createDataFrame(rows, schema))
    (one,) = report.collect()
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.cost, one.audit) == (0, 1, 1, 0, 8, "DKDI")
    assert len(conversations.conversation_digests(turns).collect()[0].sha256) == 64
    none, nothing = conversations.repair_conversations(spark.createDataFrame([], schema))
    assert none.count() == nothing.count() == conversations.conversation_digests(nothing).count() == 0
