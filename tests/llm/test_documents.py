"""Document operators against brute-force versions, on small rows made up here."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest

from ordersight.llm import decontamination, language, packing, preferences, secrets, simhash, substrings

SCHEMA = "doc_id bigint, text string, lang string, component_id string, hits int"
WORDS = "the quick brown fox jumps over lazy dogs while seven wizards brew strong tea near old stone bridges".split()


def _texts() -> dict[int, str | None]:
    draw = np.random.default_rng(5)
    made = {i: " ".join(draw.choice(WORDS, 60 + i % 7)) for i in range(1, 25)}
    made |= {30: made[3], 31: made[3] + " extra", 32: made[4][:150] + " " + made[5][:150]}
    section = [*draw.choice(WORDS, 15), *made[6].split()[20:42], *draw.choice(WORDS, 15)]
    made[33] = " ".join([*section, *draw.choice(WORDS, 9), *section])
    return made | {40: None, 41: "", 42: " \t\n", 43: "one", 44: "a " * 5000, 45: "日本 é 😀 ＡＢ", 46: "12 !!"}


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, odd texts, a repeated row, a row of nulls and columns named like results."""
    rows = [(i, t, "en", "x", 1) for i, t in _texts().items()]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("bucket_limit", [4096, 2])
def test_near_duplicates_match_all_pairs(docs, bucket_limit):
    got = simhash.simhash_groups(docs, bucket_limit=bucket_limit).where("doc_id is not null").distinct().toPandas()
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in _texts().items()}
    groups = {i: i for i in prints}
    for _ in prints:
        groups = {i: min(groups[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert dict(zip(got.doc_id, got.component_id, strict=True)) == groups
    assert {i: int(p, 16) for i, p in zip(got.doc_id, got.fingerprint, strict=True)} == prints


def test_one_document_of_each_group_stays(docs, empty):
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()]
    firsts = {r.component_id for r in simhash.simhash_groups(docs).where("doc_id is not null").collect()}
    assert sorted(kept, key=str) == sorted([*firsts, None], key=str)
    assert simhash.keep_one_of_each_group(empty).count() == 0


def test_texts_stay_in_place_when_few_are_dropped(spark, docs):
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        whole = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).localCheckpoint()
        plan = simhash.keep_one_of_each_group(whole)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in plan
    assert "BroadcastHashJoin" in plan


def test_masks_hide_any_three_bits():
    masks = simhash.covering_masks(0, 3)
    for bits in np.random.default_rng(1).integers(0, 64, (500, 3)):
        assert any(not any(mask >> int(b) & 1 for b in bits) for mask in masks)


def test_fingerprints_are_near_by_all_64_bits():
    ids = [1, 2]
    for one in range(63):
        for other in range(63):
            bits = 1 << 63 | 1 << one | 1 << other
            pair = np.array([0, bits], np.uint64).view(np.int64)
            assert simhash.links_within(pair, ids, 3) == [(1, 2)]
    far = np.array([0, 0b1111 << 60], np.uint64).view(np.int64)
    assert simhash.links_within(far, ids, 3) == []


@pytest.mark.parametrize("at_once", [500_000, 5])
def test_benchmark_words_match_search(spark, docs, at_once):
    texts = _texts()
    items = {1: texts[7][20:140], 2: "One!", 3: None, 4: "!", 5: texts[8][:200].upper()}
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    got = decontamination.contamination_report(docs, benchmark, windows_at_once=at_once).toPandas()
    split = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    for row in got[got.doc_id.notna()].itertuples():
        words, hit, found = split(texts[row.doc_id]), set(), set()
        for item, text in items.items():
            w = split(text)
            for k in range(max(1, len(w) - 9) if w else 0):
                part = w[k : k + 10]
                for at in range(len(words) - len(part) + 1):
                    if words[at : at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(item)
        assert (row.n_words, row.n_hit, row.n_items) == (len(words), len(hit), len(found))
    clean = decontamination.remove_passages(docs, benchmark)
    assert clean.columns == docs.columns
    assert not decontamination.contamination_report(clean, benchmark).where("contaminated").count()


def test_repeated_passages_match_search(docs):
    texts = {i: (t or "").split() for i, t in _texts().items()}
    first: dict[tuple, int] = {}
    for i in sorted(texts):
        for k in range(len(texts[i]) - 11):
            first.setdefault(tuple(texts[i][k : k + 12]), i)
    got = substrings.remove_repeated_passages(docs, window=12, seed_words=5).where("doc_id is not null").toPandas()
    for row in got.itertuples():
        words = texts[row.doc_id]
        gone = {j for k in range(len(words) - 11) if first[tuple(words[k : k + 12])] < row.doc_id for j in range(k, k + 12)}
        assert row.kept == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert row.n_removed == len(gone)


def test_secrets_are_found_in_place(spark):
    # Credentials made up for this test.
    assign, access, digits = 'Token = "abcd-1234-efgh', "AKIA" + "Q7" * 8, "0123456789abcdef" * 3
    random = "kT9vQ2mXz7LpR4wYb8NcJ5sHd3GfUa6E"
    text = f"é😀 {assign}\" x {access} {digits} and {random} token=short"
    plain = "words-and-2018-dates-in-a-long-line-of-text 1111111111111111111111111"
    rows = spark.createDataFrame([(1, text), (2, plain), (3, None), (4, "")], "doc_id int, text string")
    got = {r.doc_id: r for r in secrets.secret_report(rows).collect()}
    places = [(kind, text.index(s), text.index(s) + len(s)) for kind, s in
              [("assign", assign), ("access", access), ("hex", digits), ("random", random)]]
    assert got[1].spans == ",".join(f"{k}:{s}:{e}" for k, s, e in places)
    assert got[2].spans == got[3].spans == got[4].spans == ""
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(rows).collect()}
    assert clean[1].count("[SECRET]") == 4 and random not in clean[1] and clean[2] == plain


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = {i: len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False).ids) + 1 for i, t in _texts().items()}
    got = packing.pack_documents(docs, path, length=256).toPandas()
    one = got[got.doc_id != 1].dropna().groupby("doc_id").length.sum()
    assert one.to_dict() == {i: n for i, n in ids.items() if i != 1}
    for _, pieces in got.sort_values("offset").groupby("sequence_id"):
        assert (pieces.offset == pieces.length.cumsum() - pieces.length).all() and pieces.length.sum() <= 256


def test_packs_hold_the_histogram():
    counts = {int(n): int(c) for n, c in zip(range(1, 65), np.random.default_rng(3).integers(0, 90, 64), strict=True) if c}
    packs = packing.pack_histogram(counts, 64)
    held = Counter()
    for pattern, times in packs.items():
        assert sum(pattern) <= 64
        held.update({n: c * times for n, c in Counter(pattern).items()})
    assert held == counts


def test_language_scores_say_how_much_a_text_tells(spark):
    # Made-up sentences; every text of the sample is told apart.
    english, spanish = "the house and the garden are near the river", "la casa y el huerto quedan cerca del pueblo"
    rows = [(i, f"{english} {i % 7 * 'again '}" if i % 2 else f"{spanish} {i % 7 * 'luego '}", "en" if i % 2 else "es") for i in range(300)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert 0.0011 < model.temperature < 19
    texts = spark.createDataFrame([("long", english), ("letter", "q"), ("foreign", "Это другой язык")], "name string, text string")
    guess = language.predicted_language(model, texts["text"], spark)
    score = {r["name"]: r["g"]["score"] for r in texts.select("name", guess.alias("g")).collect()}
    assert score["long"] > 0.9 > 0.75 > max(score["letter"], score["foreign"])


def test_languages_are_told_apart(spark):
    draw = np.random.default_rng(2)
    speak = {"aa": "ka lo mi sa ne tu".split(), "bb": "grun schto welk pfad".split()}
    rows = [(i, " ".join(draw.choice(speak[x], 30)), x) for i, x in enumerate(["aa", "bb"] * 60)]
    rows += [(200, None, "aa"), (201, "12 !!", None), (202, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    got = language.identify_languages(table).join(table, "doc_id").toPandas().set_index("doc_id")
    assert (got.lang_pred == got.lang)[got.held_out & (got.index < 200)].all()
    assert (got.lang_pred[got.index >= 200] == "und").all()


def test_preferences_share_the_longest_prompt(spark):
    # Chat turns made up for this test.
    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", None)]
    chosen = spark.createDataFrame([*turns, (1, 3, "assistant", "Good"), (2, 0, "user", "x")], "pair_id int, turn int, role string, text string")
    rejected = spark.createDataFrame([*turns, (1, 3, "assistant", "Bad"), (2, 0, "user", "x")], chosen.schema)
    one, two = preferences.preference_examples(chosen, rejected).orderBy("pair_id").collect()
    assert one.prompt_turns == 3 and one.differs and one.prompt.count("<|end|>") == 3
    assert [one.rejected[s.start : s.end] for s in one.rejected_trained] == ["Bad<|end|>\n"]
    assert two.prompt == "" and not two.differs and two.chosen_trained == []


def test_columns_named_like_working_ones_stay(spark):
    # A password and a benchmark passage made up for this test.
    rows = spark.createDataFrame([(1, "password: Zx81kQ99pp and tea", 7, "mine")], "doc_id int, text string, hits int, secrets string")
    (clean,) = secrets.redact_secrets(rows).collect()
    assert (clean.hits, clean.secrets) == (7, "mine") and "Zx81kQ99pp" not in clean.text
    passages = spark.createDataFrame([("a", "and tea")], "item_id string, text string")
    (cut,) = decontamination.remove_passages(rows, passages).collect()
    assert (cut.hits, cut.secrets) == (7, "mine") and "tea" not in cut.text
