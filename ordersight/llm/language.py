"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
#: Hashed features, and the n-gram lengths that share them.
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
NGRAMS = (1, 2, 3)
#: Characters whose n-grams are counted at once; bounds memory for very long texts.
CHARS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """What a prediction needs: labels, inverse document frequencies, weights and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character n-grams of a lower-cased text, with their counts.

    Only letters and single spaces take part, so digits and punctuation say
    nothing about the language. Both arrays are empty for a text
    without a letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    letter = letter_table()[codes]
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.float32)
    follows_letter = np.concatenate([[True], letter[:-1]])
    codes = np.where(letter, codes, np.uint32(32))[letter | follows_letter]
    counts = np.zeros(FEATURES, np.int64)
    before = max(NGRAMS) - 1
    for start in range(0, len(codes), CHARS_AT_ONCE):
        part = codes[max(0, start - before) : start + CHARS_AT_ONCE]
        hashed, slots = part * np.uint32(0x9E3779B1), []
        for n in NGRAMS:
            if n > 1:
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + part[n - 1 :]
            slot = (hashed * np.uint32(0xC2B2AE3D)) >> np.uint32(32 - FEATURE_BITS)
            slots.append(slot[before - n + 1 :] if start else slot)
        counts += np.bincount(np.concatenate(slots), minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(np.float32)


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def weighted(used: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF values of a text's n-grams, with logarithmic counts and scaled to length one."""
    values = (1 + np.log(counts)) * idf[used]
    return values / max(float(np.linalg.norm(values)), 1e-12)


def document_frequencies(texts: DataFrame, text_col: str) -> tuple[np.ndarray, int]:
    """In how many texts each hashed n-gram occurs, and how many texts have one; over all rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for text in batch[text_col]:
                used = ngram_counts(text)[0]
                seen[used] += 1
                seen[FEATURES] += len(used) > 0
        slots = np.flatnonzero(seen)
        yield pd.DataFrame({"slot": slots, "n": seen[slots]})

    rows = texts.select(text_col).mapInPandas(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    totals = np.zeros(FEATURES + 1, np.int64)
    totals[found["slot"]] = found["n"]
    return totals[:FEATURES], int(totals[FEATURES])


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, lang_col: str, per_language: int) -> pd.DataFrame:
    """N-gram counts of about ``per_language`` whole texts of each language, at most twice that many.

    A hash of id and text draws the rows, so the same rows give the same sample
    however they are dealt out. ``lang``, ``used`` and ``counts`` are returned.
    """

    @F.pandas_udf("struct<used:array<int>,counts:array<float>>")
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([ngram_counts(text) for text in texts], columns=["used", "counts"])

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("draw")
    )
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n")).toPandas()
    if counts.empty:
        return pd.DataFrame({"lang": [], "used": [], "counts": []})
    shares = F.create_map(*[F.lit(x) for row in counts.itertuples(index=False) for x in (row.lang, per_language / row.n)])
    drawn = labelled.where(F.pmod("draw", F.lit(1 << 30)) < shares[F.col("lang")] * float(1 << 30))
    rows = drawn.select("lang", "draw", counted("text").alias("x")).select("lang", "draw", "x.*")
    return rows.orderBy("draw", "lang").limit(2 * per_language * len(counts)).toPandas()


def fit_follow_the_leader(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    classes: int,
    passes: int = 3,
    rate: float = 1.0,
    smoothing: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.1,
) -> np.ndarray:
    """Multinomial logistic regression by follow-the-regularised-leader with elastic net.

    Each step moves only the weights of a text's own n-grams; ``l1`` keeps
    weights at zero until the data insist on them, ``l2`` shrinks the others.
    """
    z, squares = np.zeros((FEATURES, classes)), np.zeros((FEATURES, classes))

    def weights(at) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) > l1, pull / ((smoothing + np.sqrt(squares[at])) / rate + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            used, values = rows[i]
            current = weights(used)
            error = _softmax(values @ current)
            error[labels[i]] -= 1
            step = values[:, None] * error
            added = step**2
            z[used] += step - (np.sqrt(squares[used] + added) - np.sqrt(squares[used])) / rate * current
            squares[used] += added
    return weights(slice(None)).astype(np.float32)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which the smoothed labels are most likely.

    Each label counts as seen once more under every language. Without this, texts
    that are all told apart would ask for ever higher certainty.
    """
    n, classes = scores.shape
    wanted = np.full(scores.shape, 1 / (n + classes))
    wanted[np.arange(n), labels] += n / (n + classes)
    grid = np.exp(np.linspace(np.log(0.001), np.log(20), 181))
    losses = [-(wanted * np.log(_softmax(scores / t) + 1e-300)).sum(axis=1).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 1000,
) -> LanguageModel:
    """Learn to tell the languages in ``lang_col`` apart.

    Document frequencies come from all texts of ``docs``. The weights are fitted
    on the driver from about ``per_language`` labelled texts of each language,
    that of the temperature on a fifth of them kept apart. Rows without a text or
    label teach nothing. Without any labelled text, every prediction is ``und``.
    """
    seen, total = document_frequencies(docs, text_col)
    idf = np.log((1 + total) / (1 + seen)).astype(np.float32) + 1
    sample = labelled_sample(docs, id_col, text_col, lang_col, per_language)
    languages = sorted(sample["lang"].unique())
    rows = [(u, weighted(u, c, idf)) for u, c in zip(sample["used"], sample["counts"], strict=True)]
    labels = np.searchsorted(languages, sample["lang"]) if languages else np.empty(0, int)
    taught = [i for i, (used, _) in enumerate(rows) if len(used)]
    held = [i for i in taught[::5]] if len(taught) >= 50 else taught
    fitted = sorted(set(taught) - set(held)) or taught
    weights = fit_follow_the_leader([rows[i] for i in fitted], labels[fitted], len(languages))
    temperature = 1.0
    if held:
        scores = np.array([rows[i][1] @ weights[rows[i][0]] for i in held])
        temperature = fit_temperature(scores, labels[held])
    return LanguageModel(list(languages), idf, weights, temperature)


def predicted_language(model: LanguageModel, text: Column, spark) -> Column:
    """``lang_pred`` and ``score``, the calibrated probability of that language, for a text column.

    ``und`` with score 0 stands for a null text and one without a letter.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, out = shared.value, []
        for value in texts:
            used, counts = ngram_counts(value)
            if not len(used) or not known.languages:
                out.append((UNKNOWN, 0.0))
                continue
            scores = weighted(used, counts, known.idf) @ known.weights[used]
            chances = _softmax(scores / known.temperature)
            best = int(np.argmax(chances))
            out.append((known.languages[best], float(chances[best])))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return predict(text)


def outside_fold(id_col: Column, folds: int, held_out: int) -> Column:
    """Whether a row's id, hashed as text, isn't in the fold that is kept for judging a model."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds != held_out, F.lit(True))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", folds: int = 3, held_out: int = 1) -> DataFrame:
    """Predict the language of every text with a model that never saw the held-out fold.

    Returns the id, ``held_out``, ``lang_pred`` and ``score``. A row without an
    id counts as learned from. Repeated rows are predicted alike.
    """
    taught = outside_fold(F.col(id_col), folds, held_out)
    model = fit_language_model(docs.where(taught))
    guess = predicted_language(model, F.col("text"), docs.sparkSession)
    return docs.select(id_col, (~taught).alias("held_out"), guess.alias("guess")).select(id_col, "held_out", "guess.*")


def keep_identified(docs: DataFrame, least_score: float = 0.4, folds: int = 3, held_out: int = 1) -> DataFrame:
    """The rows of ``docs`` whose text has a recognised language.

    Texts that are null, have no letter or fit no learned language with a
    probability of ``least_score`` go. If nothing could be learned, all stay that
    have a letter.
    """
    model = fit_language_model(docs.where(outside_fold(F.col("doc_id"), folds, held_out)))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = predicted_language(model, F.col("text"), docs.sparkSession)
    return docs.where((guess["lang_pred"] != UNKNOWN) & (guess["score"] >= least_score))
