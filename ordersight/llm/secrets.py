"""Finds credentials in texts: by their known forms, and by a battery of randomness tests.

Everything here is a column expression or an aggregate, so Spark runs it without
Python on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.tables import set_aside

#: Known forms in the order in which spans with one start are listed: kind, pattern,
#: the group whose length counts and the length it needs.
KNOWN_FORMS = [
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}+", 0, 16),
    ("hex", r"[0-9a-f]{32,}+", 0, 32),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in KNOWN_FORMS] + [RANDOM]

#: Shortest value of which the tests can tell that it isn't random.
LEAST_LENGTH = 24
#: Whole runs of the characters of encoded values, with a digit among them.
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{{{LEAST_LENGTH},}}+"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings in the order in which they are tried: a pattern of whole values and the alphabet.
ENCODINGS = [
    (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", _UPPER + "234567"),
    (r"^[a-z0-9]+$", _DIGITS + _LOWER),
    (r"^[A-Z0-9]+$", _DIGITS + _UPPER),
    (r"", _UPPER + _LOWER + _DIGITS + "+/_-"),
]
#: Lengths from which each band of the false-discovery control begins.
BANDS = [LEAST_LENGTH, 32, 48, 64, 128, 512]
#: Steps of a p-value's logarithm (base 10) in which they are counted.
_STEPS = 50

_SPAN = "array<struct<start:int,end:int,value:string>>"


def spans_of(text: Column, pattern: str, group: int, least: int) -> Column:
    """Start, end (exclusive, in characters) and text of the matches whose ``group`` has ``least`` characters.

    The text between matches and the matches themselves, laid end to end, give
    the places.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), end.alias("end"), part["match"].alias("value"))
        long = F.length(part["value"]) >= least
        found = F.when(long, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(found.alias("found"), end.alias("at"))

    none = F.array().cast(_SPAN)
    zero = F.struct(none.alias("found"), F.lit(0).alias("at"))
    return F.when(text.rlike(pattern), F.aggregate(parts, zero, step)["found"]).otherwise(none)


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002 (logistic approximation)."""
    z = F.least(F.greatest(z, F.lit(-20.0)), F.lit(20.0))
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def _battery(value: Column, alphabet: str) -> Column:
    """p-value of the hypothesis that ``value`` is drawn evenly and independently from ``alphabet``.

    Three tests, of which the least p-value counts three times over: chi-squared
    over the characters' counts, the number of runs of characters of one class
    (digits, upper case, lower case, signs), and the correlation of neighbours.
    """
    k, v = len(alphabet), F.rtrim(F.translate(value, "=", " "))
    n = F.length(v).cast("double")
    letters = F.split(v, "")
    squares = F.aggregate(
        F.array_distinct(letters), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(v, c, F.lit(""))), F.lit(2))
    )
    uneven = (k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)

    groups = [(_DIGITS, "0"), (_UPPER, "A"), (_LOWER, "a"), ("+/_-", "+")]
    classes = F.translate(v, "".join(g for g, _ in groups), "".join(c * len(g) for g, c in groups))
    changes = F.length(F.regexp_replace(classes, r"(.)\1+", "$1")) - 1
    change = 1 - sum((sum(c in g for c in alphabet) / k) ** 2 for g, _ in groups)
    few_runs = ((n - 1) * change - changes) / F.sqrt((n - 1) * change * (1 - change) + 0.25)

    places = F.transform(letters, lambda c: F.instr(F.lit(alphabet), c) - (k + 1) / 2)
    spread = F.aggregate(places, F.lit(0.0), lambda total, x: total + x * x)
    pairs = F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.coalesce(a * b, F.lit(0.0)))
    together = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)
    serial = F.abs(together / F.greatest(spread, F.lit(1.0))) * F.sqrt(n)

    return F.least(3 * _upper_tail(uneven), 3 * _upper_tail(few_runs), 6 * _upper_tail(serial), F.lit(1.0))


def _judged(candidate: Column) -> Column:
    """A candidate's family (encoding and length band) and how far its p-value lies below one."""
    value = candidate["value"]
    encoding, p = F.lit(len(ENCODINGS) - 1), _battery(value, ENCODINGS[-1][1])
    for i, (pattern, alphabet) in reversed(list(enumerate(ENCODINGS[:-1]))):
        encoding = F.when(value.rlike(pattern), i).otherwise(encoding)
        p = F.when(value.rlike(pattern), _battery(value, alphabet)).otherwise(p)
    band = reduce(lambda a, b: a + b, [(F.length(value) >= least).cast("int") for least in BANDS])
    step = F.floor(-F.log10(F.greatest(p, F.lit(1e-300))) * _STEPS).cast("int")
    return F.struct(
        candidate["start"].alias("start"),
        candidate["end"].alias("end"),
        (encoding * 10 + band).alias("family"),
        F.greatest(step, F.lit(0)).alias("step"),
    )


def _candidates(text: Column) -> Column:
    return F.transform(spans_of(text, CANDIDATE, 0, LEAST_LENGTH), _judged)


def ordinary_from(docs: DataFrame, text_col: str, rate: float) -> dict[int, int]:
    """For each family, the step from which its candidates count as ordinary text.

    Benjamini and Hochberg's rule over all candidates of the table: at most a
    share of ``rate`` of those called ordinary is expected to be random.
    Candidates are judged within their length band, as short ones give weak
    evidence. Only counts by step are gathered, a few thousand rows at most.
    """
    judged = docs.select(F.explode(_candidates(F.col(text_col))).alias("c")).groupBy("c.family", "c.step").count()
    family = Window.partitionBy("family")
    so_far = F.sum("count").over(family.orderBy(F.desc("step")))
    share = so_far / F.sum("count").over(family)
    rejected = judged.withColumn("share", share).where(F.pow(F.lit(10.0), -F.col("step") / _STEPS) <= F.col("share") * rate)
    return {row["family"]: row["step"] for row in rejected.groupBy("family").agg(F.min("step").alias("step")).collect()}


def with_secrets(docs: DataFrame, text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """Add ``secrets`` to ``docs``: the spans of each text that look like credentials.

    A span has ``start``, ``rank``, ``end`` and ``kind``: a known form (``assign``,
    ``access``, ``hex``) or ``random``, a value that no test could tell from
    random characters and that overlaps no known form. They are sorted by start,
    then in that order of kinds; places count characters, ends are exclusive. A
    null or empty text has none. A column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    limits = ordinary_from(docs, text_col, rate)

    def spans(found: Column, rank: int) -> Column:
        return F.transform(
            found,
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(KINDS[rank]).alias("kind")
            ),
        )

    known = F.concat(*[spans(spans_of(text, p, group, least), i) for i, (_, p, group, least) in enumerate(KNOWN_FORMS)])
    steps = F.create_map(*[F.lit(x) for pair in (limits or {-1: 0}).items() for x in pair])
    unusual = F.filter(_candidates(text), lambda c: F.coalesce(c["step"] < steps[c["family"]], F.lit(True)))
    both = docs.drop("secrets").withColumn("secrets", F.struct(known.alias("known"), spans(unusual, len(KNOWN_FORMS)).alias("more")))
    apart = F.filter(
        "secrets.more",
        lambda s: ~F.exists("secrets.known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])),
    )
    return both.withColumn("secrets", F.array_sort(F.concat("secrets.known", apart)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.05) -> DataFrame:
    """One row for each document with its secrets.

    Returns the id, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256`` (of the
    known forms' spans) and ``spans``: all as ``kind:start:end``, joined by commas.
    """
    found = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in KNOWN_FORMS]
    base = _listed(F.filter(found, lambda s: s["kind"] != RANDOM))
    return with_secrets(docs, text_col, rate).select(
        id_col, *counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), _listed(found).alias("spans")
    )


def redact_secrets(docs: DataFrame, text_col: str = "text", placeholder: str = "[SECRET]", rate: float = 0.05) -> DataFrame:
    """Replace every secret in the texts; rows and other columns stay as they are."""
    text = F.col(text_col)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        before = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        return F.struct(
            F.when(fresh, F.concat(state["out"], before, F.lit(placeholder))).otherwise(state["out"]).alias("out"),
            F.greatest(state["at"], s["end"]).alias("at"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    clean = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, step, finish)).otherwise(text)
    given, columns = set_aside(docs, "secrets")
    return with_secrets(given, text_col, rate).withColumn(text_col, clean).select(*columns)
