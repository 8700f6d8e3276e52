"""Fitted input preparation: learn on training rows, apply to any rows.

Every fit is a handful of distributed aggregates over the training rows (all
columns of a stage in one pass), and what it learns is a small table of
values: one row per (stage, column, param). Applying the values is a single
projection with no shuffle, so scoring a batch never depends on other rows.

Stages, each fitted on the previous stage's output:
    impute   median of numeric columns, most frequent label of categorical ones
    cap      interquartile fences (multiplier 3); only the upper fence is applied
    log      ln(1 + max(x, 0)) on the skewed columns (nothing to learn)
    drop     columns whose |r| with an earlier column exceeds 0.95
    scale    standard scaling of the remaining normal then skewed columns
    encode   codes of the 25 most frequent labels plus 'Other'
and finally leftover nulls become 0 and column names lose non-word characters.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from ordersight.operators.quantiles import exact_percentiles

SKEWED = ["total_price", "total_freight", "distance_km", "gap_promise_vs_reality", "product_weight_g"]
NORMAL = [
    "seller_risk_score",
    "route_median_days",
    "product_photos_qty",
    "product_description_lenght",
    "freight_ratio",
    "weight_log",
    "route_std_days",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
]
CATEGORICAL = [
    "customer_state",
    "seller_state",
    "product_category_name_english",
    "product_category_name",
    "payment_type",
]

# Columns of the after-the-fact diagnosis, which drops text columns instead of encoding them.
DIAGNOSTIC_SKEWED = ["total_price", "distance_km", "int_delay_x_price"]
DIAGNOSTIC_NORMAL = [
    "di_delay_days",
    "di_approval_days",
    "di_carrier_handover_days",
    "di_review_length",
    "int_freight_per_km",
    "total_freight",
    "freight_ratio",
    "product_weight_g",
    "product_description_lenght",
    "product_photos_qty",
]

OTHER = "Other"
MISSING = "Missing"


@dataclass
class Preset:
    skewed: list[str]
    normal: list[str]
    categorical: list[str]
    top_n: int = 25
    cap_multiplier: float = 3.0
    collinear_threshold: float = 0.95


PREDICTIVE = Preset(SKEWED, NORMAL, CATEGORICAL)
DIAGNOSTIC = Preset(DIAGNOSTIC_SKEWED, DIAGNOSTIC_NORMAL, [])


@dataclass
class Preparation:
    """Learned preparation values; small enough to keep on Spark's driver and save as JSON."""

    skewed: list[str]
    normal: list[str]
    categorical: list[str]
    fill: dict[str, object] = field(default_factory=dict)
    cap: dict[str, tuple[float, float, float, float]] = field(default_factory=dict)  # q1, q3, lower, upper
    dropped: dict[str, str] = field(default_factory=dict)  # column -> first earlier column it duplicates
    scale: dict[str, tuple[float, float]] = field(default_factory=dict)  # center, scale
    codes: dict[str, dict[str, int]] = field(default_factory=dict)

    @property
    def numeric(self) -> list[str]:
        return self.skewed + self.normal

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        raw = json.loads(text)
        raw["cap"] = {k: tuple(v) for k, v in raw["cap"].items()}
        raw["scale"] = {k: tuple(v) for k, v in raw["scale"].items()}
        return cls(**raw)

    def values_table(self, spark: SparkSession) -> DataFrame:
        """One row per learned value: stage, column_name, param, numeric_value, text_value."""
        rows = []
        for c in self.numeric + self.categorical:
            if c in self.fill:
                v = self.fill[c]
                if c in self.categorical:
                    rows.append(("impute", c, "fill", None, str(v)))
                else:
                    rows.append(("impute", c, "fill", float(v), None))
        for c, (_, _, lo, hi) in self.cap.items():
            rows.append(("cap", c, "lower", float(lo), None))
            rows.append(("cap", c, "upper", float(hi), None))
        for c in self.dropped:
            rows.append(("drop", c, "dropped", 1.0, None))
        for c, (center, scale) in self.scale.items():
            rows.append(("scale", c, "center", float(center), None))
            rows.append(("scale", c, "scale", float(scale), None))
        for c, mapping in self.codes.items():
            for label, code in mapping.items():
                rows.append(("encode", c, "code", float(code), label))
        return spark.createDataFrame(
            rows, "stage string, column_name string, param string, numeric_value double, text_value string"
        )


def _numeric_columns(df: DataFrame, cols: list[str]) -> list[str]:
    return [c for c in cols if c in df.columns]


def fit_impute(df: DataFrame, numeric: list[str], categorical: list[str]) -> dict[str, object]:
    """Median of each numeric column (0 if all null); most frequent label (ties: smallest) of each categorical ('Missing' if all null)."""
    fill: dict[str, object] = {}
    meds = exact_percentiles(df, numeric, [0.5]) if numeric else {}
    for c in numeric:
        v = meds[(c, 0.5)]
        fill[c] = 0.0 if v is None else float(v)
    if categorical:
        modes = category_counts(df, categorical)
        w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("label"))
        best = {
            r["column_name"]: r["label"]
            for r in modes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).collect()
        }
        for c in categorical:
            fill[c] = best.get(c, MISSING)
    return fill


def category_counts(df: DataFrame, categorical: list[str]) -> DataFrame:
    """Rows per (column, non-null label) for several text columns in one pass (partial aggregation)."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in categorical])
        ).alias("x")
    ).select("x.column_name", "x.label")
    return long.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.count("*").alias("count"))


def apply_impute(df: DataFrame, fill: dict[str, object]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items() if c in df.columns})


def fit_cap(df: DataFrame, cols: list[str], multiplier: float = 3.0) -> dict[str, tuple[float, float, float, float]]:
    """Quartiles (linear interpolation) and fences q1 - m iqr, q3 + m iqr per column."""
    qs = exact_percentiles(df, cols, [0.25, 0.75]) if cols else {}
    out = {}
    for c in cols:
        q1, q3 = qs[(c, 0.25)], qs[(c, 0.75)]
        if q1 is None:
            continue
        iqr = q3 - q1
        out[c] = (q1, q3, q1 - multiplier * iqr, q3 + multiplier * iqr)
    return out


def apply_cap(df: DataFrame, cap: dict[str, tuple[float, float, float, float]]) -> DataFrame:
    """Values above the upper fence become the fence; lower values and nulls stay."""
    return df.withColumns(
        {c: F.when(F.col(c) > F.lit(v[3]), F.lit(v[3])).otherwise(F.col(c)) for c, v in cap.items() if c in df.columns}
    )


def log_nonnegative(c: Column) -> Column:
    """ln(1 + max(x, 0)); null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double")))


def apply_log(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: log_nonnegative(F.col(c)) for c in cols if c in df.columns})


def pair_correlations(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson ``r`` of the columns at places ``i`` < ``j``, on the rows that have both; null when undefined.

    The aggregate is grouped by pair: Spark compiles it once, not anew for each of many pairs.
    """
    places = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in range(len(cols)) for j in range(i + 1, len(cols))]
    values = df.select(F.array(*[F.col(c).cast("double") for c in cols]).alias("row"))
    return (
        values.select("row", F.explode(F.array(*places)).alias("at"))
        .select("at.i", "at.j", F.get("row", F.col("at.i")).alias("x"), F.get("row", F.col("at.j")).alias("y"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("i", "j")
        .agg(F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r"))
    )


def correlations(df: DataFrame, cols: list[str]) -> dict[tuple[str, str], float | None]:
    """Pearson r of every column pair on pairwise-complete rows, in one aggregate; None when undefined."""
    if len(cols) < 2:
        return {}
    known = {(row["i"], row["j"]): row["r"] for row in pair_correlations(df, cols).collect()}
    return {(a, b): known.get((i, j)) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j}


def fit_collinear(df: DataFrame, cols: list[str], threshold: float = 0.95) -> dict[str, str]:
    """Columns to drop: |r| with any earlier column (dropped or not) above ``threshold``."""
    r = correlations(df, cols)
    dropped: dict[str, str] = {}
    for j, b in enumerate(cols):
        for a in cols[:j]:
            v = r.get((a, b))
            if v is not None and abs(v) > threshold:
                dropped[b] = a
                break
    return dropped


def fit_standard(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation per column (deviation 1 when 0 or undefined)."""
    if not cols:
        return {}
    row = df.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
    ).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m{i}"], row[f"s{i}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if not s else float(s))
    return out


def fit_minmax(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Minimum and range per column (range 1 when 0)."""
    if not cols:
        return {}
    row = df.agg(
        *[F.min(c).alias(f"a{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"b{i}") for i, c in enumerate(cols)]
    ).first()
    out = {}
    for i, c in enumerate(cols):
        lo, hi = row[f"a{i}"], row[f"b{i}"]
        if lo is None:
            out[c] = (0.0, 1.0)
            continue
        rng = float(hi) - float(lo)
        out[c] = (float(lo), rng if rng != 0 else 1.0)
    return out


def fit_robust(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Median and interquartile range per column (range 1 when 0)."""
    qs = exact_percentiles(df, cols, [0.25, 0.5, 0.75]) if cols else {}
    out = {}
    for c in cols:
        med = qs[(c, 0.5)]
        if med is None:
            out[c] = (0.0, 1.0)
            continue
        iqr = qs[(c, 0.75)] - qs[(c, 0.25)]
        out[c] = (med, iqr if iqr != 0 else 1.0)
    return out


def apply_scale(df: DataFrame, scale: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns(
        {c: (F.col(c) - F.lit(center)) / F.lit(s) for c, (center, s) in scale.items() if c in df.columns}
    )


def fit_codes(df: DataFrame, cols: list[str], top_n: int = 25) -> dict[str, dict[str, int]]:
    """Per column: the ``top_n`` most frequent labels (ties to the smaller label) plus 'Other', coded by sorted position."""
    if not cols:
        return {}
    counts = category_counts(df, cols)
    w = Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("label"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_n).collect()
    kept: dict[str, set] = {c: set() for c in cols}
    for r in top:
        kept[r["column_name"]].add(r["label"])
    out = {}
    for c in cols:
        labels = sorted(kept[c] | {OTHER}, key=lambda s: s.encode("utf-8"))
        out[c] = {label: i for i, label in enumerate(labels)}
    return out


def encode_column(c: Column, mapping: dict[str, int]) -> Column:
    other = mapping[OTHER]
    out = F.lit(other)
    for label, code in mapping.items():
        if label != OTHER:
            out = F.when(c == F.lit(label), F.lit(code)).otherwise(out)
    return out.cast("double")


def apply_codes(df: DataFrame, codes: dict[str, dict[str, int]]) -> DataFrame:
    return df.withColumns({c: encode_column(F.col(c), m) for c, m in codes.items() if c in df.columns})


def fill_remaining(df: DataFrame) -> DataFrame:
    """Booleans -> 0/1; nulls -> 0 in numeric columns and 'Unknown' in text columns."""
    cols = {}
    for f in df.schema.fields:
        if isinstance(f.dataType, BooleanType):
            cols[f.name] = F.coalesce(F.col(f.name).cast("int"), F.lit(0))
        elif isinstance(f.dataType, NumericType):
            cols[f.name] = F.coalesce(F.col(f.name), F.lit(0).cast(f.dataType))
        elif f.dataType.simpleString() == "string":
            cols[f.name] = F.coalesce(F.col(f.name), F.lit("Unknown"))
    return df.withColumns(cols)


def clean_name(name: str) -> str:
    return re.sub(r"\W", "_", name)


def fit_preparation(train: DataFrame, preset: Preset = PREDICTIVE) -> Preparation:
    """Fit every stage on the training rows, each on the previous stage's output."""
    skewed = _numeric_columns(train, preset.skewed)
    normal = _numeric_columns(train, preset.normal)
    categorical = [c for c in preset.categorical if c in train.columns]
    prep = Preparation(skewed, normal, categorical)
    base = train.select(*(skewed + normal + categorical)).persist()
    try:
        prep.fill = fit_impute(base, skewed + normal, categorical)
        imputed = apply_impute(base, prep.fill)
        prep.cap = fit_cap(imputed, skewed + normal, preset.cap_multiplier)
        logged = apply_log(apply_cap(imputed, prep.cap), skewed)
        prep.dropped = fit_collinear(logged, skewed + normal, preset.collinear_threshold)
        kept = [c for c in normal + skewed if c not in prep.dropped]
        prep.scale = fit_standard(logged, kept)
        prep.codes = fit_codes(imputed, categorical, preset.top_n)
    finally:
        base.unpersist()
    return prep


def apply_preparation(df: DataFrame, prep: Preparation, drop_text: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replay the learned values on any rows: one projection, no shuffle.

    Columns outside the preset pass through; the dropped columns go; leftover
    nulls become 0. With ``drop_text`` every remaining text column is removed
    except those named in ``keep`` (row ids, split labels).
    """
    out = apply_impute(df, prep.fill)
    out = apply_cap(out, prep.cap)
    out = apply_log(out, prep.skewed)
    out = out.drop(*[c for c in prep.dropped if c in out.columns])
    out = apply_scale(out, prep.scale)
    out = apply_codes(out, prep.codes)
    if drop_text:
        out = out.drop(*[f.name for f in out.schema.fields if f.dataType.simpleString() == "string" and f.name not in keep])
    out = fill_remaining(out)
    return out.toDF(*[clean_name(c) for c in out.columns])


def model_inputs(columns: list[str], prep: Preparation, candidates: list[str]) -> list[str]:
    """The prepared feature columns among ``candidates``, in their order, minus dropped ones."""
    names = [clean_name(c) for c in candidates if c not in prep.dropped]
    have = set(columns)
    return [c for c in names if c in have]
