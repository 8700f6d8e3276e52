"""Classifier metrics as aggregates: exact AUC, Brier score, confusion report, F2 threshold.

Each metric is one or two passes of partial aggregation. The AUC counts rows
per distinct score and label and ranks the distinct scores with the
range-partitioned ranking, so no score list is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.operators.ranking import with_total_before

# Decision grid of the F2 search: t = 0.01 + i * 0.01 in double arithmetic, i = 0..98.
F2_GRID = [0.01 + i * 0.01 for i in range(99)]


def _safe(num: F.Column, den: F.Column) -> F.Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def roc_auc(scored: DataFrame, score_col: str = "risk_score", label_col: str = "target") -> DataFrame:
    """Exact ROC AUC (ties count one half), with the class counts; null if a class is empty.

    AUC = (sum over positives of the number of negatives scoring lower, plus
    half the negatives tied) / (P N). Rows are first reduced to counts per
    distinct score, then the distinct scores are ranked.
    """
    per_score = (
        scored.where(F.col(score_col).isNotNull())
        .groupBy(F.col(score_col).cast("double").alias("s"))
        .agg(
            F.count_if(F.col(label_col) == 1).alias("pos"),
            F.count_if(F.col(label_col) != 1).alias("neg"),
        )
    )
    return auc_of_counts(per_score)


def auc_of_counts(per_score: DataFrame) -> DataFrame:
    """:func:`roc_auc` from one row for each distinct score ``s`` with its ``pos`` and ``neg`` rows."""
    return with_total_before(per_score, ["s"], "neg", "neg_before").agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_before") + F.col("neg") * 0.5)).alias("u"),
    ).select(
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("u") / F.col("P").cast("double") / F.col("N")).alias("auc"),
        F.coalesce(F.col("P"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("N"), F.lit(0)).cast("bigint").alias("negatives"),
    )


def brier_score(scored: DataFrame, score_col: str = "risk_score", label_col: str = "target") -> DataFrame:
    """Rows and mean squared difference between score and label."""
    return scored.agg(
        F.count("*").alias("rows"),
        F.avg(F.pow(F.col(score_col) - F.col(label_col), 2)).alias("brier"),
    )


def confusion_counts(scored: DataFrame, threshold: float, score_col: str = "risk_score", label_col: str = "target") -> DataFrame:
    pred = F.col(score_col) >= F.lit(threshold)
    pos = F.col(label_col) == 1
    return scored.agg(
        F.count_if(~F.coalesce(pred, F.lit(False)) & ~pos).alias("tn"),
        F.count_if(F.coalesce(pred, F.lit(False)) & ~pos).alias("fp"),
        F.count_if(~F.coalesce(pred, F.lit(False)) & pos).alias("fn"),
        F.count_if(F.coalesce(pred, F.lit(False)) & pos).alias("tp"),
    )


def classification_report(scored: DataFrame, threshold: float = 0.5, score_col: str = "risk_score", label_col: str = "target") -> DataFrame:
    """Confusion counts, accuracy, per-class precision/recall/F1, macro and weighted F1, F2."""
    c = confusion_counts(scored, threshold, score_col, label_col)
    tn, fp, fn, tp = (F.col(x) for x in ("tn", "fp", "fn", "tp"))
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1_1 = _safe(2 * p1 * r1, p1 + r1)
    f1_0 = _safe(2 * p0 * r0, p0 + r0)
    total = tn + fp + fn + tp
    return c.select(
        "tn",
        "fp",
        "fn",
        "tp",
        _safe(tp + tn, total).alias("accuracy"),
        p0.alias("precision_0"),
        r0.alias("recall_0"),
        f1_0.alias("f1_0"),
        p1.alias("precision_1"),
        r1.alias("recall_1"),
        f1_1.alias("f1_1"),
        ((f1_0 + f1_1) / 2).alias("macro_f1"),
        _safe(f1_0 * (tn + fp) + f1_1 * (tp + fn), total).alias("weighted_f1"),
        _safe(5 * tp, 5 * tp + 4 * fn + fp).alias("f2"),
    )


def threshold_sweep(scored: DataFrame, score_col: str = "risk_score", label_col: str = "target", grid: list[float] | None = None) -> DataFrame:
    """TP, FP, FN, precision, recall and F2 at every grid threshold, in one pass over the rows.

    Each row is counted once in the grid cell just below its score; reverse
    running sums over the (at most 99-row) grid give the counts at each t.
    """
    grid = grid or F2_GRID
    spark = scored.sparkSession
    last = len(grid) - 1
    grid_df = spark.createDataFrame(
        [(-1, None)] + [(i, float(t)) for i, t in enumerate(grid)], "i int, t double"
    )
    # Index of the highest grid threshold <= score, -1 below them all (or for a null score).
    # The grid is close to (i + 1) / 100, so a first guess is corrected by one step either way.
    s = F.col(score_col).cast("double")
    arr = F.array(*[F.lit(float(t)) for t in grid])
    guess = F.least(F.greatest(F.floor(s * 100).cast("int") - 1, F.lit(-1)), F.lit(last))
    down = F.when(s < F.get(arr, guess), guess - 1).otherwise(guess)
    idx = F.when(s >= F.get(arr, down + 1), down + 1).otherwise(down)
    cells = scored.groupBy(F.coalesce(idx, F.lit(-1)).alias("i")).agg(
        F.count_if(F.col(label_col) == 1).alias("p"), F.count_if(F.col(label_col) != 1).alias("n")
    )
    # Windows below span the grid (at most 100 rows).
    at_or_above = Window.orderBy(F.desc("i")).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    swept = (
        grid_df.join(cells, "i", "left")
        .na.fill(0, ["p", "n"])
        .select(
            "i",
            "t",
            F.sum("p").over(at_or_above).alias("tp"),
            F.sum("n").over(at_or_above).alias("fp"),
            F.sum("p").over(everything).alias("P"),
        )
        .where(F.col("i") >= 0)
        .withColumn("fn", F.col("P") - F.col("tp"))
    )
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return swept.select(
        "i",
        F.col("t").alias("threshold"),
        tp,
        fp,
        fn,
        _safe(5 * tp, 5 * tp + 4 * fn + fp).alias("f2"),
        _safe(tp, tp + fp).alias("precision"),
        _safe(tp, tp + fn).alias("recall"),
    )


def best_f2_threshold(scored: DataFrame, score_col: str = "risk_score", label_col: str = "target") -> DataFrame:
    """The lowest grid threshold with the largest F2, with precision and recall there."""
    sweep = threshold_sweep(scored, score_col, label_col)
    return sweep.orderBy(F.desc("f2"), "i").limit(1).select("threshold", "f2", "precision", "recall")
