"""Near-duplicate vectors by nearest-neighbour descent."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.tables import stored

log = logging.getLogger(__name__)

#: Neighbours that a vector's list holds before it counts as saturated.
LIST_SIZE = 16
#: Vectors that are compared with each other at once.
GROUP_SIZE = 256
#: Random hyperplane tables that give the first lists, and bits of each.
TABLES, MOST_BITS = 12, 24
#: Vectors whose links are looked up among all rows at once to measure recall, and how many with links are wanted.
AUDITED, AUDITED_WITH_LINKS = 512, 128
#: Below every cosine.
NONE = -2.0


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine, in double precision, of every row of ``left`` with every row of ``right``."""
    left, right = (x.astype(np.float64) for x in (left, right))
    return (left @ right.T) / (np.linalg.norm(left, axis=1)[:, None] * np.linalg.norm(right, axis=1))


def _matrix(members: list) -> np.ndarray:
    return np.stack([np.frombuffer(m["vector"], np.float64) for m in members])


def _usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id``, ``kind`` and ``vector`` of every row; the last is null if the row can't be compared."""

    @F.pandas_udf("binary")
    def packed(arrays: pd.Series) -> pd.Series:
        def pack(values) -> bytes | None:
            x = np.array(values if values is not None else [], np.float64) + 0.0
            return x.tobytes() if len(x) and np.isfinite(x).all() and np.linalg.norm(x) > 0 else None

        return pd.Series([pack(v) for v in arrays], dtype=object)

    rows = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("kind"), packed(vector_col).alias("vector")
    )
    return rows.withColumn("vector", F.when(F.col("id").isNotNull() & F.col("kind").isNotNull(), F.col("vector")))


def _groups_of_hyperplanes(distinct: DataFrame, bits: int, seed: int) -> DataFrame:
    """``place`` (text) and ``id``: vectors on the same side of random hyperplanes, in several tables."""

    @F.pandas_udf("array<string>")
    def sides(packed: pd.Series) -> pd.Series:
        out = []
        for data in packed:
            x = np.frombuffer(data, np.float64)
            planes = np.random.default_rng([seed, len(x)]).standard_normal((TABLES * bits, len(x))) if not out else planes
            if planes.shape[1] != len(x):
                planes = np.random.default_rng([seed, len(x)]).standard_normal((TABLES * bits, len(x)))
            signs = (planes @ x > 0).reshape(TABLES, bits)
            out.append([f"{t}:{len(x)}:{np.packbits(s).tobytes().hex()}" for t, s in enumerate(signs)])
        return pd.Series(out)

    return distinct.select("id", F.explode(sides("vector")).alias("side"), "kind").select(
        F.concat_ws(":", "side", "kind").alias("place"), "id"
    )


def _near_pairs(groups: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Pairs within a group that improve a member's list: ``a`` < ``b`` and their ``cos``.

    ``vectors`` has ``id``, ``vector`` and ``worst``, the least cosine of a full
    list. Each member's weakest link comes besides, as it may join two dense
    groups whose lists are full without it. A group of more than about
    ``GROUP_SIZE`` is dealt into several by a hash; what this parts is found again
    from neighbour to neighbour.
    """
    sizes = groups.groupBy("place").agg(F.count("*").alias("n")).where("n > 1")
    dealt = groups.join(sizes, "place").withColumn(
        "part", F.pmod(F.xxhash64("place", "id"), F.ceil(F.col("n") / GROUP_SIZE))
    )
    gathered = (
        dealt.join(vectors, "id")
        .groupBy("place", "part")
        .agg(F.collect_list(F.struct("id", "vector", "worst")).alias("members"))
        .select("members")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                if len(members) < 2:
                    continue
                ids, x = np.array([m["id"] for m in members]), _matrix(members)
                cos = cosines(x, x)
                np.fill_diagonal(cos, NONE)
                best = np.argpartition(-cos, min(LIST_SIZE, len(ids) - 1), axis=1)[:, :LIST_SIZE]
                better = np.take_along_axis(cos, best, axis=1) > np.array([m["worst"] for m in members])[:, None]
                rows, at = np.nonzero(better)
                linked = np.flatnonzero(cos.max(axis=1) >= threshold)
                weakest = np.where(cos[linked] >= threshold, cos[linked], np.inf).argmin(axis=1)
                rows, cols = np.append(rows, linked), np.append(best[rows, at], weakest)
                a, b = ids[rows], ids[cols]
                found.append(pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "cos": cos[rows, cols]}))
            if found:
                yield pd.concat(found).drop_duplicates(["a", "b"])

    return gathered.mapInPandas(compare, "a bigint, b bigint, cos double").groupBy("a", "b").agg(F.max("cos").alias("cos"))


def _lists(pairs: DataFrame) -> DataFrame:
    """The best neighbours of each vector, whatever their cosine: ``id``, ``other``, ``cos``, ``rank``."""
    both = pairs.select(F.col("a").alias("id"), F.col("b").alias("other"), "cos").unionByName(
        pairs.select(F.col("b").alias("id"), F.col("a").alias("other"), "cos")
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("cos"), "other"))
    return both.withColumn("rank", rank).where(F.col("rank") <= LIST_SIZE)


def _descend(pairs: DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """Links found by comparing neighbours of neighbours, and the pairs of the last lists.

    Ends when no vector gains a link that still had room for one in its list.
    """
    while True:
        lists = stored(_lists(pairs), "neighbour_lists")
        listed = lists.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"), "cos")
        links = pairs.where(F.col("cos") >= threshold)
        known = stored(listed.unionByName(links).groupBy("a", "b").agg(F.max("cos").alias("cos")), "neighbour_pairs")
        full = lists.where(F.col("rank") == LIST_SIZE).select("id", F.col("cos").alias("worst"))
        vectors = distinct.select("id", "vector").join(full, "id", "left").fillna(NONE, ["worst"])
        around = lists.select(F.col("other").cast("string").alias("place"), "id").unionByName(
            lists.select(F.col("id").cast("string").alias("place"), F.col("other").alias("id"))
        )
        fresh = _near_pairs(around.distinct(), vectors, threshold).join(known, ["a", "b"], "left_anti")
        fresh = stored(fresh, "neighbour_pairs")
        pairs = known.unionByName(fresh)
        gained = fresh.where(F.col("cos") >= threshold).select(F.explode(F.array("a", "b")).alias("id"))
        if gained.join(full.where(F.col("worst") >= threshold), "id", "left_anti").isEmpty():
            return pairs


def _recall(groups: DataFrame, distinct: DataFrame, threshold: float) -> float:
    """Mean share of a vector's true links that lie within its group, where links are counted exactly.

    Every vector counts alike, however many links it has. Vectors are looked up
    among all rows, more and more at once, until enough have links or none is left.
    """
    named = groups.select(F.col("node").alias("id"), "component")
    theirs = groups.select(F.col("node").alias("other"), F.col("component").alias("theirs"))
    same = F.coalesce("component", "id") == F.coalesce("theirs", "other")
    turns = distinct.select("id", "kind", "vector", F.xxhash64("id").alias("turn"))
    linked, found, size, last = 0, 0.0, AUDITED, None
    while linked < AUDITED_WITH_LINKS:
        left = turns if last is None else turns.where(F.col("turn") > last)
        chosen = left.orderBy("turn").limit(size).toPandas()
        if chosen.empty:
            break
        true = _true_links(chosen, distinct, threshold)
        shares = true.join(named, "id", "left").join(theirs, "other", "left").groupBy("id").agg(F.avg(same.cast("int")).alias("share"))
        n, total = shares.agg(F.count("*"), F.coalesce(F.sum("share"), F.lit(0.0))).first()
        linked, found, last, size = linked + n, found + total, int(chosen["turn"].iloc[-1]), min(2 * size, 16 * AUDITED)
    return found / linked if linked else 1.0


def _true_links(chosen: pd.DataFrame, distinct: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``other`` of every link of the ``chosen`` vectors, looked up among all rows."""
    shared = distinct.sparkSession.sparkContext.broadcast(chosen)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = shared.value
        keys = {
            k: (g["id"].to_numpy(), _matrix(g.to_dict("records")))
            for k, g in asked.groupby([asked["kind"], asked["vector"].map(len)])
        }
        for batch in batches:
            for key, rows in batch.groupby([batch["kind"], batch["vector"].map(len)]):
                if key in keys:
                    (ids, x), others = keys[key], _matrix(rows.to_dict("records"))
                    for start in range(0, len(ids), AUDITED):
                        i, j = np.nonzero(cosines(x[start : start + AUDITED], others) >= threshold)
                        pair = pd.DataFrame({"id": ids[start + i], "other": rows["id"].to_numpy()[j]})
                        yield pair[pair["id"] != pair["other"]]

    return distinct.select("id", "kind", "vector").mapInPandas(look_up, "id bigint, other bigint")


def _links_within(members: DataFrame, threshold: float) -> DataFrame:
    """``id`` and ``links`` (copies counted) of vectors in groups, compared block by block.

    ``members`` has ``component``, ``id``, ``copies``, ``vector``. No pair is
    written: each pair of blocks gives one count for each of its vectors.
    """
    blocks = members.groupBy("component").agg(F.ceil(F.count("*") / 1024).cast("int").alias("blocks"))
    dealt = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = dealt.withColumn("other", others).select(
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        F.struct("id", "copies", "vector", "block").alias("member"),
    )
    gathered = met.groupBy("component", "low", "high").agg(F.collect_list("member").alias("members")).select("low", "high", "members")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, members in zip(batch["low"], batch["high"], batch["members"], strict=True):
                x, ids = _matrix(members), np.array([m["id"] for m in members])
                copies, block = (np.array([m[c] for m in members]) for c in ("copies", "block"))
                near = cosines(x, x) >= threshold
                np.fill_diagonal(near, False)
                if low != high:
                    near &= block[:, None] != block
                yield pd.DataFrame({"id": ids, "links": near @ copies})

    return gathered.mapInPandas(count, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.98,
    least_recall: float = 0.97,
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``, and group what is linked.

    Neighbour lists start from random hyperplanes and are refined by comparing
    neighbours of neighbours. The vectors of each group are then all compared, in
    blocks, so no link within a group is missed. Recall is measured against all
    rows for some vectors; below ``least_recall``, further hyperplanes are drawn.

    Returns one row for each row of ``vectors``: the id, ``n_links``,
    ``component_id`` (the smallest id of its group) and ``kept`` (whether it is
    that one). Copies count as links but are compared once. Rows whose vector or
    label is null, and vectors that are zero or hold a null or non-finite
    number, are linked with nothing. Repeated rows are copies of each other.
    """
    given = stored(_usable(vectors, id_col, vector_col, label_col), "usable_vectors")
    rows = given.where("vector is not null")
    classes = rows.groupBy("kind", "vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    distinct = stored(classes.withColumnRenamed("first", "id"), "distinct_vectors")
    bits = int(np.clip(np.log2(max(2, distinct.count()) / GROUP_SIZE), 1, MOST_BITS))
    unlisted = distinct.select("id", "vector", F.lit(NONE).alias("worst"))
    pairs, seed = None, 0
    while True:
        fresh = stored(_near_pairs(_groups_of_hyperplanes(distinct, bits, seed), unlisted, threshold), "neighbour_pairs")
        both = fresh if pairs is None else pairs.unionByName(fresh).groupBy("a", "b").agg(F.max("cos").alias("cos"))
        pairs = _descend(both, distinct, threshold)
        links = pairs.where(F.col("cos") >= threshold)
        groups = connected_components(links.select("a", "b"))
        recall, seed = _recall(groups, distinct, threshold), seed + 1
        log.info("mean recall of audited vectors: %.3f", recall)
        if recall >= least_recall:
            break

    placed = distinct.join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
    placed = stored(placed.drop("node"), "vector_groups")
    members = placed.join(groups.select("component").distinct(), "component")
    counted = _links_within(members.select("component", "id", "copies", "vector"), threshold)
    settled = placed.join(counted, "id", "left").select(
        "kind", "vector", "component", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = rows.join(settled, ["kind", "vector"]).select("id", "n_links", "component")
    alone = given.where("vector is null").select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component"))
    return found.unionByName(alone).select(
        F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), (F.col("component") == F.col("id")).alias("kept")
    )
