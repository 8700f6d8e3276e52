"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersight.llm.components import connected_components
from ordersight.llm.tables import stored
from ordersight.llm.words import spaced_words
from ordersight.operators.sizing import broadcast_if_small

BITS = 64
#: Shingles whose bits are counted at once; bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, as a signed number.

    A bit is set if it is set in more than half of the shingles' XXH64 values.
    Repeats count. A text with fewer words than a shingle is one shingle; one
    without words, or null, has fingerprint 0.
    """
    words = spaced_words(text, lower=True)
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    values = (xxhash.xxh64_intdigest(shingle, seed) for shingle in shingles)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = np.fromiter(values, "<u8", min(SHINGLES_AT_ONCE, total - start))
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<i8")[0])


def covering_masks(kept: int, distance: int) -> list[int]:
    """Masks that each keep the bits ``kept`` and about half of the others.

    Every free bit gets a non-zero vector of ``distance + 1`` bits, dealt in
    turn; for each non-zero vector v there is a mask of the bits whose vector has
    an odd number of ones in common with v. Up to ``distance`` bits span too few
    dimensions to meet every v, so for any two fingerprints that agree on
    ``kept`` and differ in at most ``distance`` bits, some mask hides all their
    differences.
    """
    vectors = (1 << (distance + 1)) - 1
    free = [bit for bit in range(BITS) if not kept >> bit & 1]
    masks = {
        kept | sum(1 << bit for i, bit in enumerate(free) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    }
    return sorted(masks)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def links_within(prints: np.ndarray, ids: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that a chain of near ones connects.

    Each fingerprint is compared with all that no link has reached yet, so there
    is at most one link for each member. Signed fingerprints are compared as
    unsigned ones: of a negative number, NumPy counts the bits of its absolute value.
    """
    prints = prints.view(np.uint64)
    links, waiting, reached = [], np.arange(len(prints)), []
    while len(waiting):
        if not reached:
            reached, waiting = [waiting[0]], waiting[1:]
        at = reached.pop()
        near = np.bitwise_count(prints[waiting] ^ prints[at]) <= distance
        links += [(int(ids[at]), int(ids[other])) for other in waiting[near]]
        reached += list(waiting[near])
        waiting = waiting[~near]
    return links


def near_links(classes: DataFrame, distance: int, bucket_limit: int = 4096) -> DataFrame:
    """Links (``a``, ``b``) that connect every two fingerprints at most ``distance`` bits apart.

    ``classes`` has one row for each distinct fingerprint: ``fp`` and ``rep``, a
    document that has it. Fingerprints meet in buckets of equal masked bits. A
    bucket over ``bucket_limit`` isn't compared as it is: its members are dealt
    out again under masks that keep half of its free bits besides, which again
    miss no pair. Buckets of distinct fingerprints shrink with their free bits,
    so this ends.
    """
    spark = classes.sparkSession

    @F.pandas_udf("array<struct<a:bigint,b:bigint>>")
    def linked(buckets: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in buckets:
            yield pd.Series(
                [
                    links_within(
                        np.array([m["fp"] for m in members], np.int64), [m["rep"] for m in members], distance
                    )
                    for members in batch
                ]
            )

    found, members = None, classes.select("fp", "rep", F.lit(0).cast("bigint").alias("kept"))
    masks_in_use = {0}
    while masks_in_use:
        finer = [(_signed(m), [_signed(f) for f in covering_masks(m, distance)]) for m in sorted(masks_in_use)]
        if masks_in_use == {0}:
            masked = members.withColumn("kept", F.explode(F.array(*map(F.lit, finer[0][1]))))
        else:
            masks = spark.createDataFrame(finer, "kept bigint, masks array<bigint>")
            masked = members.join(F.broadcast(masks), "kept").select("fp", "rep", F.explode("masks").alias("kept"))
            masked = masked.distinct()
        dealt = masked.withColumn("shared", F.col("fp").bitwiseAND(F.col("kept")))
        sizes = stored(dealt.groupBy("kept", "shared").agg(F.count("*").alias("n")).where("n > 1"), "bucket_sizes")
        small = dealt.join(sizes.where(F.col("n") <= bucket_limit).drop("n"), ["kept", "shared"])
        links = (
            small.groupBy("kept", "shared")
            .agg(F.collect_list(F.struct("fp", "rep")).alias("members"))
            .select(F.explode(linked("members")).alias("link"))
            .select("link.*")
        )
        links = stored(links, "fingerprint_links")
        found = links if found is None else found.unionByName(links)
        large = sizes.where(F.col("n") > bucket_limit).drop("n")
        masks_in_use = {row["kept"] & (1 << BITS) - 1 for row in large.select("kept").distinct().collect()}
        members = dealt.join(large, ["kept", "shared"]).select("fp", "rep", "kept")
    return found


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    distance: int = 3,
    bucket_limit: int = 4096,
) -> DataFrame:
    """Group documents whose fingerprints a chain of near fingerprints connects.

    Returns one row for each row of ``docs``: the id, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id of the group. Two
    fingerprints are near if at most ``distance`` bits differ; no such pair is
    missed. Equal fingerprints, so also repeated rows, are handled as one. Texts
    without words share fingerprint 0 and are linked like any other. A row
    without an id joins a group but never names it. Other columns are ignored.
    """

    @F.pandas_udf("bigint")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    prints = stored(
        docs.select(F.col(id_col).cast("bigint").alias("id"), printed(F.col(text_col)).alias("fp")), "fingerprints"
    )
    classes = stored(prints.groupBy("fp").agg(F.min("id").alias("rep")), "fingerprint_classes")
    groups = connected_components(near_links(classes.where("rep is not null"), distance, bucket_limit))
    named = classes.join(groups, F.col("rep") == F.col("node"), "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(named, "fp").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def keep_one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates of a row with a smaller ``doc_id``.

    Options are those of :func:`simhash_groups`. Rows without a ``doc_id`` stay;
    of rows that share one, any one stays. The ids to drop are sent to the texts
    where they are few enough, so that whole texts need not be shuffled.
    """
    ids = simhash_groups(docs, **options).where("doc_id is not null").groupBy("doc_id")
    judged = stored(ids.agg(F.max(F.col("doc_id") != F.col("component_id")).alias("other"), F.count("*").alias("n")), "judged_ids")
    dropped = stored(judged.where("other").select("doc_id"), "dropped_ids")
    kept = docs.join(broadcast_if_small(dropped), "doc_id", "left_anti")
    repeated = judged.where("not other and n > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    one_each = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(one_each)
