"""Archives read back as written; vector links against all pairs."""

from __future__ import annotations

import hashlib

import numpy as np

from ordersight.llm import archives, neighbours


def test_archives_give_back_every_page(spark, tmp_path):
    pages = {1: "a" * 200, 2: "a" * 200, 3: "short", 4: "short", 5: None, 6: "é\r\n\r\n" * 50, 7: ""}
    table = spark.createDataFrame([(i, None if i == 3 else "http://x/ y", h) for i, h in pages.items()], "page_id int, url string, html string")
    got = {r.page_id: r for r in archives.archive_round_trip(table, str(tmp_path)).collect()}
    for i, html in pages.items():
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 1) if i == 2 else ("response", None))
    assert archives.archive_round_trip(table.where("false"), str(tmp_path)).count() == 0


def test_repeated_rows_come_back_once_each(spark, tmp_path):
    pages = spark.createDataFrame([(i, "http://x/", "a" * 200) for i in (1, 1, 2)], "page_id int, url string, html string")
    assert archives.archive_round_trip(pages, str(tmp_path)).count() == 3
    vectors = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in (1, 1, 9)], "vec_id int, embedding array<double>, label int")
    got = neighbours.near_duplicate_vectors(vectors).orderBy("vec_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 1, True), (1, 1, 1, True), (9, 0, 9, True)]


def test_vector_links_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    base = draw.standard_normal((40, 16))
    x = np.concatenate([base, base[:20] + 0.05 * draw.standard_normal((20, 16)), base[:1] + 0.01 * draw.standard_normal((60, 16)), base[:3]])
    labels = [int(i % 2) for i in range(len(x) - 63)] + [0] * 63
    rows = [(i, v.tolist(), n) for i, (v, n) in enumerate(zip(x, labels, strict=True))]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, x[0].tolist(), None), (904, [None] * 16, 0), (905, [], 1)]
    got = neighbours.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, label int")).toPandas()
    near = (neighbours.cosines(x, x) >= 0.98) & (np.array(labels)[:, None] == labels)
    links = dict(enumerate(near.sum(axis=1) - 1)) | {i: 0 for i, *_ in odd}
    assert dict(zip(got.vec_id, got.n_links, strict=True)) == links
    groups = np.arange(len(x))
    for _ in x:
        groups = np.array([groups[row].min() for row in near])
    found = dict(zip(got.vec_id, got.component_id, strict=True))
    assert [found[i] for i in range(len(x))] == groups.tolist()
    assert (got.kept == (got.vec_id == got.component_id)).all()


def test_recall_counts_every_vector_alike(spark):
    draw = np.random.default_rng(6)
    hot = draw.standard_normal(16) + 0.01 * draw.standard_normal((60, 16))
    pairs = np.repeat(draw.standard_normal((12, 16)), 2, axis=0) + 0.01 * draw.standard_normal((24, 16))
    alone = draw.standard_normal((1500, 64))

    def table(vectors):
        return spark.createDataFrame([(i, "0", v.tobytes()) for i, v in enumerate(vectors)], "id bigint, kind string, vector binary")

    groups = spark.createDataFrame([(i, 0) for i in range(1, 60)], "node bigint, component bigint")
    assert abs(neighbours._recall(groups, table([*hot, *pairs]), 0.98) - 60 / 84) < 1e-9
    for at in (0, 700, 1400):
        lone_pair = alone.copy()
        lone_pair[at + 1] = alone[at] * 2
        assert neighbours._recall(groups.where("false"), table(lone_pair), 0.98) == 0
