"""CSV exports come back as typed tables, on rows made up here."""

from __future__ import annotations

from datetime import datetime

from ordersight.sources.imports import column_profile, import_csv_exports, read_csv_export
from ordersight.sources.tables import read_table

TEXTS = ["NA", "null", " padded ", 'say "no"', "a,b", "two\nlines", "two\r\nlines", "one\rmore", "back\\slash", '\\"', "é 😀", "#5", "''"]


def test_awkward_text_arrives_unchanged(spark, tmp_path):
    quoted = ['"' + text.replace('"', '""') + '"' for text in TEXTS]
    lines = ["review_comment_message,more,review_score,order_id"] + [f"{text},x,{i},{i}" for i, text in enumerate(quoted)]
    (tmp_path / "order_reviews.csv").write_bytes("\n".join([*lines, '"",x,,98', ",,5,99", ",,5,99", ""]).encode())
    rows = read_csv_export(spark, str(tmp_path / "order_reviews.csv"), "order_reviews").collect()
    assert [(r.order_id, r.review_comment_message, r.review_score) for r in rows] == [
        *[(str(i), text, i) for i, text in enumerate(TEXTS)], ("98", None, None), ("99", None, 5), ("99", None, 5)
    ]
    assert {r.review_id for r in rows} == {None}


def test_imported_tables_serve_other_jobs(spark, tmp_path):
    (tmp_path / "order_items.csv").write_text(
        "price,order_id,order_item_id,shipping_limit_date\n0.1,a,1,2018-01-02 03:04:05.000006\n1234567.89,A,2,\n,a,2,\n"
    )
    assert import_csv_exports(spark, str(tmp_path), str(tmp_path / "out")) == ["order_items"]
    items = read_table(spark, str(tmp_path / "out"), "order_items")
    assert {(r.order_id, r.order_item_id, r.price, r.shipping_limit_date) for r in items.collect()} == {
        ("a", 1, 0.1, datetime(2018, 1, 2, 3, 4, 5, 6)), ("A", 2, 1234567.89, None), ("a", 2, None, None)
    }
    found = {r.column_name: tuple(r)[2:] for r in column_profile(items, "order_items").collect()}
    assert found["order_id"] == (3, 0, 2) and found["price"] == (3, 1, 2) and found["seller_id"] == (3, 3, 0)
