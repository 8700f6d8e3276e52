"""Row-level feature expressions: calendar parts, distance, pricing, labels.

All are native Column expressions, so they stay inside whole-stage codegen.
A 0/1 flag is 0 when its input is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.functions.dates import days_between

EARTH_RADIUS_KM = 6371.0

# Right-closed delivery delay buckets in days: (-100, -5], (-5, 0], (0, 3], (3, 7], (7, 100].
DELAY_BUCKET_EDGES = [-100, -5, 0, 3, 7, 100]


def flag(condition: Column) -> Column:
    """1 where the condition holds, else 0 (a null condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Calendar parts of a purchase time; day of week runs Monday = 0 to Sunday = 6."""
    dow = F.weekday(ts)
    return {
        "purchase_month": F.month(ts),
        "purchase_day": F.dayofmonth(ts),
        "purchase_hour": F.hour(ts),
        "purchase_dayofweek": dow,
        "is_weekend": flag(dow >= 5),
        "is_month_end": flag(F.to_date(ts) == F.last_day(ts)),
    }


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km; the haversine term is clamped to at most 1."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = F.radians(lat2 - lat1)
    dlng = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def pricing_columns(
    total_price: Column, total_freight: Column, photos: Column, desc_len: Column, weight: Column
) -> dict[str, Column]:
    """Freight ratio, high-freight flag (> 0.3), photo flag (>= 3) and log sizes."""
    ratio = total_freight / (total_price + F.lit(0.01))
    return {
        "freight_ratio": ratio,
        "is_high_freight": flag(ratio > 0.3),
        "has_enough_photos": flag(photos >= 3),
        "desc_len_log": F.log1p(desc_len.cast("double")),
        "weight_log": F.log1p(weight),
    }


def bad_review(score: Column, threshold: int = 3) -> Column:
    """Target label: 1 when the review score is at most ``threshold``; null score gives 0."""
    return flag(score <= threshold)


def delivery_delay_days(delivered: Column, estimated: Column) -> Column:
    return days_between(estimated, delivered)


def delay_bucket(delay: Column) -> Column:
    """Label of the right-closed delay bucket, or null outside (-100, 100]."""
    e = DELAY_BUCKET_EDGES
    out = None
    for lo, hi in zip(e[:-1], e[1:]):
        cond = (delay > lo) & (delay <= hi)
        label = F.lit(f"({lo}, {hi}]")
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def delay_bucket_order(label: Column) -> Column:
    """Sort key of a delay bucket label (1 to 5)."""
    e = DELAY_BUCKET_EDGES
    out = None
    for i, (lo, hi) in enumerate(zip(e[:-1], e[1:]), start=1):
        cond = label == F.lit(f"({lo}, {hi}]")
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out
