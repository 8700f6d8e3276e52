"""Declared schemas of the marketplace tables.

Tables are read with these schemas, binding columns by name, so files that
hold extra columns or another column order still load the same way.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    kinds = {
        "string": StringType(),
        "int": IntegerType(),
        "bigint": LongType(),
        "double": DoubleType(),
        "timestamp_ntz": TimestampNTZType(),
        "boolean": BooleanType(),
    }
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SHOP_ORDERS = _schema(
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz,"
    " order_approved_at timestamp_ntz, order_delivered_carrier_date timestamp_ntz,"
    " order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
)
ORDER_ITEMS = _schema(
    "order_id string, order_item_id int, product_id string, seller_id string,"
    " shipping_limit_date timestamp_ntz, price double, freight_value double"
)
ORDER_REVIEWS = _schema(
    "review_id string, order_id string, review_score int, review_comment_title string,"
    " review_comment_message string, review_creation_date string, review_answer_timestamp string"
)
ORDER_PAYMENTS = _schema(
    "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
)
SHOP_CUSTOMERS = _schema(
    "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint,"
    " customer_city string, customer_state string"
)
SHOP_SELLERS = _schema(
    "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
)
PRODUCTS = _schema(
    "product_id string, product_category_name string, product_name_lenght int, product_description_lenght int,"
    " product_photos_qty int, product_weight_g double, product_length_cm double, product_height_cm double,"
    " product_width_cm double"
)
GEOLOCATION = _schema(
    "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double,"
    " geolocation_city string, geolocation_state string"
)
CATEGORY_NAMES = _schema("product_category_name string, product_category_name_english string")

# Uploaded scoring rows: engineered but unscaled order features.
SCORE_REQUESTS = _schema(
    "order_id string, seller_id string, num_items bigint, total_price double, total_freight double,"
    " customer_zip_code_prefix bigint, customer_state string, seller_zip_code_prefix bigint, seller_state string,"
    " product_category_name string, product_weight_g double, product_length_cm double, product_height_cm double,"
    " product_width_cm double, product_photos_qty double, product_description_lenght double,"
    " product_category_name_english string, purchase_month int, purchase_day int, purchase_hour int,"
    " purchase_dayofweek int, is_weekend int, is_month_end int, distance_km double, freight_ratio double,"
    " is_high_freight int, desc_len_log double, has_enough_photos int, seller_recent_defect_rate double,"
    " seller_risk_score double, seller_orders bigint, is_new_seller int, route_median_days double,"
    " route_std_days double, route_volume bigint, days_estimated double, gap_promise_vs_reality double,"
    " is_optimistic_promise int, weight_log double"
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_items": ORDER_ITEMS,
    "order_reviews": ORDER_REVIEWS,
    "order_payments": ORDER_PAYMENTS,
    "shop_customers": SHOP_CUSTOMERS,
    "shop_sellers": SHOP_SELLERS,
    "products": PRODUCTS,
    "geolocation": GEOLOCATION,
    "category_names": CATEGORY_NAMES,
    "score_requests": SCORE_REQUESTS,
}

# The nine tables that make up the marketplace catalog (uploads excluded).
MARKETPLACE_TABLES = [
    "shop_orders",
    "order_items",
    "order_reviews",
    "order_payments",
    "shop_customers",
    "shop_sellers",
    "products",
    "geolocation",
    "category_names",
]
