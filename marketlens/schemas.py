"""Fixed all-text schemas of the eight raw marketplace exports.

Columns bind by position when reading CSV, so the order here is the order of
the export files. Every column is a nullable string: typing is staging's job.
"""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType


def _text_schema(*names: str) -> StructType:
    return StructType([StructField(name, StringType(), True) for name in names])


# Column names and order of each raw export, as the source files carry them
# (including the source's own spelling "lenght").
RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _text_schema(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "order_headers": _text_schema(
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "order_items": _text_schema(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "products": _text_schema(
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    "sellers": _text_schema(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
    ),
    "payments": _text_schema(
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "reviews": _text_schema(
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
        "review_creation_date",
        "review_answer_timestamp",
    ),
    "category_translation": _text_schema(
        "product_category_name",
        "product_category_name_english",
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The eight order statuses the source system emits.
ORDER_STATUSES: tuple[str, ...] = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

DELIVERED = "delivered"
