"""Builders of small raw tables for tests: every column text, unspecified columns NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources.raw import RawTables


def raw_table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames()) for row in rows], schema)


def raw_tables(spark: SparkSession, **tables: list[dict]) -> RawTables:
    return RawTables({name: raw_table(spark, name, tables.get(name, [])) for name in RAW_TABLES})


def order(order_id, customer_id, status="delivered", purchased="2018-01-01 10:00:00", delivered=None,
          estimated="2018-01-10 00:00:00") -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        "order_purchase_timestamp": purchased,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }


def customer(customer_id, person, state="SP", city="sao paulo") -> dict:
    return {
        "customer_id": customer_id,
        "customer_unique_id": person,
        "customer_zip_code_prefix": "01001",
        "customer_city": city,
        "customer_state": state,
    }


def item(order_id, item_id, product_id="p1", seller_id="s1", price="10.00", freight="1.00") -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": "2018-01-02 00:00:00",
        "price": price,
        "freight_value": freight,
    }


def payment(order_id, seq, kind="credit_card", installments="1", value="10.00") -> dict:
    return {
        "order_id": order_id,
        "payment_sequential": seq,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": value,
    }


def review(review_id, order_id, score="5", created="2018-01-12 00:00:00", answered="2018-01-13 10:00:00") -> dict:
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_score": score,
        "review_creation_date": created,
        "review_answer_timestamp": answered,
    }


def product(product_id, category="cat_local", weight="100") -> dict:
    return {"product_id": product_id, "product_category_name": category, "product_weight_g": weight}


def seller(seller_id, state="SP") -> dict:
    return {"seller_id": seller_id, "seller_zip_code_prefix": "01001", "seller_city": "sao paulo", "seller_state": state}


def translation(local, english) -> dict:
    return {"product_category_name": local, "product_category_name_english": english}
