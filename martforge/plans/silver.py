"""Silver models: the star schema of customers, products, orders, payments and carts.

Every model is a pure function of DataFrames (the current rows of landed or
bronze tables) to a DataFrame; the ``silver_*`` wrappers read the landed tables.
Each model stamps ``_loaded_at`` with the run's load time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.functions.exprs import flag_to_bool, full_name
from martforge.operators.relational import join_effective, join_first_match
from martforge.plans.current import current
from martforge.sources.landed import scan_table

DEFAULT_AS_OF = dt.date(2026, 3, 1)


def load_time(loaded_at=None) -> Column:
    """The run's load time as a timestamp_ntz literal; now when not given."""
    if loaded_at is None:
        return F.localtimestamp()
    return F.lit(loaded_at).cast("timestamp_ntz")


# --------------------------------------------------------------------------- customers

ADDRESS_COLUMNS = ("address_id", "customer_id", "address_type", "line1", "line2", "city_id",
                   "pincode", "is_default", "created_at")


def dim_customer_address(addresses: DataFrame, loaded_at=None) -> DataFrame:
    """One row per address; the default flag becomes a boolean."""
    return addresses.select(
        "address_id", "customer_id", "address_type", "line1", "line2", "city_id", "pincode",
        flag_to_bool("is_default").alias("is_default"), "created_at",
        load_time(loaded_at).alias("_loaded_at"))


CUSTOMER_COLUMNS = ("customer_id", "first_name", "last_name", "email", "phone", "pan", "gstin",
                    "created_at")


def dim_customer(customers: DataFrame, addresses: DataFrame, loaded_at=None) -> DataFrame:
    """One row per customer with full name and the default address with the lowest id.

    A NULL or zero ``is_default`` is not a default; customers without one get NULLs.
    """
    base = customers.select(*CUSTOMER_COLUMNS).withColumn("full_name", full_name())
    d = F.col("is_default")
    out = join_first_match(
        base, addresses.select("customer_id", "address_id", "line1", "line2", "city_id",
                               "pincode", "is_default"),
        "customer_id", d.isNotNull() & (d != 0), [F.col("address_id").asc()],
        {"address_id": "default_address_id", "line1": "default_line1",
         "line2": "default_line2", "city_id": "default_city_id",
         "pincode": "default_pincode"})
    return out.select(*CUSTOMER_COLUMNS, "full_name", "default_address_id", "default_line1",
                      "default_line2", "default_city_id", "default_pincode",
                      load_time(loaded_at).alias("_loaded_at"))


# --------------------------------------------------------------------------- products

def dim_product(variants: DataFrame, products: DataFrame, categories: DataFrame,
                brands: DataFrame, tax_profiles: DataFrame, as_of=DEFAULT_AS_OF,
                loaded_at=None) -> DataFrame:
    """One row per variant whose product exists, with names and the tax profile in force.

    The profile in force on ``as_of`` has ``effective_from <= as_of`` and an
    open or later ``effective_to``; the latest start wins, ties to the lowest
    HSN code and then the lowest rate.  The rate is rounded half-up to 2 places.
    """
    v = variants.select("variant_id", "product_id", "sku", "mrp", "selling_price",
                        F.col("is_active").alias("v_active"),
                        F.col("created_at").alias("variant_created_at"))
    p = products.select("product_id", "product_name", "description", "category_id", "brand_id",
                        F.col("is_active").alias("p_active"),
                        F.col("created_at").alias("product_created_at"))
    dim = v.join(p, "product_id", "inner")
    dim = dim.join(categories.select("category_id", "category_name"), "category_id", "left")
    dim = dim.join(brands.select("brand_id", "brand_name"), "brand_id", "left")
    dim = join_effective(
        dim, tax_profiles.select("product_id", "hsn_code", "gst_rate", "effective_from",
                                 "effective_to"),
        "product_id", as_of, "effective_from", "effective_to",
        [F.col("effective_from").desc(), F.col("hsn_code").asc(), F.col("gst_rate").asc()],
        {"hsn_code": "hsn_code", "gst_rate": "tax_rate"})
    return dim.select(
        "variant_id", "product_id", "product_name", "description",
        F.col("category_id").cast("bigint").alias("category_id"), "category_name",
        F.col("brand_id").cast("bigint").alias("brand_id"), "brand_name",
        "hsn_code", F.col("tax_rate").cast("decimal(5,2)").alias("gst_rate"),
        "sku", "mrp", "selling_price",
        flag_to_bool("p_active").alias("product_is_active"),
        flag_to_bool("v_active").alias("variant_is_active"),
        "product_created_at", "variant_created_at",
        load_time(loaded_at).alias("_loaded_at"))


def product_names(variants: DataFrame, products: DataFrame, categories: DataFrame,
                  brands: DataFrame) -> DataFrame:
    """Variant -> product, category and brand names: the part of the product dimension marts use.

    Same joins as ``dim_product`` without the tax profile, so a mart that only
    needs names does not pay for the as-of lookup.
    """
    v = variants.select("variant_id", "product_id")
    p = products.select("product_id", "product_name", "category_id", "brand_id")
    out = v.join(p, "product_id", "inner")
    out = out.join(categories.select("category_id", "category_name"), "category_id", "left")
    out = out.join(brands.select("brand_id", "brand_name"), "brand_id", "left")
    return out.select("variant_id", "product_id", "product_name", "category_name", "brand_name")


def dim_variant_attribute(variant_attribute_values: DataFrame, attributes: DataFrame,
                          attribute_values: DataFrame, loaded_at=None) -> DataFrame:
    """One row per (variant, attribute) with the attribute's name and the value text.

    Rows whose attribute or value is missing from its lookup drop.  The value is looked up by
    its id alone, so one that is listed under another attribute is kept; variants needn't be
    in the catalog.
    """
    out = (variant_attribute_values
           .join(attributes.select("attribute_id", "attribute_name"), "attribute_id")
           .join(attribute_values.select("attribute_value_id", "value_text"), "attribute_value_id"))
    return out.select("variant_id", "attribute_id", "attribute_name", "attribute_value_id", "value_text",
                      load_time(loaded_at).alias("_loaded_at"))


# --------------------------------------------------------------------------- facts

def fact_order_items(items: DataFrame, orders: DataFrame, loaded_at=None) -> DataFrame:
    """One row per order line whose order has a header, with the header's attributes.

    Joined on ``order_id``; lines without a header and headers without lines
    drop.  ``product_id`` is not carried; ``gst_rate`` is rounded to 2 places.
    """
    h = orders.select("order_id", "order_number", "order_datetime", "order_status", "channel",
                      "customer_id")
    f = items.join(h, "order_id", "inner")
    return f.select(
        "order_item_id", "order_id", "order_number", "order_datetime", "order_status", "channel",
        "customer_id", "variant_id", "hsn_code",
        F.col("gst_rate").cast("decimal(5,2)").alias("gst_rate"), "qty", "unit_price_taxable",
        "line_taxable", "discount_line", "cgst_line", "sgst_line", "igst_line", "gst_line_total",
        "line_total", load_time(loaded_at).alias("_loaded_at"))


def fact_payments(payments: DataFrame, loaded_at=None) -> DataFrame:
    """One row per payment at its current state, including payments of unknown orders."""
    return payments.select("payment_id", "order_id", "payment_method", "payment_status", "amount",
                           "gateway_ref", "paid_at", load_time(loaded_at).alias("_loaded_at"))


def fact_cart_items(items: DataFrame, carts: DataFrame, loaded_at=None) -> DataFrame:
    """One row per cart line whose cart exists, with the cart's customer, status and times."""
    c = carts.select("cart_id", "customer_id", "cart_status", "channel",
                     F.col("created_at").alias("cart_created_at"),
                     F.col("updated_at").alias("cart_updated_at"), "abandoned_at",
                     "converted_order_id")
    f = items.join(c, "cart_id", "inner")
    return f.select(
        "cart_item_id", "cart_id", "customer_id", "cart_status", "channel", "cart_created_at",
        "cart_updated_at", "abandoned_at", "converted_order_id", "variant_id", "qty",
        "unit_price", "discount_amount", "added_at", "updated_at",
        load_time(loaded_at).alias("_loaded_at"))


# --------------------------------------------------------------------------- from landed tables

def silver_dim_customer_address(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return dim_customer_address(current(spark, root, "customer_addresses"), loaded_at)


def silver_dim_customer(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return dim_customer(current(spark, root, "customers"),
                        current(spark, root, "customer_addresses"), loaded_at)


def silver_dim_product(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF,
                       loaded_at=None) -> DataFrame:
    return dim_product(current(spark, root, "product_variants"), current(spark, root, "products"),
                       scan_table(spark, root, "categories"), scan_table(spark, root, "brands"),
                       scan_table(spark, root, "product_tax_profiles"), as_of, loaded_at)


def silver_dim_variant_attribute(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return dim_variant_attribute(*[scan_table(spark, root, name) for name in (
        "variant_attribute_values", "attributes", "attribute_values")], loaded_at)


def silver_fact_order_items(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return fact_order_items(current(spark, root, "order_items"),
                            current(spark, root, "shop_orders"), loaded_at)


def silver_fact_payments(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return fact_payments(current(spark, root, "payments"), loaded_at)


def silver_fact_cart_items(spark: SparkSession, root: str, loaded_at=None) -> DataFrame:
    return fact_cart_items(current(spark, root, "cart_items"), current(spark, root, "carts"),
                           loaded_at)
