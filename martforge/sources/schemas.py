"""Fixed schemas of the landed tables, in Spark DDL.

Readers pass these to ``spark.read.schema`` so nothing is inferred: a file
whose columns drift from the declared types fails loudly instead of silently
changing the warehouse, and no footer has to be read to plan a query.
"""

from __future__ import annotations

LANDING = "_ingested_at timestamp_ntz, _source_system string, _batch_id string"

LANDED_SCHEMAS = {
    "categories": "category_id int, category_name string",
    "brands": "brand_id int, brand_name string",
    "attributes": "attribute_id bigint, attribute_name string",
    "attribute_values": "attribute_value_id bigint, attribute_id bigint, value_text string",
    "variant_attribute_values": "variant_id bigint, attribute_id bigint, attribute_value_id bigint",
    "products": (
        "product_id bigint, category_id int, brand_id int, product_name string, "
        "description string, is_active tinyint, created_at timestamp_ntz, " + LANDING),
    "product_variants": (
        "variant_id bigint, product_id bigint, sku string, mrp decimal(12,2), "
        "selling_price decimal(12,2), is_active tinyint, created_at timestamp_ntz, " + LANDING),
    "product_tax_profiles": (
        "product_id bigint, hsn_code string, gst_rate decimal(5,4), effective_from date, "
        "effective_to date, " + LANDING),
    "customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "pan string, gstin string, created_at timestamp_ntz, " + LANDING),
    "customer_addresses": (
        "address_id bigint, customer_id bigint, address_type string, line1 string, line2 string, "
        "city_id bigint, pincode string, is_default tinyint, created_at timestamp_ntz, "
        + LANDING),
    "shop_orders": (
        "order_id bigint, order_number string, cart_id bigint, customer_id bigint, "
        "shipping_address_id bigint, billing_address_id bigint, order_datetime timestamp_ntz, "
        "channel string, payment_method string, order_status string, "
        "subtotal_taxable decimal(12,2), discount_total decimal(12,2), "
        "shipping_fee_taxable decimal(12,2), cgst decimal(12,2), sgst decimal(12,2), "
        "igst decimal(12,2), gst_total decimal(12,2), grand_total decimal(12,2), " + LANDING),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, variant_id bigint, "
        "hsn_code string, gst_rate decimal(5,4), qty int, unit_price_taxable decimal(12,2), "
        "line_taxable decimal(12,2), discount_line decimal(12,2), cgst_line decimal(12,2), "
        "sgst_line decimal(12,2), igst_line decimal(12,2), gst_line_total decimal(12,2), "
        "line_total decimal(12,2), " + LANDING),
    "payments": (
        "payment_id bigint, order_id bigint, payment_method string, payment_status string, "
        "amount decimal(12,2), gateway_ref string, paid_at timestamp_ntz, " + LANDING),
    "carts": (
        "cart_id bigint, customer_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz, "
        "channel string, cart_status string, abandoned_at timestamp_ntz, "
        "converted_order_id bigint, " + LANDING),
    "cart_items": (
        "cart_item_id bigint, cart_id bigint, variant_id bigint, qty int, "
        "unit_price decimal(12,2), discount_amount decimal(12,2), added_at timestamp_ntz, "
        "updated_at timestamp_ntz, " + LANDING),
    "inventory": (
        "warehouse_id bigint, variant_id bigint, on_hand int, reserved int, "
        "updated_at timestamp_ntz, " + LANDING),
}
