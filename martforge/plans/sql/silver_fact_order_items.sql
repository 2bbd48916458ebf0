-- Order line fact: each current line with its current order header.
WITH i AS (
  SELECT * FROM order_items
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY _ingested_at, _batch_id) = 1
), h AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, _batch_id DESC) = 1
)
SELECT i.order_item_id, i.order_id, h.order_number, h.order_datetime, h.order_status, h.channel,
       h.customer_id, i.variant_id, i.hsn_code, CAST(i.gst_rate AS DECIMAL(5,2)) AS gst_rate,
       i.qty, i.unit_price_taxable, i.line_taxable, i.discount_line, i.cgst_line, i.sgst_line,
       i.igst_line, i.gst_line_total, i.line_total,
       TIMESTAMP '2026-03-01 00:00:00' AS _loaded_at
FROM i JOIN h ON i.order_id = h.order_id
