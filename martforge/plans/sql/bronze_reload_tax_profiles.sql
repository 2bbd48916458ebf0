-- The tax profile snapshot, row for row.
SELECT * FROM product_tax_profiles
