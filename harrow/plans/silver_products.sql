-- The latest version of each product, names trimmed.
SELECT product_code, product_name, category, brand, unit_price, updated_at
FROM (
  SELECT product_code, trim(product_name) AS product_name, category, brand, unit_price, updated_at,
         row_number() OVER (PARTITION BY product_code
                            ORDER BY updated_at DESC, ingested_at DESC, trim(product_name) DESC NULLS LAST,
                                     category DESC NULLS LAST, brand DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
  FROM product_changes
)
WHERE rn = 1
