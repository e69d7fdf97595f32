-- One row per sale line: the first landed copy, with normalised code, exact amount and sale date.
SELECT receipt_id, line_no, store_code, upper(trim(product_code)) AS product_code, shopper_id, quantity, unit_price,
       discount_amount, CAST(quantity * unit_price - discount_amount AS DECIMAL(21,2)) AS amount, sold_at,
       CAST(sold_at AS DATE) AS sale_date, source_file, ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no
                               ORDER BY ingested_at, source_file, store_code NULLS FIRST, product_code NULLS FIRST,
                                        shopper_id NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
                                        discount_amount NULLS FIRST, sold_at NULLS FIRST) AS rn
  FROM receipt_lines
)
WHERE rn = 1
