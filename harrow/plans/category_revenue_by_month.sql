-- Monthly lines, units and revenue per product category valid at the time of sale.
WITH versions AS (
  SELECT product_code, updated_at, product_name, category, brand, unit_price
  FROM (
    SELECT product_code, updated_at, trim(product_name) AS product_name, category, brand, unit_price,
           row_number() OVER (PARTITION BY product_code, updated_at
                              ORDER BY ingested_at DESC, trim(product_name) DESC NULLS LAST, category DESC NULLS LAST,
                                       brand DESC NULLS LAST, unit_price DESC NULLS LAST) AS rn
    FROM product_changes
  )
  WHERE rn = 1
), marked AS (
  SELECT *,
         lag(updated_at) OVER w IS NULL
         OR product_name IS DISTINCT FROM lag(product_name) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w
         OR brand IS DISTINCT FROM lag(brand) OVER w
         OR unit_price IS DISTINCT FROM lag(unit_price) OVER w AS opens
  FROM versions
  WINDOW w AS (PARTITION BY product_code ORDER BY updated_at)
), dim AS (
  SELECT product_code, category, updated_at AS valid_from,
         lead(updated_at) OVER (PARTITION BY product_code ORDER BY updated_at) AS valid_to
  FROM marked WHERE opens
), lines AS (
  SELECT upper(trim(product_code)) AS product_code, sold_at, quantity,
         CAST(quantity * unit_price - discount_amount AS DECIMAL(21,2)) AS amount, CAST(sold_at AS DATE) AS sale_date
  FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY ingested_at, source_file) AS rn
        FROM receipt_lines)
  WHERE rn = 1
)
SELECT d.category, CAST(date_trunc('month', l.sale_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS line_count,
       CAST(sum(l.quantity) AS BIGINT) AS units, CAST(sum(l.amount) AS DECIMAL(31,2)) AS revenue
FROM lines l
LEFT JOIN dim d ON l.product_code = d.product_code AND d.valid_from <= l.sold_at
                AND (d.valid_to IS NULL OR l.sold_at < d.valid_to)
GROUP BY 1, 2
