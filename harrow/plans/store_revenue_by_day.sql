-- Daily sales per store over the first landed copy of every sale line.
WITH lines AS (
  SELECT *, CAST(quantity * unit_price - discount_amount AS DECIMAL(21,2)) AS amount, CAST(sold_at AS DATE) AS sale_date
  FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY ingested_at, source_file) AS rn
        FROM receipt_lines)
  WHERE rn = 1
)
SELECT store_code, sale_date, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT receipt_id) AS BIGINT) AS receipt_count,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(amount) AS DECIMAL(31,2)) AS revenue
FROM lines
GROUP BY 1, 2
