-- Per month of first purchase and later month, how many of those shoppers buy and for how much; returns are no purchases.
WITH lines AS (
    SELECT shopper_id, quantity, date_trunc('month', sold_at)::DATE AS month,
           quantity * unit_price - discount_amount AS amount,
           row_number() OVER (PARTITION BY receipt_id, line_no
                              ORDER BY ingested_at, source_file, store_code, product_code, shopper_id NULLS FIRST,
                                       quantity, unit_price, discount_amount, sold_at) AS copy
    FROM receipt_lines
),
purchases AS (
    SELECT *, min(month) OVER (PARTITION BY shopper_id) AS first_month
    FROM lines
    WHERE copy = 1 AND shopper_id IS NOT NULL AND quantity > 0
)
SELECT first_month, month, count(DISTINCT shopper_id) AS shoppers, sum(amount)::DECIMAL(31, 2) AS revenue
FROM purchases
GROUP BY first_month, month
