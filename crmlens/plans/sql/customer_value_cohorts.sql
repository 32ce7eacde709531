WITH orders AS (
    SELECT phone, date_trunc('month', order_date)::DATE AS month, price
    FROM purchases WHERE price > 0 AND order_date IS NOT NULL AND phone NOT IN ('', '0900000000')
), dated AS (
    SELECT *, min(month) OVER (PARTITION BY phone) AS first_month FROM orders
), cohorts AS (
    SELECT first_month, count(DISTINCT phone) AS customers FROM dated GROUP BY first_month
), spine AS (
    SELECT first_month, customers, unnest(range(0, date_diff('month', first_month, (SELECT max(month) FROM orders)) + 1)) AS months_after FROM cohorts
), spent AS (
    SELECT s.first_month, s.months_after, s.customers, count(DISTINCT d.phone) AS buyers, coalesce(sum(d.price), 0)::DECIMAL(28,2) AS revenue
    FROM spine s LEFT JOIN dated d ON d.first_month = s.first_month AND date_diff('month', d.first_month, d.month) = s.months_after
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (PARTITION BY first_month ORDER BY months_after))::DOUBLE / customers AS value_per_customer FROM spent
