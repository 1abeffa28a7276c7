-- Monthly like-for-like price index of the market and of each brand.
WITH branded AS (
  SELECT c.phone_model_id, f.brand, date_trunc('month', c.created_at)::DATE AS month, c.price
  FROM clean c LEFT JOIN phone_models m ON m.id = c.phone_model_id LEFT JOIN phone_main f ON f.phone_id = m.phone_id
  WHERE c.created_at IS NOT NULL
), middles AS (
  SELECT phone_model_id, brand, month, count(*) AS n, quantile_disc(price, 0.5) AS p FROM branded GROUP BY ALL
), levels AS (
  SELECT 'all' AS level, NULL AS brand, phone_model_id, month, n, p FROM middles
  UNION ALL SELECT 'brand', brand, phone_model_id, month, n, p FROM middles
), links AS (
  SELECT l.level, l.brand, l.month, sum((l.n + b.n) * ln(l.p / b.p)) / sum(l.n + b.n) AS link, count(*) AS matched
  FROM levels l JOIN levels b ON b.level = l.level AND b.phone_model_id = l.phone_model_id AND b.month = l.month - INTERVAL 1 MONTH
  GROUP BY ALL
), months AS (
  SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM branded
), series AS (
  SELECT * FROM (SELECT DISTINCT level, brand FROM levels), months
)
SELECT s.level, s.brand, s.month,
       100 * exp(sum(coalesce(link, 0)) OVER (PARTITION BY s.level, s.brand ORDER BY s.month)) AS price_index, coalesce(matched, 0) AS matched_variants
FROM series s LEFT JOIN links l ON l.level = s.level AND l.brand IS NOT DISTINCT FROM s.brand AND l.month = s.month
