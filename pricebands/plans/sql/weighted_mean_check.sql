-- Recency-weighted mean price per variant over clean listings.
WITH a AS (SELECT max(created_at) AS a FROM clean)
SELECT phone_model_id,
       sum(price * exp(-1e-1 * ((year(a) - year(created_at)) * 12 + month(a) - month(created_at))))
         / sum(exp(-1e-1 * ((year(a) - year(created_at)) * 12 + month(a) - month(created_at)))) AS weighted_mean,
       CAST(count(created_at) AS BIGINT) AS weighted_rows
FROM clean, a GROUP BY phone_model_id
