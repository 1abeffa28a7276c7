-- Monthly listing volume and price level per variant.
SELECT phone_model_id, CAST(date_trunc('month', created_at) AS DATE) AS month, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(DISTINCT post_id) AS BIGINT) AS posts, avg(price) AS mean_price, min(price) AS min_price, max(price) AS max_price
FROM clean WHERE created_at IS NOT NULL GROUP BY ALL
