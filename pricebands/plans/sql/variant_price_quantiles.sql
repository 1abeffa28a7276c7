-- Exact nearest-rank 10th, 50th and 90th percentile prices per variant.
WITH c AS (SELECT phone_model_id, price, count(*) AS k FROM clean GROUP BY ALL),
cum AS (SELECT *, sum(k) OVER (PARTITION BY phone_model_id ORDER BY price) AS upto,
               sum(k) OVER (PARTITION BY phone_model_id) AS n FROM c)
SELECT phone_model_id, CAST(max(n) AS BIGINT) AS n,
       min(price) FILTER (WHERE upto * 10 >= n) AS p10,
       min(price) FILTER (WHERE upto * 2 >= n) AS p50,
       min(price) FILTER (WHERE upto * 10 >= n * 9) AS p90
FROM cum GROUP BY phone_model_id
