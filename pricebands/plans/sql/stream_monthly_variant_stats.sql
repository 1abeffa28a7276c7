-- Listings of each variant by month of posting, each counted once.
SELECT phone_model_id, date_trunc('month', created_at)::DATE AS month, count(*) AS listings,
       min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (SELECT DISTINCT post_id, phone_model_id, created_at, price FROM clean WHERE created_at IS NOT NULL) GROUP BY ALL
