-- Listings with a variant and their variant's starting count.
SELECT post_id, phone_id, phone_model_id, ram, internal_memory, price, is_original, description, created_at,
       CAST(count(*) OVER (PARTITION BY phone_model_id) AS BIGINT) AS beginning_posts_count
FROM market_posts WHERE phone_model_id IS NOT NULL
