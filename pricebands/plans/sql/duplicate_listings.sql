-- Listing ids delivered more than once, and whether their copies are identical.
SELECT post_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (phone_id, phone_model_id, ram, internal_memory, price, is_original, description, created_at)) = 1 AS identical
FROM market_posts GROUP BY post_id HAVING count(*) > 1
