-- Clean listings with their variant's starting and clean counts.
SELECT post_id, phone_id, phone_model_id, ram, internal_memory, price, is_original, description, created_at,
       CAST(beginning_posts_count AS BIGINT) AS beginning_posts_count, CAST(cleaned_posts_count AS BIGINT) AS cleaned_posts_count
FROM clean
