-- Clean listings joined to the target bands of their variant and family.
SELECT nickname, ram, internal_memory, phone_id, phone_model_id, price, created_at, description,
       reference_lower_bound, reference_upper_bound, CAST(cleaned_posts_count AS BIGINT) AS cleaned_posts_count,
       CAST(beginning_posts_count AS BIGINT) AS beginning_posts_count
FROM enriched
