-- Estimated band per variant and target band, after overrides.
SELECT phone_model_id, nickname, phone_id, ram, internal_memory, reference_lower_bound, reference_upper_bound,
       lower_bound, upper_bound, CAST(n AS BIGINT) AS n, CAST(beginning_posts_count AS BIGINT) AS beginning_posts_count,
       CAST(cleaned_posts_count AS BIGINT) AS cleaned_posts_count, CAST(preprocess_posts_count AS BIGINT) AS preprocess_posts_count
FROM estimate
