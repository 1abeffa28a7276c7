-- The band report: scored bands with the run's listing-weighted error summary on every row.
SELECT DISTINCT s.nickname, s.phone_id, s.phone_model_id, s.ram, s.internal_memory, s.lower_bound,
       s.upper_bound, s.lower_error, s.upper_error, s.error, m.mean_error, m.std,
       CAST(s.cleaned_posts_count AS BIGINT) AS cleaned_posts_count,
       CAST(s.beginning_posts_count AS BIGINT) AS beginning_posts_count,
       CAST(s.preprocess_posts_count AS BIGINT) AS preprocess_posts_count
FROM scores s, summary m
