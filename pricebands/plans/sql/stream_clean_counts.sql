-- Clean listings of each variant, each counted once.
SELECT phone_model_id, count(DISTINCT post_id) AS clean_listings, max(created_at) AS latest_created_at FROM clean GROUP BY phone_model_id
