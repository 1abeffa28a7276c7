-- Listings below their variant's band of the month before they were posted.
SELECT DISTINCT d.post_id, d.phone_model_id, d.created_at, d.price, b.lower_bound, (1 - d.price / b.lower_bound) * 100 AS discount_pct
FROM dated d JOIN monthly_bands b ON d.phone_model_id = b.phone_model_id AND d.posted = b.month + INTERVAL 1 MONTH
WHERE d.price < b.lower_bound
