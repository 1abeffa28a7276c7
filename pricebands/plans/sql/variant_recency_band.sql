-- Trimmed recency-weighted band of every variant from clean listings.
SELECT * FROM variant_bands
