-- Clean listings per variant and one-million-wide price bucket.
SELECT phone_model_id, floor(price / 1000000) * 1e6 AS bucket, CAST(count(*) AS BIGINT) AS listings
FROM clean GROUP BY ALL
