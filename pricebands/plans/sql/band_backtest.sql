-- Bands of each month against the listings of the month after.
SELECT b.phone_model_id, b.month, count(*) AS listings, count(*) FILTER (price < lower_bound) AS below,
       count(*) FILTER (price BETWEEN lower_bound AND upper_bound) AS inside, count(*) FILTER (price > upper_bound) AS above,
       count(*) FILTER (price BETWEEN lower_bound AND upper_bound) / count(*) AS inside_share
FROM monthly_bands b JOIN dated d ON d.phone_model_id = b.phone_model_id AND d.posted = b.month + INTERVAL 1 MONTH
WHERE upper_bound IS NOT NULL GROUP BY ALL
