-- Edits that cut the price of a listing by a tenth or more.
WITH steps AS (
  SELECT c.*, row_number() OVER w AS step, lag(c.price) OVER w AS before
  FROM (SELECT DISTINCT * FROM post_changes) c WINDOW w AS (PARTITION BY post_id ORDER BY changed_at, change_id)
), priced AS (
  SELECT s.*, CASE WHEN step = 1 THEN p.price ELSE before END AS old_price FROM steps s LEFT JOIN posts p USING (post_id)
)
SELECT post_id, change_id, changed_at, old_price, price AS new_price FROM priced
WHERE NOT is_deleted AND NOT isnan(old_price) AND NOT isnan(price) AND old_price > 0 AND price > 0 AND price <= 0.9 * old_price
