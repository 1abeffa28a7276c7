-- Days from posting to withdrawal per variant.
WITH ch AS (SELECT DISTINCT * FROM post_changes),
latest AS (SELECT post_id, arg_max(is_deleted, (changed_at, change_id)) AS deleted,
                  arg_max(changed_at, (changed_at, change_id)) AS at FROM ch GROUP BY post_id),
posts AS (SELECT DISTINCT ON (post_id) post_id, phone_model_id, created_at FROM market_posts),
rows AS (SELECT p.phone_model_id, epoch(l.at - p.created_at) / 86400 AS days
         FROM posts p JOIN latest l USING (post_id)
         WHERE l.deleted AND p.phone_model_id IS NOT NULL AND p.created_at IS NOT NULL)
SELECT phone_model_id, CAST(count(*) AS BIGINT) AS withdrawn, median(days) AS median_days, max(days) AS max_days
FROM rows GROUP BY phone_model_id
