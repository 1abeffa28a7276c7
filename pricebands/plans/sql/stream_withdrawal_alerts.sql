-- First withdrawal of each listing.
SELECT p.post_id, p.phone_model_id, p.created_at, min(c.changed_at) AS deleted_at
FROM posts p JOIN post_changes c USING (post_id) WHERE c.is_deleted GROUP BY ALL
