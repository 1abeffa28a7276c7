-- Current state of each listing after its latest change.
SELECT p.post_id, p.phone_id, p.phone_model_id, p.ram, p.internal_memory,
       CASE WHEN l.post_id IS NULL THEN p.price ELSE l.price END AS price,
       CASE WHEN l.post_id IS NULL THEN p.is_original ELSE l.is_original END AS is_original,
       CASE WHEN l.post_id IS NULL THEN p.description ELSE l.description END AS description,
       p.created_at, l.changed_at AS last_changed_at
FROM posts p LEFT JOIN latest l USING (post_id) WHERE NOT coalesce(l.is_deleted, FALSE)
