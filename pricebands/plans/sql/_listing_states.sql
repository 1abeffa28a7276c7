-- Each listing once, and the latest change of each, as the CTEs `posts` and `latest`.
posts AS (
  SELECT DISTINCT ON (post_id) * FROM market_posts
), latest AS (
  SELECT DISTINCT ON (post_id) * FROM post_changes ORDER BY post_id, changed_at DESC, change_id DESC
)
