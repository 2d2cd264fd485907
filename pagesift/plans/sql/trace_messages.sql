SELECT count(*) AS n_received, count(*) AS n_passed, count(*) FILTER (payload = '') AS n_empty,
       CAST(coalesce(sum(length(payload)), 0) AS BIGINT) AS total_chars,
       max(length(payload)) AS max_chars,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM notifications
