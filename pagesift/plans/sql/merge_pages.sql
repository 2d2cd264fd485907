WITH updates AS (
    SELECT DISTINCT * EXCLUDE (d),
           format('{}-{}-3{}-{}{}-{}', d[1:8], d[9:12], d[14:16],
           translate(d[17], '0123456789abcdef', '89ab89ab89ab89ab'), d[18:20], d[21:32]) AS id
    FROM (SELECT *, md5(uri || '-' || page) AS d FROM page_updates)
), writes AS (
    SELECT *, 0 AS turn FROM indexed_pages
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY created_date, update_id) AS turn FROM updates
)
SELECT id, arg_max(uri, turn) AS uri, arg_max(page, turn) AS page, arg_max(body, turn) AS body,
       arg_max(created_date, turn) AS created_date, arg_max(language, turn) AS language,
       arg_max(user_id, turn) AS user_id, arg_max(filename, turn) AS filename,
       arg_max(title, turn) AS title, arg_max(tag, turn) AS tag, max(mime_type) AS mime_type
FROM writes
GROUP BY id
