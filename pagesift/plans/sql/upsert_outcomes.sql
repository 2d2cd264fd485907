WITH updates AS (
    SELECT DISTINCT * EXCLUDE (d),
           format('{}-{}-3{}-{}{}-{}', d[1:8], d[9:12], d[14:16],
           translate(d[17], '0123456789abcdef', '89ab89ab89ab89ab'), d[18:20], d[21:32]) AS id
    FROM (SELECT *, md5(uri || '-' || page) AS d FROM page_updates)
), writes AS (
    SELECT *, 0 AS turn FROM indexed_pages
    UNION ALL BY NAME
    SELECT *, row_number() OVER (ORDER BY created_date, update_id) AS turn FROM updates
), compared AS (
    SELECT update_id, id, count(*) OVER earlier = 0 AS is_new, list_filter([
        CASE WHEN body IS NOT NULL
              AND body IS DISTINCT FROM last_value(body IGNORE NULLS) OVER earlier
             THEN 'body' END,
        CASE WHEN filename IS NOT NULL
              AND filename IS DISTINCT FROM last_value(filename IGNORE NULLS) OVER earlier
             THEN 'filename' END,
        CASE WHEN language IS NOT NULL
              AND language IS DISTINCT FROM last_value(language IGNORE NULLS) OVER earlier
             THEN 'language' END,
        CASE WHEN tag IS NOT NULL
              AND tag IS DISTINCT FROM last_value(tag IGNORE NULLS) OVER earlier
             THEN 'tag' END,
        CASE WHEN title IS NOT NULL
              AND title IS DISTINCT FROM last_value(title IGNORE NULLS) OVER earlier
             THEN 'title' END,
        CASE WHEN user_id IS NOT NULL
              AND user_id IS DISTINCT FROM last_value(user_id IGNORE NULLS) OVER earlier
             THEN 'user_id' END,
    ], lambda name: name IS NOT NULL) AS changed
    FROM writes
    WINDOW earlier AS (PARTITION BY id ORDER BY turn
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT update_id, id,
       CASE WHEN is_new THEN 'created'
            WHEN changed = [] THEN 'unchanged' ELSE 'updated' END AS outcome,
       changed
FROM compared
WHERE update_id IS NOT NULL
