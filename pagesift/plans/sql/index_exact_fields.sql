WITH carried (field, field_value, id) AS (
    SELECT 'uri', uri, id FROM indexed_pages
    UNION SELECT 'filename', filename, id FROM indexed_pages
    UNION SELECT 'mime_type', mime_type, id FROM indexed_pages
    UNION SELECT 'tag', unnest(tag), id FROM indexed_pages
    UNION SELECT 'user_id', CAST(user_id AS VARCHAR), id FROM indexed_pages
    UNION SELECT 'page', CAST(page AS VARCHAR), id FROM indexed_pages
    UNION SELECT 'created_date', strftime(make_timestamp(epoch_us(created_date)), '%Y-%m-%d'), id
          FROM indexed_pages
)
SELECT field, field_value, count(*) AS n_pages
FROM carried
WHERE field_value IS NOT NULL
GROUP BY field, field_value
