SELECT uri,
       first(title ORDER BY created_date DESC, page, id) FILTER (title IS NOT NULL) AS title,
       count(*) AS n_pages,
       count(*) FILTER (body = '') AS n_empty,
       max(page) AS last_page,
       greatest(max(page), 0) - count(DISTINCT page) FILTER (page >= 1) AS n_missing,
       string_agg(body, chr(12) ORDER BY page, id) AS full_text
FROM indexed_pages
GROUP BY uri
