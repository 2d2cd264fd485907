SELECT uri, page // 256 AS part, count(*) AS n_pages, max(page) AS last_page,
       string_agg(body, chr(12) ORDER BY page, id) AS text
FROM indexed_pages
GROUP BY ALL
