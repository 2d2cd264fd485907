SELECT s.search_id, p.id, p.uri, p.page
FROM saved_searches AS s
JOIN indexed_pages AS p
  ON (s.user_id IS NULL OR p.user_id = s.user_id)
 AND (s.uri IS NULL OR p.uri = s.uri)
 AND (s.filename IS NULL OR p.filename = s.filename)
 AND (s.tag IS NULL OR list_contains(p.tag, s.tag))
 AND (s.page_from IS NULL OR p.page >= s.page_from)
 AND (s.page_to IS NULL OR p.page <= s.page_to)
 AND (s.created_from IS NULL OR p.created_date >= s.created_from)
 AND (s.created_to IS NULL OR p.created_date < s.created_to)
WHERE coalesce(s.uri, s.filename, s.tag) IS NOT NULL
   OR coalesce(s.user_id, s.page_from, s.page_to) IS NOT NULL
   OR coalesce(s.created_from, s.created_to) IS NOT NULL
