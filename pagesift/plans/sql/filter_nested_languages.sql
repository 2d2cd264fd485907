SELECT search_id, id, max(confidence) AS confidence
FROM saved_searches
JOIN (SELECT id, unnest(language, recursive := true) FROM indexed_pages)
  ON (language_code IS NULL OR code = language_code)
 AND (min_confidence IS NULL OR confidence >= min_confidence)
WHERE language_code IS NOT NULL OR min_confidence IS NOT NULL
GROUP BY search_id, id
