SELECT id, CAST(generate_subscripts(language, 1) - 1 AS INTEGER) AS pos,
       unnest(language, recursive := true)
FROM indexed_pages
