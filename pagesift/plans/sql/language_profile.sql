WITH entries AS (
    SELECT id, uri, generate_subscripts(language, 1) AS pos, unnest(language, recursive := true)
    FROM indexed_pages
), coded AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY confidence DESC NULLS LAST, pos) AS place
    FROM entries
    WHERE code IS NOT NULL
)
SELECT code, count(DISTINCT id) AS n_pages, count(DISTINCT uri) AS n_documents,
       count(*) FILTER (place = 1) AS n_main, avg(confidence) AS mean_confidence
FROM coded
GROUP BY code
