SELECT regexp_replace(uri, '.*/', 'gs://thumbs.example/', 's')
           || '/100/' || page || '.png' AS thumbnail,
       count(DISTINCT uri) AS n_documents, count(DISTINCT user_id) AS n_owners,
       min(uri) AS first_uri
FROM indexed_pages
GROUP BY thumbnail
HAVING n_documents > 1
