WITH patterns (pattern, expression) AS (
    VALUES ('gs://ocr-a.example/**', 'gs://ocr-a\.example/.*'),
           ('gs://ocr-a.example/2024-07-0?/*.json',
            'gs://ocr-a\.example/2024-07-0[^/]/[^/]*\.json'),
           ('gs://ocr-b.example/**.json', 'gs://ocr-b\.example/.*\.json')
)
SELECT pattern, path, strlen(payload) AS size_bytes, modified_at
FROM patterns
JOIN ocr_files ON regexp_full_match(path, expression, 's')
