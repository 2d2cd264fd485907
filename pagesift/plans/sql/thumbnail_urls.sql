SELECT id,
       [regexp_replace(uri, '.*/', 'gs://thumbs.example/', 's')
            || '/' || size || '/' || page || '.png'
        FOR size IN [100, 300, 600]] AS thumbnails
FROM indexed_pages
