SELECT DISTINCT update_id, uri, page,
       format('{}-{}-3{}-{}{}-{}', d[1:8], d[9:12], d[14:16],
           translate(d[17], '0123456789abcdef', '89ab89ab89ab89ab'), d[18:20], d[21:32]) AS id
FROM (SELECT *, md5(uri || '-' || page) AS d FROM page_updates)
