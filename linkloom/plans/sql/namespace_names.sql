-- Namespace id and local name from the latest site info.
SELECT CAST(je.key AS INTEGER) AS ns, (SELECT json_extract_string(x.value, '$') FROM json_each(je.value) AS x WHERE x.key = '*') AS name
FROM (SELECT body FROM siteinfo ORDER BY fetched_at DESC LIMIT 1) s,
     json_each(s.body, '$.query.namespaces') AS je
