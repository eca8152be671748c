-- Raw links and distinct non-null sources per target namespace, with the local namespace name.
WITH ns AS (
  SELECT CAST(je.key AS INTEGER) AS ns, (SELECT json_extract_string(x.value, '$') FROM json_each(je.value) AS x WHERE x.key = '*') AS name
  FROM (SELECT body FROM siteinfo ORDER BY fetched_at DESC LIMIT 1) s,
       json_each(s.body, '$.query.namespaces') AS je
)
SELECT p.pl_namespace AS ns, ns.name, CAST(count(*) AS BIGINT) AS links,
       CAST(count(DISTINCT p.pl_from) AS BIGINT) AS sources
FROM pagelinks p LEFT JOIN ns ON p.pl_namespace = ns.ns
GROUP BY p.pl_namespace, ns.name
