-- Monthly (UTC) edits, editors, anonymous and minor edits per namespace, each revision once.
WITH r AS (SELECT DISTINCT rev_id, ns, rev_ts, user_id, user_text, minor FROM revisions)
SELECT CAST(date_trunc('month', timezone('UTC', rev_ts)) AS DATE) AS month, ns,
       CAST(count(*) AS BIGINT) AS edits,
       CAST(count(DISTINCT user_text) AS BIGINT) AS editors,
       CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS anon_edits,
       CAST(count(*) FILTER (WHERE minor) AS BIGINT) AS minor_edits
FROM r GROUP BY 1, 2
