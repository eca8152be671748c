-- The hundred namespace-0 pages with the most edits, each revision once.
WITH r AS (SELECT DISTINCT rev_id, page_id, title, rev_ts, user_text FROM revisions WHERE ns = 0),
     p AS (SELECT page_id, count(*) AS edits, count(DISTINCT user_text) AS editors,
                  max(rev_ts) AS last_edit, arg_max(title, (rev_ts, rev_id)) AS title
           FROM r GROUP BY page_id)
SELECT CAST(row_number() OVER (ORDER BY edits DESC, page_id) AS INTEGER) AS pos, page_id, title,
       CAST(edits AS BIGINT) AS edits, CAST(editors AS BIGINT) AS editors, last_edit
FROM p ORDER BY edits DESC, page_id LIMIT 100
