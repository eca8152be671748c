-- Distinct revision ids per full page title.
SELECT title, CAST(count(DISTINCT rev_id) AS BIGINT) AS editcount FROM revisions GROUP BY title
