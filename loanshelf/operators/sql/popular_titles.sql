-- The 100 titles with the most six-month checkouts at 2026-12-01 00:00:00.
WITH pairs AS (
    SELECT DISTINCT l.issue_id, c.biblionumber, l.issuedate
    FROM (SELECT issue_id, itemnumber, issuedate FROM issues
          UNION ALL SELECT issue_id, itemnumber, issuedate FROM old_issues) l
    JOIN copies c ON c.itemnumber = l.itemnumber
    WHERE l.issuedate > TIMESTAMP '2026-06-01 00:00:00'
),
k AS (
    SELECT biblionumber,
           count(DISTINCT issue_id) FILTER (WHERE issuedate > TIMESTAMP '2026-11-01 00:00:00') AS c1,
           count(DISTINCT issue_id) AS c6
    FROM pairs GROUP BY biblionumber
),
rec AS (
    SELECT t.biblionumber, CAST(coalesce(k.c6, 0) AS BIGINT) AS checkouts_6m,
           CAST(coalesce(k.c1, 0) AS BIGINT) AS checkouts_1m, CAST(t.n AS BIGINT) AS items_total
    FROM (SELECT biblionumber, count(*) AS n FROM copies GROUP BY biblionumber) t
    LEFT JOIN k ON k.biblionumber = t.biblionumber
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY checkouts_6m DESC, checkouts_1m DESC, biblionumber) AS INTEGER) AS rank, *
    FROM rec
)
SELECT rank, biblionumber, checkouts_6m, checkouts_1m, items_total FROM ranked WHERE rank <= 100
