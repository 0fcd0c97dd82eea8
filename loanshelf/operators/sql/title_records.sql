-- One record per title at the default cycle time 2026-12-01 00:00:00.
WITH loans AS (
    SELECT issue_id, itemnumber, issuedate FROM issues
    UNION ALL
    SELECT issue_id, itemnumber, issuedate FROM old_issues
),
pairs AS (
    SELECT DISTINCT l.issue_id, c.biblionumber, l.issuedate
    FROM loans l JOIN copies c ON c.itemnumber = l.itemnumber
    WHERE l.issuedate > TIMESTAMP '2026-06-01 00:00:00'
),
checkouts AS (
    SELECT biblionumber,
           count(DISTINCT issue_id) FILTER (WHERE issuedate > TIMESTAMP '2026-11-01 00:00:00') AS c1,
           count(DISTINCT issue_id) AS c6
    FROM pairs GROUP BY biblionumber
),
held AS (
    SELECT biblionumber, list_sort(list_distinct(list(homebranch))) AS branches
    FROM copies
    WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
    GROUP BY biblionumber
),
avail AS (
    SELECT c.biblionumber, list_sort(list_distinct(list(c.homebranch))) AS availability
    FROM copies c
    WHERE c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
      AND c.itemlost = 0 AND c.deleted_on IS NULL
      AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
      AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
      AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
    GROUP BY c.biblionumber
)
SELECT t.biblionumber,
       CAST(t.n AS BIGINT) AS items_total,
       CAST(coalesce(k.c1, 0) AS BIGINT) AS checkouts_1m,
       CAST(coalesce(k.c6, 0) AS BIGINT) AS checkouts_6m,
       h.branches,
       a.availability
FROM (SELECT biblionumber, count(*) AS n FROM copies GROUP BY biblionumber) t
LEFT JOIN held h ON h.biblionumber = t.biblionumber
LEFT JOIN avail a ON a.biblionumber = t.biblionumber
LEFT JOIN checkouts k ON k.biblionumber = t.biblionumber
