-- Every (title, branch) that owns a copy or lent one in six months, with both counts.
WITH lent AS (
    SELECT c.biblionumber, l.branchcode AS branch, count(DISTINCT l.issue_id) AS n
    FROM (SELECT issue_id, itemnumber, branchcode, issuedate FROM issues
          UNION ALL SELECT issue_id, itemnumber, branchcode, issuedate FROM old_issues) l
    JOIN copies c ON c.itemnumber = l.itemnumber
    WHERE l.issuedate > TIMESTAMP '2026-06-01 00:00:00' AND l.branchcode IS NOT NULL
    GROUP BY ALL
), owned AS (SELECT * FROM {branch_copy_counts}),
pairs AS (SELECT biblionumber, branch FROM lent UNION SELECT biblionumber, homebranch FROM owned)
SELECT p.biblionumber, p.branch, coalesce(l.n, 0) AS checkouts_6m, coalesce(o.copies, 0) AS copies, coalesce(o.available, 0) AS available
FROM pairs p
LEFT JOIN lent l ON l.biblionumber = p.biblionumber AND l.branch = p.branch
LEFT JOIN owned o ON o.biblionumber = p.biblionumber AND o.homebranch = p.branch
