-- Distinct loans per title issued after 2026-11-01 00:00:00.
SELECT c.biblionumber, count(DISTINCT l.issue_id) AS checkouts_1m
FROM (SELECT issue_id, itemnumber, issuedate FROM issues
      UNION ALL
      SELECT issue_id, itemnumber, issuedate FROM old_issues) l
JOIN copies c ON c.itemnumber = l.itemnumber
WHERE l.issuedate > TIMESTAMP '2026-11-01 00:00:00'
GROUP BY c.biblionumber
