-- Distinct (loan, title) pairs issued after 2026-06-01 00:00:00.
SELECT DISTINCT l.issue_id, c.biblionumber
FROM (SELECT issue_id, itemnumber, issuedate FROM issues
      UNION ALL
      SELECT issue_id, itemnumber, issuedate FROM old_issues) l
JOIN copies c ON c.itemnumber = l.itemnumber
WHERE l.issuedate > TIMESTAMP '2026-06-01 00:00:00'
