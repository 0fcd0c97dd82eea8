-- Distinct loans per title and calendar month of issue.
SELECT c.biblionumber, CAST(date_trunc('month', l.issuedate) AS DATE) AS month,
       count(DISTINCT l.issue_id) AS checkouts
FROM (SELECT issue_id, itemnumber, issuedate FROM issues
      UNION ALL
      SELECT issue_id, itemnumber, issuedate FROM old_issues) l
JOIN copies c ON c.itemnumber = l.itemnumber
WHERE l.issuedate IS NOT NULL
GROUP BY c.biblionumber, CAST(date_trunc('month', l.issuedate) AS DATE)
