-- Every loan row of both tables with the title of its copy.
SELECT l.source, l.issue_id, c.biblionumber, l.issuedate
FROM (SELECT 'issues' AS source, issue_id, itemnumber, issuedate FROM issues
      UNION ALL
      SELECT 'old_issues', issue_id, itemnumber, issuedate FROM old_issues) l
JOIN copies c ON c.itemnumber = l.itemnumber
