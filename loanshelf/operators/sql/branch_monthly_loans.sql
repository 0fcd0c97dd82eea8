-- Distinct loans per issuing branch and calendar month.
SELECT branchcode AS branch, CAST(date_trunc('month', issuedate) AS DATE) AS month,
       count(DISTINCT issue_id) AS loans
FROM (SELECT branchcode, issuedate, issue_id FROM issues
      UNION ALL
      SELECT branchcode, issuedate, issue_id FROM old_issues)
WHERE issuedate IS NOT NULL
GROUP BY branchcode, CAST(date_trunc('month', issuedate) AS DATE)
