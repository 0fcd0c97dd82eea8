-- Loan rows issued after 2026-11-01 00:00:00 (one month before the cycle time).
SELECT 'issues' AS source, issue_id, itemnumber, issuedate FROM issues
WHERE issuedate > TIMESTAMP '2026-11-01 00:00:00'
UNION ALL
SELECT 'old_issues', issue_id, itemnumber, issuedate FROM old_issues
WHERE issuedate > TIMESTAMP '2026-11-01 00:00:00'
