-- Loan rows with each data problem, per loan table, at cycle time 2026-12-01 00:00:00.
WITH loans AS (
    SELECT 'issues' AS source, 'old_issues' AS other, issue_id, itemnumber, issuedate FROM issues
    UNION ALL
    SELECT 'old_issues', 'issues', issue_id, itemnumber, issuedate FROM old_issues
),
flags AS (
    SELECT l.source,
           l.itemnumber IS NULL AS null_item,
           l.itemnumber IS NOT NULL AND NOT EXISTS (SELECT 1 FROM copies c WHERE c.itemnumber = l.itemnumber) AS unknown_item,
           l.issuedate IS NULL AS null_issuedate,
           coalesce(l.issuedate > TIMESTAMP '2026-12-01 00:00:00', false) AS future_issuedate,
           EXISTS (SELECT 1 FROM loans o WHERE o.source = l.other AND o.issue_id = l.issue_id) AS in_both,
           (SELECT count(*) FROM loans s WHERE s.source = l.source AND s.issue_id = l.issue_id) > 1 AS repeated_id
    FROM loans l
),
sources AS (SELECT 'issues' AS source UNION ALL SELECT 'old_issues'),
problems AS (
    SELECT 'null_item' AS problem UNION ALL SELECT 'unknown_item' UNION ALL SELECT 'null_issuedate'
    UNION ALL SELECT 'future_issuedate' UNION ALL SELECT 'in_both' UNION ALL SELECT 'repeated_id'
),
counted AS (
    SELECT source,
           count(*) FILTER (WHERE null_item) AS null_item,
           count(*) FILTER (WHERE unknown_item) AS unknown_item,
           count(*) FILTER (WHERE null_issuedate) AS null_issuedate,
           count(*) FILTER (WHERE future_issuedate) AS future_issuedate,
           count(*) FILTER (WHERE in_both) AS in_both,
           count(*) FILTER (WHERE repeated_id) AS repeated_id
    FROM flags GROUP BY source
)
SELECT s.source, p.problem,
       CAST(coalesce(CASE p.problem
           WHEN 'null_item' THEN c.null_item WHEN 'unknown_item' THEN c.unknown_item
           WHEN 'null_issuedate' THEN c.null_issuedate WHEN 'future_issuedate' THEN c.future_issuedate
           WHEN 'in_both' THEN c.in_both ELSE c.repeated_id END, 0) AS BIGINT) AS row_count
FROM sources s CROSS JOIN problems p LEFT JOIN counted c ON c.source = s.source
