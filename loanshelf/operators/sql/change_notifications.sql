-- One message per new or updated title in the cycle of 2026-12-01.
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
),
cur AS (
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
),
stored AS (
    SELECT CAST(json_extract(doc, '$.Biblionumber') AS BIGINT) AS biblionumber,
           coalesce(CAST(json_extract(doc, '$.ItemsTotal') AS BIGINT), 0) AS items_total,
           coalesce(CAST(json_extract(doc, '$.Checkouts1m') AS BIGINT), 0) AS checkouts_1m,
           coalesce(CAST(json_extract(doc, '$.Checkouts6m') AS BIGINT), 0) AS checkouts_6m,
           CASE WHEN len(CAST(json_extract(doc, '$.Branches') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Branches') AS VARCHAR[]) END AS branches,
           CASE WHEN len(CAST(json_extract(doc, '$.Availability') AS VARCHAR[])) > 0
                THEN CAST(json_extract(doc, '$.Availability') AS VARCHAR[]) END AS availability,
           timezone('UTC', CAST(regexp_replace(json_extract_string(doc, '$.Updated'), '(\.[0-9]{6})[0-9]+', '\1') AS TIMESTAMPTZ)) AS updated
    FROM stored_records
),
diff AS (
    SELECT coalesce(c.biblionumber, s.biblionumber) AS biblionumber,
           CASE WHEN s.biblionumber IS NULL THEN 'new'
                WHEN c.biblionumber IS NULL THEN 'deleted'
                WHEN s.items_total = c.items_total AND s.checkouts_1m = c.checkouts_1m
                     AND s.checkouts_6m = c.checkouts_6m
                     AND coalesce(s.branches, []::VARCHAR[]) = coalesce(c.branches, []::VARCHAR[])
                     AND coalesce(s.availability, []::VARCHAR[]) = coalesce(c.availability, []::VARCHAR[])
                THEN 'unchanged' ELSE 'updated' END AS change_type,
           s.items_total AS s_items_total, s.checkouts_1m AS s_checkouts_1m, s.checkouts_6m AS s_checkouts_6m,
           s.branches AS s_branches, s.availability AS s_availability, s.updated AS s_updated,
           c.items_total AS c_items_total, c.checkouts_1m AS c_checkouts_1m, c.checkouts_6m AS c_checkouts_6m,
           c.branches AS c_branches, c.availability AS c_availability
    FROM stored s FULL OUTER JOIN cur c ON s.biblionumber = c.biblionumber
),
changes AS (
    SELECT biblionumber,
           CASE WHEN change_type = 'deleted' THEN s_items_total ELSE c_items_total END AS items_total,
           CASE WHEN change_type = 'deleted' THEN s_checkouts_1m ELSE c_checkouts_1m END AS checkouts_1m,
           CASE WHEN change_type = 'deleted' THEN s_checkouts_6m ELSE c_checkouts_6m END AS checkouts_6m,
           CASE WHEN change_type = 'deleted' THEN s_branches ELSE c_branches END AS branches,
           CASE WHEN change_type = 'deleted' THEN s_availability ELSE c_availability END AS availability,
           CASE WHEN change_type IN ('new', 'updated') THEN TIMESTAMP '2026-12-01 00:00:00'
                ELSE s_updated END AS updated,
           change_type
    FROM diff
)
SELECT CAST(biblionumber AS VARCHAR) AS recordId,
       coalesce(array_to_string(branches, ','), '') AS homeBranches,
       coalesce(array_to_string(availability, ','), '') AS availableBranches,
       CAST(items_total AS VARCHAR) AS numItems
FROM changes WHERE change_type IN ('new', 'updated')
