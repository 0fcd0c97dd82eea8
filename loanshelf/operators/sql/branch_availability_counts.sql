-- Per branch code: titles owning copies there, titles with one on the shelf there.
WITH held AS (
    SELECT biblionumber, list_distinct(list(homebranch)) AS branches
    FROM copies
    WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
    GROUP BY biblionumber
),
avail AS (
    SELECT c.biblionumber, list_distinct(list(c.homebranch)) AS availability
    FROM copies c
    WHERE c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
      AND c.itemlost = 0 AND c.deleted_on IS NULL
      AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
      AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
      AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
    GROUP BY c.biblionumber
),
codes AS (
    SELECT unnest(branches) AS branch, 1 AS own, 0 AS av FROM held
    UNION ALL
    SELECT unnest(availability), 0, 1 FROM avail
)
SELECT branch, CAST(sum(own) AS BIGINT) AS titles_owning, CAST(sum(av) AS BIGINT) AS titles_available
FROM codes GROUP BY branch
