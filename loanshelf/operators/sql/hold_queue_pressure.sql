-- Pending holds per title against the copies that can be borrowed now.
WITH pending AS (
    SELECT biblionumber, count(*) AS pending_holds FROM reserves WHERE found IS NULL GROUP BY biblionumber
),
available AS (
    SELECT c.biblionumber, count(*) AS n
    FROM copies c
    WHERE c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
      AND c.itemlost = 0 AND c.deleted_on IS NULL
      AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
      AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
      AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
    GROUP BY c.biblionumber
)
SELECT p.biblionumber, p.pending_holds, CAST(coalesce(a.n, 0) AS BIGINT) AS available_copies,
       CASE WHEN coalesce(a.n, 0) > 0 THEN p.pending_holds / a.n END AS holds_per_copy
FROM pending p LEFT JOIN available a ON a.biblionumber = p.biblionumber
