-- Per title and home branch: copies, held copies, copies available now.
WITH flagged AS (
    SELECT c.biblionumber, c.homebranch,
           coalesce(c.itemlost = 0 AND c.damaged = 0 AND c.notforloan <> 1 AND c.deleted_on IS NULL, false) AS held,
           coalesce(c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
                    AND c.itemlost = 0 AND c.deleted_on IS NULL, false)
           AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
           AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
           AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
           AS available
    FROM copies c WHERE c.homebranch IS NOT NULL
)
SELECT biblionumber, homebranch, count(*) AS copies,
       count(*) FILTER (WHERE held) AS held,
       count(*) FILTER (WHERE available) AS available
FROM flagged GROUP BY biblionumber, homebranch
