-- Sorted distinct home branches of the copies that can be borrowed now.
SELECT c.biblionumber, list_sort(list_distinct(list(c.homebranch))) AS availability
FROM copies c
WHERE c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
  AND c.itemlost = 0 AND c.deleted_on IS NULL
  AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
  AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
  AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
GROUP BY c.biblionumber
