-- Titles available at a branch that is not among their home branches.
WITH held AS (
    SELECT biblionumber, list(homebranch) AS branches
    FROM copies
    WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
    GROUP BY biblionumber
),
avail AS (
    SELECT c.biblionumber, list(c.homebranch) AS availability
    FROM copies c
    WHERE c.onloan IS NULL AND c.homebranch = c.holdingbranch AND c.notforloan = 0
      AND c.itemlost = 0 AND c.deleted_on IS NULL
      AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
      AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
      AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
    GROUP BY c.biblionumber
),
extra AS (
    SELECT a.biblionumber,
           list_sort(list_distinct(list_filter(a.availability,
               lambda x: NOT list_contains(coalesce(h.branches, []), x)))) AS extra
    FROM avail a LEFT JOIN held h ON h.biblionumber = a.biblionumber
)
SELECT biblionumber, extra FROM extra WHERE len(extra) > 0
