-- (title, branch) pairs on only one of two lists: by the copy's own loan date, and by the current loans.
WITH lendable AS (
    SELECT c.biblionumber, c.homebranch AS branch, c.onloan IS NULL AS listed,
           NOT EXISTS (SELECT 1 FROM issues i WHERE i.itemnumber = c.itemnumber) AS free
    FROM copies c
    WHERE c.homebranch = c.holdingbranch AND c.notforloan = 0 AND c.itemlost = 0 AND c.deleted_on IS NULL
      AND EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
      AND NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
      AND NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
), codes AS (SELECT biblionumber, branch, bool_or(listed) AS listed, bool_or(free) AS free FROM lendable GROUP BY ALL)
SELECT biblionumber, list(branch ORDER BY branch) FILTER (WHERE listed) AS wrongly_listed,
       list(branch ORDER BY branch) FILTER (WHERE free) AS wrongly_missing
FROM codes WHERE listed <> free GROUP BY biblionumber
