-- Sorted distinct home branches of the held copies of each title.
SELECT biblionumber, list_sort(list_distinct(list(homebranch))) AS branches
FROM copies
WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
GROUP BY biblionumber
