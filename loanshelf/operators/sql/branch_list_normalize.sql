-- Home branches joined with commas, split again at every comma and sorted.
SELECT biblionumber, list_sort(string_split(string_agg(DISTINCT homebranch, ','), ',')) AS branches
FROM copies
WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
GROUP BY biblionumber
