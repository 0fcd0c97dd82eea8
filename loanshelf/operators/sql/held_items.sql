-- Copies that count towards a title's home branches.
SELECT * FROM copies
WHERE itemlost = 0 AND damaged = 0 AND notforloan <> 1 AND deleted_on IS NULL AND homebranch IS NOT NULL
