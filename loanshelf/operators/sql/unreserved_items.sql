-- Copies that no hold names.
SELECT c.* FROM copies c
WHERE NOT EXISTS (SELECT 1 FROM reserves r WHERE r.itemnumber = c.itemnumber)
