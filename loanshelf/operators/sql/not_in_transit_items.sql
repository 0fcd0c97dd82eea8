-- Copies without an open transfer.
SELECT c.* FROM copies c
WHERE NOT EXISTS (SELECT 1 FROM branchtransfers t WHERE t.itemnumber = c.itemnumber AND t.datearrived IS NULL)
