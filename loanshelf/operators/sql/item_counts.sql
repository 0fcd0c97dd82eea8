-- Copies per title, whatever their status.
SELECT biblionumber, count(*) AS items_total FROM copies GROUP BY biblionumber
