-- Copies whose title has a biblioitems row that is not soft-deleted.
SELECT c.* FROM copies c
WHERE EXISTS (SELECT 1 FROM biblioitems b WHERE b.biblionumber = c.biblionumber AND b.deleted_on IS NULL)
