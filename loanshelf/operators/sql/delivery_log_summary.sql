-- Outcomes per cycle and kind; a message counts as undelivered when no attempt succeeded.
WITH attempts AS (
    SELECT *, CASE kind WHEN 'notify' THEN 202 ELSE 200 END AS success FROM delivery_results
)
SELECT a.cycle, a.kind,
       count(*) FILTER (WHERE http_status = success) AS sent,
       count(*) FILTER (WHERE http_status <> success) AS failed,
       count(*) FILTER (WHERE http_status IS NULL AND sent_at IS NOT NULL) AS error,
       count(*) FILTER (WHERE http_status IS NULL AND sent_at IS NULL) AS skipped,
       count(DISTINCT biblionumber) AS messages,
       count(DISTINCT biblionumber) - count(DISTINCT CASE WHEN http_status = success THEN biblionumber END) AS undelivered
FROM attempts a GROUP BY a.cycle, a.kind
