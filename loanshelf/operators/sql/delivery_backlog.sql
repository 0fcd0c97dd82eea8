-- Messages that no later one replaces and that never arrived, with their last result.
WITH attempts AS (
    SELECT *, CASE WHEN http_status = (CASE WHEN kind = 'notify' THEN 202 ELSE 200 END) THEN 'sent'
                   WHEN http_status IS NOT NULL THEN 'failed'
                   WHEN sent_at IS NOT NULL THEN 'error' ELSE 'skipped' END AS outcome
    FROM delivery_results
)
SELECT kind, biblionumber, cycle,
       (SELECT count(*) FROM attempts b WHERE (b.kind, b.biblionumber, b.cycle) = (a.kind, a.biblionumber, a.cycle) AND b.outcome <> 'skipped') AS attempts,
       outcome AS last_outcome, http_status AS last_status
FROM attempts a
WHERE NOT EXISTS (SELECT 1 FROM attempts b WHERE b.kind = a.kind AND b.biblionumber = a.biblionumber
                  AND (b.cycle > a.cycle OR b.cycle = a.cycle AND (b.delivery_id > a.delivery_id OR b.outcome = 'sent')))
