-- Between two neighbouring moments at which a copy of the title left or came back, either all copies are out or not.
WITH lendable AS (SELECT itemnumber, biblionumber FROM copies WHERE notforloan = 0 AND itemlost = 0 AND deleted_on IS NULL),
loans AS (
    SELECT biblionumber, itemnumber, issuedate AS s, least(e, TIMESTAMP '2026-12-01') AS e
    FROM (SELECT itemnumber, issuedate, TIMESTAMP '2026-12-01' AS e FROM issues
          UNION SELECT itemnumber, issuedate, returndate FROM old_issues) JOIN lendable USING (itemnumber)
    WHERE issuedate < e AND issuedate < TIMESTAMP '2026-12-01'
),
sizes AS (SELECT biblionumber, count(*) AS copies FROM lendable GROUP BY ALL),
candidates AS (SELECT biblionumber, any_value(sizes.copies) AS copies FROM loans JOIN sizes USING (biblionumber)
               GROUP BY biblionumber HAVING count(DISTINCT itemnumber) = any_value(sizes.copies)),
moments AS (SELECT biblionumber, s AS t FROM loans SEMI JOIN candidates USING (biblionumber) UNION SELECT biblionumber, e FROM loans SEMI JOIN candidates USING (biblionumber)),
gaps AS (SELECT biblionumber, t, lead(t) OVER (PARTITION BY biblionumber ORDER BY t) AS u FROM moments),
full_gaps AS (
    SELECT g.biblionumber, g.t, g.u, any_value(c.copies) AS copies
    FROM gaps g JOIN candidates c USING (biblionumber) JOIN loans l ON l.biblionumber = g.biblionumber AND l.s <= g.t AND l.e >= g.u
    GROUP BY ALL HAVING count(DISTINCT l.itemnumber) = any_value(c.copies)
),
marked AS (SELECT *, CASE WHEN lag(u) OVER w = t THEN 0 ELSE 1 END AS fresh FROM full_gaps WINDOW w AS (PARTITION BY biblionumber ORDER BY t)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY biblionumber ORDER BY t) AS period FROM marked)
SELECT biblionumber, min(t) AS out_from, max(u) AS out_until, any_value(copies) AS copies FROM numbered GROUP BY biblionumber, period
