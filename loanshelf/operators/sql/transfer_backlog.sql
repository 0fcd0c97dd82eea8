-- Open transfers per branch pair, with their mean age in days at 2026-12-01 00:00:00.
SELECT frombranch, tobranch, count(*) AS open_transfers, min(datesent) AS oldest_sent,
       round(avg(date_diff('second', datesent, TIMESTAMP '2026-12-01 00:00:00') / 86400.0), 6) AS mean_age_days
FROM branchtransfers WHERE datearrived IS NULL
GROUP BY frombranch, tobranch
