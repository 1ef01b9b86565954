-- The zones that tip better than the average zone. The window saves a second scan.
SELECT *
FROM (SELECT *, avg(tip_pct) OVER () AS overall_avg FROM zone_tips)
WHERE tip_pct > overall_avg
ORDER BY tip_pct DESC, pulocationid
LIMIT :top
