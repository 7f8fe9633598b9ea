-- uses: monthly_sum
WITH y AS (
    SELECT ent_tax_id,
           CAST(SUM(CASE WHEN receipt_mon >= '2018-10' THEN amount END) AS DECIMAL(28,2)) AS y1,
           CAST(SUM(CASE WHEN receipt_mon < '2018-10' THEN amount END) AS DECIMAL(28,2)) AS y0
    FROM monthly_sum WHERE receipt_mon >= '2017-10' AND receipt_mon < '2019-10' GROUP BY 1
)
SELECT ent_tax_id, y1, y0, CASE WHEN y0 IS NOT NULL AND y0 <> 0 THEN round(CAST(y1 - y0 AS DOUBLE) / CAST(y0 AS DOUBLE), 4) END AS growth
FROM y
