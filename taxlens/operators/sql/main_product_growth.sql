-- uses: cur_lines, prof
WITH y AS (
    SELECT p.ent_tax_id,
           CAST(SUM(CASE WHEN l.receipt_date >= DATE '2018-10-01' AND l.receipt_date < DATE '2019-10-01' THEN l.amount END) AS DECIMAL(28,2)) AS y1,
           CAST(SUM(CASE WHEN l.receipt_date >= DATE '2017-10-01' AND l.receipt_date < DATE '2018-10-01' THEN l.amount END) AS DECIMAL(28,2)) AS y0
    FROM prof p
    LEFT JOIN cur_lines l ON l.ent_tax_id = p.ent_tax_id AND left(l.tax_code, 7) = left(p.pro_tax_cd, 7)
        AND l.receipt_flg IN ('0', '1')
    GROUP BY 1
)
SELECT ent_tax_id, y1, y0, CASE WHEN y0 IS NOT NULL AND y0 <> 0 THEN round(CAST(y1 - y0 AS DOUBLE) / CAST(y0 AS DOUBLE), 4) END AS growth
FROM y
