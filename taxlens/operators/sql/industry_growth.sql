-- uses: monthly_sum, prof
WITH per_indu AS (
    SELECT p.indu_cd,
           CAST(SUM(CASE WHEN m.receipt_mon >= '2018-10' AND m.receipt_mon < '2019-10' THEN m.amount END) AS DECIMAL(28,2)) AS s1,
           CAST(SUM(CASE WHEN m.receipt_mon >= '2017-10' AND m.receipt_mon < '2018-10' THEN m.amount END) AS DECIMAL(28,2)) AS s0,
           count(DISTINCT CASE WHEN m.receipt_mon >= '2018-10' AND m.receipt_mon < '2019-10' THEN m.ent_tax_id END) AS a1,
           count(DISTINCT CASE WHEN m.receipt_mon >= '2017-10' AND m.receipt_mon < '2018-10' THEN m.ent_tax_id END) AS a0
    FROM monthly_sum m JOIN prof p ON p.ent_tax_id = m.ent_tax_id
    WHERE m.receipt_mon >= '2017-10' AND m.receipt_mon < '2019-10'
    GROUP BY 1
)
SELECT p.ent_tax_id, p.indu_cd, i.s1 AS indu_sales_y1,
       CASE WHEN i.a0 > 0 AND i.a1 > 0 AND i.s0 IS NOT NULL AND i.s0 <> 0
            THEN round((CAST(i.s1 AS DOUBLE) / i.a1 - CAST(i.s0 AS DOUBLE) / i.a0) / (CAST(i.s0 AS DOUBLE) / i.a0), 4) END AS growth
FROM prof p LEFT JOIN per_indu i ON i.indu_cd = p.indu_cd
