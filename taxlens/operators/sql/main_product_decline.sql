-- uses: valid_recent, prof
WITH s AS (
    SELECT p.ent_tax_id,
           CAST(COALESCE(SUM(CASE WHEN v.receipt_date >= DATE '2019-07-12' THEN v.amount END), 0) AS DECIMAL(28,2)) AS cur,
           CAST(SUM(CASE WHEN v.receipt_date >= DATE '2018-07-12' AND v.receipt_date < DATE '2018-10-10' THEN v.amount END) AS DECIMAL(28,2)) AS base
    FROM prof p LEFT JOIN valid_recent v ON v.ent_tax_id = p.ent_tax_id AND left(v.tax_code, 7) = left(p.pro_tax_cd, 7)
    GROUP BY 1
),
p AS (SELECT *, CASE WHEN base IS NOT NULL AND base <> 0 THEN round(CAST((cur - base) * 100 AS DOUBLE) / CAST(base AS DOUBLE), 2) END AS pct FROM s)
SELECT ent_tax_id, cur, base, pct,
       CAST(CASE WHEN pct IS NULL THEN 0 WHEN pct < -50 THEN 3 WHEN pct < -30 THEN 2 WHEN pct < -20 THEN 1 ELSE 0 END AS INTEGER) AS grade,
       pct IS NULL AS missing
FROM p
