-- uses: prof, sales_y1, vat_years
WITH t AS (
    SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt,
           CASE WHEN s.v IS NOT NULL AND s.v <> 0 THEN CAST(COALESCE(v.y1, 0) AS DOUBLE) / CAST(s.v AS DOUBLE) END AS b
    FROM prof p LEFT JOIN sales_y1 s ON s.ent_tax_id = p.ent_tax_id LEFT JOIN vat_years v ON v.ent_tax_id = p.ent_tax_id
),
g AS (
    SELECT a.*,
           (SELECT count(*) FROM t x WHERE x.indu_cd = a.indu_cd AND x.b IS NOT NULL AND x.b > a.b) AS g,
           (SELECT count(*) FROM t x WHERE x.indu_cd = a.indu_cd AND x.b > 0) AS n
    FROM t a
)
SELECT ent_tax_id, b AS burden,
       CASE WHEN b IS NOT NULL AND n > 0 THEN CASE WHEN b = 0 THEN 1.0 ELSE ((20000 * (g + 1) + n) // (2 * n)) / 10000.0 END END AS pct,
       CASE WHEN b IS NOT NULL AND n > 0 THEN CAST((2 * indu_ent_cnt * (g + 1) + n) // (2 * n) AS BIGINT) END AS rank
FROM g
