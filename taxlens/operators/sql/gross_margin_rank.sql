-- uses: prof, sales_y1
WITH cost AS (
    SELECT ent_tax_id, SUM(amount) AS c FROM input_tax_items
    WHERE item_no = '12' AND end_date >= DATE '2018-10-01' AND end_date < DATE '2019-10-01' GROUP BY 1
),
t AS (
    SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt,
           CASE WHEN s.v IS NULL OR s.v = 0 THEN NULL
                WHEN COALESCE(c.c, 0) = 0 THEN 0.0
                ELSE CAST(s.v - c.c AS DOUBLE) / CAST(s.v AS DOUBLE) END AS m
    FROM prof p LEFT JOIN sales_y1 s ON s.ent_tax_id = p.ent_tax_id LEFT JOIN cost c ON c.ent_tax_id = p.ent_tax_id
),
g AS (
    SELECT a.*,
           (SELECT count(*) FROM t x WHERE x.indu_cd = a.indu_cd AND x.m IS NOT NULL AND x.m <> 0 AND x.m > a.m) AS g,
           (SELECT count(*) FROM t x WHERE x.indu_cd = a.indu_cd AND x.m IS NOT NULL AND x.m <> 0) AS nz,
           (SELECT count(*) FROM t x WHERE x.indu_cd = a.indu_cd AND x.m > 0) AS np
    FROM t a
)
SELECT ent_tax_id, m AS margin,
       CASE WHEN m IS NOT NULL THEN CASE WHEN m = 0 THEN 1.0 WHEN nz > 0 THEN ((20000 * (g + 1) + nz) // (2 * nz)) / 10000.0 END END AS pct,
       CASE WHEN m IS NOT NULL AND np > 0 THEN CAST((2 * indu_ent_cnt * (g + 1) + np) // (2 * np) AS BIGINT) END AS rank
FROM g
