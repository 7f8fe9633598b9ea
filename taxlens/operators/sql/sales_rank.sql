-- uses: prof, sales_y1
WITH t AS (SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt, s.v FROM prof p LEFT JOIN sales_y1 s ON s.ent_tax_id = p.ent_tax_id),
g AS (
    SELECT a.ent_tax_id, a.indu_ent_cnt, a.v,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v IS NOT NULL AND b.v > a.v) AS g,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v IS NOT NULL) AS n
    FROM t a
)
SELECT ent_tax_id, v AS sales_y1,
       CASE WHEN n > 0 THEN ((20000 * (g + 1) + n) // (2 * n)) / 10000.0 END AS pct,
       CASE WHEN n > 0 THEN CAST((2 * indu_ent_cnt * (g + 1) + n) // (2 * n) AS BIGINT) END AS rank
FROM g
