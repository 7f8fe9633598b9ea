-- uses: prof, vat_years
WITH t AS (
    SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt, v.y1 AS v, v.has_y1 IS NOT NULL AS peer
    FROM prof p LEFT JOIN (SELECT * FROM vat_years WHERE has_y1 = 1) v ON v.ent_tax_id = p.ent_tax_id
),
g AS (
    SELECT a.*,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.peer AND b.v > a.v) AS g,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.peer) AS n
    FROM t a
)
SELECT ent_tax_id, v AS vat_y1,
       CASE WHEN v = 0 THEN 1.0 WHEN n > 0 THEN ((20000 * (g + 1) + n) // (2 * n)) / 10000.0 END AS pct,
       CASE WHEN n > 0 THEN CAST((2 * indu_ent_cnt * (g + 1) + n) // (2 * n) AS BIGINT) END AS rank
FROM g
