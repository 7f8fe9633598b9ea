-- uses: prof, valid_pur
WITH s AS (
    SELECT ent_tax_id, count(DISTINCT sale_ent_id) AS v FROM valid_pur
    WHERE deduct_period >= '2018-10' AND deduct_period < '2019-10' GROUP BY 1
),
t AS (SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt, COALESCE(s.v, 0) AS v FROM prof p LEFT JOIN s ON s.ent_tax_id = p.ent_tax_id),
g AS (
    SELECT a.*,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v >= 1 AND b.v > a.v) AS g,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v >= 1) AS n
    FROM t a
)
SELECT ent_tax_id, CAST(v AS BIGINT) AS suppliers_y1,
       CASE WHEN v >= 1 THEN ((20000 * (g + 1) + n) // (2 * n)) / 10000.0 ELSE 1.0 END AS pct,
       CAST(CASE WHEN v >= 1 THEN (2 * indu_ent_cnt * (g + 1) + n) // (2 * n) ELSE indu_ent_cnt END AS BIGINT) AS rank
FROM g
