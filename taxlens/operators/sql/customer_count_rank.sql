-- uses: prof, monthly_sum
WITH s AS (
    SELECT ent_tax_id, count(DISTINCT buy_ent_nm) AS v FROM monthly_sum
    WHERE receipt_mon >= '2018-10' AND receipt_mon < '2019-10' GROUP BY 1
),
t AS (SELECT p.ent_tax_id, p.indu_cd, p.indu_ent_cnt, COALESCE(s.v, 0) AS v FROM prof p LEFT JOIN s ON s.ent_tax_id = p.ent_tax_id),
g AS (
    SELECT a.*,
           CASE WHEN a.v > 0 THEN (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v > 0 AND b.v > a.v)
                ELSE (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v > 0) END AS g,
           (SELECT count(*) FROM t b WHERE b.indu_cd = a.indu_cd AND b.v > 0) AS n
    FROM t a
)
SELECT ent_tax_id, CAST(v AS BIGINT) AS customers_y1,
       CASE WHEN n > 0 THEN ((20000 * (g + 1) + n) // (2 * n)) / 10000.0 END AS pct,
       CASE WHEN n > 0 THEN CAST((2 * indu_ent_cnt * (g + 1) + n) // (2 * n) AS BIGINT) END AS rank
FROM g
