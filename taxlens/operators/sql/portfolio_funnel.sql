-- uses: cur_lines, clean_fil
WITH e AS (
    SELECT ent_tax_id,
           bool_or(receipt_date >= DATE '2018-10-01' AND receipt_date < DATE '2019-10-01') AS s2,
           count(DISTINCT CASE WHEN receipt_date >= DATE '2017-10-01' AND receipt_date < DATE '2019-10-01' THEN strftime(receipt_date, '%Y-%m') END) AS m2,
           count(DISTINCT CASE WHEN receipt_date >= DATE '2018-10-01' AND receipt_date < DATE '2019-10-01' THEN strftime(receipt_date, '%Y-%m') END) AS m1,
           SUM(CASE WHEN receipt_date >= DATE '2018-10-01' AND receipt_date < DATE '2019-10-01' THEN amount END) AS a1,
           SUM(CASE WHEN receipt_date >= DATE '2017-10-01' AND receipt_date < DATE '2018-10-01' THEN amount END) AS a0
    FROM cur_lines GROUP BY 1
),
f AS (SELECT DISTINCT ent_tax_id FROM clean_fil),
u AS (
    SELECT COALESCE(e.ent_tax_id, f.ent_tax_id) AS ent_tax_id,
           e.ent_tax_id IS NOT NULL AS s1, COALESCE(e.s2, false) AS s2, COALESCE(e.m2 >= 20, false) AS s3,
           COALESCE(e.m1 >= 10, false) AS s4, f.ent_tax_id IS NOT NULL AS s5,
           COALESCE(e.a1 > e.a0, false) AS rising,
           COALESCE(e.a0 <> 0 AND CAST(e.a1 - e.a0 AS DOUBLE) / CAST(e.a0 AS DOUBLE) > 0.087, false) AS grows
    FROM e FULL OUTER JOIN f ON f.ent_tax_id = e.ent_tax_id
)
SELECT * FROM (
    SELECT 1 AS stage, count(*) FILTER (WHERE s1) AS enterprises FROM u UNION ALL
    SELECT 2, count(*) FILTER (WHERE s2) FROM u UNION ALL
    SELECT 3, count(*) FILTER (WHERE s3) FROM u UNION ALL
    SELECT 4, count(*) FILTER (WHERE s4) FROM u UNION ALL
    SELECT 5, count(*) FILTER (WHERE s5) FROM u UNION ALL
    SELECT 6, count(*) FILTER (WHERE s1 AND s5) FROM u UNION ALL
    SELECT 7, count(*) FILTER (WHERE s3 AND s5) FROM u UNION ALL
    SELECT 8, count(*) FILTER (WHERE s3 AND s5 AND rising) FROM u UNION ALL
    SELECT 9, count(*) FILTER (WHERE s3 AND s5 AND grows) FROM u
)
