-- uses: monthly_sum
WITH rows AS (
    SELECT ent_tax_id, buy_ent_nm, amount,
           CASE WHEN receipt_mon >= '2018-10' THEN 'Y1' ELSE 'Y0' END AS yr
    FROM monthly_sum WHERE receipt_mon >= '2017-10' AND receipt_mon < '2019-10' AND buy_ent_nm IS NOT NULL
),
per AS (SELECT ent_tax_id, yr, buy_ent_nm, SUM(amount) AS amt FROM rows GROUP BY 1, 2, 3),
top AS (
    SELECT * FROM (SELECT per.*, row_number() OVER (PARTITION BY ent_tax_id, yr ORDER BY amt DESC, buy_ent_nm) AS rn FROM per) q
    WHERE rn <= 10
),
e AS (SELECT DISTINCT ent_tax_id FROM monthly_sum WHERE receipt_mon >= '2017-10' AND receipt_mon < '2019-10')
SELECT e.ent_tax_id,
       CAST((SELECT count(*) FROM top a JOIN top b ON a.ent_tax_id = b.ent_tax_id AND a.buy_ent_nm = b.buy_ent_nm
             WHERE a.ent_tax_id = e.ent_tax_id AND a.yr = 'Y1' AND b.yr = 'Y0') AS BIGINT) AS stable_cnt,
       CAST((SELECT count(*) FROM top WHERE top.ent_tax_id = e.ent_tax_id AND yr = 'Y1')
            + 100 * (SELECT count(*) FROM top WHERE top.ent_tax_id = e.ent_tax_id AND yr = 'Y0') AS BIGINT) AS display
FROM e
