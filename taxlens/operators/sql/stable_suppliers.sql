-- uses: valid_pur
WITH y1 AS (
    SELECT * FROM valid_pur WHERE deduct_period >= '2018-10' AND deduct_period < '2019-10'
),
rows AS (SELECT ent_tax_id, sale_ent_id, amount, floor(month(receipt_date) / 3) AS bucket FROM y1 WHERE sale_ent_id IS NOT NULL),
per AS (SELECT ent_tax_id, sale_ent_id, SUM(amount) AS amt, count(DISTINCT bucket) AS nb FROM rows GROUP BY 1, 2),
top AS (
    SELECT * FROM (SELECT per.*, row_number() OVER (PARTITION BY ent_tax_id ORDER BY amt DESC, sale_ent_id) AS rn FROM per) q
    WHERE rn <= 10
),
b AS (SELECT ent_tax_id, count(DISTINCT bucket) AS buckets FROM rows GROUP BY 1)
SELECT e.ent_tax_id,
       CAST(COALESCE((SELECT count(*) FROM top WHERE top.ent_tax_id = e.ent_tax_id), 0) AS BIGINT) AS top_cnt,
       CAST(COALESCE(b.buckets, 0) AS BIGINT) AS buckets,
       CAST(COALESCE((SELECT count(*) FROM top WHERE top.ent_tax_id = e.ent_tax_id AND top.nb = b.buckets), 0) AS BIGINT) AS stable_cnt
FROM (SELECT DISTINCT ent_tax_id FROM y1) e LEFT JOIN b ON b.ent_tax_id = e.ent_tax_id
