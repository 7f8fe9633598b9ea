-- uses: cus_amounts, monthly_sum
WITH ranked AS (
    SELECT a.*, row_number() OVER (PARTITION BY ent_tax_id, counterparty IS NULL ORDER BY amount DESC, counterparty) AS rank_no,
           SUM(amount) OVER (PARTITION BY ent_tax_id) AS whole
    FROM cus_amounts a
),
listed AS (SELECT * FROM ranked WHERE counterparty IS NOT NULL AND rank_no <= 10 AND (ent_tax_id, counterparty) IN (
        SELECT ent_tax_id, buy_ent_nm FROM (
            SELECT ent_tax_id, yr, buy_ent_nm,
                   row_number() OVER (PARTITION BY ent_tax_id, yr ORDER BY amt DESC, buy_ent_nm) AS rn
            FROM (SELECT ent_tax_id, CASE WHEN receipt_mon >= '2018-10' THEN 'Y1' ELSE 'Y0' END AS yr, buy_ent_nm,
                         SUM(amount) AS amt
                  FROM monthly_sum WHERE receipt_mon >= '2017-10' AND receipt_mon < '2019-10' AND buy_ent_nm IS NOT NULL
                  GROUP BY 1, 2, 3) q) r
        WHERE rn <= 10 GROUP BY 1, 2 HAVING count(DISTINCT yr) = 2))
SELECT ent_tax_id, CAST(rank_no AS INTEGER) AS rank_no, counterparty,
       CAST(round(amount / 10000, 2) AS DOUBLE) AS amount_wan,
       CAST(CAST(round(amount * 100 / whole, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS share
FROM listed
UNION ALL
SELECT ent_tax_id, 0, '合计', CAST(round(SUM(amount) / 10000, 2) AS DOUBLE),
       CAST(CAST(round(SUM(amount) * 100 / max(whole), 2) AS DECIMAL(38,2)) AS VARCHAR) || '%'
FROM listed GROUP BY ent_tax_id
