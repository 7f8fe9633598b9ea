-- uses: sup_amounts, valid_pur
WITH ranked AS (
    SELECT a.*, row_number() OVER (PARTITION BY ent_tax_id, counterparty IS NULL ORDER BY amount DESC, counterparty) AS rank_no,
           SUM(amount) OVER (PARTITION BY ent_tax_id) AS whole
    FROM sup_amounts a
),
listed AS (SELECT * FROM ranked WHERE counterparty IS NOT NULL AND rank_no <= 10 AND (ent_tax_id, counterparty) IN (
        SELECT t.ent_tax_id, t.counterparty FROM (
            SELECT p.ent_tax_id, p.sale_ent_id AS counterparty, count(DISTINCT floor(month(p.receipt_date) / 3)) AS nb
            FROM valid_pur p WHERE p.deduct_period >= '2018-10' AND p.deduct_period < '2019-10' AND p.sale_ent_id IS NOT NULL
            GROUP BY 1, 2) t
        JOIN (SELECT ent_tax_id, count(DISTINCT floor(month(receipt_date) / 3)) AS nb FROM valid_pur
              WHERE deduct_period >= '2018-10' AND deduct_period < '2019-10' AND sale_ent_id IS NOT NULL GROUP BY 1) b
          ON b.ent_tax_id = t.ent_tax_id AND b.nb = t.nb))
SELECT ent_tax_id, CAST(rank_no AS INTEGER) AS rank_no, counterparty,
       CAST(round(amount / 10000, 2) AS DOUBLE) AS amount_wan,
       CAST(CAST(round(amount * 100 / whole, 2) AS DECIMAL(38,2)) AS VARCHAR) || '%' AS share
FROM listed
UNION ALL
SELECT ent_tax_id, 0, '合计', CAST(round(SUM(amount) / 10000, 2) AS DOUBLE),
       CAST(CAST(round(SUM(amount) * 100 / max(whole), 2) AS DECIMAL(38,2)) AS VARCHAR) || '%'
FROM listed GROUP BY ent_tax_id
