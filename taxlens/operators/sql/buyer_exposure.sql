-- uses: monthly_sum
WITH ents AS (
  SELECT ent_tax_id, max(funded) AS funded FROM (
    SELECT r.ent_tax_id, 1 AS funded FROM loan_funds f JOIN loan_requests r ON r.seria_id = f.apply_id WHERE f.invest_end_date > DATE '2019-10-10'
    UNION ALL SELECT ent_tax_id, 0 FROM loan_requests WHERE apply_status IS NULL OR apply_status = '2')
  WHERE ent_tax_id IS NOT NULL GROUP BY 1
), sold AS (
  SELECT m.ent_tax_id, funded, buy_ent_nm, SUM(amount) AS amount, SUM(SUM(amount)) OVER (PARTITION BY m.ent_tax_id) AS whole
  FROM monthly_sum m JOIN ents USING (ent_tax_id) WHERE receipt_mon >= '2018-10' AND receipt_mon < '2019-10' GROUP BY 1, 2, 3
)
SELECT buy_ent_nm, count(*) AS enterprises, SUM(funded) AS funded, SUM(amount) AS amount,
       MAX(CASE WHEN whole > 0 THEN round(amount::DOUBLE / whole::DOUBLE, 4) END) AS top_share
FROM sold WHERE buy_ent_nm <> '' AND amount > 0 GROUP BY 1 HAVING count(*) > 1
