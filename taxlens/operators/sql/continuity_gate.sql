-- uses: pending, cur_lines
WITH e AS (
    SELECT ent_tax_id, min(receipt_date) AS first_date, max(receipt_date) AS last_date,
           count(DISTINCT CASE WHEN receipt_date >= DATE '2018-10-01' AND receipt_date < DATE '2019-10-01'
                               THEN strftime(receipt_date, '%Y-%m') END) AS months
    FROM cur_lines GROUP BY 1
)
SELECT p.seria_id, p.ent_tax_id, e.first_date, e.last_date, CAST(COALESCE(e.months, 0) AS BIGINT) AS months,
       CASE WHEN e.first_date IS NULL THEN 'no_invoices' WHEN e.months < 10 THEN 'refuse' ELSE 'pass' END AS outcome
FROM pending p LEFT JOIN e ON e.ent_tax_id = p.ent_tax_id
