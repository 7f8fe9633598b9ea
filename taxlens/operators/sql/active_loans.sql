SELECT f.invest_id, f.apply_id, r.ent_tax_id, f.invest_end_date
FROM loan_funds f LEFT JOIN loan_requests r ON r.seria_id = f.apply_id
WHERE f.invest_end_date > DATE '2019-10-10'
