SELECT ent_tax_id, deduct_period, detail_no, receipt_no, receipt_id, receipt_date, amount, tax_amt, sale_ent_id,
       deduct_date, deduct_flg, min(loaded_at) AS loaded_at,
       COALESCE(deduct_flg IS NOT NULL AND deduct_flg <> '*', false) AS valid
FROM purchase_lines
GROUP BY ALL
