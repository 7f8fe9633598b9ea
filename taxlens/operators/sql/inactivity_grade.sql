-- uses: cur_lines
SELECT ent_tax_id, last_date, CAST(days AS INTEGER) AS days,
       CAST(CASE WHEN days > 120 THEN 3 WHEN days > 90 THEN 2 WHEN days > 60 THEN 1 ELSE 0 END AS INTEGER) AS grade
FROM (SELECT ent_tax_id, max(receipt_date) AS last_date, DATE '2019-10-10' - max(receipt_date) AS days FROM cur_lines GROUP BY 1)
