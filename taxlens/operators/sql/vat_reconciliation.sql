-- uses: cur_lines, clean_fil
WITH declared AS (
  SELECT ent_tax_id, begin_date, end_date, SUM(tax_amt) AS declared
  FROM clean_fil WHERE contains(item_nm, '增值税纳税申报表') GROUP BY 1, 2, 3
), sold AS (
  SELECT d.ent_tax_id, d.begin_date, d.end_date, SUM(l.tax_amt) AS output_tax
  FROM declared d JOIN cur_lines l ON l.ent_tax_id = d.ent_tax_id AND l.receipt_date BETWEEN d.begin_date AND d.end_date
  WHERE l.receipt_flg IN ('0', '1') GROUP BY 1, 2, 3
), bought AS (
  SELECT ent_tax_id, begin_date, end_date, SUM(tax_amt) AS input_tax
  FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM input_tax_items WHERE item_no = '12') GROUP BY 1, 2, 3
)
SELECT ent_tax_id, begin_date, end_date, declared, coalesce(output_tax, 0) AS output_tax, coalesce(input_tax, 0) AS input_tax,
       declared - (coalesce(output_tax, 0) - coalesce(input_tax, 0)) AS gap
FROM declared LEFT JOIN sold USING (ent_tax_id, begin_date, end_date) LEFT JOIN bought USING (ent_tax_id, begin_date, end_date)
