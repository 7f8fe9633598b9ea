-- Shared building blocks of the SQL restatements, at the default run date 2019-10-10
-- and scoring date 2019-10-01 (Y1 = [2018-10-01, 2019-10-01), Y0 = the year before).
-- cte: cur_lines
SELECT x.invoice_code, x.invoice_no, x.line_no, x.special_flg, x.receipt_flg,
       COALESCE(m.new_tax_id, x.ent_tax_id) AS ent_tax_id, x.ent_nm, x.buy_tax_id, x.buy_ent_nm,
       x.receipt_date, x.goods_nm, x.amount, x.tax_rate, x.tax_amt, x.ttl_amount, x.tax_code, x.loaded_at
FROM (
    SELECT r.*, row_number() OVER (
        PARTITION BY invoice_code, invoice_no, line_no
        ORDER BY loaded_at DESC NULLS LAST, receipt_flg DESC NULLS LAST, amount DESC NULLS LAST,
                 special_flg NULLS FIRST, ent_tax_id NULLS FIRST, ent_nm NULLS FIRST, buy_tax_id NULLS FIRST,
                 buy_ent_nm NULLS FIRST, receipt_date NULLS FIRST, goods_nm NULLS FIRST, tax_rate NULLS FIRST,
                 tax_amt NULLS FIRST, ttl_amount NULLS FIRST, tax_code NULLS FIRST) AS rn
    FROM receipt_lines r
) x
LEFT JOIN tax_id_moves m ON x.ent_tax_id = m.old_tax_id
WHERE x.rn = 1
-- cte: monthly_sum
SELECT ent_tax_id,
       replace(replace(replace(buy_ent_nm, chr(10), ''), chr(9), ''), ' ', '') AS buy_ent_nm,
       strftime(receipt_date, '%Y-%m') AS receipt_mon,
       CAST(SUM(amount) AS DECIMAL(28,2)) AS amount
FROM cur_lines
WHERE receipt_flg IN ('0', '1')
GROUP BY 1, 2, 3
-- cte: recent_codes
SELECT ent_tax_id, ent_nm, ttl_amount,
       CASE WHEN tax_code IS NULL OR strlen(tax_code) < 2 THEN '0000000000000000000' ELSE tax_code END AS code
FROM cur_lines
WHERE receipt_date >= DATE '2017-09-01'
-- cte: prof_base
SELECT n.ent_tax_id, n.ent_nm, i.indu_cd, p.pro_tax_cd
FROM (SELECT ent_tax_id, max(ent_nm) AS ent_nm FROM recent_codes GROUP BY 1) n
JOIN (
    SELECT ent_tax_id, indu_cd FROM (
        SELECT ent_tax_id, indu_cd, row_number() OVER (PARTITION BY ent_tax_id ORDER BY amt DESC NULLS LAST, indu_cd) AS rn
        FROM (SELECT ent_tax_id, left(code, 5) || '00000000000000' AS indu_cd, SUM(ttl_amount) AS amt
              FROM recent_codes GROUP BY 1, 2) a
    ) b WHERE rn = 1
) i ON i.ent_tax_id = n.ent_tax_id
JOIN (
    SELECT ent_tax_id, pro_tax_cd FROM (
        SELECT ent_tax_id, pro_tax_cd, row_number() OVER (PARTITION BY ent_tax_id ORDER BY amt DESC NULLS LAST, pro_tax_cd) AS rn
        FROM (SELECT ent_tax_id, left(code, 7) || '000000000000' AS pro_tax_cd, SUM(ttl_amount) AS amt
              FROM recent_codes GROUP BY 1, 2) a
    ) b WHERE rn = 1
) p ON p.ent_tax_id = n.ent_tax_id
-- cte: prof
SELECT b.ent_tax_id, b.ent_nm, b.indu_cd, a.pro_tax_nm AS indu_nm, b.pro_tax_cd, c.pro_tax_nm AS pro_nm,
       CAST((2 * 198765 * k.n + t.total) // (2 * t.total) AS BIGINT) AS indu_ent_cnt
FROM prof_base b
JOIN (SELECT indu_cd, count(*) AS n FROM prof_base GROUP BY 1) k ON k.indu_cd = b.indu_cd
CROSS JOIN (SELECT count(*) AS total FROM prof_base) t
LEFT JOIN tax_code_names a ON a.pro_tax_cd = b.indu_cd
LEFT JOIN tax_code_names c ON c.pro_tax_cd = b.pro_tax_cd
-- cte: clean_fil
SELECT ent_tax_id, seq, item_nm, filed_on, begin_date, end_date,
       CASE WHEN year(begin_date) = year(end_date) AND month(begin_date) = month(end_date) THEN 'monthly'
            WHEN month(begin_date) + 2 = month(end_date) THEN 'quarterly'
            WHEN year(begin_date) = year(end_date) AND month(begin_date) = 1 AND day(begin_date) = 1
                 AND month(end_date) = 12 AND day(end_date) = 31 THEN 'annual'
            ELSE 'notknow' END AS cycle_typ,
       tax_amt
FROM (
    SELECT *,
           CASE WHEN len(runs) = 6 AND strlen(runs[1]) <= 4 AND strlen(runs[2]) <= 2 AND strlen(runs[3]) <= 2
                THEN CAST(try_strptime(lpad(runs[1], 4, '0') || '-' || lpad(runs[2], 2, '0') || '-' || lpad(runs[3], 2, '0'), '%Y-%m-%d') AS DATE) END AS begin_date,
           CASE WHEN len(runs) = 6 AND strlen(runs[4]) <= 4 AND strlen(runs[5]) <= 2 AND strlen(runs[6]) <= 2
                THEN CAST(try_strptime(lpad(runs[4], 4, '0') || '-' || lpad(runs[5], 2, '0') || '-' || lpad(runs[6], 2, '0'), '%Y-%m-%d') AS DATE) END AS end_date
    FROM (SELECT f.*, regexp_extract_all(begin_txt || ' ' || end_txt, '[0-9]+') AS runs FROM tax_filings f) x
) y
WHERE begin_date IS NOT NULL AND end_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ent_tax_id, seq, item_nm, begin_date, end_date
                           ORDER BY loaded_at NULLS LAST, tax_amt NULLS LAST, filed_on NULLS LAST) = 1
-- cte: valid_pur
SELECT DISTINCT ent_tax_id, deduct_period, detail_no, receipt_no, receipt_id, receipt_date, amount, tax_amt,
       sale_ent_id, deduct_date, deduct_flg
FROM purchase_lines
WHERE deduct_flg IS NOT NULL AND deduct_flg <> '*'
-- cte: sales_y1
SELECT ent_tax_id, CAST(SUM(amount) AS DECIMAL(28,2)) AS v
FROM monthly_sum WHERE receipt_mon >= '2018-10' AND receipt_mon < '2019-10' GROUP BY 1
-- cte: vat_years
SELECT ent_tax_id,
       CAST(SUM(CASE WHEN end_date >= DATE '2018-10-01' AND end_date < DATE '2019-10-01' THEN tax_amt END) AS DECIMAL(28,2)) AS y1,
       CAST(SUM(CASE WHEN end_date >= DATE '2017-10-01' AND end_date < DATE '2018-10-01' THEN tax_amt END) AS DECIMAL(28,2)) AS y0,
       max(CASE WHEN end_date >= DATE '2018-10-01' AND end_date < DATE '2019-10-01' THEN 1 END) AS has_y1
FROM clean_fil
WHERE item_nm LIKE '%增值税%' AND end_date >= DATE '2017-10-01' AND end_date < DATE '2019-10-01'
GROUP BY 1
-- cte: sup_amounts
SELECT ent_tax_id, sale_ent_id AS counterparty, SUM(amount) AS amount
FROM valid_pur WHERE deduct_period >= '2018-10' AND deduct_period < '2019-10'
GROUP BY 1, 2
-- cte: cus_amounts
SELECT ent_tax_id, buy_ent_nm AS counterparty, SUM(amount) AS amount
FROM monthly_sum WHERE receipt_mon >= '2018-10' AND receipt_mon < '2019-10'
GROUP BY 1, 2
-- cte: pending
SELECT * FROM loan_requests WHERE apply_status IS NULL OR apply_status = '2'
-- cte: valid_recent
SELECT ent_tax_id, receipt_date, amount, tax_code FROM cur_lines WHERE receipt_flg IN ('0', '1')
