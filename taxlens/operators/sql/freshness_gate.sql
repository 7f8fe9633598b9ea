-- uses: pending, cur_lines, clean_fil
WITH e AS (
    SELECT ent_tax_id, count(DISTINCT CASE WHEN receipt_date >= DATE '2018-10-01' AND receipt_date < DATE '2019-10-01'
                                          THEN strftime(receipt_date, '%Y-%m') END) AS months
    FROM cur_lines GROUP BY 1
),
passed AS (SELECT p.seria_id, p.ent_tax_id FROM pending p JOIN e ON e.ent_tax_id = p.ent_tax_id WHERE e.months >= 10),
f AS (
    SELECT ent_tax_id,
           max(CASE WHEN item_nm LIKE '%增值税纳税申报表%' THEN end_date END) AS last_vat_end,
           arg_max(item_nm, (end_date, filed_on, item_nm)) AS latest_item
    FROM clean_fil GROUP BY 1
),
r AS (
    SELECT p.seria_id, p.ent_tax_id, f.last_vat_end,
           CASE WHEN f.last_vat_end = DATE '2019-08-31' THEN DATE '2019-09-01'
                WHEN f.last_vat_end = DATE '2019-09-30' THEN DATE '2019-10-01'
                WHEN f.latest_item LIKE '%小规模纳税人适用%' AND DATE '2019-10-10' - f.last_vat_end <= 105 THEN DATE '2019-10-01'
           END AS as_of
    FROM passed p LEFT JOIN f ON f.ent_tax_id = p.ent_tax_id
)
SELECT seria_id, ent_tax_id, last_vat_end, as_of, CASE WHEN as_of IS NULL THEN 'stale' ELSE 'pass' END AS outcome FROM r
