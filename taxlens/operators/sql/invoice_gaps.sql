-- uses: prof, monthly_sum
WITH cal AS (
    SELECT strftime(d, '%Y-%m') AS mon
    FROM range(DATE '2018-10-01', DATE '2019-10-01', INTERVAL 1 MONTH) t(d)
),
gaps AS (
    SELECT p.ent_tax_id, c.mon
    FROM prof p CROSS JOIN cal c
    WHERE NOT EXISTS (SELECT 1 FROM monthly_sum m WHERE m.ent_tax_id = p.ent_tax_id AND m.receipt_mon = c.mon)
)
SELECT p.ent_tax_id,
       CAST(COALESCE((SELECT count(*) FROM gaps g WHERE g.ent_tax_id = p.ent_tax_id), 0) AS BIGINT) AS gap_cnt,
       COALESCE((SELECT string_agg(mon, '，' ORDER BY mon) FROM gaps g WHERE g.ent_tax_id = p.ent_tax_id), '') AS gap_months
FROM prof p
