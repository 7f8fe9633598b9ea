-- uses: valid_recent
SELECT ent_tax_id, cur, prev, CAST(cur + prev AS DECIMAL(28,2)) AS total, CAST(cur - prev AS DECIMAL(28,2)) AS diff
FROM (
    SELECT ent_tax_id,
           CAST(COALESCE(SUM(CASE WHEN receipt_date >= DATE '2019-09-10' THEN amount END), 0) AS DECIMAL(28,2)) AS cur,
           CAST(COALESCE(SUM(CASE WHEN receipt_date >= DATE '2019-08-11' AND receipt_date < DATE '2019-09-10' THEN amount END), 0) AS DECIMAL(28,2)) AS prev
    FROM valid_recent GROUP BY 1
)
