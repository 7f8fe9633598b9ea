WITH RECURSIVE walk(old_tax_id, cur, hops) AS (
    SELECT old_tax_id, new_tax_id, 1 FROM tax_id_moves
    UNION ALL
    SELECT w.old_tax_id, m.new_tax_id, w.hops + 1
    FROM walk w JOIN tax_id_moves m ON m.old_tax_id = w.cur
    WHERE w.hops <= (SELECT count(*) FROM tax_id_moves)
),
settled AS (
    SELECT w.old_tax_id, w.cur, w.hops FROM walk w
    WHERE NOT EXISTS (SELECT 1 FROM tax_id_moves m WHERE m.old_tax_id = w.cur)
)
SELECT m.old_tax_id, s.cur AS final_tax_id, CAST(s.hops AS INTEGER) AS hops
FROM (SELECT DISTINCT old_tax_id FROM tax_id_moves) m LEFT JOIN settled s ON s.old_tax_id = m.old_tax_id
