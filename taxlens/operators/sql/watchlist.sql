WITH b AS (
    SELECT DISTINCT r.ent_tax_id FROM loan_requests r WHERE r.seria_id IN (SELECT apply_id FROM loan_funds)
),
c AS (SELECT taxcode AS ent_tax_id, max(last_collection_date) AS last_collection FROM collect_runs GROUP BY 1),
p AS (SELECT ent_tax_id, max(push_time) AS last_push FROM report_pushes GROUP BY 1)
SELECT b.ent_tax_id, c.last_collection, p.last_push
FROM b JOIN c ON c.ent_tax_id = b.ent_tax_id JOIN p ON p.ent_tax_id = b.ent_tax_id
WHERE c.last_collection > p.last_push AND c.last_collection > TIMESTAMP '2019-09-25 00:00:00'
