-- Weights per loan product from the sheet in force; 1/13 each without one.
WITH names AS (
  SELECT 'I' || i AS indicator,
         CASE WHEN i = 1 THEN 'industry' WHEN i <= 7 THEN 'standing' WHEN i <= 10 THEN 'stability' ELSE 'growth' END AS section
  FROM range(1, 14) t(i)),
products AS (SELECT product_id FROM weight_sheets UNION SELECT product_id FROM loan_requests),
valid AS (
  SELECT *, max(valid_from) OVER (PARTITION BY product_id) AS newest
  FROM weight_sheets WHERE valid_from <= DATE '2019-10-10'),
chosen AS (
  SELECT product_id, indicator, weight FROM valid WHERE valid_from = newest
  QUALIFY row_number() OVER (PARTITION BY product_id, indicator ORDER BY loaded_at DESC, weight DESC) = 1)
SELECT p.product_id, n.indicator, n.section,
       CASE WHEN p.product_id IN (SELECT product_id FROM valid) THEN coalesce(c.weight::DOUBLE, 0) ELSE 1.0::DOUBLE / 13 END AS weight
FROM products p CROSS JOIN names n
LEFT JOIN chosen c ON c.product_id = p.product_id AND c.indicator = n.indicator
WHERE p.product_id IS NOT NULL
