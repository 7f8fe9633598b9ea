-- uses: vat_years
SELECT ent_tax_id, y1, y0, CASE WHEN y0 IS NOT NULL AND y0 <> 0 THEN round(CAST(y1 - y0 AS DOUBLE) / CAST(y0 AS DOUBLE), 4) END AS growth
FROM vat_years
