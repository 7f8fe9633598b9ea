-- uses: pending
SELECT seria_id, ent_tax_id, product_id,
       ent_real_address IS NULL OR trim(ent_real_address) = '' AS missing_address,
       loan_amt IS NULL AS missing_amount
FROM pending
