-- uses: monthly_sum
SELECT * FROM monthly_sum
