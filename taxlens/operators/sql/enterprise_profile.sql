-- uses: prof
SELECT * FROM prof
