-- uses: clean_fil
SELECT * FROM clean_fil
