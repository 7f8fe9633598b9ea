-- uses: cur_lines
SELECT * FROM cur_lines
