-- Pages are cut at their table, row and cell tags; texts lose tags and all white space.
WITH tabs AS (
  SELECT page_path, form, unnest(string_split_regex(html, '<table[^>]*>')[2:]) AS tab,
         generate_subscripts(string_split_regex(html, '<table[^>]*>')[2:], 1) AS nth
  FROM filing_pages
), lines AS (
  SELECT page_path, form, nth, unnest(string_split_regex(split_part(tab, '</table', 1), '<tr[^>]*>')[2:]) AS line,
         generate_subscripts(string_split_regex(split_part(tab, '</table', 1), '<tr[^>]*>')[2:], 1) AS row_no
  FROM tabs
), cut AS (
  SELECT page_path, form, nth, row_no,
         list_transform(string_split_regex(line, '<t[dh][^>]*>')[2:],
                        lambda c: regexp_replace(regexp_replace(replace(c, '&nbsp;', ''), '<[^>]*>', '', 'g'), '[\s\x{00A0}\x{3000}]', '', 'g')) AS c
  FROM lines
), heads AS (
  SELECT p.page_path, p.form,
         coalesce(string_agg(array_to_string(c, ''), ' ') FILTER (nth = 1), '') AS title,
         coalesce(max(array_to_string(c, ' ')) FILTER (nth = CASE WHEN p.form IN ('general_vat', 'small_vat') THEN 2 ELSE 1 END
                  AND row_no = CASE p.form WHEN 'index' THEN 3 WHEN 'purchases' THEN 5 ELSE 1 END), '') AS enterprise,
         coalesce(max(array_to_string(c, '')) FILTER (nth = CASE WHEN p.form = 'small_vat' THEN 2 ELSE 1 END
                  AND row_no = CASE p.form WHEN 'general_vat' THEN 5 WHEN 'small_vat' THEN 3 ELSE 4 END), '') AS period
  FROM filing_pages p LEFT JOIN cut USING (page_path)
  GROUP BY ALL
), pages AS (
  SELECT page_path, form, CASE
    WHEN form = 'balance_sheet' AND NOT contains(title, '资产负债表') OR form = 'profit_statement' AND NOT contains(title, '利润表')
      OR form = 'purchases' AND NOT contains(title, '申报抵扣明细') THEN 'wrong_title'
    WHEN form IN ('index', 'general_vat', 'small_vat', 'purchases') AND NOT regexp_matches(enterprise, '[A-Z0-9]{15}') THEN 'no_enterprise'
    WHEN form IN ('general_vat', 'small_vat', 'input_tax') AND len(regexp_extract_all(period, '[0-9]+')) <> 6 THEN 'bad_period' END AS reason
  FROM heads
), data AS (
  SELECT c.*, len(c) AS n, CASE form
      WHEN 'balance_sheet' THEN [c[3], c[4], c[7], c[8]] WHEN 'profit_statement' THEN [c[3], c[4]] WHEN 'index' THEN []
      WHEN 'input_tax' THEN c[3:] WHEN 'purchases' THEN CASE WHEN len(c) = 9 THEN [c[5], c[6]] ELSE [c[6], c[7]] END ELSE c[-4:] END AS amounts
  FROM cut c SEMI JOIN (SELECT page_path FROM pages WHERE reason IS NULL) USING (page_path)
  WHERE nth = CASE WHEN form IN ('general_vat', 'small_vat') THEN 3 ELSE 2 END AND regexp_matches(array_to_string(c, ' '), '[0-9]')
)
SELECT page_path, form, 0 AS row_no, reason FROM pages WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT page_path, form, row_no, CASE
    WHEN NOT list_contains(CASE form WHEN 'index' THEN [7] WHEN 'balance_sheet' THEN [8] WHEN 'profit_statement' THEN [4] WHEN 'input_tax' THEN [3, 5]
                           WHEN 'purchases' THEN [8, 9, 10] ELSE [6, 7] END, n) THEN 'bad_width'
    WHEN len(list_filter(amounts, lambda a: NOT regexp_full_match(replace(a, ',', ''), '─*|[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) > 0 THEN 'bad_amount' END AS reason
  FROM data) WHERE reason IS NOT NULL
