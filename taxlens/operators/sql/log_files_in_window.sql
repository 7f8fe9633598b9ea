SELECT log_file, line_no, line FROM collector_log
WHERE try_strptime(substr(log_file, 1, 8), '%Y%m%d') >= TIMESTAMP '2019-10-09'
  AND try_strptime(substr(log_file, 1, 8), '%Y%m%d') < TIMESTAMP '2019-10-10'
  AND regexp_matches(log_file, '^[0-9]{8}')
