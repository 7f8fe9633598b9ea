WITH per AS (
    SELECT batch_day, archive, member, count(*) AS records,
           sum(CASE WHEN list_bool_and(list_transform(fields, lambda x: x IS NULL OR x = '')) OR len(fields) = 0 THEN 1 ELSE 0 END) AS empty_records
    FROM landing_records GROUP BY 1, 2, 3
),
arch AS (
    SELECT batch_day, archive,
           bool_or(member = 'zzs_fpkj.txt') AS has_a, bool_or(member = 'XXFP.txt') AS has_b,
           bool_or(member = 'zzs_fpkj_mx.txt') AS has_mx, bool_or(member = 'zzs_fpkj_qd.txt') AS has_qd
    FROM per GROUP BY 1, 2
)
SELECT p.batch_day, p.archive, p.member,
       CASE WHEN a.has_a THEN 'A' WHEN a.has_b THEN 'B' END AS layout,
       CASE WHEN a.has_a THEN
                CASE WHEN p.member IN ('zzs_fpkj.txt', 'jdc_fpkj.txt') THEN 'header'
                     WHEN p.member = 'zzs_fpkj_mx.txt' THEN 'detail'
                     WHEN p.member = 'zzs_fpkj_mxjxx.txt' AND NOT a.has_mx THEN 'detail'
                     WHEN p.member = 'zzs_fpkj_qd.txt' THEN 'goods'
                     WHEN p.member = 'zzs_fpkj_qdjxx.txt' AND NOT a.has_qd THEN 'goods'
                     ELSE 'other' END
            WHEN a.has_b THEN
                CASE WHEN p.member = 'XXFP.txt' THEN 'header' WHEN p.member = 'XXFP_MX.txt' THEN 'detail'
                     WHEN p.member = 'XXFP_XHQD.txt' THEN 'goods' ELSE 'other' END
            ELSE 'other' END AS role,
       CAST(p.records AS BIGINT) AS records, CAST(p.empty_records AS BIGINT) AS empty_records
FROM per p JOIN arch a ON a.batch_day = p.batch_day AND a.archive = p.archive
