-- Lines delivered in a file of a later hour than the hour of their hit time.
WITH ws AS (SELECT chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288) AS c),
lines AS (
    SELECT h.*,
           NULLIF(trim(h.ip, ws.c), '') AS ip_c,
           NULLIF(trim(h.user_agent, ws.c), '') AS ua_c,
           trim(h.hit_time_gmt, ws.c) AS time_c,
           trim(h.date_time, ws.c) AS date_c,
           replace(replace(replace(NULLIF(trim(h.referrer, ws.c), ''), chr(9), ''), chr(13), ''), chr(10), '') AS ref_c,
           ws.c AS wsc
    FROM hit_log h, ws
)
, timed AS (
    SELECT hit_seq, file_name,
           CASE WHEN regexp_full_match(time_c, '[+-]?[0-9]{1,18}') THEN CAST(time_c AS BIGINT) END AS hit_time,
           try_strptime(regexp_extract(file_name, '^hits_([0-9]{8}-[0-9]{2})_[0-9]+\.tsv$', 1), '%Y%m%d-%H') AS delivered
    FROM lines
)
SELECT hit_seq, file_name, hit_time,
       ((epoch(delivered)::BIGINT - floor(hit_time / 3600)::BIGINT * 3600) // 3600)::BIGINT AS delay_hours
FROM timed
WHERE hit_time IS NOT NULL AND delivered IS NOT NULL
  AND (epoch(delivered)::BIGINT - floor(hit_time / 3600)::BIGINT * 3600) // 3600 >= 1
