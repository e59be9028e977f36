-- Identified lines whose hit time is below the greatest hit time of the visitor's earlier lines.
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
    SELECT hit_seq, ip_c AS ip, ua_c AS user_agent, CAST(time_c AS BIGINT) AS hit_time
    FROM lines
    WHERE ip_c IS NOT NULL AND ua_c IS NOT NULL AND regexp_full_match(time_c, '[+-]?[0-9]{1,18}')
),
prior AS (
    SELECT *, max(hit_time) OVER (PARTITION BY ip, user_agent ORDER BY hit_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time
    FROM timed
)
SELECT hit_seq, ip, user_agent, hit_time, prior_max_time FROM prior WHERE prior_max_time > hit_time
