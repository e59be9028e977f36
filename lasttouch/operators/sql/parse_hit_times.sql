-- Epoch seconds when a plain integer; local wall-clock time when a real Y-M-D h:m:s.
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
, parts AS (
    SELECT hit_seq, time_c,
           regexp_extract(date_c, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS g,
           regexp_full_match(date_c, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') AS ok
    FROM lines
)
SELECT hit_seq,
       CASE WHEN regexp_full_match(time_c, '[+-]?[0-9]{1,18}') THEN TRY_CAST(time_c AS BIGINT) END AS hit_time,
       CASE WHEN ok AND TRY_CAST(g.y AS INTEGER) >= 1 AND TRY_CAST(g.s AS INTEGER) < 60
            THEN try(make_timestamp(TRY_CAST(g.y AS BIGINT), TRY_CAST(g.mo AS BIGINT), TRY_CAST(g.d AS BIGINT),
                                    TRY_CAST(g.h AS BIGINT), TRY_CAST(g.mi AS BIGINT), TRY_CAST(g.s AS DOUBLE))) END AS event_date_time
FROM parts
