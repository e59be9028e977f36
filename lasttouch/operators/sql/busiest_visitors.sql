-- The twenty visitors with the most lines and their share of identified lines.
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
, per AS (
    SELECT ip_c AS ip, ua_c AS user_agent, count(*)::BIGINT AS hits
    FROM lines WHERE ip_c IS NOT NULL AND ua_c IS NOT NULL GROUP BY 1, 2
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY hits DESC, ip, user_agent) AS INTEGER) AS rank,
           hits / sum(hits) OVER () AS share
    FROM per
)
SELECT ip, user_agent, hits, CAST(share AS DOUBLE) AS share, rank FROM ranked WHERE rank <= 20
