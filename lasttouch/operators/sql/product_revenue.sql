-- Exact sum of the fourth field of every item that is a plain number below 10^12.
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
, prices AS (
    SELECT hit_seq,
           list_transform(
               string_split(coalesce(product_list, ''), ','),
               lambda it: CASE WHEN len(string_split(it, ';')) >= 4
                                AND regexp_full_match(trim(string_split(it, ';')[4], wsc),
                                                      '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                               THEN try_cast(trim(string_split(it, ';')[4], wsc) AS DECIMAL(37, 17)) END
           ) AS p
    FROM lines
)
SELECT hit_seq,
       CAST(coalesce(list_sum(list_filter(p, lambda x: abs(x) < 1000000000000)), 0) AS DECIMAL(28, 6)) AS revenue
FROM prices
