-- Referrers with a usable authority that does not contain the owned domain.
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
, auth AS (
    SELECT hit_seq, regexp_extract(ref_c, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS a FROM lines
),
checked AS (
    SELECT hit_seq, a,
           NOT ((strpos(a, '[') > 0 AND (strpos(reverse(a), ']') = 0 OR strpos(reverse(a), ']') > strpos(reverse(a), '[')))
                OR (strpos(a, ']') > 0 AND (strpos(a, '[') = 0 OR strpos(a, '[') > strpos(a, ']')))) AS ok
    FROM auth
)
SELECT hit_seq, regexp_replace(lower(a), 'www\.', '') AS domain
FROM checked WHERE a <> '' AND ok AND strpos(lower(a), 'shop.example') = 0
