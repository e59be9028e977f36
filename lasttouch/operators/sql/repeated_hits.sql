-- Lines equal in every column but hit_seq and file_name (NULL equal to NULL).
SELECT min(hit_seq) AS first_seq, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
FROM hit_log
GROUP BY hitid_high, hitid_low, hit_time_gmt, date_time, visid_high, visid_low, visit_num, visit_page_num,
         user_agent, ip, accept_language, event_list, product_list, referrer, pagename, page_url,
         geo_city, geo_region, geo_country
HAVING count(*) >= 2
