-- Per export file: required names missing from the header (line 1, trailing CR removed).
SELECT file_name,
       list_sort(list_filter(['hit_time_gmt', 'date_time', 'user_agent', 'ip', 'event_list', 'product_list', 'referrer'],
                             lambda c: NOT list_contains(string_split(regexp_replace(line, '\r$', ''), chr(9)), c))) AS missing_columns,
       len(list_filter(['hit_time_gmt', 'date_time', 'user_agent', 'ip', 'event_list', 'product_list', 'referrer'],
                       lambda c: NOT list_contains(string_split(regexp_replace(line, '\r$', ''), chr(9)), c))) = 0 AS valid
FROM feed_lines WHERE line_no = 1
