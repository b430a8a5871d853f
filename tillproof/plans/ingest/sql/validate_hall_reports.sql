SELECT
    file_id,
    (len(lines) - (lines[-1] = '')::INT)::INT AS line_count,
    line_count > 0 AS has_content,
    contains(lines[1], 'Report') AS title_ok,
    coalesce(contains(lines[3], 'Plan ID'), false) AS header_ok,
    line_count > 5 AS has_data_rows,
    has_content AND title_ok AND header_ok AND has_data_rows AS passed
FROM (SELECT file_id, string_split(coalesce(content, ''), chr(10)) AS lines FROM hall_reports)
