SELECT row_id, msg_key, user_name,
    row_id IN (SELECT row_id FROM covered_rows WHERE approved_by != user_name) AS independently_covered
FROM covered_rows
WHERE subresource = 'exec' AND approved_by = user_name
