SELECT line_id, file_date, line_text,
    CASE
        WHEN len(fields) != 4 THEN 'bad_field_count'
        WHEN '' IN (fields[1], fields[2], fields[4]) THEN 'missing_key'
        WHEN NOT list_bool_and([regexp_full_match(field, '(-?[0-9]{1,18})?') FOR field IN fields]) THEN 'bad_number'
    END AS reason,
    try_cast(fields[1] AS BIGINT) AS inv_date_sk, try_cast(fields[2] AS BIGINT) AS inv_item_sk,
    try_cast(fields[3] AS BIGINT) AS inv_quantity_on_hand, try_cast(fields[4] AS BIGINT) AS inv_warehouse_sk
FROM (SELECT *, string_split(line_text, ',') AS fields FROM inventory_files)
