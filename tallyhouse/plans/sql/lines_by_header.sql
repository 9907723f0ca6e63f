WITH first_lines AS (
    SELECT file_date, min(line_id) AS header_id, string_split(
        translate(arg_min(line_text, line_id), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ','
    ) AS header
    FROM inventory_files
    GROUP BY ALL
), headers AS (
    SELECT * FROM first_lines
    WHERE list_sort(header) = ['inv_date_sk', 'inv_item_sk', 'inv_quantity_on_hand', 'inv_warehouse_sk']
), bound AS (
    SELECT line_id, file_date, line_text, string_split(line_text, ',') AS fields,
        fields[coalesce(list_position(header, 'inv_date_sk'), 1)] AS date_text,
        fields[coalesce(list_position(header, 'inv_item_sk'), 2)] AS item_text,
        fields[coalesce(list_position(header, 'inv_quantity_on_hand'), 3)] AS quantity_text,
        fields[coalesce(list_position(header, 'inv_warehouse_sk'), 4)] AS warehouse_text
    FROM inventory_files LEFT JOIN headers USING (file_date)
    WHERE line_id IS DISTINCT FROM header_id
)
SELECT line_id, file_date, line_text,
    CASE
        WHEN len(fields) != 4 THEN 'bad_field_count'
        WHEN '' IN (date_text, item_text, warehouse_text) THEN 'missing_key'
        WHEN NOT list_bool_and([regexp_full_match(field, '(-?[0-9]{1,18})?') FOR field IN fields]) THEN 'bad_number'
    END AS reason,
    try_cast(date_text AS BIGINT) AS inv_date_sk, try_cast(item_text AS BIGINT) AS inv_item_sk,
    try_cast(quantity_text AS BIGINT) AS inv_quantity_on_hand, try_cast(warehouse_text AS BIGINT) AS inv_warehouse_sk
FROM bound
