-- One row per record and distinct header name, with the field as text and as a time.
SELECT file_id, source_name, landed_at, record_number, len(fields) <> len(header) AS malformed, name,
    if(record_number > 1, nullif(fields[list_position(header, name)], ''), NULL) AS text,
    if(regexp_full_match(text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'),
       try_cast(text AS TIMESTAMP), NULL) AS time
FROM (SELECT *, unnest(list_distinct(header)) AS name FROM {{landed_records}})
