-- Every record of every landed file, the header (record 1) included, with that file's header.
WITH records AS (
    SELECT file_id, source_name, landed_at,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS record_number
    FROM (SELECT *, regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''),
                                       '("[^"]*"|[^"\r\n])+') AS lines
          FROM landed_files)
),
split AS (
    SELECT * EXCLUDE (line), [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
    FROM records
)
SELECT split.*, header
FROM split
JOIN (SELECT file_id, [lower(trim(name, ' ')) FOR name IN fields] AS header
      FROM split WHERE record_number = 1) USING (file_id)
