-- The CSV files of an inbox as a header and records, each a list of fields.
WITH split AS (
    SELECT file_id, file_name, arrived_at,
        (length(content) - length(replace(content, '"', ''))) % 2 = 0 AS quotes_close,
        [[CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
          FOR f IN regexp_extract_all(',' || line, ',((?:"[^"]*"|[^",])*)', 1)]
         FOR line IN regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines
    FROM {value})
SELECT file_id, file_name, arrived_at, lines[1] AS header, lines[2:] AS records,
    quotes_close AND list_max([len(line) FOR line IN lines]) = len(lines[1]) AS well_formed
FROM split
