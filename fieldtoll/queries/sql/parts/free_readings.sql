WITH cut AS (
    SELECT row_id,
        coalesce(try_cast(trunc($number(year_original)) AS BIGINT),
            nullif(regexp_extract(date_range_str, '\d{4}'), '')::BIGINT)::HUGEINT AS anchor,
        regexp_split_to_array(
            regexp_replace($trimmed(date_range_str), '[\pZ\t-\r\x85]', ' ', 'g'),
            '(?i) *- *| +to +') AS pieces
    FROM loss_rows ANTI JOIN $fixed_form_dates USING (row_id)
    WHERE date_range_str IS NOT NULL),
ends AS (
    SELECT *,
        coalesce(nullif(regexp_extract(pieces[1], '\d{4}'), ''), anchor::TEXT) AS head_year,
        coalesce(nullif(regexp_extract(pieces[-1], '\d{4}'), ''), head_year) AS tail_year,
        trim(regexp_replace(pieces[1], ' *,? *\d{4}', '', 'g')) AS head,
        trim(regexp_replace(pieces[-1], ' *,? *\d{4}', '', 'g')) AS tail
    FROM cut),
days AS (
    SELECT *, try_strptime(head || '/' || head_year, '%B %d/%Y')::DATE AS head_day,
        try_strptime(tail || '/' || tail_year, '%B %d/%Y')::DATE AS tail_day,
        coalesce(head_day, $day_named([head, '1', head_year])) AS opens,
        CASE WHEN len(pieces) = 1 THEN 'single'
            WHEN regexp_full_match(tail, '\d+') THEN 'same_month' ELSE 'range' END AS shape,
        CASE shape WHEN 'single' THEN opens
            WHEN 'same_month' THEN try_cast(
                strftime(head_day, '%Y-%m-') || try_cast(tail AS INT) AS DATE)
            ELSE coalesce(tail_day, last_day($day_named([tail, '1', tail_year]))) END AS closes
    FROM ends)
SELECT row_id, anchor, opens, closes,
    CASE WHEN anchor IS NULL THEN 'no_year' WHEN opens IS NULL THEN 'bad_start'
        WHEN closes IS NULL THEN if(shape = 'range', 'bad_end', 'ambiguous')
        WHEN greatest(abs(year(opens) - anchor), abs(year(closes) - anchor)) > 1 THEN 'year_differs'
        ELSE shape END AS outcome,
    if(outcome = shape, opens, NULL) AS event_date_start,
    if(outcome = shape, closes, NULL) AS event_date_end,
    if(outcome = shape, head_day IS NULL, NULL) AS start_assumed,
    if(outcome = shape, shape = 'range' AND tail_day IS NULL, NULL) AS end_assumed
FROM days
