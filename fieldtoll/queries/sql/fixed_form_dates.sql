WITH tidy AS (
    SELECT row_id, native_date, try_cast(trunc($number(year_original)) AS HUGEINT) AS stated,
        regexp_replace($trimmed(date_range_str), '[\pZ\t-\r\x85]+', ' ', 'g') AS text
    FROM loss_rows),
matched AS (
    SELECT *, $iso_date(text) AS stamp,
        regexp_extract(text, '^([A-Za-z]+) (\d\d?)(?: ?- ?(\d\d?))?, ?(\d{4})\z',
            ['month', 'first', 'last', 'year']) AS days,
        regexp_extract(text, '^([\pL\pN_]+)-([\pL\pN_]+) (\d{4})', ['first', 'last', 'year'])
            AS months,
        regexp_extract(text, '^([\pL\pN_]+) (\d{4})\z', ['month', 'year']) AS whole
    FROM tidy),
readings AS (
    SELECT row_id, stated, unnest(CASE
        WHEN native_date IS NOT NULL THEN
            {form: 1, found_year: year(native_date)::INT, opens: native_date, closes: native_date}
        WHEN days.year != '' THEN {
            form: if(days.last = '', 2, 3), found_year: days.year::INT,
            opens: $day_named([days.month, days.first, days.year]),
            closes: if(days.last = '', $day_named([days.month, days.first, days.year]),
                $day_named([days.month, days.last, days.year]))}
        WHEN months.year != '' THEN {
            form: 4, found_year: months.year::INT,
            opens: $day_named([months.first, '1', months.year]),
            closes: last_day($day_named([months.last, '1', months.year]))}
        WHEN whole.year != '' THEN {
            form: 5, found_year: whole.year::INT,
            opens: $day_named([whole.month, '1', whole.year]),
            closes: last_day($day_named([whole.month, '1', whole.year]))}
        WHEN stamp IS NOT NULL THEN
            {form: 6, found_year: year(stamp)::INT, opens: stamp, closes: stamp}
        END)
    FROM matched)
SELECT row_id, form,
    CASE WHEN abs(found_year - stated) > 1 AND (form IN (4, 5) OR closes - opens IS NOT NULL)
        THEN 'year_differs' WHEN closes - opens IS NULL THEN 'impossible' ELSE 'ok' END AS outcome,
    found_year,
    if(outcome = 'ok', opens, NULL) AS event_date_start,
    if(outcome = 'ok', closes, NULL) AS event_date_end
FROM readings
WHERE form IS NOT NULL
