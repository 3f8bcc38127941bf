SELECT row_number() OVER (ORDER BY event_date_start DESC, province, municipality, record_id)
    AS row_no, *
FROM $related_records
WHERE upper(commodity) = 'RICE'
    AND event_date_end >= DATE '2014-09-20' AND event_date_start <= DATE '2023-10-09'
QUALIFY row_no <= 10000
