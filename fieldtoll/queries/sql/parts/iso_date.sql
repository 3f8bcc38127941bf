CASE WHEN regexp_full_match({value}, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
     THEN try_strptime({value}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])::DATE END
