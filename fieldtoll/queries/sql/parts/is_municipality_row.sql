coalesce({value}.farmer_count != '' AND {value}.rice_area != ''
    AND regexp_full_match({value}.place_name, '[\p{Lu}\pZ\t-\r\x85.-]+')
    AND regexp_matches({value}.place_name, '\p{Lu}'), false)
