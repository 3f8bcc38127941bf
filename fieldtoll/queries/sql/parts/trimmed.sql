regexp_replace({value}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+\z', '', 'g')
