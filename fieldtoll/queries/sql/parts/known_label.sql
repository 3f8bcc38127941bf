nullif(nullif($label({value}), ''), 'UNKNOWN')
