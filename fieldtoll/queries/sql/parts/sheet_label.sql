nullif(nullif($label({value}), ''), 'NAN')
