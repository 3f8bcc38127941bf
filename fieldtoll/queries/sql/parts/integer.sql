try_cast(round_even($number({value}), 0) AS BIGINT)
