CASE WHEN regexp_full_match($trimmed({value}), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND isfinite(try_cast($trimmed({value}) AS DOUBLE))
     THEN try_cast($trimmed({value}) AS DOUBLE) END
