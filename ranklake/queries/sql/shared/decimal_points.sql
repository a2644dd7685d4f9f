list_filter(
    [try_cast(regexp_extract(points_text, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE)],
    lambda number: isfinite(number))[1]
