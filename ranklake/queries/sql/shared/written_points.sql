list_filter(
    [try_cast(replace(regexp_extract(
        replace(points_text, ',', ''),
        '^[\s\v]*([+-]?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?)[\s\v]*$',
        1), '_', '') AS DOUBLE)],
    lambda number: isfinite(number))[1]
