current_records AS (
    FROM records
    WHERE ok AND idpersona IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY idpersona ORDER BY arrival_ts DESC, sequence_no DESC) = 1
)
