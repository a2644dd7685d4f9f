WITH $elements, faults AS (
    SELECT file_id, count(*) FILTER (faulty) AS faulty, min(stop_no) AS stop_no FROM elements GROUP BY ALL
)
SELECT file_id,
       CASE WHEN kind IS NULL THEN 'bad_json' WHEN kind <> 'ARRAY' THEN 'not_array'
            WHEN faulty > 0 THEN 'stopped' ELSE 'complete' END AS status,
       if(kind = 'ARRAY', json_array_length(document), NULL)::BIGINT AS elements,
       if(kind = 'ARRAY', coalesce(faulty, 0), NULL) AS faulty_elements,
       stop_no AS first_faulty_no,
       nullif(min(file_id) OVER (PARTITION BY file_text), file_id) AS copy_of
FROM files LEFT JOIN faults USING (file_id)
