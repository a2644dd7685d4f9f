files AS (
    SELECT *, if(json_valid(file_text), file_text, NULL) AS document, json_type(document) AS kind
    FROM ranking_files
), listed AS (
    SELECT file_id, unnest(players) AS element, generate_subscripts(players, 1) - 1 AS element_no
    FROM (SELECT file_id, json_extract(document, '$[*]') AS players FROM files WHERE kind = 'ARRAY')
), checked AS (
    SELECT *,
           coalesce(json_exists(element, '$.IdPersona'), false) AS keyed,
           NOT (keyed AND json_exists(element, '$.ApellidosNombre')) AS faulty
    FROM listed
), elements AS (
    SELECT *,
           min(element_no) FILTER (faulty) OVER (PARTITION BY file_id) AS stop_no,
           stop_no IS NULL OR element_no < stop_no OR (element_no = stop_no AND keyed) AS sent
    FROM checked
)
