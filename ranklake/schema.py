"""Field names, column names and the declared schemas of the lake."""

# Keys of a player object. JSON keys are case-sensitive.
ID_KEY = "IdPersona"
NAME_KEY = "ApellidosNombre"
POINTS_KEY = "Puntos"
TEAM_KEY = "EquipoVoleyPlaya"
PLAYER_KEYS = (ID_KEY, NAME_KEY, POINTS_KEY, TEAM_KEY)

# The tier column name as it appears in the processed zone's partition directories.
TIER_KEY = "Categoria"

# Column names. Spark resolves names case-insensitively, so these also match the keys above.
PLAYER_ID = "idpersona"
PLAYER_NAME = "apellidosnombre"
POINTS = "puntos"
TEAM = "equipovoleyplaya"
TIER = "categoria"
DATE = "processing_date"
MONTH = "ranking_month"
PLAYER_COLUMNS = (PLAYER_ID, PLAYER_NAME, POINTS, TEAM)

TEAM_TOTAL = "total_puntos_equipo"
TEAM_MEAN = "media_puntos_equipo"
TEAM_ROW_COUNT = "numero_jugadores"

# Stream partition key used when the player id is null.
NULL_KEY = "None"

# Result statuses of the record transform.
OK = "Ok"
FAILED = "ProcessingFailed"

ENVELOPE_COLUMNS = (
    "sequence_no",
    "recordid",
    "partition_key",
    "arrival_ts",
    "data_b64",
)
ENVELOPE_SCHEMA = "sequence_no bigint, recordid string, partition_key string, arrival_ts timestamp_ntz, data_b64 string"
RANKING_FILE_SCHEMA = (
    "file_id bigint, file_name string, received_ts timestamp_ntz, file_text string"
)
PLAYER_ROW_SCHEMA = f"{PLAYER_ID} string, {PLAYER_NAME} string, {POINTS} double, {TEAM} string, {DATE} string"
