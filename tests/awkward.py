"""Small input tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import b64

IDS = [None, "", "0", "007", "7", " 7", "é", "😀", "～", *map(str, range(100, 130))]
NAMES = [
    None,
    "",
    " ",
    "MUÑOZ, ANA",
    "MUN\u0303OZ,  ana",
    "MUNOZ, ANNA",
    "MUNOZ, ANI",
    "LI, 😀",
    "LI, 😁",
    "A",
    "B",
]
TEAMS = [
    None,
    "",
    " ",
    "007",
    "7",
    "Cádiz A/B",
    "CÁDIZ\tA/B ",
    "Ca\u0301diz A/B",
    "100% = 'a':\"b\" %2F +[x]{y}*?\\",
    "línea\nrota",
    "__HIVE_DEFAULT_PARTITION__",
    "_oculto",
    "..",
    "null",
    "a\0b",
    "a._COPYING_",
    "Ñ" * 200,
    "/" * 100,
]
POINTS = [
    None,
    -5.0,
    0.0,
    0.5,
    20.0,
    99.75,
    100.0,
    100.0,
    999.5,
    1000.0,
    5000.0,
    10000.0,
    25000.0,
]
DATES = [
    "2024-01-31",
    "2024-02-01",
    "2024-06-30",
    "2024-07-01",
    "2024-11-05",
    "2024-12-31",
    "2025-01-01",
]
DATES += [
    "2025-02-28",
    "2025-03-01",
    "2025-03-31",
    "2025-04-01",
    "2025-06-23",
    "2025-07-06",
    "2025-07-07",
]
LICENCES = [
    None,
    {"federacion": None, "vigente": None},
    {"federacion": "F", "vigente": True},
]
FORMATTED_POINTS = [
    "12,345",
    "7,5",
    "2.500,00",
    "2.500",
    " -1e3\t",
    "4_310",
    "5.",
    ".5",
    "+1,000.25",
    "100",
    "0",
]
INVALID_POINTS = [
    None,
    "",
    ",",
    "n/a",
    "75d",
    "0x2p4",
    "2 480",
    "NaN",
    "Infinity",
    "1e999",
    "1__0",
    "_1",
    "١٢",
]
NON_OBJECT_PAYLOADS = [
    "",
    "null",
    "5",
    '"text"',
    "[1]",
    '[{"Puntos": 1}]',
    "{broken",
    "{'a': 1}",
    "{} x",
    "{}]",
    "{},0]",
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    for build_rows in (
        raw_players,
        ranking_entries,
        stream_records,
        failed_records,
        raw_lines,
        ranking_files,
    ):
        pq.write_table(
            pa.Table.from_pylist(build_rows(rng)),
            folder / f"{build_rows.__name__}.parquet",
        )


def raw_players(chance):
    rows = [
        {
            "idpersona": _choose_skewed(chance, IDS, "0"),
            "apellidosnombre": chance.choice(NAMES),
            "puntos": chance.choice(POINTS),
            "equipovoleyplaya": _choose_skewed(chance, TEAMS, "Cádiz A/B"),
            "processing_date": chance.choice(DATES),
            "licencia": chance.choice(LICENCES),
            "torneos": chance.choice([None, [], [None, "Copa"]]),
            "observaciones": chance.choice([None, "", "dos\nlíneas"]),
        }
        for _ in range(400)
    ]
    null_points_row = rows[0] | {
        "idpersona": "900",
        "puntos": None,
        "equipovoleyplaya": "Sin Puntos",
    }
    month_without_players = rows[0] | {
        "idpersona": None,
        "processing_date": "2024-03-15",
    }
    return [*rows, *rows[:60], null_points_row, month_without_players]


def ranking_entries(chance):
    rows = [
        {
            "idpersona": chance.choice([*IDS, "500", "501"]),
            "apellidosnombre": chance.choice(NAMES),
            "puntos": points_text,
            "equipovoleyplaya": chance.choice(TEAMS),
        }
        for points_text in (FORMATTED_POINTS + INVALID_POINTS) * 3
    ]
    return [*rows, *rows[:5], dict.fromkeys(rows[0])]


def stream_records(chance):
    start = datetime(2025, 7, 6, 23, 30)
    offsets = [0, 59.999999, 60, 1860, 3660.000001, 86400, -9 * 86400]
    rows = [
        {
            "sequence_no": sequence_no,
            "recordid": None if sequence_no % 29 == 0 else f"r{sequence_no}",
            "partition_key": chance.choice(["0", "None", "500", "100"]),
            "arrival_ts": start + timedelta(seconds=chance.choice(offsets)),
            "data_b64": payload,
        }
        for sequence_no, payload in enumerate(
            [*_generate_payloads(chance), None, None, None] * 2
        )
    ]
    rows += rows[:40]
    chance.shuffle(rows)
    return rows


def failed_records(chance):
    rows = [
        {
            "sequence_no": sequence_no,
            "recordid": chance.choice(["unknown", f"r{sequence_no}"]),
            "error_folder": "processing-failed",
            "arrival_ts": datetime(2025, 5, 5),
            "data_b64": payload,
        }
        for sequence_no, payload in enumerate(_generate_payloads(chance))
    ]
    return rows + rows[::3]


def raw_lines(chance):
    lines = [
        json.dumps(_generate_player(chance), ensure_ascii=False) for _ in range(150)
    ] + NON_OBJECT_PAYLOADS * 2
    dated_lines = [(chance.choice(DATES[:4]), line) for line in lines + lines[:20]]
    dated_lines += [
        (DATES[4], "{}"),
        (DATES[5], "not JSON"),
        (DATES[6], '{"Puntos": " 1e3 ", "": 1, "a.b `c` ${d}": 2.0}'),
    ]
    return [
        {
            "object_id": DATES.index(day) * 10 + n % 3,
            "line_no": n,
            "processing_date": day,
            "json_line": line,
        }
        for n, (day, line) in enumerate(dated_lines, start=1)
    ]


def ranking_files(chance):
    invalid_entries = [
        5,
        None,
        "text",
        '{"IdPersona": "1", "ApellidosNombre": "A"}',
        [],
        {},
        {"IdPersona": None},
    ]
    invalid_entries += [{"idpersona": "1", "ApellidosNombre": "A"}]
    valid_files = [
        json.dumps([_generate_player(chance) for _ in range(12)], indent=indent)
        for indent in (None, 2, None, 1)
    ]
    invalid_files = [
        json.dumps([_generate_player(chance), entry, _generate_player(chance), entry])
        for entry in invalid_entries
    ]
    texts = [
        *valid_files,
        *invalid_files,
        valid_files[0],
        invalid_files[0],
        "\ufeff" + valid_files[0],
        valid_files[0] + "]",
        valid_files[0][:-9],
        "[]",
        " []\n",
    ]
    return [
        {
            "file_id": n,
            "file_name": "ranking.json",
            "received_ts": datetime(2025, 9, 7, n % 24),
            "file_text": text,
        }
        for n, text in enumerate(texts + NON_OBJECT_PAYLOADS, start=-1)
    ]


def _choose_skewed(chance, values, hot_key):
    return hot_key if chance.random() < 1 / 3 else chance.choice(values)


def _generate_player(chance):
    required_fields = {
        "IdPersona": _choose_skewed(chance, [*IDS, 7], "0"),
        "ApellidosNombre": chance.choice(NAMES),
    }
    optional_fields = [
        (
            0.9,
            "Puntos",
            [*FORMATTED_POINTS * 4, *INVALID_POINTS, 12000, 99.5, True, [1], {"a": 1}],
        ),
        (0.9, "EquipoVoleyPlaya", [*TEAMS, 7, True]),
        (0.1, "puntos", ["9"]),
        (0.2, "processing_date", ["2020-01-01", "", None, 5]),
        (0.2, "Anterior", [{"Puntos": "1,000", "puntos": 1}, {"processing_date": {}}]),
        (0.2, "Torneos", [[], [None], [1, "dos"], [{"n": 1}]]),
        (0.1, "Pareja", [None]),
        (0.1, "Vacío", [{}]),
    ]
    return required_fields | {
        key: chance.choice(values)
        for probability, key, values in optional_fields
        if chance.random() < probability
    }


def _generate_payloads(chance):
    well_formed = [b64(_generate_player(chance)) for _ in range(150)]
    latin1 = b64('{"IdPersona": "100", "ApellidosNombre": "MUÑOZ"}'.encode("latin-1"))
    malformed = [
        latin1,
        latin1.rstrip("="),
        "e30",
        "e3!0=",
        "e3\r\n0=",
        "e30=e30=",
        "====",
        "A",
        "/w==",
    ]
    return [
        *well_formed,
        *malformed,
        *(text.rstrip("=") for text in well_formed[:9]),
        *map(b64, NON_OBJECT_PAYLOADS),
    ]
