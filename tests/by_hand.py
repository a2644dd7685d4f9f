"""Pure Python, row-by-row reference implementations used to verify the Spark transformations."""

import base64
import json
import math
import re
import unicodedata
from collections import defaultdict

TIERS = ["Platino", "Oro", "Plata", "Bronce"]


def parse_strict_json(text):
    """Parse the text as exactly one JSON value, or raise ValueError."""

    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text, parse_constant=reject_constant)


def as_text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def canonical(value):
    return json.dumps(value, sort_keys=True)


def points(value):
    text = as_text(value)
    if text is None or not re.fullmatch(r"[\d\s,._eE+-]*", text, re.ASCII):
        return None
    try:
        number = float(text.replace(",", ""))
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def decode_base64(text, supply_padding=False):
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", text)
    if supply_padding:
        cleaned += "=" * (-len(cleaned) % 4)
    return (
        base64.b64decode(cleaned)
        if len(cleaned) % 4 == 0 and re.fullmatch(r"[^=]*={0,2}", cleaned)
        else None
    )


def verdict(record_id, data_b64, mend=False):
    """Validate a record, returning `(error_type, None)` or `(None, fields)` with the points parsed as a number."""
    if data_b64 is None:
        return "missing_data", None
    payload = decode_base64(data_b64, supply_padding=mend)
    if payload is None:
        return "bad_base64", None
    try:
        text = payload.decode()
    except UnicodeDecodeError:
        if not mend:
            return "bad_utf8", None
        text = payload.decode("latin-1")
    try:
        fields = parse_strict_json(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(fields, dict):
        return "not_object", None
    fields = {
        key: points(value) if key == "Puntos" else value
        for key, value in fields.items()
    }
    if fields.get("Puntos", 0) is None:
        return "bad_points", None
    return ("missing_record_id", None) if record_id is None else (None, fields)


def extract_player_fields(fields):
    if fields is None:
        return (None,) * 4
    player_id, name, team = (
        as_text(fields.get(key))
        for key in ("IdPersona", "ApellidosNombre", "EquipoVoleyPlaya")
    )
    return player_id, name, fields.get("Puntos"), team


def elements(file_text):
    """Yield each element's position, value, partition key (None if no id field) and whether an initial load sends it."""
    try:
        values = parse_strict_json(file_text)
    except ValueError:
        return
    is_loading = True
    for position, value in enumerate(values if isinstance(values, list) else []):
        has_id = isinstance(value, dict) and "IdPersona" in value
        format_id = (lambda player_id: player_id) if is_loading else as_text
        yield position, value, (
            str(format_id(value["IdPersona"])) if has_id else None
        ), is_loading and has_id
        is_loading = is_loading and has_id and "ApellidosNombre" in value


def tier(number):
    return TIERS[sum((number or 0) < threshold for threshold in (10000, 1000, 100))]


def fold(text):
    unaccented = "".join(
        c
        for c in unicodedata.normalize("NFD", text or "")
        if not unicodedata.category(c).startswith("M")
    )
    return re.sub(r"\s+", " ", unaccented.lower(), flags=re.ASCII).strip(" ")


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def build_player_histories(raw_rows):
    """Return one row per day for each player, in date order, keeping the maximum by points, team and name."""

    def sort_key(row):
        return [
            (row[column] is not None, row[column])
            for column in ("puntos", "equipovoleyplaya", "apellidosnombre")
        ]

    histories = {}
    for player_id, rows in group_by(raw_rows, lambda row: row["idpersona"]).items():
        if player_id is not None:
            rows_by_date = group_by(rows, lambda row: row["processing_date"])
            histories[player_id] = [
                max(rows_by_date[day], key=sort_key) for day in sorted(rows_by_date)
            ]
    return histories


def standings(raw_rows):
    return [history[-1] for history in build_player_histories(raw_rows).values()]


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    prefix_length = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def components(edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parent[high] = low
    return {node: find_root(node) for node in parent}
