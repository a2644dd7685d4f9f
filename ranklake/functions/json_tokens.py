"""Regex-based JSON tokenization that preserves the source text of every value.

These helpers take and return SQL expressions. Run time is linear in the input length, regardless of structure.
"""

STRING = r'"[^"\\]*+(?:\\(?s:.)[^"\\]*+)*+"'
_TOKEN = rf'{STRING}|[\[\]{{}},:]|[^\s\[\]{{}},:"]++'


def let_sql(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates `value` once and binds it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def indices_sql(count: str) -> str:
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def tokens_sql(text: str) -> str:
    """Build SQL that tokenizes valid JSON into strings, literals and punctuation, skipping whitespace."""
    return f"regexp_extract_all({text}, r'{_TOKEN}', 0)"


def split_container_sql(text: str) -> str:
    """Build SQL that splits valid JSON into raw array elements, or alternating raw object keys and values."""

    def token_positions_sql(*symbols: str) -> str:
        return f"filter(sequence(1, size(tokens) - 1), i -> tokens[i] IN {symbols})"

    # Tokens between the k-th closing bracket and the (k+1)-th opening bracket are top-level, if the latter comes later.
    top_level = """flatten(zip_with(
        array_prepend(closings, 0), array_append(openings, size(tokens) - 1),
        (closed, opened) -> IF(closed < opened, sequence(closed, opened), array())))"""
    split_points = f"concat(array(0), filter({top_level}, i -> tokens[i] IN (',', ':')), array(size(tokens) - 1))"
    part = "array_join(transform(sequence(cuts[k] + 1, cuts[k + 1] - 1), i -> tokens[i]), '')"
    parts = let_sql(
        "cuts", split_points, f"transform(sequence(0, size(cuts) - 2), k -> {part})"
    )
    split_expr = let_sql(
        "openings",
        token_positions_sql("[", "{"),
        let_sql("closings", token_positions_sql("]", "}"), parts),
    )
    return let_sql(
        "tokens", tokens_sql(text), f"IF(size(tokens) > 2, {split_expr}, array())"
    )


def truncate_depth_sql(text: str, max_depth: int) -> str:
    """Build SQL that replaces arrays and objects nested deeper than `max_depth` in valid JSON with empty strings."""

    def boundary_positions_sql(symbols: tuple[str, str], depth_expr: str) -> str:
        # A bracket's depth follows from its index among opening or closing brackets (k) and among all brackets (j).
        bracket_indices = f"filter({indices_sql('size(brackets)')}, j -> tokens[brackets[j]] IN {symbols})"
        return f"transform(filter({bracket_indices}, (j, k) -> {depth_expr} = {max_depth + 1}), j -> brackets[j])"

    retained_segments = f"""zip_with(
        array_prepend({boundary_positions_sql(("]", "}"), "j - 2 * k")}, -1),
        array_append({boundary_positions_sql(("[", "{"), "2 * k + 1 - j")}, size(tokens)),
        (closed, opened) -> array_join(transform(sequence(closed + 1, opened - 1), i -> tokens[i]), ''))"""
    brackets = (
        "filter(sequence(0, size(tokens) - 1), i -> tokens[i] IN ('[', '{', ']', '}'))"
    )
    pruned = let_sql(
        "tokens",
        tokens_sql(text),
        let_sql("brackets", brackets, f"""array_join({retained_segments}, '""')"""),
    )
    return rf"IF(regexp_count({text}, r'[\[{{]') > {max_depth}, {pruned}, {text})"
