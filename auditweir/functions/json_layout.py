"""String-level JSON operations, for input a parser would reject or alter. Each function takes SQL and returns SQL.

Nothing here uses recursion or parses numbers, so nesting depth and numeric precision are unlimited.
"""

from __future__ import annotations

from collections.abc import Iterable

from auditweir.functions.sql_text import let, literal

# Spark's parsers reject 1,000 nesting levels, 1,000 digits and 50,000-character keys. Shorter input cannot have any.
MIN_OVER_LIMIT_LENGTH = 1000
SAFE_DEPTH = 200
_SAFE_DIGITS = 320
_SAFE_KEY = 20_000

_STRING = r'"(?:[^"\\]++|\\.?)*+"?'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_BRACKET_SEGMENT = rf'(?s).(?:{_STRING}|[^"\[\]{{}}]++)*+'
_UP_TO_COMMA = rf'(?s)\G((?:{_STRING}|[^",]++)*+),'
_LONG_TOKEN = rf'(?s)("{_CHARACTER}{{{_SAFE_KEY}}}+){_CHARACTER}*+(")(?=\s*+:)|({_STRING})|(\d{{{_SAFE_DIGITS}}})\d++'
_WHITESPACE = rf"(?s)({_STRING})|\s++"
_LEADING_KEY = rf"(?s)\A({_STRING}):"
_STRUCTURAL_TOKEN = rf"(?s){_STRING}(?::(?:{_STRING}|.))?|[\[\]{{}}]"


def fit_to_parser_limits(elements: str) -> str:
    """Build an array within the parser limits that is valid JSON if and only if the array of `elements` is.

    Oversized keys and digit sequences are truncated. Containers nested deeper than `SAFE_DEPTH` are emptied, and
    their contents are appended as extra elements, one level each, so that the parser still validates all of them.
    """
    truncated = f"regexp_replace({elements}, {literal(_LONG_TOKEN)}, '$1$2$3$4')"
    opening_bracket = f"if(startswith(piece.text, ']'), '[', {literal('{')})"

    def build_fragment(level: str, text: str) -> str:
        return f"struct(greatest({level}, {SAFE_DEPTH}) AS level, piece.place AS place, {text} AS text)"

    fragments = f"""CASE
        WHEN piece.opens AND piece.level > {SAFE_DEPTH} THEN array({build_fragment("piece.level", "',' || piece.text")})
        WHEN piece.opens OR piece.level < {SAFE_DEPTH} THEN array({build_fragment("piece.level", "piece.text")})
        ELSE array(
            {build_fragment("piece.level + 1", "left(piece.text, 1)")}, {build_fragment("piece.level", f"{opening_bracket} || piece.text")}
        ) END"""
    sorted_fragments = f"sort_array(flatten(transform({_split_at_brackets(truncated)}, piece -> {fragments})))"
    return f"array_join({sorted_fragments}.text, '') || ']'"


def drop_member(members: str, key: str) -> str:
    """Remove this ASCII key, however it is escaped, from the comma-separated members of a valid object."""
    key_pattern = "".join(
        rf"(?:\x{ord(char):02x}|\\u(?i:{ord(char):04x}))" for char in key
    )
    member_pattern = literal(rf'\A\s*+"{key_pattern}"')
    return f"array_join(filter({_split_top_level(members)}, member -> NOT member RLIKE {member_pattern}), ',')"


def leaf_count(document: str) -> str:
    """Count the non-object members at any depth of a valid object. An array counts as one leaf."""
    stripped = f"regexp_replace({document}, {literal(rf'(?s){_STRING}|:[ ]*+[{{]|[{{}}]')}, '')"
    outside_arrays = f"filter({_split_at_brackets(stripped)}, piece -> piece.level = 1)"
    return f"regexp_count(array_join({outside_arrays}.text, ''), ':')"


def minify(value: str) -> str:
    """Remove the whitespace between the tokens of a valid value, as the functions below require."""
    return f"regexp_replace({value}, {literal(_WHITESPACE)}, '$1')"


def type_of(value: str) -> str:
    """Infer a minified value's JSON type from its first character."""
    types = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    types |= dict.fromkeys("-0123456789", "number")
    return f"map({', '.join(literal(part) for pair in types.items() for part in pair)})[left({value}, 1)]"


def split_container(container: str) -> str:
    """Split a minified array into its elements, or a minified object into its members, as strings."""
    return f"array_remove({_split_top_level(f'substr({container}, 2, length({container}) - 2)')}, '')"


def extract_paths(value: str, paths: Iterable[tuple[str, ...]]) -> str:
    """Extract the JSON text at each key path of a minified value, or null. For duplicate keys, the last is used."""
    lookup = (
        f"aggregate(route, whole, (holder, step) -> {_lookup_value('holder', 'step')})"
    )
    return let(
        "whole",
        value,
        f"transform(array({', '.join(map(_keys, paths))}), route -> {lookup})",
    )


def set_paths(value: str, updates: Iterable[tuple[tuple[str, ...], str]]) -> str:
    """Apply non-null (path, text) updates to a minified value in order, overwriting any non-object along a path."""
    update_structs = ", ".join(
        f"named_struct('route', {_keys(path)}, 'content', {text})"
        for path, text in updates
    )
    descend = f"(above, step) -> array_append(above, {_lookup_value('element_at(above, -1)', 'step')})"
    key = "edit.route[depth]"
    siblings = (
        f"filter({_members('holders[depth]')}, entry -> {member_key('entry')} != {key})"
    )
    members = f"array_join(array_append({siblings}, to_json(cast({key} AS variant)) || ':' || below), ',')"
    ascend = f"(below, depth) -> {literal('{')} || {members} || '}}'"
    rebuilt = f"aggregate(sequence(size(edit.route) - 1, 0), edit.content, {ascend})"
    updated = let("holders", f"aggregate(edit.route, array(whole), {descend})", rebuilt)
    return f"aggregate(array({update_structs}), {value}, (whole, edit) -> if(edit.content IS NULL, whole, {updated}))"


def extract_structural_tokens(value: str) -> str:
    """Extract a minified value's brackets, strings and members, in order.

    A member's value is truncated to its first character unless it is a string.
    """
    return f"regexp_extract_all({value}, {literal(_STRUCTURAL_TOKEN)}, 0)"


def member_key(member: str) -> str:
    """Return a minified member's unescaped key. It is parsed as a string value to avoid the key length limit."""
    return (
        f"string(try_parse_json(regexp_extract({member}, {literal(_LEADING_KEY)}, 1)))"
    )


def member_value(member: str) -> str:
    return f"regexp_replace({member}, {literal(_LEADING_KEY)}, '')"


def _lookup_value(parent: str, key: str) -> str:
    return member_value(
        f"try_element_at(filter({_members(parent)}, entry -> {member_key('entry')} = {key}), -1)"
    )


def _members(value: str) -> str:
    return f"if(startswith({value}, {literal('{')}), {split_container(value)}, array())"


def _keys(path: tuple[str, ...]) -> str:
    return f"cast(array({', '.join(map(literal, path))}) AS array<string>)"


def _split_top_level(contents: str) -> str:
    """Split the contents of a container on its top-level commas."""
    delimited = f"regexp_replace(piece.text, {literal(_UP_TO_COMMA)}, '$1' || chr(1))"
    segments = f"transform(sort_array({_split_at_brackets(contents)}), piece -> if(piece.level = 1, {delimited}, piece.text))"
    return f"split(substr(array_join({segments}, ''), 2), chr(1))"


def _split_at_brackets(contents: str) -> str:
    """Prepend `[` and split before each bracket outside a string.

    The result is an unordered array of structs with the fields `place`, `text`, `opens` and `level`.
    Nesting levels need no running sum: a bracket's overall index and its index among the brackets of its own
    kind (opening or closing) give the number of each kind before it.
    """
    segments = f"regexp_extract_all('[' || {contents}, {literal(_BRACKET_SEGMENT)}, 0)"
    is_opening = f"left(cut, 1) IN ('[', {literal('{')})"
    indexed_segments = f"transform({segments}, (cut, cut_no) -> struct(cut_no AS place, cut AS text, {is_opening} AS opens))"

    def assign_levels(condition: str, level: str) -> str:
        segment = f"struct(one.place AS place, one.text AS text, one.opens AS opens, {level} AS level)"
        return (
            f"transform(filter(placed, one -> {condition}), (one, alike) -> {segment})"
        )

    segment_arrays = assign_levels(
        "one.opens", "2 * alike + 1 - one.place"
    ), assign_levels("NOT one.opens", "one.place - 2 * alike - 1")
    return let("placed", indexed_segments, f"concat({', '.join(segment_arrays)})")
