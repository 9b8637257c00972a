r"""Lossless, schemaless JSON handling with built-in Spark functions.

Spark's JSON functions each lose information that a change log needs. `get_json_object` cannot tell
the string "[1]" from the array [1], variants sort keys and reject duplicates, all of them round
high-precision numbers, and all of them ignore trailing text after the first value.

This module gets exact results from `from_json` by preprocessing its input. A space is inserted
after every double quote, so strings and keys, and nothing else, start with a space. The rare
numbers that a double might alter are quoted with a `#` prefix. Values parsed from this text are
called *nodes*, and their first character identifies their JSON type:

    JSON    "[1]"    [1]    1.5    1e400     true    null
    node    ␣[1]     [1]    1.5    #1e400    true    NULL

An object's *members* are a map of nodes in document order, in which a duplicate key keeps its first
position and its last value. Treat nodes and members as opaque and access them through this module.

Persistent views need these expressions as SQL strings, so most are written that way, and the column
functions are built from the same SQL. Input that exceeds the limits of Spark's parser falls back to
`unbounded_json`; containers in such input have a trailing space and use the fallback parser too.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    btrim,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    map_entries,
    map_keys,
    regexp_extract_all,
    replace,
    to_json,
    transform,
    when,
)

from logloom.functions.sql_text import bind, literal
from logloom.functions.unbounded_json import NUMBER, children_sql

# Numbers with a larger exponent are not expanded, so a few bytes of input cannot exhaust memory.
MAX_EXPONENT = 9_999_999

# Input up to this size cannot exceed any limit of Spark's parser.
_ALWAYS_PARSE_MAX_BYTES = 1000

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxStringLen', '2147483647')"
)

# Maps a node's first character to its JSON type. Any other character indicates a number.
_JSON_TYPE_BY_PREFIX = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_ESCAPED_QUOTE = r"\u0022"
_ESCAPED_BACKSLASH = r"\u005c"

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'

# Cheap check for numbers that a double would round or reformat: an exponent, eight digits on one
# side of the decimal point, a fraction below 0.001, or a negative zero.
_PRECISION_LOSS_PATTERN = (
    r"[.eE](?<=\d.)"
    r"(?:\d{8}|(?<=\d{8}\.)|(?<=\D0\.)000|(?<=-0\.)0|(?<!\.)[+-]?\d++(?![^\s,}\]]))"
)

# Without these substrings, no string can be mistaken for a container or a number, so cells can be
# extracted without padding.
_AMBIGUOUS_SUBSTRINGS = ('"[', '"{', '.0"', r"\u00")

# Captures everything up to the next non-integer number, then the number itself.
_NEXT_FRACTION = rf'\G((?:[^"\d-]++|{_STRING}|-?\d++(?![.eE]))*+)({NUMBER})(?!\s*:)'

# Captures the next string in a container that is neither a key nor a quoted number.
_NEXT_STRING = rf'\G(?:[^"]++|{_STRING}:|"#[^"]*+")*+({_STRING})'

# Matches the sign of a zero, leading zeros and trailing fractional zeros.
_REDUNDANT_DIGITS = r"^-(?=[0.]*+$)|(?<![\d.])0+(?=\d)|(?:\.|(?<=[1-9]))0*+$"

_SURROGATE_PAIR = r"\\uD[89AB]\p{XDigit}{2}\\uD[C-F]\p{XDigit}{2}"


def _pad_sql(text: str) -> str:
    return f"""replace({text}, '"', '" ')"""


def _decode_sql(padded: str) -> str:
    return f"""replace(substring({padded}, 2), '" ', '"')"""


def _preprocess_sql(text: str) -> str:
    needs_rewrite = f"{text} RLIKE r'{_PRECISION_LOSS_PATTERN}' OR contains({text}, r'{_ESCAPED_QUOTE}')"
    escaped_backslashes = rf"replace({text}, r'\\', r'{_ESCAPED_BACKSLASH}')"
    normalized = rf"""replace({escaped_backslashes}, r'{_ESCAPED_QUOTE}', r'\"')"""
    rewritten = (
        f"""regexp_replace({_pad_sql(normalized)}, r'{_NEXT_FRACTION}', '$1"#$2"')"""
    )
    return f"if({needs_rewrite}, {rewritten}, {_pad_sql(text)})"


def _parse_with_sentinel_sql(preprocessed: str, schema: str, sentinel: str) -> str:
    """Build SQL that parses `[text, sentinel]` to detect trailing content.

    The text is a single complete value only if the sentinel is the second of exactly two elements.
    The sentinel contains the string "[" with no leading space, which preprocessing cannot produce.
    """
    wrapped = f"concat('[', {preprocessed}, ',{sentinel}]')"
    return f"from_json({wrapped}, 'array<{schema}>', {_STRICT_JSON_OPTIONS})"


def _needs_fallback_sql(preprocessed: str, open_bracket: str) -> str:
    """Build SQL that checks if text rejected by Spark may still be a container of this type."""
    is_long = f"octet_length({preprocessed}) > {_ALWAYS_PARSE_MAX_BYTES}"
    return rf"{is_long} AND {preprocessed} RLIKE r'\A\s*+\{open_bracket}'"


def _fallback_entries_sql(preprocessed: str) -> str:
    keys = "filter(children, (child, i) -> i % 2 = 0)"
    entry = "named_struct('key', key, 'value', children[2 * i + 1])"
    return bind(
        "children",
        children_sql(preprocessed),
        f"transform({keys}, (key, i) -> {entry})",
    )


def _has_unique_keys_sql(members: str) -> str:
    return f"size(array_distinct(map_keys({members}))) = size({members})"


def _deduplicate_keys_sql(entries: str) -> str:
    """Build SQL that converts entries to a map, keeping each key's first position and last value.

    Entries are sorted by key so that duplicates are adjacent.
    """
    by_key = f"sort_array(transform({entries}, (e, i) -> struct(e.key k, i place, e.value v)))"
    first_entries = "filter(sorted, (e, i) -> NOT e.k <=> get(sorted, i - 1).k)"
    last_entries = "filter(sorted, (e, i) -> NOT e.k <=> get(sorted, i + 1).k)"
    merged = f"zip_with({first_entries}, {last_entries}, (a, z) -> struct(a.place place, struct(a.k, z.v) entry))"
    return bind("sorted", by_key, f"map_from_entries(sort_array({merged}).entry)")


def _parse_object_sql(preprocessed: str) -> str:
    is_complete = "size(p) = 2 AND get(p, 1)[''] = '['"
    entries = (
        f"CASE WHEN {is_complete} THEN map_entries(p[0]) "
        f"WHEN {_needs_fallback_sql('t', '{')} THEN {_fallback_entries_sql('t')} END"
    )
    use_fast_path = f"{is_complete} AND {_has_unique_keys_sql('p[0]')}"
    members = f"if({use_fast_path}, p[0], {_deduplicate_keys_sql(entries)})"
    return bind(
        "t",
        preprocessed,
        bind(
            "p",
            _parse_with_sentinel_sql("t", "map<string,string>", '{"":"["}'),
            members,
        ),
    )


def _plain_number_sql(number: str) -> str:
    digits = rf"regexp_replace({number}, r'[eE].*|\D', '')"
    exponent = f"double(split(concat({number}, 'e0'), '[eE]')[1])"
    integer_len = rf"length(regexp_extract({number}, r'\d+', 0)) + int({exponent})"
    fraction_len = rf"length(regexp_extract({number}, r'\.(\d+)', 1)) - int({exponent})"
    expanded = (
        f"concat(regexp_extract({number}, '^#(-?)', 1), '0', rpad({digits}, {integer_len}, '0'), "
        f"'.', reverse(rpad(reverse({digits}), {fraction_len}, '0')))"
    )
    normalized = f"regexp_replace({expanded}, r'{_REDUNDANT_DIGITS}', '')"
    return f"if(abs({exponent}) > {MAX_EXPONENT}, substring({number}, 2), {normalized})"


def _unpadded_cell_sql(value: str) -> str:
    """Build SQL for the cell value of an unpadded node.

    A double that needs no preprocessing is already in plain decimal form, except for a final `.0`.
    """
    return (
        f"CASE WHEN startswith({value}, '{{') OR startswith({value}, '[') THEN NULL "
        f"WHEN endswith({value}, '.0') THEN substring_index({value}, '.', 1) ELSE {value} END"
    )


def _cell_sql(node: str) -> str:
    return (
        f"CASE WHEN startswith({node}, ' ') THEN {_decode_sql(node)} "
        f"WHEN startswith({node}, '#') THEN {_plain_number_sql(node)} "
        f"ELSE {_unpadded_cell_sql(node)} END"
    )


def _key_sql(key: str) -> str:
    return literal(" " + key.replace('"', '" '))


def cells_sql(text: str, keys: Sequence[str]) -> str:
    """Build SQL for an array of each key's cell value. Most payloads skip preprocessing."""
    ambiguity_checks = [
        f"contains({text}, r'{substring}')" for substring in _AMBIGUOUS_SUBSTRINGS
    ]
    needs_preprocessing = " OR ".join(
        [*ambiguity_checks, f"{text} RLIKE r'{_PRECISION_LOSS_PATTERN}'"]
    )
    parsed = _parse_object_sql(f"if(care, {_preprocess_sql(text)}, {text})")

    def extract_cells_sql(key_literals: map, cell_expr: str) -> str:
        key_array = f"CAST(array({', '.join(key_literals)}) AS array<string>)"
        return f"transform(transform({key_array}, k -> pairs[k]), v -> {cell_expr})"

    slow_path = extract_cells_sql(map(_key_sql, keys), _cell_sql("v"))
    fast_path = extract_cells_sql(map(literal, keys), _unpadded_cell_sql("v"))
    return bind(
        "care",
        needs_preprocessing,
        bind("pairs", parsed, f"if(care, {slow_path}, {fast_path})"),
    )


def _transform_with_sql(body: str, values: Column) -> Column:
    """Evaluate a SQL expression with `x` bound to each element of an array."""
    return call_function("transform", values, expr(f"x -> {body}"))


def _apply_sql(body: str, value: Column | str) -> Column:
    """Evaluate a SQL expression with `x` bound to a column, computing that column only once."""
    return _transform_with_sql(body, array(value))[0]


def parse_object(text: Column | str) -> Column:
    """Parse JSON text into members; null unless it is exactly one valid JSON object."""
    return _apply_sql(_parse_object_sql(_preprocess_sql("x")), text)


def parse_array(text: Column | str) -> Column:
    """Parse JSON text into element nodes; null unless it is exactly one valid JSON array."""
    elements = (
        "CASE WHEN size(p) = 2 AND get(p, 1) = array('[') THEN p[0] "
        f"WHEN {_needs_fallback_sql('t', '[')} THEN {children_sql('t')} END"
    )
    parsed = bind(
        "p", _parse_with_sentinel_sql("t", "array<string>", '["["]'), elements
    )
    return _apply_sql(bind("t", _preprocess_sql("x"), parsed), text)


def parse_json_type(text: Column | str) -> Column:
    """Return the JSON type of the text; null unless it is exactly one valid JSON value."""
    fallback = bind(
        "found", children_sql("concat('[', t, ']')"), "if(size(found) = 1, found, NULL)"
    )
    elements = (
        "CASE WHEN size(p) = 2 AND get(p, 1) = '[' THEN p "
        f"WHEN octet_length(t) > {_ALWAYS_PARSE_MAX_BYTES} THEN {fallback} END"
    )
    parsed = bind("p", _parse_with_sentinel_sql("t", "string", '"["'), elements)
    return transform(_apply_sql(bind("t", _preprocess_sql("x"), parsed), text), kind)[0]


def _children_of_sql(node: str, open_bracket: str, schema: str) -> str:
    use_native_parser = (
        f"startswith({node}, '{open_bracket}') AND NOT endswith({node}, ' ')"
    )
    return f"if({use_native_parser}, from_json({node}, '{schema}', {_STRICT_JSON_OPTIONS}), NULL)"


def get_members(node: Column) -> Column:
    """Return the members of an object node, or null for any other node."""
    entries = f"if(x LIKE '{{% ', {_fallback_entries_sql('x')}, map_entries(p))"
    members = f"if(p IS NOT NULL AND {_has_unique_keys_sql('p')}, p, {_deduplicate_keys_sql(entries)})"
    return _apply_sql(
        bind("p", _children_of_sql("x", "{", "map<string,string>"), members), node
    )


def get_elements(node: Column) -> Column:
    """Return the element nodes of an array node, or null for any other node."""
    native_elements = _children_of_sql("x", "[", "array<string>")
    return _apply_sql(f"if(x LIKE '[% ', {children_sql('x')}, {native_elements})", node)


def _encode_key(key: Column | str) -> Column:
    if isinstance(key, str):
        return expr(_key_sql(key))
    return concat(lit(" "), replace(key, lit('"'), lit('" ')))


def get_member(object_members: Column, key: Column | str) -> Column:
    """Look up a node by exact, case-sensitive key, given as a string or a column."""
    return object_members[_encode_key(key)]


def has_member(object_members: Column, key: Column | str) -> Column:
    """Return whether an object contains the key, even if its value is JSON null."""
    return array_contains(map_keys(object_members), _encode_key(key))


def keys(object_members: Column) -> Column:
    """Return an object's decoded keys in document order."""
    return _transform_with_sql(_decode_sql("x"), map_keys(object_members))


def get_entries(object_members: Column) -> Column:
    """Return an object's members as an array of `(json_key, node)` structs in document order."""
    entry = f"named_struct('json_key', {_decode_sql('x.key')}, 'node', x.value)"
    return _transform_with_sql(entry, map_entries(object_members))


def kind(node: Column) -> Column:
    """Return a node's JSON type: 'string', 'number', 'boolean', 'null', 'object' or 'array'."""
    map_args = ", ".join(
        f"'{prefix}', '{name}'" for prefix, name in _JSON_TYPE_BY_PREFIX.items()
    )
    first_char = coalesce(F.substring(node, 1, 1), lit("n"))
    return coalesce(expr(f"map({map_args})")[first_char], lit("number"))


def decode_string(node: Column) -> Column:
    """Return the decoded value of a string node, or null for any other node."""
    return _apply_sql(f"if(startswith(x, ' '), {_decode_sql('x')}, NULL)", node)


def cell(node: Column) -> Column:
    """Convert a scalar node to text: the decoded string, 'true', 'false' or the exact number.

    Numbers use plain decimal notation without trailing fractional zeros. Return null for JSON null,
    objects and arrays.
    """
    return _apply_sql(_cell_sql("x"), node)


def extract_strings(node: Column) -> Column:
    """Extract all decoded string values from a node's text, at any depth, excluding keys.

    Unlike `extract_payload_strings`, this includes nested values overwritten by a duplicate key.
    """
    quoted = regexp_extract_all(node, lit(_NEXT_STRING), 1)
    json_array = concat(lit("["), array_join(quoted, ","), lit("]"))
    nested = _apply_sql(_children_of_sql("x", "[", "array<string>"), json_array)
    string_nodes = (
        when(node.startswith(" "), array(node))
        .when(node.contains('"'), nested)
        .otherwise(array())
    )
    return _transform_with_sql(_decode_sql("x"), string_nodes)


def quote(text: Column) -> Column:
    """Encode plain text as a JSON string."""
    return btrim(to_json(array(text)), lit("[]"))


def serialize_node(node: Column) -> Column:
    """Serialize a node to compact JSON, preserving key order and leaving non-ASCII unescaped."""
    unquoted_numbers = (
        """if(contains(x, '"#'), regexp_replace(x, '"#([^"]*+)"', '$1'), x)"""
    )
    container = f"""rtrim(replace({unquoted_numbers}, '" ', '"'))"""
    surrogate_pairs = f"array_distinct(regexp_extract_all(x, r'{_SURROGATE_PAIR}', 0))"
    unescape = """(text, pair) -> replace(text, pair, get_json_object('"' || pair || '"', '$'))"""
    return _apply_sql(
        "CASE WHEN x IS NULL THEN 'null' "
        f"WHEN startswith(x, ' ') THEN btrim(to_json(array({_decode_sql('x')})), '[]') "
        """WHEN NOT contains(x, '"') THEN btrim(x, '# ') """
        rf"WHEN contains(x, r'\uD') THEN aggregate({surrogate_pairs}, {container}, {unescape}) "
        f"ELSE {container} END",
        node,
    )
