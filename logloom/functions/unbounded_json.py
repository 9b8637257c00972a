"""Split a JSON array or object of any depth and size into its child elements, in Spark SQL.

Spark's JSON parser rejects nesting beyond 1,000 levels, numbers of over 1,000 digits and keys of
over 50,000 characters. This module is the fallback for those rare payloads. It is much slower, but
it has no such limits, and as plain SQL it also works inside persisted views.
"""

from logloom.functions.sql_text import bind

NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

_STRICT_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
# Invalid input consumes the rest of the text and yields an empty token, which has no transition.
_TOKEN = rf"({_STRICT_STRING}|{NUMBER}|true|false|null|[\[\]{{}},:])|[^ \t\n\r](?s:.*+)"

# The JSON grammar as pushdown automaton transitions: current state, input token, replacement
# states. Token 1 is a string and 0 is any other scalar. V expects a value, K a key and C a colon;
# A and O are the states at the start of an array or object, and a and o follow one of its values.
_STATE_TRANSITIONS = "V0> V1> V[>A V{>O A0>a A1>a A[>Aa A{>Oa A]> a,>Va a]> O1>Co O}> K1>C C:>V o,>Ko o}>"


def children_sql(json_expr: str) -> str:
    """Build SQL that returns an array's elements, or an object's alternating keys and values.

    Strings are decoded, numbers with a decimal point are prefixed with `#`, and nested containers
    become compact JSON with one trailing space. The result is null unless the input is exactly one
    standard JSON value.
    """
    token_class = (
        r"""if(startswith(token, '"'), '1', if(token RLIKE r'\d|..', '0', token))"""
    )
    transition = f"str_to_map('{_STATE_TRANSITIONS}', ' ', '>')[concat(substring(scan.due, 1, 1), {token_class})]"
    at_top_level = "scan.due IN ('V', 'a', 'o', 'Co')"
    next_state = (
        f"named_struct('due', concat({transition}, substring(scan.due, 2)), 'seen', scan.seen + 1, "
        f"'cuts', if({at_top_level}, concat(scan.cuts, array(scan.seen + 1)), scan.cuts))"
    )
    raw_children = (
        "transform(slice(scan.cuts, 2, size(scan.cuts)), (cut, i) -> "
        "array_join(slice(tokens, scan.cuts[i] + 1, cut - scan.cuts[i] - 1), ''))"
    )
    child_value = (
        """CASE WHEN startswith(piece, '"') THEN get_json_object(piece, '$') """
        "WHEN substring(piece, 1, 1) IN ('{', '[') THEN concat(piece, ' ') "
        "WHEN contains(piece, '.') THEN concat('#', piece) "
        "WHEN piece = '-0' THEN '0' WHEN piece <> 'null' THEN piece END"
    )
    initial_state = (
        "named_struct('due', 'V', 'seen', 0, 'cuts', CAST(array() AS array<int>))"
    )
    finish = (
        f"if(scan.due = '', transform({raw_children}, piece -> {child_value}), NULL)"
    )
    children = f"aggregate(tokens, {initial_state}, (scan, token) -> {next_state}, scan -> {finish})"
    return bind("tokens", f"regexp_extract_all({json_expr}, r'{_TOKEN}', 1)", children)
