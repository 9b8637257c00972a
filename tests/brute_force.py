"""Pure-Python reference implementations used to verify Spark results."""

import hashlib
import json
import re
from collections import defaultdict
from datetime import datetime, timezone
from decimal import Decimal

INVALID_JSON = object()

KINDS = {
    str: "string",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def _reject_constant(constant):
    raise ValueError(constant)


def parse(text):
    try:
        return json.loads(
            text,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def members(text):
    value = parse(text)
    return value if isinstance(value, dict) else {}


def kind(value):
    return KINDS.get(type(value))


def cell(value):
    match kind(value):
        case "string":
            return value
        case "boolean":
            return json.dumps(value)
        case "number":
            formatted = f"{value:f}" if value else "0"
            return formatted.rstrip("0").rstrip(".") if "." in formatted else formatted
    return None


def frozen(value):
    """Make a JSON value hashable, preserving key order and types but ignoring formatting."""
    if isinstance(value, dict):
        return ("object", *[(key, frozen(item)) for key, item in value.items()])
    if isinstance(value, list):
        return ("array", *map(frozen, value))
    return (kind(value), value)


def moment(text):
    hour_minute = r"([01]\d|2[0-3]):[0-5]\d"
    pattern = rf"\d{{4}}-\d\d-\d\d([ T]{hour_minute}(:\d\d(\.\d{{1,6}})?)?(Z|[+-]{hour_minute})?)?"
    if not isinstance(text, str) or not re.fullmatch(pattern, text, re.ASCII):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def mask(record, keys):
    def mask_value(value):
        return sha256(value) if isinstance(value, str) else ""

    return {
        k: mask_value(v) if k in keys and v is not None else v
        for k, v in record.items()
    }


def walk(value, path=""):
    """Recursively yield `(path, value)` for every nested value."""
    if isinstance(value, dict):
        entries = [
            (k.replace("~", "~0").replace("/", "~1"), v) for k, v in value.items()
        ]
    else:
        entries = [("~*", item) for item in value] if isinstance(value, list) else []
    for segment, child in entries:
        yield f"{path}/{segment}", child
        yield from walk(child, f"{path}/{segment}")


def children(value, table_path="", row_path=""):
    """Yield `(table path, row path, value)` for every nested object and array element."""
    if isinstance(value, dict):
        entries = [
            (*[k.replace("~", "~0").replace("/", "~1")] * 2, v)
            for k, v in value.items()
        ]
    else:
        entries = (
            [("~*", *item) for item in enumerate(value, 1)]
            if isinstance(value, list)
            else []
        )
    for table_segment, row_segment, child in entries:
        paths = f"{table_path}/{table_segment}", f"{row_path}/{row_segment}"
        if isinstance(child, dict) or isinstance(value, list):
            yield *paths, child
        yield from children(child, *paths)


def group_by(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def nulls_first_key(*columns):
    return lambda row: [(row[column] is not None, row[column]) for column in columns]


def latest_versions(log):
    sort_key = nulls_first_key("event_moment", "entity_id", "entity_data")
    return [
        max(rows, key=sort_key)
        for rows in group_by(log, "entity_type", "entity_href").values()
    ]


def discovered_keys(rows):
    sort_key = nulls_first_key(
        "event_moment", "entity_href", "entity_id", "entity_data"
    )
    sample = [
        row["entity_data"] for row in sorted(rows, key=sort_key, reverse=True)[:999]
    ]
    objects = [text for text in sample if isinstance(parse(text), dict)]
    return list(
        members(
            max(objects, key=lambda t: len(re.findall('"[^"]*":', t)), default=None)
        )
    )


def column_names(keys):
    names = []
    for key in keys:
        is_reserved = key.lower() in ("entity_href", "entity_id", "event_moment")
        name = base_name = f"entity_{key}" if is_reserved else key
        suffix = 1
        while name.lower() in map(str.lower, names):
            suffix += 1
            name = f"{base_name}_{suffix}"
        names.append(name)
    return names


def masked_keys(tables, entity_type):
    return {
        r["json_key"]
        for r in tables.rows("mask_rules")
        if r["entity_type"] == entity_type
    }


def records(tables):
    """Yield `(response, spec, date_key, ordinal, value)` per element of a well-formed response."""
    specs = {spec["feed"]: spec for spec in tables.rows("feed_specs")}
    for response in tables.rows("api_responses"):
        if (spec := specs.get(response["feed"])) is None:
            continue
        if spec["shape"] == "array":
            arrays = {None: parse(response["body"])}
        else:
            arrays = members(response["body"]).get(spec["records_field"])
        for date_key, array in arrays.items() if isinstance(arrays, dict) else []:
            for ordinal, value in enumerate(
                array if isinstance(array, list) else [], 1
            ):
                yield response, spec, date_key, ordinal, value


def loadable_records(tables):
    """Yield `(spec, href, id, record, timestamp)` for records with a valid href and timestamp."""
    for _, spec, date_key, _, record in records(tables):
        if isinstance(record, dict):
            href = cell(record.get(spec["href_field"]))
            timestamp = moment(
                record.get(spec["time_field"]) if date_key is None else date_key
            )
            if href is not None and timestamp is not None:
                yield spec, href, cell(record.get(spec["id_field"])), record, timestamp
