"""SQL quoting and escaping for table and view DDL.

Entity type names and payload keys come from the data, so they may contain anything. That includes
`${...}`, which Spark would substitute with a config or environment value even inside quotes.
"""

from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType


def literal(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    quoted = "`" + name.replace("`", "``") + "`"
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted


def bind(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates `body` with `name` bound to `value`, which is computed only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _type_name(data_type: DataType) -> str:
    match data_type:
        case StructType():
            return f"struct<{', '.join(map(column_definition, data_type))}>"
        case ArrayType():
            return f"array<{_type_name(data_type.elementType)}>"
        case MapType():
            return f"map<{_type_name(data_type.keyType)}, {_type_name(data_type.valueType)}>"
        case _:
            return data_type.simpleString()


def column_definition(field: StructField) -> str:
    """Format a field's name and type as a CREATE TABLE column definition."""
    return f"{identifier(field.name)} {_type_name(field.dataType)}"
