"""Explode nested payload objects and array elements into rows."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logloom.functions import trees
from logloom.model import ENTITY

CHILD_SCHEMA = (
    "entity_type string, entity_href string, table_path string, row_path string, "
    "cells map<string,string>, value string"
)

_ROWS_PER_BATCH = 10_000


def explode_nested_children(versions: DataFrame) -> DataFrame:
    """Return one row per object and array element nested in a payload, at any depth.

    `row_path` is the child's JSON Pointer with 1-based array indices, and `table_path` replaces
    each index with `~*`. Objects store all their fields in `cells`; other children store their cell
    in `value`. Spark expressions cannot recurse, so tasks traverse the payloads in Python.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHILD_SCHEMA))

    def iter_children(parent: object) -> Iterator[tuple[str, object, object]]:
        if type(parent) is list:
            yield from (("~*", index, child) for index, child in enumerate(parent, 1))
        elif type(parent) is dict:
            for key, child in parent.items():
                if type(child) in (dict, list):
                    yield trees.to_pointer_segment(key), trees.to_pointer_segment(
                        key
                    ), child

    def to_cells(members: dict) -> dict[str, str | None]:
        return {
            trees.replace_lone_surrogates(key): trees.to_cell(item)
            for key, item in members.items()
        }

    def traverse(root: object) -> Iterator[tuple]:
        stack = [("", "", root)]
        while stack:
            table_path, row_path, parent = stack.pop()
            for table_segment, row_segment, child in iter_children(parent):
                paths = f"{table_path}/{table_segment}", f"{row_path}/{row_segment}"
                if type(child) is dict:
                    yield *paths, to_cells(child), None
                elif type(parent) is list:
                    yield *paths, None, trees.to_cell(child)
                if type(child) in (dict, list):
                    stack.append((*paths, child))

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            types, hrefs, texts = batch.to_pydict().values()
            payloads = zip(types, hrefs, trees.parse_all(texts))
            rows = (
                (*entity, *child)
                for *entity, root in payloads
                for child in traverse(root)
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return versions.select(*ENTITY, "entity_data").mapInArrow(
        explode_batches, CHILD_SCHEMA
    )
