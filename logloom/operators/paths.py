"""Profile the JSON paths in payloads at every nesting depth."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from logloom.functions import trees

_COUNTS_SCHEMA = (
    "entity_type string, json_path string, kind string, depth bigint, occurrences bigint, "
    "log_rows bigint"
)


def profile_nested_paths(log: DataFrame) -> DataFrame:
    """Return the depth, occurrence count and log row count of each payload path, by JSON type.

    Paths are JSON Pointers in which `~*` matches any array element. Spark expressions cannot
    recurse, so payloads are traversed in Python. Many payloads share the same structure, so each
    task counts distinct structures, expands each into paths only once, and emits the totals.

    The helpers are nested so that they are serialized with the job and nothing needs to be
    installed on the executors.
    """

    def extract_structure(root: object) -> tuple:
        """Return each container's keys and value types, breadth first. Arrays have no keys."""
        structure = []
        containers = [root] if type(root) in (dict, list) else []
        for container in containers:
            is_object = type(container) is dict
            values = container.values() if is_object else container
            structure.append(
                (tuple(container) if is_object else None, tuple(map(type, values)))
            )
            containers += [value for value in values if type(value) in (dict, list)]
        return tuple(structure)

    def iter_paths(structure: tuple) -> Iterator[tuple[str, str, int]]:
        container_paths = [""]
        for parent, (keys, value_types) in zip(container_paths, structure):
            for index, value_type in enumerate(value_types):
                path = f"{parent}/{'~*' if keys is None else trees.to_pointer_segment(keys[index])}"
                yield path, trees.JSON_TYPES[value_type], path.count("/")
                if value_type in (dict, list):
                    container_paths.append(path)

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entity_types, payloads = batch.to_pydict().values()
            structure_counts = Counter(
                zip(entity_types, map(extract_structure, trees.parse_all(payloads)))
            )
            occurrences, log_rows = Counter(), Counter()
            for (entity_type, structure), payload_count in structure_counts.items():
                for path_info, path_count in Counter(iter_paths(structure)).items():
                    occurrences[entity_type, *path_info] += payload_count * path_count
                    log_rows[entity_type, *path_info] += payload_count
            if counts := [
                (*key, total, log_rows[key]) for key, total in occurrences.items()
            ]:
                names = [
                    "entity_type",
                    "json_path",
                    "kind",
                    "depth",
                    "occurrences",
                    "log_rows",
                ]
                yield pa.record_batch(list(zip(*counts)), names)

    return (
        log.select("entity_type", "entity_data")
        .dropna()
        .mapInArrow(count_paths, _COUNTS_SCHEMA)
        .groupBy(
            "entity_type", "json_path", "kind", col("depth").cast("int").alias("depth")
        )
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.sum("log_rows").alias("log_rows"),
        )
    )
