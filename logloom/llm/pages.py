"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Pages on the same host that are adjacent in path order nearly always share a template. Their lines
are aligned by longest common subsequence (LCS), and the shared lines are removed.

Diffing alone would keep an advert or a comment that differs on every page, and would remove a
sentence that two articles both quote. Explicit markup therefore overrides it in both directions:
marked boilerplate is always dropped, and the prose of an `article` element is always kept.
"""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    lag,
    lead,
    lower,
    regexp_extract,
    size,
    spark_partition_id,
)

from logloom.llm.batches import map_batches, stored
from logloom.llm.documents import sanitise_text
from logloom.llm.markup import parse_outline
from logloom.operators.skew import salted_join, spread

# Captures the host and the path, including the query string.
_URL = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
_SKETCH = "struct<path: string, title: bigint, lines: array<bigint>>"

# A neighbour with the same title and at least this fraction of a page's text is a duplicate.
_DUPLICATE_THRESHOLD = 0.8


def _lcs_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between `left` and each prefix of `right`."""
    lengths = np.zeros(len(right) + 1, np.int32)
    for line in left:
        candidate_lengths = np.maximum(lengths[1:], lengths[:-1] + (right == line))
        lengths[1:] = np.maximum.accumulate(candidate_lengths)
    return lengths


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return np.append(left[: len(right)] == right[: len(left)], False).argmin()


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in `left` of an LCS, using Hirschberg's linear-space algorithm."""
    indices = np.flatnonzero(np.isin(left, right))
    if len(indices) <= 1:
        return indices
    left, right = left[indices], right[np.isin(right, left)]
    head = _common_prefix_length(left, right)
    tail = _common_prefix_length(left[head:][::-1], right[head:][::-1])
    left = left[head : len(left) - tail]
    right = right[head : len(right) - tail]
    mid = len(left) // 2
    forward_lengths = _lcs_prefix_lengths(left[:mid], right)
    split = np.argmax(
        forward_lengths + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    first_half = head + longest_common_subsequence(left[:mid], right[:split])
    second_half = head + mid + longest_common_subsequence(left[mid:], right[split:])
    return indices[
        np.concatenate([np.arange(head), first_half, second_half, np.arange(-tail, 0)])
    ]


def _line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode()) >> 1


def _parse_outlines(pages: DataFrame) -> DataFrame:
    """Parse each page once into its `sketch`, `lines` and line `lengths`.

    Lines dropped based on markup are null. `undecided` holds the indices of unclassified lines.
    """

    def parse_page(path: str, html: str) -> tuple:
        page = parse_outline(html)
        sketch = path, _line_hash(page.title or path), list(map(_line_hash, page.lines))
        lines = [
            None if keep is False else line
            for line, keep in zip(page.lines, page.rulings)
        ]
        undecided = [i for i, keep in enumerate(page.rulings) if keep is None]
        return sketch, lines, list(map(len, page.lines)), undecided

    def parse_batch(batch: pa.RecordBatch) -> list:
        parsed = map(parse_page, batch["path"].to_pylist(), batch["html"].to_pylist())
        return [*batch.drop_columns("html").columns, *zip(*parsed)]

    host, path = (regexp_extract(sanitise_text("url"), _URL, group) for group in (1, 2))
    normalised_pages = pages.select(
        col("page_id").cast("bigint"),
        "url",
        lower(host).alias("host"),
        path.alias("path"),
        sanitise_text("html").alias("html"),
    )
    schema = (
        f"page_id bigint, url string, host string, path string, sketch {_SKETCH}, "
        "lines array<string>, lengths array<int>, undecided array<int>"
    )
    return stored(map_batches(spread(normalised_pages), parse_batch, schema))


def _find_neighbour_pages(outlines: DataFrame) -> DataFrame:
    """For each host and path, return one sketch from the previous path and one from the next.

    URLs are range-partitioned evenly, regardless of host size. Only the first and last sketch of
    a host in each partition are exchanged across partition boundaries.
    """
    sketches = outlines.groupBy("host", "path").agg(F.max("sketch").alias("sketch"))
    partitioned = sketches.repartitionByRange("host", "path")
    sketches = stored(partitioned.withColumn("range", spark_partition_id()))
    host_window = Window.partitionBy("host").orderBy("range")
    range_window = Window.partitionBy("host", "range").orderBy("path")
    boundaries = sketches.groupBy("host", "range").agg(
        lag(F.max("sketch")).over(host_window).alias("before"),
        lead(F.min("sketch")).over(host_window).alias("after"),
    )
    prev_sketch = coalesce(lag("sketch").over(range_window), "before")
    next_sketch = coalesce(lead("sketch").over(range_window), "after")
    neighbours = array_compact(array(prev_sketch, next_sketch)).alias("neighbours")
    return sketches.join(boundaries, ["host", "range"]).select(
        "host", "path", neighbours
    )


def _find_shared_lines(
    page: dict, lengths: list[int], neighbours: list[dict]
) -> np.ndarray:
    """Return the indices of lines shared with the nearest non-duplicate neighbour."""

    def path_distance(neighbour: dict) -> int:
        return -len(commonprefix([page["path"], neighbour["path"]]))

    for neighbour in sorted(neighbours, key=path_distance):
        shared = longest_common_subsequence(
            np.int64(page["lines"]), np.int64(neighbour["lines"])
        )
        threshold = _DUPLICATE_THRESHOLD if page["title"] == neighbour["title"] else 1
        if neighbour["lines"] and np.take(lengths, shared).sum() < threshold * sum(
            lengths
        ):
            return shared
    return np.int64([])


def _remove_shared_lines(batch: pa.RecordBatch) -> list:
    """Null out the undecided `lines` that each page shares with its neighbour."""
    rows = batch.select(
        ["sketch", "lines", "lengths", "undecided", "neighbours"]
    ).to_pylist()
    for row in rows:
        shared = _find_shared_lines(row["sketch"], row["lengths"], row["neighbours"])
        for i in np.intersect1d(shared, row["undecided"]):
            row["lines"][i] = None
    return [batch["page_id"], batch["url"], [row["lines"] for row in rows]]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text`, with blocks separated by blank lines.

    Null or empty `html` gives empty text; malformed markup and pages of any length are parsed in
    full. A page with no host, no neighbours or only duplicate neighbours is filtered by markup
    alone. Ties between equally near URLs go to the earlier one. Null ids and duplicate rows are
    kept, and other columns are ignored. The HTML is parsed once and dropped; only pages with
    undecided lines are shuffled for the neighbour join, and large hosts are range-partitioned.
    """
    outlines = _parse_outlines(pages)
    has_host = col("host") != ""
    needs_diff = has_host & (size("undecided") > 0)
    neighbours = _find_neighbour_pages(outlines.where(has_host))
    joined = salted_join(
        outlines.where(needs_diff), neighbours, ["host", "path"], "inner"
    )
    schema = "page_id bigint, url string, lines array<string>"
    return (
        map_batches(joined, _remove_shared_lines, schema)
        .unionByName(outlines.where(~needs_diff).select("page_id", "url", "lines"))
        .select("page_id", "url", array_join("lines", "\n\n").alias("text"))
    )
