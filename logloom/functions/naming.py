"""Derive valid, unique view and column names from arbitrary entity types and payload keys."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from logloom.functions.sql_text import bind, literal
from logloom.model import VIEW_COLUMNS

VIEW_PREFIX = "current_"
_MAX_STEM_LENGTH = 90


def view_name(entity_type: str) -> str:
    """Return the view name for an entity type, such as `current_order`.

    Catalogs are case-insensitive and allow few characters. A name that needs sanitizing is suffixed
    with a double underscore and a hash, so `order` and `Order` do not collide.
    """
    stem = re.sub("[^a-z0-9]+", "_", entity_type.lower())[:_MAX_STEM_LENGTH].strip("_")
    if stem == entity_type:
        return VIEW_PREFIX + stem
    return (
        f"{VIEW_PREFIX}{stem}__{hashlib.sha256(entity_type.encode()).hexdigest()[:12]}"
    )


def _case_fold_sql(name: str) -> str:
    """Build SQL that case-folds a name to match Spark's case-insensitive column resolution."""
    return f"lower(upper(translate({name}, 'İ', 'i')))"


def _colliding_indices_sql(names: str) -> str:
    """Build SQL for the indices of names that collide, ignoring case and numeric suffixes."""
    stem = rf"regexp_replace({_case_fold_sql('name')}, r'(_\d++)++\z', '')"
    stems = f"transform({names}, name -> {stem})"
    adjacent_duplicates = (
        "array_distinct(filter(sorted, (stem, i) -> stem = get(sorted, i - 1)))"
    )
    duplicate_stems = bind("sorted", "sort_array(stems)", adjacent_duplicates)
    indices = "array_compact(transform(stems, (stem, i) -> if(array_contains(seen, stem), i, NULL)))"
    return bind("stems", stems, bind("seen", duplicate_stems, indices))


def _unique_suffixes_sql(names: str) -> str:
    """Build SQL that picks the first suffix that makes each name differ from all earlier ones."""
    candidates = "transform(sequence(2, size(taken) + 2), n -> concat(name, '_', n))"
    unique_name = (
        f"if(array_contains(taken, name), array_except({candidates}, taken)[0], name)"
    )
    initial = "CAST(array() AS array<string>)"
    assigned = f"aggregate(folded, {initial}, (taken, name) -> concat(taken, array({unique_name})))"
    suffixes = f"zip_with(folded, {assigned}, (name, whole) -> substring(whole, length(name) + 1))"
    return bind(
        "folded", f"transform({names}, name -> {_case_fold_sql('name')})", suffixes
    )


def column_names(json_keys: str, reserved: Sequence[str] = VIEW_COLUMNS) -> Column:
    """Map the payload keys in the array column `json_keys` to view column names.

    A key that collides with a `reserved` column gets the prefix `entity_`. A name that duplicates
    an earlier column, ignoring case, gets the first available suffix of `_2`, `_3` and so on.
    """
    is_reserved = f"{_case_fold_sql('key')} IN ({', '.join(map(literal, reserved))})"
    base_names = (
        f"transform({json_keys}, key -> if({is_reserved}, concat('entity_', key), key))"
    )
    suffixes = f"map_from_arrays(places, {_unique_suffixes_sql('transform(places, i -> wanted[i])')})"
    unique_names = "transform(wanted, (name, i) -> concat_ws('', name, suffixes[i]))"
    suffix_by_index = bind("places", _colliding_indices_sql("wanted"), suffixes)
    return expr(
        bind("wanted", base_names, bind("suffixes", suffix_by_index, unique_names))
    )
