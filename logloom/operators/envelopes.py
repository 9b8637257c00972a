"""Wrap records in envelopes and validate the envelopes that loaders send.

An envelope without an href, type or timestamp must not reach the log: unrelated records would merge
into one entity, or a version could not be ordered in the history. Validation adds one flag for each
of these errors, and `filter_accepted` and `rejected` split the rows on those flags.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, lit, struct, when
from pyspark.sql.types import StringType, TimestampType

from logloom.functions.moments import to_utc_timestamp_ntz, parse_moment
from logloom.functions.payloads import serialize_payload
from logloom.model import MISSING_TEXT

VALIDATION_ERRORS = ("no_href", "no_type", "bad_time")


def _event_timestamp_utc(envelopes: DataFrame) -> Column:
    """Convert `event_moment` from a string, date or either timestamp type to a UTC timestamp."""
    event_time = col("event_moment")
    match envelopes.schema["event_moment"].dataType:
        case StringType():
            return parse_moment(event_time)
        case TimestampType():
            return to_utc_timestamp_ntz(event_time)
        case _:
            return event_time.cast("timestamp_ntz")


def to_envelope(
    records: DataFrame,
    *,
    href: Column | str,
    entity_id: Column | str,
    entity_type: Column | str,
    moment: Column | str,
    label: Column | str | None = None,
    payload: Column | str | None = None,
    null_text: str | None = None,
) -> DataFrame:
    """Project any table onto the six envelope fields, each given as a column or column name.

    `payload` is JSON text and defaults to the whole row serialized as JSON. If `null_text` is set,
    it replaces null ids and labels.
    """
    fields = {
        "entity_href": href,
        "entity_id": entity_id,
        "entity_type": entity_type,
        "entity_data": serialize_payload(struct("*")) if payload is None else payload,
        "event_type": lit(None) if label is None else label,
    }
    projected = records.select(*fields.values(), moment).toDF(*fields, "event_moment")
    envelopes = projected.select(
        *[col(name).cast("string") for name in fields],
        _event_timestamp_utc(projected).alias("event_moment"),
    )
    if null_text is None:
        return envelopes
    return envelopes.fillna(null_text, ["entity_id", "event_type"])


def check_envelopes(
    envelopes: DataFrame, missing_text: str | None = MISSING_TEXT
) -> DataFrame:
    """Add the UTC `moment` and error flags. An href or type of `missing_text` counts as null."""

    def is_missing(name: str) -> Column:
        return col(name).isNull() | col(name).eqNullSafe(missing_text)

    return envelopes.withColumn("moment", _event_timestamp_utc(envelopes)).withColumns(
        {
            "no_href": is_missing("entity_href"),
            "no_type": is_missing("entity_type"),
            "bad_time": col("moment").isNull(),
        }
    )


def has_validation_error() -> Column:
    """Return whether a checked envelope has any error flag set."""
    return greatest(*VALIDATION_ERRORS)


def filter_accepted(checked_df: DataFrame) -> DataFrame:
    """Return the envelopes that passed validation, with `event_moment` as a UTC timestamp."""
    return (
        checked_df.where(~has_validation_error())
        .withColumn("event_moment", col("moment"))
        .drop("moment", *VALIDATION_ERRORS)
    )


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return invalid envelopes as sent, with their flags and a `reason` listing the errors."""
    reason = concat_ws(",", *[when(col(error), error) for error in VALIDATION_ERRORS])
    return (
        checked_df.where(has_validation_error())
        .withColumn("reason", reason)
        .drop("moment")
    )


def get_valid_envelopes(envelopes: DataFrame) -> DataFrame:
    """Validate raw envelopes and return those that pass."""
    return filter_accepted(check_envelopes(envelopes))
