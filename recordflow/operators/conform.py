"""Conforming loose name-to-value records to a fixed schema.

A record is a ``map<string,string>``.  Each schema field takes the value under
exactly its own name (case counts; other keys are ignored), so conforming is a
single projection of map lookups and casts, with no per-row Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import parse_unsigned
from recordflow.functions.time import parse_export_timestamp
from recordflow.operators.records import evaluate_once

MISSING_REQUIRED = "missing_required"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class TargetField:
    """One field of a target schema: name, Spark type name and whether it is required."""

    name: str
    data_type: str = "string"
    required: bool = False


# The vote export schema: four text fields, the vote id required.
VOTE_SCHEMA = (
    TargetField("id", "string", True),
    TargetField("creation_date", "string"),
    TargetField("post_id", "string"),
    TargetField("vote_type_id", "string"),
)

# The typed vote schema: integer ids and type, creation time as a timestamp.
TYPED_VOTE_SCHEMA = (
    TargetField("id", "bigint", True),
    TargetField("creation_date", "timestamp"),
    TargetField("post_id", "bigint"),
    TargetField("vote_type_id", "int"),
)


DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _exact_decimal(text: Column, data_type: str) -> Column:
    """A decimal number as ``data_type`` if the type has room for all its digits, else null.

    Judged by the text's own digits: zeros at either end need no room, and an exponent only
    moves the point.
    """
    precision, scale = (int(x) for x in (re.findall("[0-9]+", data_type) + ["10", "0"])[:2])
    fraction = F.regexp_extract(text, r"\.([0-9]*)", 1)
    digits = F.ltrim(F.concat(F.regexp_extract(text, "^[+-]?([0-9]*)", 1), fraction), F.lit("0"))
    power = F.regexp_extract(text, "[eE](.*)", 1)
    exponent = F.when(power == "", F.lit(0).cast("long")).otherwise(power.try_cast("int"))
    before_point = F.length(digits) - F.length(fraction) + exponent
    after_point = F.length(F.rtrim(digits, F.lit("0"))) - before_point
    fits = (before_point <= precision - scale) & (after_point <= scale)
    return F.when(digits == "", F.lit(0).cast(data_type)).when(fits, text.try_cast(data_type))


def convert_text(text: Column, data_type: str) -> Column:
    """Strict conversion of text to ``data_type``; null when it does not convert exactly.

    Integers take ASCII digits only (no sign, no spaces) within range;
    timestamps take only the export's ``YYYY-MM-DD HH:MM:SS UTC`` form and dates
    ``YYYY-MM-DD``; fractions are decimal numbers without spaces, and a decimal type must
    hold all their digits; booleans are ``true`` or ``false``.  Other types are refused.
    """
    if data_type == "string":
        return text
    if data_type in ("int", "bigint", "smallint", "tinyint", "long", "integer", "short", "byte"):
        return parse_unsigned(text, data_type)
    if data_type == "timestamp":
        return parse_export_timestamp(text)
    if data_type in ("float", "double"):
        return F.when(text.rlike(DECIMAL_NUMBER), text.try_cast(data_type))
    if data_type.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_NUMBER), _exact_decimal(text, data_type))
    if data_type == "boolean":
        return F.when(text.isin("true", "false"), text == "true")
    if data_type == "date":
        return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), text.try_cast("date"))
    raise ValueError(f"no exact conversion of text to {data_type}")


def conform(
    records: DataFrame,
    schema: tuple[TargetField, ...] = VOTE_SCHEMA,
    record_col: str = "record",
    keep: tuple[str, ...] = ("export_id", "exported_at"),
    null_when_problem: bool = False,
) -> DataFrame:
    """One row per record: ``keep`` columns, one column per schema field, ``problem``.

    ``problem`` is ``missing_required`` when a required field is absent or null,
    else ``bad_value`` when a present value of a non-text field does not
    convert, else null.  With ``null_when_problem`` the field columns are null
    on rows with a problem.
    """
    # Looking up, converting and judging are steps of their own, so that each runs once per field.
    found = [F.element_at(F.col(record_col), F.lit(f.name)).alias(f"_t{i}") for i, f in enumerate(schema)]
    typed = [i for i, f in enumerate(schema) if f.data_type != "string"]
    converted = [convert_text(F.col(f"_t{i}"), f.data_type).alias(f.name) for i, f in enumerate(schema)]
    missing = reduce(or_, [F.col(f"_t{i}").isNull() for i, f in enumerate(schema) if f.required], F.lit(False))
    present = [F.col(f"_t{i}").isNotNull().alias(f"_p{i}") for i in typed]
    staged = evaluate_once(records.select(*keep, *found), keep, [*converted, missing.alias("_missing"), *present])
    bad = reduce(or_, [F.col(f"_p{i}") & F.col(schema[i].name).isNull() for i in typed], F.lit(False))
    problem = F.when(F.col("_missing"), F.lit(MISSING_REQUIRED)).when(bad, F.lit(BAD_VALUE))
    names = [f.name for f in schema]
    judged = staged.select(*keep, *names, problem.alias("problem"))
    if not null_when_problem:
        return judged
    return judged.select(
        *keep, *[F.when(F.col("problem").isNull(), F.col(n)).alias(n) for n in names], "problem"
    )


def fail_on_missing(conformed: DataFrame, what: str = "record") -> DataFrame:
    """Strict mode: the job fails on the first record missing a required field."""
    message = F.lit(f"{what}: a record misses a required field")
    return conformed.where(
        F.when(F.col("problem") == MISSING_REQUIRED, F.raise_error(message)).otherwise(F.lit(True))
    )


# Labels of the vote checks, in the order they apply.
MISSING_ID = "missing_id"
BAD_CREATION_DATE = "bad_creation_date"
BAD_POST_ID = "bad_post_id"
BAD_VOTE_TYPE_ID = "bad_vote_type_id"
MISSING_CREATION_DATE = "missing_creation_date"

DIGITS_ONLY = r"\A[0-9]+\z"


def timestamp_check(conformed: DataFrame, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """Parse ``creation_date`` and say why it failed: ``creation_ts``, ``date_problem``."""
    ts = parse_export_timestamp(F.col("creation_date"))
    problem = (
        F.when(F.col("creation_date").isNull(), F.lit(MISSING_CREATION_DATE))
        .when(ts.isNull(), F.lit(BAD_CREATION_DATE))
        .otherwise(F.lit(None).cast("string"))
    )
    return conformed.select(*keep, "creation_date", ts.alias("creation_ts"), problem.alias("date_problem"))


def vote_checks(conformed: DataFrame) -> Column:
    """The first failing export check of a conformed vote, or null."""
    ts = parse_export_timestamp(F.col("creation_date"))
    return (
        F.when(F.col("id").isNull(), F.lit(MISSING_ID))
        .when(ts.isNull(), F.lit(BAD_CREATION_DATE))
        .when(F.col("post_id").isNull() | ~F.col("post_id").rlike(DIGITS_ONLY), F.lit(BAD_POST_ID))
        .when(F.col("vote_type_id").isNull() | ~F.col("vote_type_id").rlike(DIGITS_ONLY), F.lit(BAD_VOTE_TYPE_ID))
        .otherwise(F.lit(None).cast("string"))
    )


def vote_quarantine(conformed: DataFrame) -> DataFrame:
    """Votes failing an export check: ``export_id, exported_at, id, problem``."""
    return (
        conformed.select("export_id", "exported_at", "id", vote_checks(conformed).alias("problem"))
        .where(F.col("problem").isNotNull())
    )
