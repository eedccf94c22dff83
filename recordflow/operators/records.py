"""Turning raw delimited lines into typed, keyed or labelled records.

Each operator is one projection over the input lines: the line is split once
(see :func:`recordflow.functions.text.split_fields`) and every output column
is an expression over that array, so the whole step stays in generated code
and needs no shuffle.  A line that cannot be parsed is *marked* with a
``problem`` text instead of failing the job; callers either quarantine the
marked rows or, in strict mode, fail on the first one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordflow.functions.text import (
    field,
    is_header_or_blank,
    join_first,
    parse_decimal,
    parse_int32,
    split_fields,
    trim_control,
)

# Header lines of the two delivered file kinds.
PRODUCT_HEADER = "ProductId, ProductName, ProductTypeId, Price"
TYPE_HEADER = "ProductTypeId, ProductType"

# Problem labels.
TOO_FEW_FIELDS = "too_few_fields"
BAD_PRODUCT_ID = "bad_product_id"
BAD_TYPE_ID = "bad_type_id"
BAD_PRICE = "bad_price"
BAD_KEY = "bad_key"


@dataclass(frozen=True)
class FieldSpec:
    """One positional field of a delimited record: its name, kind and problem label.

    ``kind`` is ``int`` (32-bit), ``long`` (64-bit), ``double`` (a plain
    decimal number) or ``string``.
    """

    name: str
    kind: str
    problem: str | None = None


_KINDS = {"integer": "int", "long": "long", "double": "double", "string": "string"}


def fields_from_schema(schema: T.StructType) -> tuple[FieldSpec, ...]:
    """Positional fields for a Spark schema; a field that fails to parse is ``bad_<name>``."""
    out = []
    for f in schema.fields:
        kind = _KINDS.get(f.dataType.typeName())
        if kind is None:
            raise ValueError(f"field {f.name}: type {f.dataType.simpleString()} is not supported")
        out.append(FieldSpec(f.name, kind, None if kind == "string" else f"bad_{f.name}"))
    return tuple(out)


def _parse_field(text: Column, kind: str) -> Column:
    if kind == "int":
        return parse_int32(text)
    if kind == "long":
        return F.when(~text.contains("\x7f"), text.try_cast("long"))
    if kind == "double":
        return parse_decimal(text)
    return text


# The fixed product and product-type record layouts, by position.
PRODUCT_FIELDS = (
    FieldSpec("ProductId", "int", BAD_PRODUCT_ID),
    FieldSpec("ProductName", "string"),
    FieldSpec("ProductTypeId", "int", BAD_TYPE_ID),
    FieldSpec("Price", "int", BAD_PRICE),
)
TYPE_FIELDS = (
    FieldSpec("ProductTypeId", "int", BAD_TYPE_ID),
    FieldSpec("ProductType", "string"),
)


def evaluate_once(df: DataFrame, keep: tuple[str, ...], columns: list[Column]) -> DataFrame:
    """Project ``columns`` so that each is computed once per row.

    Catalyst pushes a filter on a computed column below the projection that
    computes it, substituting the expression: a filter on ``problem`` (or a
    join's inferred ``isnotnull``) would re-run the whole parse for every row.
    Filters cannot be pushed below a generator's output, so the parsed values
    are produced by ``inline`` over a one-element array: they are computed
    once, inside generated code, and later filters apply to the results.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def header_filter(lines: DataFrame, header: str = PRODUCT_HEADER, line_col: str = "line") -> DataFrame:
    """Drop empty lines and every line that contains ``header`` anywhere.

    The match is exact (case, spaces and Unicode count).  A line of spaces or a
    lone CR is kept, and fails parsing later.
    """
    return lines.where(~is_header_or_blank(F.col(line_col), header))


def _first_problem(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for failed, label in checks:
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def parse_delimited(
    lines: DataFrame,
    fields: tuple[FieldSpec, ...],
    keep: tuple[str, ...] = ("line_id",),
    line_col: str = "line",
    delimiter: str = ",",
) -> DataFrame:
    """Parse lines into the positional ``fields``, with a ``problem`` column.

    Fields are trimmed of U+0000..U+0020.  Integer fields accept an optional
    sign and ASCII digits within range (leading zeros allowed); double fields
    a plain decimal number.  ``problem`` is the first failing check: too few
    fields, then each typed field in order.  When it is set, all typed
    columns are null.  ``fields`` may come from :func:`fields_from_schema`.
    """
    parts = lines.select(*keep, split_fields(F.col(line_col), delimiter).alias("_f"))
    # Trimming, converting and judging are steps of their own, so that each runs once per field.
    texts = [trim_control(field(F.col("_f"), i)).alias(f"_t{i}") for i in range(len(fields))]
    trimmed = parts.select(*keep, F.size("_f").alias("_n"), *texts)
    typed = [_parse_field(F.col(f"_t{i}"), spec.kind).alias(spec.name) for i, spec in enumerate(fields)]
    staged = evaluate_once(trimmed, (*keep, "_n"), typed)
    checks = [(F.col("_n") < len(fields), TOO_FEW_FIELDS)]
    checks += [(F.col(s.name).isNull(), s.problem) for s in fields if s.kind != "string"]
    return _blank_problems(staged, keep, [s.name for s in fields], _first_problem(checks))


def _blank_problems(staged: DataFrame, keep: tuple[str, ...], names: list[str], problem: Column) -> DataFrame:
    """Add ``problem`` and null the ``names`` columns of the rows that have one."""
    return staged.select(*keep, *names, problem.alias("problem")).select(
        *keep, *[F.when(F.col("problem").isNull(), F.col(n)).alias(n) for n in names], "problem"
    )


def parse_products(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed product records: ProductId, ProductName, ProductTypeId, Price (ints but the name)."""
    return parse_delimited(lines, PRODUCT_FIELDS, keep)


def parse_types(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed product-type records: ProductTypeId (int), ProductType."""
    return parse_delimited(lines, TYPE_FIELDS, keep)


def fail_on_problem(parsed: DataFrame, what: str, key: str = "line_id") -> DataFrame:
    """Strict mode: the job fails on the first row whose ``problem`` is set.

    The check sits in a filter, so it is evaluated for every row even when a
    later step (such as ``count``) prunes the typed columns away.
    """
    message = F.concat(
        F.lit(f"{what}: unparsable line "), F.col(key).cast("string"), F.lit(": "), F.col("problem")
    )
    return parsed.where(F.when(F.col("problem").isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))


def valid(parsed: DataFrame) -> DataFrame:
    """Rows that parsed, without the problem column."""
    return parsed.where(F.col("problem").isNull()).drop("problem")


def key_by_field(
    lines: DataFrame,
    key_index: int = 0,
    width: int = 4,
    keep: tuple[str, ...] = ("line_id",),
    line_col: str = "line",
    delimiter: str = ",",
) -> DataFrame:
    """Key each line by one field read as a 32-bit integer.

    ``value`` is the first ``width`` fields rejoined with the delimiter exactly
    as they were (untrimmed); ``key`` is field ``key_index`` trimmed and parsed.
    ``problem`` is ``too_few_fields`` or ``bad_key``; key and value are null
    when it is set.
    """
    parts = lines.select(*keep, split_fields(F.col(line_col), delimiter).alias("_f"))
    needed = max(width, key_index + 1)
    trimmed = parts.select(
        *keep,
        F.size("_f").alias("_n"),
        trim_control(field(F.col("_f"), key_index)).alias("_t"),
        join_first(F.col("_f"), width, delimiter).alias("_v"),
    )
    staged = evaluate_once(trimmed, (*keep, "_n"), [parse_int32(F.col("_t")).alias("key"), F.col("_v").alias("value")])
    checks = [(F.col("_n") < needed, TOO_FEW_FIELDS), (F.col("key").isNull(), BAD_KEY)]
    return _blank_problems(staged, keep, ["key", "value"], _first_problem(checks))


def extract_numeric(
    lines: DataFrame,
    index: int = 3,
    keep: tuple[str, ...] = ("line_id",),
    line_col: str = "line",
    name: str = "price",
) -> DataFrame:
    """Field ``index`` of each line as a double: exactly one row per line.

    The trimmed field must be a plain decimal number (optional sign, fraction
    and exponent, ASCII digits); ``problem`` is ``too_few_fields`` or
    ``bad_price`` and the value is null when it is set.
    """
    parts = lines.select(*keep, split_fields(F.col(line_col)).alias("_f"))
    trimmed = parts.select(*keep, F.size("_f").alias("_n"), trim_control(field(F.col("_f"), index)).alias("_t"))
    staged = evaluate_once(trimmed, (*keep, "_n"), [parse_decimal(F.col("_t")).alias(name)])
    checks = [(F.col("_n") < index + 1, TOO_FEW_FIELDS), (F.col(name).isNull(), BAD_PRICE)]
    return staged.select(*keep, name, _first_problem(checks).alias("problem"))


def report_lines(
    lines: DataFrame,
    prefix: str = "product info: ",
    width: int = 4,
    keep: tuple[str, ...] = ("line_id",),
    line_col: str = "line",
) -> DataFrame:
    """``prefix`` plus the first ``width`` raw fields; lines with fewer fields give no row."""
    parts = evaluate_once(lines, keep, [split_fields(F.col(line_col)).alias("_f")])
    return parts.where(F.size("_f") >= width).select(
        *keep, F.concat(F.lit(prefix), join_first(F.col("_f"), width)).alias("report")
    )


LINE_COLUMNS = ("line_id", "file", "line_no", "line")


def quarantine(lines: DataFrame, fields: tuple[FieldSpec, ...], header: str) -> DataFrame:
    """Lines kept by the header filter that fail to parse, copied unchanged with their problem.

    The problem is computed in the same projection that carries the line, so
    quarantining costs no join or shuffle.  Headers and empty lines are not
    quarantined; a line of spaces is (too few fields).
    """
    kept = header_filter(lines, header)
    parsed = parse_delimited(kept, fields, keep=LINE_COLUMNS)
    return parsed.where(F.col("problem").isNotNull()).select(*LINE_COLUMNS, "problem")


def quarantine_products(lines: DataFrame) -> DataFrame:
    return quarantine(lines, PRODUCT_FIELDS, PRODUCT_HEADER)


def quarantine_types(lines: DataFrame) -> DataFrame:
    return quarantine(lines, TYPE_FIELDS, TYPE_HEADER)
