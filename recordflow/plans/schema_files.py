"""Vote exports in a schema that a file describes, and drafts of such files.

A schema file is an Avro record schema in JSON.  Its fields may be strings, ints, longs or
one of these with null, each with an optional default.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import parse_unsigned
from recordflow.session import new_work_folder
from recordflow.sinks.text import write_report
from recordflow.sources import tables

SPARK_TYPES = {"string": "string", "int": "int", "long": "bigint"}


@dataclass(frozen=True)
class SchemaField:
    name: str
    type: str
    nullable: bool
    default: str | int | None = None


def read_schema(spark: SparkSession, path: str) -> list[SchemaField]:
    """The fields of a schema file; fails on types that have no exact conversion."""
    schema = json.loads(spark.read.text(path, wholetext=True).first()["value"])
    fields = []
    for field in schema["fields"]:
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        values = [kind for kind in kinds if kind != "null"]
        if len(values) != 1 or values[0] not in SPARK_TYPES:
            raise ValueError(f"{path}: field {field['name']} has the unsupported type {field['type']}")
        fields.append(SchemaField(field["name"], values[0], "null" in kinds, field.get("default")))
    return fields


def _value(field: SchemaField) -> Column:
    """The record's value under the field's exact name, or the default where the name is missing."""
    text = F.try_element_at("record", F.lit(field.name))
    value = text if field.type == "string" else parse_unsigned(text, SPARK_TYPES[field.type])
    default = F.lit(field.default).cast(SPARK_TYPES[field.type])
    return F.when(F.map_contains_key("record", field.name), value).otherwise(default)


def _problem(field: SchemaField) -> Column:
    text = F.try_element_at("record", F.lit(field.name))
    missing = F.lit(False) if field.nullable else F.col(f"values.`{field.name}`").isNull()
    return F.when(text.isNotNull() & F.col(f"values.`{field.name}`").isNull(), f"{field.name}: not of type {field.type}").when(
        missing, f"{field.name}: missing"
    )


def schema_file_export_job(spark: SparkSession, data_dir: str, schema_path: str, out_dir: str | None = None) -> DataFrame:
    """Export vote records to ``records/`` with exactly the columns of a schema file.

    Records that do not fit go to ``quarantine/`` with the first field that fails and why.
    A schema file that cannot be used fails the job before it writes.  A rerun replaces
    both folders whole.  Returns the exported records.
    """
    fields = read_schema(spark, schema_path)
    if out_dir is None:
        out_dir = new_work_folder(spark, "schema-export")
    out_dir = out_dir.rstrip("/")
    rows = tables.vote_rows(spark, data_dir).withColumn("values", F.struct(*[_value(f).alias(f.name) for f in fields]))
    rows = rows.withColumn("problem", F.coalesce(*map(_problem, fields)))
    good = rows.where(F.col("problem").isNull()).select("values.*")
    good.write.mode("overwrite").parquet(f"{out_dir}/records")
    rows.where(F.col("problem").isNotNull()).drop("values").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.schema(good.schema).parquet(f"{out_dir}/records")


def schema_draft_job(spark: SparkSession, data_dir: str, schema_path: str | None = None) -> DataFrame:
    """Draft a schema file from the fields that the loose vote records hold.

    One row per field name: how many records have it, with null, and with a plain integer;
    its type (``long`` when all values are plain integers) and whether it may be null.
    """
    if schema_path is None:
        schema_path = new_work_folder(spark, "schema-draft") + "/votes.avsc"
    rows = tables.vote_rows(spark, data_dir)
    integer = parse_unsigned(F.col("value"), "bigint").isNotNull()
    fields = (
        rows.select(F.explode("record").alias("field", "value"))
        .groupBy("field")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_if(integer).alias("integer_values"),
        )
    )
    whole = (F.col("integer_values") > 0) & (F.col("integer_values") + F.col("null_values") == F.col("present"))
    draft = fields.select(
        "*",
        F.when(whole, "long").otherwise("string").alias("type"),
        ((F.col("present") < F.lit(rows.count())) | (F.col("null_values") > 0)).alias("nullable"),
    )
    found = sorted(draft.collect(), key=lambda row: row["field"])  # one row per field name
    schema = {
        "type": "record",
        "name": "Vote",
        "fields": [{"name": r["field"], "type": ["null", r["type"]] if r["nullable"] else r["type"]} for r in found],
    }
    write_report(spark.createDataFrame([(json.dumps(schema),)], "line string"), schema_path, None)
    return spark.createDataFrame(found, draft.schema)
