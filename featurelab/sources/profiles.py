"""Profile updates delivered as raw JSON documents: parse, quarantine, and merge into people.

Payloads are parsed once into Spark's VARIANT type; each field is then taken only when its JSON
type is the expected one, so a wrong-typed value (an age of ``"34 years"``) nulls that column
alone instead of the whole record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.times import FIRST_SECOND, LAST_SECOND

PROFILE_COLUMNS = [
    "person_id", "name", "age", "city", "state", "zip", "favorite_color", "favorite_numbers", "updated_at",
]

PEOPLE_COLUMNS = ["person_id", "name", "age", "job", "favorite_color", "favorite_numbers", "salary", "updated_at"]


def _typed(v: Column, path: str, json_type: str, spark_type: str) -> Column:
    """Field at ``path`` cast to ``spark_type`` when its variant type is ``json_type``, else null."""
    field = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(field) == json_type, F.try_variant_get(v, path, spark_type))


def _integer_array(v: Column, path: str) -> Column:
    field = F.try_variant_get(v, path, "variant")
    elements = field.cast("array<variant>")
    all_integers = F.forall(elements, lambda e: F.schema_of_variant(e) == "BIGINT")
    return F.when(F.schema_of_variant(field).startswith("ARRAY") & all_integers, F.try_variant_get(v, path, "array<bigint>"))


def one_json_object(text: Column) -> Column:
    """The text as a VARIANT if it is one JSON object with nothing but white space around it, else null.

    Spark's JSON reader stops after the first value. So the text must also parse inside a list and
    inside an object, where anything after the value is an error in one or the other.
    """
    inner = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(listed.isNotNull() & F.schema_of_variant(inner).startswith("OBJECT"), inner)


def parse_profiles(df: DataFrame, payload_col: str = "payload", id_col: str = "record_id") -> DataFrame:
    """One row per payload: ``id, valid`` and the typed, flattened profile columns.

    A payload is valid when, ignoring white space around it, it is one JSON object that repeats no key. Invalid rows
    keep only the id, with ``valid = false``.
    """
    parsed = df.select(id_col, payload_col, one_json_object(F.col(payload_col)).alias("_v"))
    parsed = parsed.withColumn("valid", F.col("_v").isNotNull())
    doc = F.col("_v")
    typed = {
        "person_id": _typed(doc, "$.id", "BIGINT", "bigint"),
        "name": _typed(doc, "$.name", "STRING", "string"),
        "age": _typed(doc, "$.age", "BIGINT", "bigint"),
        "city": _typed(doc, "$.address.city", "STRING", "string"),
        "state": _typed(doc, "$.address.state", "STRING", "string"),
        "zip": _typed(doc, "$.address.zip", "STRING", "string"),
        "favorite_color": _typed(doc, "$.favorite_color", "STRING", "string"),
        "favorite_numbers": _integer_array(doc, "$.favorite_numbers"),
        "updated_at": _typed(doc, "$.updated_at", "BIGINT", "bigint"),
    }
    return parsed.select(
        id_col,
        payload_col,
        "valid",
        *[F.when(F.col("valid"), expr).alias(name) for name, expr in typed.items()],
    )


def profile_rows(parsed: DataFrame, id_col: str = "record_id") -> DataFrame:
    """The parsed table without the raw payload: ``record_id, valid`` and the profile columns."""
    return parsed.select(id_col, "valid", *PROFILE_COLUMNS)


def invalid_payloads(parsed: DataFrame, id_col: str = "record_id", payload_col: str = "payload") -> DataFrame:
    """Quarantine of payloads that are not one JSON object: ``record_id, payload``."""
    return parsed.where(~F.col("valid")).select(id_col, payload_col)


def latest_updates(parsed: DataFrame, id_col: str = "record_id") -> DataFrame:
    """Newest valid update per person (greatest ``updated_at``, then larger record id).

    An update dated outside the years 1 to 9999 is left out: people's times are ordinary dates.

    A grouping with ``max`` over an ordered struct: partial aggregation on the map side keeps a
    person with many updates to one row per task before the shuffle.
    """
    usable = parsed.where(F.col("valid") & F.col("person_id").isNotNull() & F.col("updated_at").between(FIRST_SECOND, LAST_SECOND))
    key = F.struct(
        F.col("updated_at").alias("u_at"),
        F.col(id_col).alias("rid"),
        *[F.col(c).alias(c) for c in ("name", "age", "favorite_color", "favorite_numbers")],
    )
    best = usable.groupBy("person_id").agg(F.max(key).alias("_u"))
    return best.select(
        "person_id",
        F.col("_u.u_at").alias("u_updated_at"),
        F.col("_u.name").alias("u_name"),
        F.col("_u.age").alias("u_age"),
        F.col("_u.favorite_color").alias("u_favorite_color"),
        F.col("_u.favorite_numbers").alias("u_favorite_numbers"),
    )


def upsert_people(people: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply :func:`latest_updates` to ``people``: newer updates replace their non-null fields.

    An update applies when the person is absent or its time is later than the stored
    ``updated_at``; other columns are kept (null for new persons). A full outer join on the
    unique person id, so neither side is broadcast and both scale with the table.
    """
    p = people.select(*PEOPLE_COLUMNS)
    joined = p.join(updates, "person_id", "full_outer")
    u_time = F.timestamp_seconds(F.col("u_updated_at"))
    applies = F.col("u_updated_at").isNotNull() & (F.col("updated_at").isNull() | (u_time > F.col("updated_at")))

    def pick(update: Column, current: str) -> Column:
        return F.when(applies, F.coalesce(update, F.col(current))).otherwise(F.col(current))

    return joined.select(
        "person_id",
        pick(F.col("u_name"), "name").alias("name"),
        pick(F.col("u_age").try_cast("int"), "age").alias("age"),
        "job",
        pick(F.col("u_favorite_color"), "favorite_color").alias("favorite_color"),
        pick(F.col("u_favorite_numbers").try_cast("array<int>"), "favorite_numbers").alias("favorite_numbers"),
        "salary",
        F.when(applies, u_time).otherwise(F.col("updated_at")).alias("updated_at"),
    )
