"""Records of message topics (columns topic, partition, offset, key, value, timestamp, the
shape of Spark's Kafka source) and the parsers for the two topics the jobs consume.

A record is identified by (topic, partition, offset): a redelivered record is an identical
row, so de-duplicating on those three columns restores exactly-once input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens

RECORD_KEYS = ["topic", "partition", "offset"]

# An order amount: optional minus, digits, optional point with up to two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
# A device reading: optional sign, digits, optional fraction.
READING_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
ORDER_FIELDS = ["buyer", "ip", "category", "item", "amount"]
DEVICE_FIELDS = ["v", "orgId", "devId", "equipmentId", "t"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset)."""
    return records.dropDuplicates(RECORD_KEYS)


# The next number of a JSON text after whole strings and other characters, each match going on where the last ended.
_JSON_NUMBER = (r"""\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}\]])""")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def value_text(col: str = "value") -> Column:
    """A record's value as text. Bytes that aren't UTF-8 give an empty text, which no parser
    accepts, so one bad record is set aside like any other and never stops a job."""
    return F.coalesce(F.try_validate_utf8(F.col(col).cast("string")), F.lit(""))


def with_json_fields(records: DataFrame, text: Column, names: list[str]) -> DataFrame:
    """Adds the named top-level fields of a JSON object, each as text: a string without its
    quotes, a number as it is written (``12.50`` stays ``12.50``), NULL for anything else. All are
    NULL when the text isn't one JSON object or has something after it. Other fields don't
    matter, whatever they hold and however often they occur.

    Each step generates its columns (one row out for one row in), which keeps the optimizer from
    copying the parser into every later use of a field."""
    # between the brackets an object can have nothing beside it but the end mark
    whole = F.concat(F.lit("["), F.regexp_replace(text, _JSON_NUMBER, '$1"$2"'), F.lit(',{"_end":0}]'))
    objects = F.from_json(whole, f"array<struct<{', '.join(f'`{n}`: variant' for n in names)}, _end: int>>", _STRICT_JSON)
    parsed = records.select("*", F.explode_outer(F.array(objects)).alias("_objects"))
    alone = (F.size("_objects") == 2) & F.get("_objects", F.lit(1))["_end"].isNotNull()

    def as_text(field: Column) -> Column:
        return F.when(alone & (F.schema_of_variant(field) == "STRING"), F.try_variant_get(field, "$", "string"))

    found = F.struct(*[as_text(F.get("_objects", F.lit(0))[n]).alias(n) for n in names])
    return parsed.select(*records.columns, F.inline_outer(F.array(found)))


def with_order_fields(records: DataFrame) -> DataFrame:
    """Adds ``fields`` (value split at single spaces, trailing empties dropped), ``is_order``
    and the parsed order columns buyer, ip, category, item and amount (decimal(38,2))."""
    fields = space_tokens(value_text())
    df = records.withColumn("fields", fields)
    amount_text = F.get(F.col("fields"), 4)
    is_order = (F.size("fields") >= 5) & F.coalesce(amount_text.rlike(AMOUNT_PATTERN), F.lit(False))
    return (df.withColumn("is_order", is_order)
              .withColumn("buyer", F.when(is_order, F.get(F.col("fields"), 0)))
              .withColumn("ip", F.when(is_order, F.get(F.col("fields"), 1)))
              .withColumn("category", F.when(is_order, F.get(F.col("fields"), 2)))
              .withColumn("item", F.when(is_order, F.get(F.col("fields"), 3)))
              .withColumn("amount", F.when(is_order, amount_text.try_cast("decimal(38,2)"))))


def valid_orders(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct order records that parse as orders, with their record coordinates."""
    src = distinct_records(records) if dedupe else records
    return (with_order_fields(src.select("topic", "partition", "offset", "value", "timestamp"))
            .where("is_order")
            .select("topic", "partition", "offset", "timestamp", *ORDER_FIELDS))


def with_reading_fields(records: DataFrame) -> DataFrame:
    """Adds the parsed reading (v as double, org_id, dev_id, equipment_id, t as text) and
    ``good``: the value is a JSON object holding all five fields as strings or numbers, a
    non-empty orgId and a decimal v."""
    good = (F.col("orgId") != "") & F.col("_v").rlike(READING_PATTERN)
    for name in ("devId", "equipmentId", "_t"):
        good = good & F.col(name).isNotNull()
    found = {"v": F.col("_v").try_cast("double"), "org_id": F.col("orgId"), "dev_id": F.col("devId"),
             "equipment_id": F.col("equipmentId"), "t": F.col("_t")}
    parsed = with_json_fields(records, value_text(), DEVICE_FIELDS).withColumnsRenamed({"v": "_v", "t": "_t"})
    return (parsed.withColumn("good", F.coalesce(good, F.lit(False)))
            .select(*records.columns, "good", *[F.when(F.col("good"), c).alias(n) for n, c in found.items()]))


def good_readings(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Distinct device records that parse as good readings."""
    src = distinct_records(records) if dedupe else records
    return (with_reading_fields(src.select("topic", "partition", "offset", "value", "timestamp"))
            .where("good")
            .select("topic", "partition", "offset", "v", "org_id", "dev_id", "equipment_id", "t",
                    F.col("timestamp").alias("ts")))
