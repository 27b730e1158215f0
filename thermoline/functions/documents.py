"""Whole JSON documents kept with open fields.

A message body is parsed once into ``map<string, variant>``: every field is
kept, nested objects, arrays and nulls included, without declaring a schema.
The parser accepts what sensor gateways send (unquoted or single-quoted
keys, white space, bare ``NaN``). ``to_json`` turns the map back into
standard JSON text.

A body may repeat a key. The map parser keeps every occurrence, so repeats
are removed keeping the last value, matching how the field decoders read
repeated keys.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Parser options shared by the field decoders and the document readers.
JSON_READ_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowNonNumericNumbers": "true",
    "mode": "PERMISSIVE",
}

DOCUMENT_TYPE = "map<string,variant>"


# White space JSON allows around a value.
JSON_SPACE = " \t\n\r"


END_FIELD = "__end"


def single_object(text: Column, object_type: str) -> Column:
    """The text parsed as exactly one JSON object of ``object_type``, or null.

    Null, empty, array, scalar and truncated texts give null, and so does an
    object followed by anything but white space.

    The parser stops after the first complete value. The text is therefore
    read as the first element of an array whose second element holds a hash
    of the text: only if both are found, nothing else stood behind the object.
    A struct type needs a string field named ``END_FIELD`` to receive the hash.
    """
    bare = F.btrim(text, F.lit(JSON_SPACE))
    end = F.hex(F.xxhash64(text))
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END_FIELD}":"'), end, F.lit('"}]'))
    parsed = F.from_json(wrapped, f"array<{object_type}>", JSON_READ_OPTIONS)
    complete = F.filter(
        F.array(parsed), lambda found: (F.size(found) == 2) & (F.get(found, 1)[END_FIELD].cast("string") == end)
    )
    return F.when(bare.startswith("{") & bare.endswith("}"), F.get(F.get(complete, 0), 0))


def json_object(text: Column) -> Column:
    """The text parsed as one JSON object with open fields, or null."""
    return single_object(text, DOCUMENT_TYPE)


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let objects inside a document repeat a key; the last value counts.

    By default Spark refuses such an object, and the whole document with it.
    The setting belongs to the session and stays on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def dedupe_keys_last_wins(doc: Column) -> Column:
    """The map with each repeated key kept once, holding its last value.

    Only maps that actually repeat a key pay for the pairwise check.
    """
    entries = F.map_entries(doc)

    def repeated_later(entry: Column, index: Column) -> Column:
        rest = F.slice(entries, index + 2, F.size(entries) + 1)
        return F.exists(rest, lambda other: other["key"] == entry["key"])

    deduped = F.map_from_entries(F.filter(entries, lambda e, i: ~repeated_later(e, i)))
    has_repeats = F.size(F.array_distinct(F.map_keys(doc))) < F.size(doc)
    return F.when(has_repeats, deduped).otherwise(doc)


def object_text(doc: Column) -> Column:
    """Standard JSON text of a document map (null stays null)."""
    return F.to_json(doc)


def with_fields(doc: Column, fields: dict[str, Column]) -> Column:
    """The document with ``fields`` set, replacing any field of the same name.

    Values are stored as variants, so strings stay strings and numbers stay
    numbers in the JSON text.
    """
    names = list(fields)
    kept = F.map_filter(doc, lambda k, v: ~k.isin(*names))
    added = F.create_map(
        *[part for name in names for part in (F.lit(name), fields[name].cast("variant"))]
    )
    return F.map_concat(kept, added)
