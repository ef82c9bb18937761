"""Parse the raw JSON-lines news feed into the five article fields.

A line is an article candidate when, after leading whitespace, it begins with
a complete JSON object in strict syntax; text after the object is ignored.
For each article key, matched by exact case:

- absent key -> NULL (so a missing key can be told from a JSON ``null``)
- repeated key -> the later occurrence counts
- string -> its decoded text; ``null`` -> the text ``'null'``
- number or boolean -> its JSON text; array or object -> ``''``

Most lines need one struct-typed ``from_json``. A ``map<string,string>``
parse, which keeps every key in order and so tells an absent key from a
``null`` one, runs only for lines with a NULL field or a malformed record.
Only values that start with ``[`` or ``{`` are parsed as variants, to tell
an array or object from a string that merely starts with a bracket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARTICLE_FIELDS = ("category", "date", "authors", "headline", "short_description")

# Strict JSON: no single quotes, comments, NaN, leading zeros or unquoted names/controls.
STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedFieldNames": "false",
    "allowUnquotedControlChars": "false",
    "allowBackslashEscapingAnyCharacter": "false",
}

OUTCOME_INVALID = "invalid"
OUTCOME_MISSING = "missing_field"
OUTCOME_EMPTY = "empty_field"
OUTCOME_OK = "ok"


def _last_entry(m: Column, key: str) -> Column:
    """The last (key, value) entry of a JSON map for ``key``; NULL when the key is absent."""
    return F.try_element_at(F.filter(F.map_entries(m), lambda e: e["key"] == F.lit(key)), F.lit(-1))


def _is_container(value: Column, key: str) -> Column:
    typed = F.from_json(value, "map<string,variant>", STRICT_JSON)
    entry = _last_entry(typed, key)
    return F.schema_of_variant(entry["value"]).rlike("^(ARRAY|OBJECT)")


def field_text(m: Column, value: Column, key: str) -> Column:
    """Coerce one article key of a parsed JSON map to text, per the module rules."""
    entry = _last_entry(m, key)
    v = entry["value"]
    return (
        F.when(entry.isNull(), F.lit(None).cast("string"))
        .when(v.isNull(), F.lit("null"))
        .when((v.startswith("[") | v.startswith("{")) & _is_container(value, key), F.lit(""))
        .otherwise(v)
    )


CORRUPT = "_corrupt_record"


def parse_feed(feed: DataFrame, fields: tuple[str, ...] = ARTICLE_FIELDS) -> DataFrame:
    """All feed columns plus ``json_ok`` and the text of each of ``fields`` (NULL when absent).

    No rows are dropped, so quarantine and quality reports can see every line.

    The common line is read with one struct-typed ``from_json`` (it keeps
    the last of duplicate keys, like the rules require). The struct cannot
    tell an absent key from ``null`` and returns NULL fields for malformed
    text, so the map-typed parse runs only for the lines where that matters:
    a NULL field, a corrupt record, or no article field at all. The fields are
    computed inside one ``inline`` generator, which keeps Catalyst from pushing
    filters on them below the parse and evaluating it twice.
    """
    # without this, a key repeated in any nested object makes the variant parse reject the line
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    options = dict(STRICT_JSON, columnNameOfCorruptRecord=CORRUPT)
    s = F.from_json(F.col("value"), ", ".join(f"{k} string" for k in (*fields, CORRUPT)), options)
    m = F.from_json(F.col("value"), "map<string,string>", STRICT_JSON)
    value = F.col("value")
    any_field = F.lit(False)
    for k in fields:
        any_field = any_field | F.col("_s")[k].isNotNull()
    trusted = F.col("_s").isNotNull() & F.col("_s")[CORRUPT].isNull() & any_field
    json_ok = F.when(trusted, F.lit(True)).otherwise(m.isNotNull())

    def field(k: str) -> Column:
        v = F.col("_s")[k]
        return (
            F.when(trusted & v.isNotNull(),
                   F.when((v.startswith("[") | v.startswith("{")) & _is_container(value, k), F.lit("")).otherwise(v))
            .otherwise(field_text(m, value, k))
        )

    row = F.struct(*[F.col(c) for c in feed.columns], json_ok.alias("json_ok"), *[field(k).alias(k) for k in fields])
    return feed.withColumn("_s", s).select(F.inline(F.array(row)))


def outcome(parsed: DataFrame) -> Column:
    """Outcome of a parsed line, first match wins: invalid, missing_field, empty_field, ok."""
    any_missing = F.lit(False)
    for k in ARTICLE_FIELDS:
        any_missing = any_missing | F.col(k).isNull()
    any_empty = (F.col("category") == "") | (F.col("date") == "") | (F.col("headline") == "")
    return (
        F.when(~F.col("json_ok"), F.lit(OUTCOME_INVALID))
        .when(any_missing, F.lit(OUTCOME_MISSING))
        .when(any_empty, F.lit(OUTCOME_EMPTY))
        .otherwise(F.lit(OUTCOME_OK))
    )


def parse_feed_lines(feed: DataFrame) -> DataFrame:
    """One row per line holding a JSON object: line_id and the five fields as text."""
    return parse_feed(feed.select("line_id", "value")).where("json_ok").select("line_id", *ARTICLE_FIELDS)
