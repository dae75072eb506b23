"""Parsing review JSON Lines.

Two readers share one parser built on Spark's VARIANT type:

* the validating ingest (``parse_feed_lines``) splits feed lines into typed
  reviews and a quarantine with a reason per line;
* the permissive scan (``scan_review_json``) behaves like Spark's JSON reader
  with an inferred schema: every non-blank line is a row and a line that is not
  a JSON object keeps its text in ``_corrupt_record``.

``try_parse_json`` turns each line into a VARIANT in the JVM, decoding ``\\u``
escapes; fields are then read by JSON type, so a field holding another JSON
type than expected becomes NULL instead of being coerced.  No Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Review fields of the feed, in the corpus' names and output types.
REVIEW_FIELDS = (
    ("reviewerID", "string"),
    ("reviewerName", "string"),
    ("asin", "string"),
    ("overall", "double"),
    ("reviewTime", "string"),
    ("unixReviewTime", "bigint"),
    ("verified", "boolean"),
    ("summary", "string"),
    ("reviewText", "string"),
)

# Reasons a non-blank feed line is quarantined, in the order they are checked.
REASON_MALFORMED = "malformed"
REASON_MISSING_REVIEWER = "missing_reviewer"
REASON_MISSING_ASIN = "missing_asin"

# White space trimmed from both ends of a line: space, tab, LF, CR and FF.
_WHITESPACE = " \t\n\r\f"
_JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _trimmed(value: Column) -> Column:
    return F.btrim(value, F.lit(_WHITESPACE))


def _object_fields(value: Column) -> Column:
    """The line as ``map<string, variant>``; NULL unless it is one JSON object.

    Spark's parser ignores text after a JSON value.  So the line is parsed as the
    first element of an array that ends with the line's hash: only if the line is
    a whole value does the array have these two elements.
    """
    line = _trimmed(value)
    mark = F.xxhash64(line)
    parsed = F.try_variant_get(
        F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), mark.cast("string"), F.lit("]"))), "$", "array<variant>")

    def whole(values: Column) -> Column:
        complete = (F.size(values) == 2) & (F.try_variant_get(F.get(values, F.lit(1)), "$", "bigint") == mark)
        return F.when(complete, F.try_variant_get(F.get(values, F.lit(0)), "$", "map<string,variant>"))

    # bound to a lambda variable, the parsed line is evaluated once
    return F.get(F.transform(F.array(parsed), whole), F.lit(0))


def _parsed_once(value: Column) -> Column:
    """``_object_fields`` as a generated column, so each line is parsed exactly once.

    The many field readers and the filters on the validation result all
    refer to the parsed map.  Were it a plain projection, the optimizer would
    push those filters below it and inline the parse into every reference; a
    one-element explode is a boundary it neither inlines nor pushes through.
    """
    return F.explode(F.array(_object_fields(value)))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _typed(v: Column, spark_type: str) -> Column:
    """Read a VARIANT field as ``spark_type``; NULL when its JSON type differs.

    A rating may also be written as a quoted number (``"5.0"``).
    """
    t = _json_type(v)
    is_number = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    if spark_type == "string":
        return F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
    if spark_type == "boolean":
        return F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if spark_type == "double":
        quoted = F.try_variant_get(v, "$", "string")
        return (F.when(is_number, F.try_variant_get(v, "$", "double"))
                .when((t == "STRING") & quoted.rlike(_JSON_NUMBER), quoted.try_cast("double")))
    if spark_type == "bigint":
        as_decimal = F.try_variant_get(v, "$", "decimal(38,6)")
        return F.when(is_number & (as_decimal == F.floor(as_decimal)), as_decimal.try_cast("bigint"))
    raise ValueError(f"unsupported field type {spark_type}")


def _typed_field(fields: Column, name: str, spark_type: str) -> Column:
    """Key ``name`` read as ``spark_type``, matching the key name ignoring case.

    The exactly spelled key wins when its value has the expected JSON type;
    otherwise the first other spelling whose value has it.
    """
    exact = _typed(F.element_at(fields, F.lit(name)), spark_type)
    lowered = name.lower()
    others = F.map_values(F.map_filter(fields, lambda k, _v: (F.lower(k) == F.lit(lowered))
                                       & (k != F.lit(name))))
    typed_others = F.filter(F.transform(others, lambda v: _typed(v, spark_type)),
                            lambda x: x.isNotNull())
    return F.coalesce(exact, F.try_element_at(typed_others, F.lit(1)))


def _non_empty_string(v: Column) -> Column:
    s = _typed(v, "string")
    return F.when(s != "", s)


def parse_feed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify and parse feed lines.

    Keeps every input column and adds ``is_blank``, ``reason`` (NULL for a
    valid review) and the typed review fields.  A line is valid when, trimmed,
    it is a JSON object whose reviewer key (``reviewerID`` or ``reviewerId``)
    and ``asin`` are non-empty strings.  Each line is parsed once; the fields
    are read from the parsed map.
    """
    value = F.col(value_col)
    staged = lines.select("*", _parsed_once(value).alias("_fields"),
                          F.coalesce(_trimmed(value) == "", F.lit(True)).alias("is_blank"))
    fields = F.col("_fields")
    reviewer = F.coalesce(_non_empty_string(F.element_at(fields, F.lit("reviewerID"))),
                          _non_empty_string(F.element_at(fields, F.lit("reviewerId"))))
    asin = _non_empty_string(F.element_at(fields, F.lit("asin")))
    reason = (F.when(fields.isNull(), F.lit(REASON_MALFORMED))
              .when(reviewer.isNull(), F.lit(REASON_MISSING_REVIEWER))
              .when(asin.isNull(), F.lit(REASON_MISSING_ASIN)))
    typed = []
    for name, spark_type in REVIEW_FIELDS:
        if name == "reviewerID":
            typed.append(reviewer.alias(name))
        elif name == "asin":
            typed.append(asin.alias(name))
        else:
            typed.append(_typed(F.element_at(fields, F.lit(name)), spark_type).alias(name))
    return staged.select(*lines.columns, "is_blank", reason.alias("reason"), *typed)


def valid_feed_reviews(lines: DataFrame) -> DataFrame:
    """Valid feed lines as typed reviews, one row per line, nothing deduplicated.

    Columns: file_name, line_number, arrived_at and the review fields.
    """
    parsed = parse_feed_lines(lines)
    return (parsed.where(~F.col("is_blank") & F.col("reason").isNull())
            .select("file_name", "line_number", "arrived_at",
                    *[name for name, _ in REVIEW_FIELDS]))


def rejected_feed_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: non-blank lines that are not valid reviews, with the reason."""
    parsed = parse_feed_lines(lines)
    return (parsed.where(~F.col("is_blank") & F.col("reason").isNotNull())
            .select("file_name", "line_number", "value", "reason"))


def scan_review_json(lines: DataFrame, value_col: str = "value", keep_others: bool = False) -> DataFrame:
    """Permissive reading of review JSON Lines, like Spark's JSON reader.

    Blank lines give no row; every other line gives exactly one.  A JSON
    object fills the fields (names matched ignoring case, ``reviewerId`` from
    either spelling) and has NULL ``_corrupt_record``; any other line has NULL
    fields and its text in ``_corrupt_record``.  Nothing is validated.
    """
    value = F.col(value_col)
    staged = (lines.where(F.coalesce(_trimmed(value) != "", F.lit(False)))
              .select(value.alias("_line"), _parsed_once(value).alias("_fields")))
    fields = F.col("_fields")
    out = []
    for name, spark_type in REVIEW_FIELDS:
        target = "reviewerId" if name == "reviewerID" else name
        out.append(_typed_field(fields, name, spark_type).alias(target))
    if keep_others:
        known = [name.lower() for name, _ in REVIEW_FIELDS]
        others = F.map_filter(fields, lambda k, _v: ~F.lower(k).isin(known))
        out.append(F.transform_values(others, lambda _k, v: F.to_json(v)).alias("other_fields"))
    corrupt = F.when(fields.isNull(), F.col("_line")).alias("_corrupt_record")
    return staged.select(*out, corrupt)


def json_field_audit(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Top-level fields of a JSON Lines corpus: field, json_type and the lines that have it so.

    Lines that are not one JSON object are left out.  Names are compared exactly.
    """
    fields = lines.select(F.explode(_object_fields(F.col(value_col))).alias("field", "content"))
    kind = F.coalesce(F.regexp_extract(_json_type(F.col("content")), "^[A-Z]+", 0), F.lit("VOID"))
    json_type = (F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null")
                 .when(kind == "OBJECT", "object").when(kind == "ARRAY", "array").otherwise("number"))
    return (fields.select("field", json_type.alias("json_type")).groupBy("field", "json_type")
            .agg(F.count(F.lit(1)).alias("lines")))


def read_reviews_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read JSON Lines review files permissively.

    Without ``schema`` every field is read by its JSON type (see
    ``scan_review_json``), and fields other than the review's own are kept as
    JSON texts in the map ``other_fields``.  With a schema, Spark's JSON reader applies it in
    permissive mode, keeping malformed lines in ``_corrupt_record``; field
    names then match exactly and a quoted rating under a double type is NULL.
    """
    if schema is None:
        return scan_review_json(spark.read.text(path), keep_others=True)
    from pyspark.sql.types import StringType, StructField, StructType
    struct = StructType.fromDDL(schema)
    if "_corrupt_record" not in struct.fieldNames():
        struct = struct.add(StructField("_corrupt_record", StringType(), True))
    return (spark.read.schema(struct).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").json(path))
