"""Raw fetcher output: one JSON object per line, parsed into typed post rows.

Lines that cannot be read go to a quarantine with a reason instead of
failing the job: null or empty lines, cut-off JSON, values that are not
objects, and objects without a usable id or posting time.  Fields that are
missing or have the wrong JSON type become null; unknown fields are
ignored.  Parsing is built-in JSON-to-variant work in the JVM, with no
Python per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, ByteType, LongType, StringType, TimestampType

from furorscope.schema import FETCHER_FIELDS, POSTS, RAW_FETCHES

# Columns of a parsed line: the post columns then the line's place.
PARSED_COLUMNS = [f.name for f in POSTS.fields] + ["line_no"]
QUARANTINE_COLUMNS = ["fetch_id", "line_no", "payload", "reason"]

_DATE_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_DIGITS = r"^[0-9]+\z"

# Kinds the variant reports for the JSON values a field accepts.
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_raw_fetches(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.schema(RAW_FETCHES).format(fmt).load(path)


def _kind(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def _utc_text_time(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as UTC, whatever the session time zone."""
    ok = text.rlike(_DATE_TEXT)
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX")))


def _field(v: Column, name: str, dtype) -> Column:
    """One field, null when missing or of another JSON type."""
    path = f"$.{name}"
    kind = _kind(v, name)
    if isinstance(dtype, LongType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "bigint"))
    if isinstance(dtype, ByteType):
        return F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, path, "tinyint"))
    if isinstance(dtype, BooleanType):
        return F.when(kind == "BOOLEAN", F.try_variant_get(v, path, "boolean"))
    if isinstance(dtype, StringType):
        return F.when(kind == "STRING", F.try_variant_get(v, path, "string"))
    if isinstance(dtype, TimestampType):
        return _utc_text_time(F.when(kind == "STRING", F.try_variant_get(v, path, "string")))
    if isinstance(dtype, ArrayType):
        return F.when(kind.startswith("ARRAY"), F.try_variant_get(v, path, dtype.simpleString()))
    raise TypeError(f"no JSON reading for {dtype}")


def _id(v: Column) -> Column:
    """A JSON integer, or a text of digits that fits in a signed 64-bit integer."""
    kind = _kind(v, "id")
    text = F.try_variant_get(v, "$.id", "string")
    from_text = F.when((kind == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint"))
    return F.coalesce(F.when(kind.isin(*_INTEGER_KINDS), F.try_variant_get(v, "$.id", "bigint")), from_text)


def parse_payloads(raw: DataFrame) -> DataFrame:
    """Raw lines with their parse: post fields, ``_reason`` (null when valid).

    Use :func:`valid_lines` and :func:`quarantined_lines` to split the result;
    persisting it first lets both halves share one parse.
    """
    # Spark would parse a line anew for every mention of it in a filter, but moves no filter before an explode.
    parsed = raw.withColumn("_v", F.explode(F.array(F.try_parse_json("payload"))))
    pv = F.col("_v")
    fields = {f.name: _field(pv, f.name, f.dataType) for f in FETCHER_FIELDS.fields if f.name != "id"}
    fields["id"] = _id(pv)
    is_object = F.schema_of_variant(pv).startswith("OBJECT")
    reason = (
        F.when(F.col("payload").isNull() | (F.trim(F.col("payload")) == ""), F.lit("empty line"))
        .when(pv.isNull(), F.lit("unreadable JSON"))
        .when(~is_object, F.lit("not a JSON object"))
        .when(F.col("_p_id").isNull(), F.lit("missing or bad id"))
        .when(F.col("_p_date").isNull(), F.lit("missing or bad date"))
    )
    own = [c for c in ("search",) if c in raw.columns]
    out = parsed.select(
        "fetch_id",
        "fetched_at",
        "line_no",
        "payload",
        *own,
        "_v",
        *[fields[f.name].alias(f"_p_{f.name}") for f in FETCHER_FIELDS.fields],
    )
    return out.withColumn("_reason", reason).drop("_v")


def valid_lines(parsed: DataFrame, own_search: bool = False) -> DataFrame:
    """Typed post rows of the readable lines, with fetch_id, fetched_at, line_no.

    With ``own_search``, the search term is the line's own, whatever its payload says.
    """
    names = {f.name: f"_p_{f.name}" for f in FETCHER_FIELDS.fields} | ({"search": "search"} if own_search else {})
    return parsed.where(F.col("_reason").isNull()).select(
        *[F.col(source).alias(name) for name, source in names.items()],
        "fetch_id",
        "fetched_at",
        "line_no",
    )


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Unreadable lines: fetch_id, line_no, payload and the reason."""
    return parsed.where(F.col("_reason").isNotNull()).select(
        "fetch_id", "line_no", "payload", F.col("_reason").alias("reason")
    )
