"""The wire feed: one JSON object per line, decoded to typed posts and back.

Decoding is strict about types, since a line that does not carry a post must
be quarantined rather than turned into a half-empty row.  A line decodes when
it is one JSON object in which ``id`` is absent or null (giving 0), a JSON
integer, or a string of ASCII digits with an optional leading ``-``, within
BIGINT; ``hour``, ``topic``, ``auteur`` and ``message`` are absent, null or
strings; ``stickers`` is absent, null or an array of strings and nulls.  Other
keys are ignored.  Parsing uses Spark's VARIANT type, so each field's JSON
type is known and the whole job stays in the JVM.

Encoding writes the six fields in order with ``": "`` and ``", "`` as
separators, the id as a quoted decimal string, nulls as ``null``, and escapes
only the quote, the backslash and control characters; all other characters,
accents and emoji included, are written raw.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babillard.functions.text import batch_id

STRING_FIELDS = ["hour", "topic", "auteur", "message"]
_INT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _decoded_columns() -> dict[str, Column]:
    """Column expressions over a parsed variant column ``_v`` and the raw
    ``value``: the typed fields and the validity test."""
    v = F.col("_v")
    kind_all = F.expr("schema_of_variant(_v)")

    def kind(path: str) -> Column:
        return F.expr(f"schema_of_variant(variant_get(_v, '$.{path}'))")

    def as_string(path: str) -> Column:
        return F.expr(f"try_variant_get(_v, '$.{path}', 'string')")

    id_kind = kind("id")
    id_text = as_string("id")
    id_value = (
        F.when(id_kind.isNull() | (id_kind == "VOID"), F.lit(0).cast("long"))
        .when(id_kind.isin(*_INT_TYPES), F.expr("try_variant_get(_v, '$.id', 'bigint')"))
        .when((id_kind == "STRING") & id_text.rlike(r"^-?[0-9]+\z"), F.expr("try_cast(try_variant_get(_v, '$.id', 'string') AS BIGINT)"))
    )
    ok = (
        v.isNotNull()
        & kind_all.startswith("OBJECT")
        # The parser stops after the first value; only a single one also
        # parses as the one item of an array and of an object.
        & F.expr("try_parse_json('[' || value || ']') is not null")
        & F.expr("""try_parse_json('{"v":' || value || '}') is not null""")
        & id_value.isNotNull()
    )
    for f in STRING_FIELDS:
        k = kind(f)
        ok = ok & (k.isNull() | k.isin("VOID", "STRING"))
    sk = kind("stickers")
    ok = ok & (sk.isNull() | sk.isin("VOID", "ARRAY<STRING>", "ARRAY<VOID>"))
    cols = {
        "id": id_value,
        **{f: as_string(f) for f in STRING_FIELDS},
        "stickers": F.expr("try_variant_get(_v, '$.stickers', 'array<string>')"),
    }
    return {"ok": ok, **cols}


def classify_lines(lines: DataFrame) -> DataFrame:
    """``lines`` (``line_id``, ``received_at``, ``value``) with the decoded
    post fields, ``batch_id`` and a boolean ``decodes``.  Works on tables and
    on streams."""
    # A line may repeat a key that no post has.
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Exploding an array of one value computes it once per line.  As a plain column
    # it would be computed again wherever a later filter or field refers to it.
    once = lambda rows, name, value: rows.select("*", F.explode(F.array(value)).alias(name))
    c = _decoded_columns()
    parsed = once(lines, "_v", F.expr("try_parse_json(value)"))
    judged = once(parsed, "decodes", F.coalesce(c.pop("ok"), F.lit(False)))
    return judged.select(
        "line_id",
        "received_at",
        "value",
        batch_id("received_at").alias("batch_id"),
        "decodes",
        *[F.when(F.col("decodes"), col).alias(name) for name, col in c.items()],
    )


DECODED_COLUMNS = ["line_id", "received_at", "batch_id", "id", "hour", "topic", "auteur", "message", "stickers"]


def decode_posts(lines: DataFrame) -> DataFrame:
    """Lines that decode, as typed posts with their line id and arrival batch."""
    return classify_lines(lines).where("decodes").select(*DECODED_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not decode, unchanged."""
    return classify_lines(lines).where(~F.col("decodes")).select("line_id", "received_at", "value")


# Control characters with a short escape; the others become \u00xx.
_SHORT_ESCAPES = {"\n": "\\n", "\r": "\\r", "\t": "\\t", "\b": "\\b", "\f": "\\f"}


def json_string(c: Column) -> Column:
    """``c`` as a JSON string literal (``null`` when null)."""
    esc = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    ctl = esc
    for code in range(0x20):
        ch = chr(code)
        ctl = F.replace(ctl, F.lit(ch), F.lit(_SHORT_ESCAPES.get(ch, "\\u%04x" % code)))
    body = F.when(c.rlike("[\\x00-\\x1f]"), ctl).otherwise(esc)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def json_string_array(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("null")).otherwise(
        F.concat(F.lit("["), F.array_join(F.transform(c, json_string), ", "), F.lit("]"))
    )


def encode_post() -> Column:
    """The wire line of a post with columns id, hour, topic, auteur, message,
    stickers."""
    id_text = F.when(F.col("id").isNull(), F.lit("null")).otherwise(
        F.concat(F.lit('"'), F.col("id").cast("string"), F.lit('"'))
    )
    parts = [F.lit('{"id": '), id_text]
    for f in STRING_FIELDS:
        parts += [F.lit(f', "{f}": '), json_string(F.col(f))]
    parts += [F.lit(', "stickers": '), json_string_array(F.col("stickers")), F.lit("}")]
    return F.concat(*parts)


def encode_posts(posts: DataFrame) -> DataFrame:
    """One wire line (``value``) per post."""
    return posts.select(encode_post().alias("value"))


def read_post_lines(spark, path: str, stream: bool = False) -> DataFrame:
    """Newline-delimited UTF-8 feed files (for instance a folder written by
    ``publish_feed``) as lines ready for decoding: ``value``, the arrival time
    of the line's file as ``received_at``, and a ``line_id``.  In a table the
    ids are unique and rise with the order of the lines.  In a stream they follow
    from the file and the text, so a batch that runs again gives the same ones;
    equal lines of one file share theirs.  ``streaming.live.start_recording``
    numbers the lines of any stream."""
    reader = spark.readStream if stream else spark.read
    raw = reader.format("text").load(path)
    meta = F.col("_metadata")
    line_id = F.xxhash64(meta["file_path"], "value") if stream else F.monotonically_increasing_id()
    return raw.select(
        line_id.alias("line_id"),
        meta["file_modification_time"].alias("received_at"),
        "value",
    )
