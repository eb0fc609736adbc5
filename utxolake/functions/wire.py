"""Cleaning of JSON documents from the chain's publish stream.

Documents are parsed once into Spark's VARIANT type (``try_parse_json``), which keeps each
value's JSON type: a field can be told apart as absent, JSON null, a number, a string or a
boolean without a per-row Python parser. Each cleaner checks one family of fields and reports,
per record and field, the raw text, the cleaned value and an ``ok`` flag, so bad values are
flagged and counted instead of failing the job.

All cleaners work on one row per record and add no shuffle: a record's checks are columns, and
the per-field tables are produced by exploding a small array of per-field structs.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from utxolake.functions.exprs import MAX_UNIX_SECONDS, MIN_UNIX_SECONDS, TAI64_UNIX_OFFSET, TWO_63, TWO_64
from utxolake.functions.vocab import WIRE_ENUMS

HEX_FIELDS = {
    "id": 32, "to": 32, "asset_id": 32, "tx_id": 32, "sender": 32, "recipient": 32, "nonce": 32,
    "owner": 32, "utxo_id": 34, "data": None, "predicate": None,
}
U64_FIELDS = ["amount", "gas", "pc", "is", "da_height"]
U32_FIELDS = ["block_height", "height"]
ENUM_FIELDS = ["type", "status", "consensus_type"]
TIME_FIELDS = ["time", "block_time"]
FLAG_FIELD = "is_final"
TEXT_FIELD = "label"

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


ALL_FIELDS = list(dict.fromkeys([*HEX_FIELDS, *U64_FIELDS, *U32_FIELDS, *ENUM_FIELDS, *TIME_FIELDS,
                                  FLAG_FIELD, TEXT_FIELD]))


#: JSON integers beyond 64 bits are decimals; shorter ones with this scale were written with a fraction, like 7.0.
_LARGE_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"


def _is_integer(name: str) -> Column:
    """Whether the field is a JSON integer. VARIANT drops the fraction of a large number like
    10000000000000000000.0, so these are looked up in the document's own text."""
    t = F.col(f"_t_{name}")
    written = F.concat(F.lit(f'"{name}"\\s*:\\s*'), F.col(f"_s_{name}"), F.lit(r"\s*[,}]"))
    return t.isin(_INTEGER_TYPES) | F.when(t.rlike(_LARGE_INTEGER), F.regexp_like("payload", written)).otherwise(False)


def parsed_records(wire: DataFrame) -> DataFrame:
    """wire_records with ``doc`` (the payload as VARIANT, null unless a JSON object),
    ``entity`` lower-cased, and for every checked field its JSON type (``_t_{field}``: null
    when absent, VOID for JSON null) and its text (``_s_{field}``).

    The document is parsed once per record, in one pass, and each field is extracted once, so
    the checks below are plain string and number expressions over these columns. A key that
    stands twice in an object has its last value.
    """
    wire.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    v = F.try_parse_json("payload")
    parsed = wire.select(
        "seq", "subject", F.lower(F.trim("entity")).alias("entity"), "payload", "published_at", v.alias("_v"))
    doc = F.when(F.schema_of_variant("_v").startswith("OBJECT"), F.col("_v"))
    parsed = parsed.select("*", doc.alias("doc")).drop("_v")
    fields = []
    for name in ALL_FIELDS:
        value = F.try_variant_get("doc", f"$.{name}", "variant")
        fields += [F.schema_of_variant(value).alias(f"_t_{name}"),
                   F.try_variant_get("doc", f"$.{name}", "string").alias(f"_s_{name}")]
    typed = parsed.select("*", *fields)
    numbers = [_parsed_number(f).alias(f"_n_{f}") for f in [*U64_FIELDS, *U32_FIELDS]]
    seconds = [_parsed_seconds(f).alias(f"_sec_{f}") for f in TIME_FIELDS]
    return typed.select("*", *numbers, *seconds)


def _parsed_number(name: str) -> Column:
    """A JSON integer or a digit string as decimal(21,0); JSON null as 0; otherwise null."""
    t = F.col(f"_t_{name}")
    text = F.col(f"_s_{name}")
    is_int = _is_integer(name)
    is_digits = (t == "STRING") & text.rlike(r"^[0-9]+\z")
    return F.when(t == "VOID", F.lit(Decimal(0)).cast("decimal(21,0)")).when(
        is_int | is_digits, text.try_cast("decimal(21,0)"))


def _parsed_seconds(name: str) -> Column:
    """Unix seconds from a JSON integer, a digit string or a '0x' + 16-hex-digit TAI64 label."""
    t = F.col(f"_t_{name}")
    text = F.col(f"_s_{name}")
    is_int = _is_integer(name)
    is_digits = (t == "STRING") & text.rlike(r"^[0-9]+\z")
    is_tai = (t == "STRING") & text.rlike(r"^0x[0-9a-fA-F]{16}\z")
    label = F.conv(F.substring(text, 3, 16), 16, 10).try_cast("decimal(20,0)")
    from_tai = (label - F.lit(Decimal(TAI64_UNIX_OFFSET))).try_cast("bigint")
    return F.when(is_int | is_digits, text.try_cast("bigint")).when(is_tai, from_tai)


def _field(name: str) -> Column:
    """The field as VARIANT: SQL null when absent, a variant null when JSON null."""
    return F.try_variant_get("doc", f"$.{name}", "variant")


def _json_type(name: str) -> Column:
    return F.col(f"_t_{name}")


def _text(name: str) -> Column:
    return F.col(f"_s_{name}")


def present(name: str) -> Column:
    return _json_type(name).isNotNull()


# --------------------------------------------------------------------------- hex
def hex_check(name: str, width: int | None) -> Column:
    """Struct(field, raw, value, hex, ok, present) for one hex field."""
    is_string = _json_type(name) == "STRING"
    raw = F.when(is_string, _text(name))
    digits = F.regexp_replace(raw, "^0x", "")
    n = F.length(digits)
    well_formed = raw.rlike(r"^(0x)?[0-9a-fA-F]*\z")
    sized = (n == 2 * width) if width else (n % 2 == 0)
    ok = F.coalesce(well_formed & sized, F.lit(False))
    return F.struct(
        F.lit(name).alias("field"), raw.alias("raw"),
        F.when(ok, F.unhex(digits)).alias("value"),
        F.when(ok, F.concat(F.lit("0x"), F.lower(digits))).alias("hex"),
        ok.alias("ok"), is_string.alias("present"),
    )


def clean_hex_columns(records: DataFrame) -> DataFrame:
    """One row per record and hex field present with a string value."""
    checks = F.array(*[hex_check(f, w) for f, w in HEX_FIELDS.items()])
    return _explode_present(records, checks, ["field", "raw", "value", "hex", "ok"])


def _explode_present(records: DataFrame, checks: Column, cols: list[str]) -> DataFrame:
    docs = records.where(F.col("doc").isNotNull())
    x = docs.select("seq", F.explode(checks).alias("c")).where(F.coalesce(F.col("c.present"), F.lit(False)))
    return x.select("seq", *[F.col(f"c.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------- unsigned
def unsigned_check(name: str, bits: int) -> Column:
    """Struct(field, value, signed, ok, present) for one unsigned field (u64 or u32)."""
    limit = Decimal(2**bits - 1)
    number = F.col(f"_n_{name}")
    ok = F.coalesce(number.between(F.lit(Decimal(0)), F.lit(limit)), F.lit(False))
    value = F.when(ok, number.cast("decimal(20,0)"))
    signed = F.when(value >= F.lit(Decimal(TWO_63)), (value - F.lit(Decimal(TWO_64))).cast("bigint")) \
        .otherwise(value.cast("bigint"))
    return F.struct(F.lit(name).alias("field"), value.alias("value"), signed.alias("signed"),
                    ok.alias("ok"), present(name).alias("present"))


def unsigned_checks() -> list[Column]:
    return [unsigned_check(f, 64) for f in U64_FIELDS] + [unsigned_check(f, 32) for f in U32_FIELDS]


def clean_unsigned_columns(records: DataFrame) -> DataFrame:
    return _explode_present(records, F.array(*unsigned_checks()), ["field", "value", "signed", "ok"])


# --------------------------------------------------------------------------- enums
def _squash(c: Column) -> Column:
    return F.lower(F.regexp_replace(c, r"[_\-\s]", ""))


def enum_check(name: str) -> Column:
    """Struct(field, raw, value, ok, present): the canonical word of the entity's vocabulary."""
    is_string = _json_type(name) == "STRING"
    raw = F.when(is_string, _text(name))
    key = _squash(raw)
    value = None
    for (entity, field), words in WIRE_ENUMS.items():
        if field != name:
            continue
        for word in words:
            cond = (F.col("entity") == entity) & (key == word.replace("_", ""))
            value = F.when(cond, F.lit(word)) if value is None else value.when(cond, F.lit(word))
    if value is None:
        value = F.lit(None).cast("string")
    return F.struct(F.lit(name).alias("field"), raw.alias("raw"), value.alias("value"),
                    value.isNotNull().alias("ok"), is_string.alias("present"))


def clean_enum_columns(records: DataFrame) -> DataFrame:
    checks = F.array(*[enum_check(f) for f in ENUM_FIELDS])
    return _explode_present(records, checks, ["field", "raw", "value", "ok"])


# --------------------------------------------------------------------------- time
def time_check(name: str) -> Column:
    """Struct(field, unix_seconds, ts, ok, present) for one time field."""
    is_null = _json_type(name) == "VOID"
    seconds = F.col(f"_sec_{name}")
    in_range = seconds.between(MIN_UNIX_SECONDS, MAX_UNIX_SECONDS)
    ok = is_null | F.coalesce(in_range, F.lit(False))
    good = F.when(~is_null & ok, seconds)
    return F.struct(F.lit(name).alias("field"), good.alias("unix_seconds"),
                    F.timestamp_seconds(good).alias("ts"), ok.alias("ok"), present(name).alias("present"))


def clean_time_columns(records: DataFrame) -> DataFrame:
    checks = F.array(*[time_check(f) for f in TIME_FIELDS])
    return _explode_present(records, checks, ["field", "unix_seconds", "ts", "ok"])


# --------------------------------------------------------------------------- flags and text
def flag_check() -> Column:
    """Struct(flag, ok, present): JSON booleans or 'Bool(true)' / 'Bool(false)' text."""
    t = _json_type(FLAG_FIELD)
    text = _text(FLAG_FIELD)
    flag = (
        F.when(t == "BOOLEAN", text == "true")
        .when((t == "STRING") & (text == "Bool(true)"), F.lit(True))
        .when((t == "STRING") & (text == "Bool(false)"), F.lit(False))
    )
    absent_or_null = ~present(FLAG_FIELD) | (t == "VOID")
    ok = absent_or_null | flag.isNotNull()
    return F.struct(flag.alias("flag"), ok.alias("ok"), present(FLAG_FIELD).alias("present"))


def label_value() -> Column:
    """Optional free text: null and '' give null; other strings are kept exactly."""
    t = _json_type(TEXT_FIELD)
    text = F.when(t == "STRING", _text(TEXT_FIELD)).when(t.isNotNull() & (t != "VOID"), F.to_json(_field(TEXT_FIELD)))
    return F.when(text != "", text)


def clean_flag_and_text_columns(records: DataFrame) -> DataFrame:
    docs = records.where(F.col("doc").isNotNull() & (present(FLAG_FIELD) | present(TEXT_FIELD)))
    f = flag_check()
    return docs.select("seq", f["flag"].alias("flag"), label_value().alias("label"), f["ok"].alias("ok"))


# --------------------------------------------------------------------------- whole records
def record_checks() -> dict[str, Column]:
    """Every per-field check of a record, by '{family}:{field}'."""
    checks = {f"hex:{f}": hex_check(f, w) for f, w in HEX_FIELDS.items()}
    checks.update({f"unsigned:{f}": unsigned_check(f, 64) for f in U64_FIELDS})
    checks.update({f"unsigned:{f}": unsigned_check(f, 32) for f in U32_FIELDS})
    checks.update({f"enum:{f}": enum_check(f) for f in ENUM_FIELDS})
    checks.update({f"time:{f}": time_check(f) for f in TIME_FIELDS})
    checks[f"flag:{FLAG_FIELD}"] = flag_check()
    return checks


def decode_wire_records(records: DataFrame) -> DataFrame:
    """One row per wire record: parsed / ok verdicts, an error text naming the failed fields,
    the typed record kind, amount and height, and whether an earlier ``seq`` carried the same
    payload.

    Each field check is computed once, as a column; the verdict is plain column logic over
    them. Redeliveries are found by grouping on a digest of the payload (map-side combined),
    never by gathering a payload's records.
    """
    checks = record_checks()
    names = {label: f"_c{i}" for i, label in enumerate(checks)}
    staged = records.select(
        "seq", "entity", "payload", F.col("doc").isNotNull().alias("parsed"),
        *[c.alias(names[label]) for label, c in checks.items()],
    )

    def check(label: str) -> Column:
        return F.col(names[label])

    failures = F.concat_ws(", ", *[
        F.when(F.coalesce(check(label)["present"], F.lit(False)) & ~F.coalesce(check(label)["ok"], F.lit(False)),
               F.lit(label))
        for label in checks
    ])
    parsed = F.col("parsed")
    errors = F.when(~parsed, F.lit("payload is not a JSON object")).when(
        failures != "", F.concat(F.lit("invalid "), failures))

    def value(label: str) -> Column:
        c = check(label)
        return F.when(parsed & c["present"] & c["ok"], c["value"])

    digest = F.sha2("payload", 256)
    base = staged.select(
        "seq", "entity", "parsed", errors.alias("error"),
        value("enum:type").alias("record_type"),
        value("unsigned:amount").alias("amount"),
        value("unsigned:block_height").cast("bigint").alias("block_height"),
        digest.alias("payload_digest"),
    )
    first_seq = records.groupBy(digest.alias("payload_digest")).agg(F.min("seq").alias("first_seq"))
    out = base.join(first_seq, "payload_digest", "left")
    return out.select(
        "seq", "entity", "parsed", F.col("error").isNull().alias("ok"), "error", "record_type", "amount",
        "block_height", (F.col("seq") > F.col("first_seq")).alias("redelivered"),
    )


# --------------------------------------------------------------------------- typed documents
INTEGER_FIELDS = ["receipt_index", "message_index", "witness_index", "transactions_count"]
VERSION_FIELD = "version"

#: The columns of a typed document, in order.
DOCUMENT_COLUMNS = [*ENUM_FIELDS, "id", "to", "asset_id", "tx_id", "utxo_id", "owner", "sender", "recipient", "nonce", "data", "predicate",
                    *U64_FIELDS, *U32_FIELDS, *TIME_FIELDS, *INTEGER_FIELDS, VERSION_FIELD, FLAG_FIELD, TEXT_FIELD]

#: The fields that documents of each entity have.
ENTITY_FIELDS = {
    "receipt": ["type", "id", "to", "asset_id", "data", "amount", "gas", "pc", "is", "block_height", "receipt_index"],
    "utxo": ["type", "status", "to", "asset_id", "tx_id", "utxo_id", "amount", "block_height"],
    "message": ["type", "sender", "recipient", "nonce", "data", "amount", "da_height", "block_height", "message_index"],
    "block": ["consensus_type", "id", "da_height", "height", "time", "transactions_count", "version", "is_final"],
    "input": ["type", "asset_id", "utxo_id", "owner", "predicate", "amount", "witness_index", "label"],
    "output": ["type", "to", "asset_id", "amount", "block_time"],
}


def first_deliveries(wire: DataFrame) -> DataFrame:
    """One record per distinct payload: that of its lowest ``seq``.

    Payloads are grouped by a digest and combined before the shuffle, so a document delivered
    very often is one row per task by then.
    """
    kept = F.min_by(F.struct("seq", "subject", "entity", "payload", "published_at"), "seq")
    return wire.groupBy(F.sha2("payload", 256).alias("digest")).agg(kept.alias("r")).select("r.*")


def typed_documents(records: DataFrame) -> DataFrame:
    """Every field of each parsed document in its own type, and the names of the faulty ones.

    ``records`` are those of :func:`parsed_records`. A column has what the cleaner of its family gives;
    absent and faulty fields are null, and ``faults`` lists the faulty ones in alphabetical order.
    """
    checks = {**{f: hex_check(f, w) for f, w in HEX_FIELDS.items()}, **{f: unsigned_check(f, 64) for f in U64_FIELDS},
              **{f: unsigned_check(f, 32) for f in U32_FIELDS}, **{f: enum_check(f) for f in ENUM_FIELDS},
              **{f: time_check(f) for f in TIME_FIELDS}, FLAG_FIELD: flag_check()}
    integer = lambda f: F.try_variant_get("doc", f"$.{f}", "variant")
    plain = [F.when(F.schema_of_variant(integer(f)).isin(_INTEGER_TYPES), F.try_variant_get("doc", f"$.{f}", "bigint")).try_cast("int").alias(f) for f in INTEGER_FIELDS]
    version = F.when(F.schema_of_variant(integer(VERSION_FIELD)) == "STRING", F.try_variant_get("doc", f"$.{VERSION_FIELD}", "string"))
    staged = records.where(F.col("doc").isNotNull()).select(
        "seq", "subject", "entity", "payload", "published_at", *[c.alias(f"_c_{f}") for f, c in checks.items()],
        *plain, version.alias(VERSION_FIELD), label_value().alias(TEXT_FIELD))

    def value(f: str) -> Column:
        if f not in checks:
            return F.col(f)
        check = F.col(f"_c_{f}")
        field = check["ts"] if f in TIME_FIELDS else check["flag"] if f == FLAG_FIELD else check["value"]
        return (field.cast("bigint") if f in U32_FIELDS else field).alias(f)

    faults = F.array(*[F.when(F.col(f"_c_{f}.present") & ~F.col(f"_c_{f}.ok"), F.lit(f)) for f in sorted(checks)])
    return staged.select("seq", "subject", "entity", "payload", "published_at", *[value(f) for f in DOCUMENT_COLUMNS], F.array_compact(faults).alias("faults"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of two cleaners over the wire_records view, using DuckDB's JSON functions.
_ENUM_VOCAB_SQL = ", ".join(
    f"('{entity}', '{field}', '{word}')" for (entity, field), words in WIRE_ENUMS.items() for word in words)

WIRE_DOCS_SQL = """
WITH docs AS (SELECT seq, lower(trim(entity)) AS entity, payload FROM wire_records
              WHERE json_valid(payload) AND json_type(payload) = 'OBJECT')
"""

CLEAN_ENUM_COLUMNS_SQL = WIRE_DOCS_SQL + f""",
fields AS (SELECT seq, entity, name AS field, json_extract_string(payload, '$.' || name) AS raw
           FROM docs, (VALUES ('type'), ('status'), ('consensus_type')) AS v(name)
           WHERE json_type(payload, '$.' || name) = 'VARCHAR'),
vocab AS (SELECT * FROM (VALUES {_ENUM_VOCAB_SQL}) AS t(entity, field, word))
SELECT f.seq, f.field, f.raw, v.word AS value, v.word IS NOT NULL AS ok
FROM fields f LEFT JOIN vocab v
  ON v.entity = f.entity AND v.field = f.field
 AND replace(v.word, '_', '') = lower(regexp_replace(f.raw, '[_\\-\\s]', '', 'g'))
"""

CLEAN_FLAG_AND_TEXT_COLUMNS_SQL = WIRE_DOCS_SQL + """,
typed AS (SELECT seq, json_type(payload, '$.is_final') AS ft, json_extract_string(payload, '$.is_final') AS fs,
                 json_type(payload, '$.label') AS lt, json_extract_string(payload, '$.label') AS ls,
                 json_extract(payload, '$.label') AS lj
          FROM docs),
flags AS (SELECT seq, CASE WHEN ft = 'BOOLEAN' THEN fs = 'true'
                           WHEN ft = 'VARCHAR' AND fs = 'Bool(true)' THEN true
                           WHEN ft = 'VARCHAR' AND fs = 'Bool(false)' THEN false END AS flag,
                 ft, lt, ls, lj FROM typed WHERE ft IS NOT NULL OR lt IS NOT NULL)
SELECT seq, flag,
       CASE WHEN lt = 'VARCHAR' THEN nullif(ls, '') WHEN lt IS NOT NULL AND lt <> 'NULL' THEN CAST(lj AS VARCHAR) END
         AS label,
       (ft IS NULL OR ft = 'NULL' OR flag IS NOT NULL) AS ok
FROM flags
"""

CLEAN_UNSIGNED_COLUMNS_SQL = WIRE_DOCS_SQL + """,
fields AS (SELECT seq, name AS field, bits, json_type(payload, '$.' || name) AS t,
                  json_extract_string(payload, '$.' || name) AS s
           FROM docs, (VALUES ('amount', 64), ('gas', 64), ('pc', 64), ('is', 64), ('da_height', 64),
                              ('block_height', 32), ('height', 32)) AS v(name, bits)
           WHERE json_type(payload, '$.' || name) IS NOT NULL),
nums AS (SELECT seq, field, bits,
                CASE WHEN t = 'NULL' THEN CAST(0 AS HUGEINT)
                     WHEN t IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(s AS HUGEINT)
                     WHEN t = 'VARCHAR' AND regexp_full_match(s, '[0-9]+')
                       THEN TRY_CAST(s AS HUGEINT) END AS v
         FROM fields),
checked AS (SELECT *, coalesce(v BETWEEN 0 AND CASE bits WHEN 64 THEN CAST('18446744073709551615' AS HUGEINT)
                                                    ELSE 4294967295 END, false) AS ok FROM nums)
SELECT seq, field, CASE WHEN ok THEN CAST(v AS DECIMAL(20,0)) END AS value,
       CASE WHEN ok THEN CASE WHEN v >= CAST('9223372036854775808' AS HUGEINT)
                              THEN CAST(v - CAST('18446744073709551616' AS HUGEINT) AS BIGINT)
                              ELSE CAST(v AS BIGINT) END END AS signed,
       ok
FROM checked
"""
