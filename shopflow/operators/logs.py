"""Behaviour-log parsing and the detail-layer split (start, page, display, dirty).

A log line is valid when it is exactly one JSON object whose ``common.mid`` is a non-empty
string and whose ``ts`` is an integer JSON number or a string of digits.  Everything else
is dirty and kept verbatim with the first failing check as its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import utc_date_of_ms

DIRTY_REASONS = ("null", "not_json", "not_object", "no_mid", "no_ts")


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Tag every line with ``valid`` and ``reason``; valid lines also get ``doc``, ``mid``, ``ts``.

    Input columns: ``seq``, ``line`` and optionally ``arrived_at``; they pass through.
    """
    docs = J.with_parsed(lines, F.col("line"), "doc")
    doc = F.col("doc")
    mid_node = J.node(doc, "common.mid")
    mid = F.when((J.type_name(mid_node) == "STRING") & (F.length(J.text(doc, "common.mid")) > 0),
                 J.text(doc, "common.mid"))
    ts = J.integer_or_digits(J.node(doc, "ts"))
    tagged = docs.withColumn("mid", mid).withColumn("ts", ts)
    reason = (F.when(F.col("line").isNull(), "null")
              .when(doc.isNull(), "not_json")
              .when(~J.starts_object(F.col("line")), "not_object")
              .when(F.col("mid").isNull(), "no_mid")
              .when(F.col("ts").isNull(), "no_ts"))
    return tagged.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def log_records(parsed: DataFrame) -> DataFrame:
    """Valid records with the fields the split and the visit jobs read.

    ``is_start``: ``start`` present, not null and not ``""`` (``{}`` counts).
    ``has_page``: ``page`` is an object.  Page fields are text, ``during_ms`` an integer.
    """
    return log_fields(parsed.filter(F.col("valid")))


def claims_new(doc: Column) -> Column:
    """Whether ``common.is_new`` is exactly the text "1"; the number 1 is no claim."""
    sent = J.node(doc, "common.is_new")
    return F.coalesce((F.try_variant_get(sent, "$", "string") == "1") & (J.type_name(sent) == "STRING"), F.lit(False))


def log_fields(parsed: DataFrame) -> DataFrame:
    """The record fields of :func:`log_records` on every line (null on dirty lines)."""
    doc = F.col("doc")
    start_text = J.text(doc, "start")
    return (parsed
            .withColumn("is_new_claimed", J.text(doc, "common.is_new"))
            .withColumn("claims_new", claims_new(doc))
            .withColumn("is_start", F.coalesce(start_text, F.lit("")) != "")
            .withColumn("has_page", J.is_object(J.node(doc, "page")))
            .withColumn("page_id", J.text(doc, "page.page_id"))
            .withColumn("last_page_id", J.text(doc, "page.last_page_id"))
            .withColumn("item", J.text(doc, "page.item"))
            .withColumn("item_type", J.text(doc, "page.item_type"))
            .withColumn("during_ms", J.integer(J.node(doc, "page.during_ms")))
            .withColumn("entry", J.text(doc, "start.entry"))
            .withColumn("loading_ms", J.integer(J.node(doc, "start.loading_ms")))
            .withColumn("event_date", utc_date_of_ms(F.col("ts"))))


def with_common(records: DataFrame, *names: str) -> DataFrame:
    """Records with further fields of their ``common`` object, as text."""
    return records.withColumns({name: J.text(F.col("doc"), f"common.{name}") for name in names})


def displays_of(doc: Column) -> Column:
    """The ``displays`` array as ``array<variant>``; null when absent or not an array."""
    return F.try_variant_get(doc, "$[0].displays", "array<variant>")


def quarantine(parsed: DataFrame) -> DataFrame:
    """One row per line: seq, valid, reason, line (unchanged)."""
    return parsed.select("seq", "valid", "reason", "line")


def dirty_lines(parsed: DataFrame) -> DataFrame:
    """Lines that failed to parse, verbatim, for the dirty topic."""
    return parsed.filter(~F.col("valid")).select("seq", "arrived_at", "reason", "line")


def start_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("is_start"))


def page_records(records: DataFrame) -> DataFrame:
    """Every valid record that is not a start record, with or without a page object."""
    return records.filter(~F.col("is_start"))


def is_entry(last_page_id: Column) -> Column:
    """An entry page has no previous page: ``last_page_id`` absent, null or exactly ``""``."""
    return F.coalesce(last_page_id, F.lit("")) == ""


def entry_pages(records: DataFrame) -> DataFrame:
    return page_records(records).filter(F.col("has_page") & is_entry(F.col("last_page_id")))


def display_rows(records: DataFrame) -> DataFrame:
    """One row per element of a page record's displays, stamped with the record's page id.

    Carries the record's ``mid``, ``ts`` and ``event_date`` for reports; the published display
    record itself is the element plus ``page_id``.
    """
    pages = page_records(records).select(
        "seq", "mid", "ts", "event_date", "page_id",
        F.posexplode(displays_of(F.col("doc"))).alias("display_index", "el"))
    el = F.col("el")
    return pages.select(
        "seq", F.col("display_index").cast("int").alias("display_index"), "page_id",
        F.try_variant_get(el, "$.item", "string").alias("item"),
        F.try_variant_get(el, "$.item_type", "string").alias("item_type"),
        F.try_variant_get(el, "$.kind", "string").alias("kind"),
        J.integer(F.try_variant_get(el, "$.pos", "variant")).alias("pos"),
        "mid", "ts", "event_date")


# ---- new-visitor flag ------------------------------------------------------------------

def first_new_claims(records: DataFrame) -> DataFrame:
    """Seq of the claim that keeps ``is_new = "1"``: per mid the first claim by (ts, seq).

    A hash aggregate with map-side combine, so a device sending a third of all lines costs
    one partial row per map task rather than one oversized group.
    """
    return (records.filter("claims_new")
            .groupBy("mid").agg(F.min(F.struct("ts", "seq")).alias("first"))
            .select(F.col("first.seq").alias("seq"), F.lit(True).alias("keeps_claim")))


def corrected_is_new(claimed: Column, claims: Column, keeps_claim: Column) -> Column:
    return F.when(claims, F.when(keeps_claim, "1").otherwise("0")).otherwise(claimed)


def fix_new_visitor(rows: DataFrame, first_claims: DataFrame) -> DataFrame:
    """Add ``is_new``: claims other than the device's first become ``"0"``; other values stay.

    Joins on ``seq``, which is unique and spreads evenly, so hot devices cause no skew.
    """
    joined = rows.join(first_claims, "seq", "left")
    return joined.withColumn("is_new", corrected_is_new(F.col("is_new_claimed"), F.col("claims_new"),
                                                        F.col("keeps_claim"))).drop("keeps_claim", "claims_new")


def new_visitor_flags(records: DataFrame) -> DataFrame:
    """seq, mid, is_new_claimed, is_new for every valid record."""
    rows = records.select("seq", "mid", "is_new_claimed", "claims_new")
    return fix_new_visitor(rows, first_new_claims(records)).select(
        "seq", "mid", "is_new_claimed", "is_new")


# ---- the split ---------------------------------------------------------------------------

SPLIT_COLUMNS = ("stream", "seq", "display_index", "mid", "is_new", "page_id", "item", "ts")


def split_log(parsed: DataFrame) -> DataFrame:
    """Start, page, display and dirty rows in one frame tagged by ``stream``.

    Every line yields its rows in a single ``explode`` - a dirty row, or a record's own row
    plus its display rows - so the log is parsed once for all four outputs; only the narrow
    result meets the flag join.
    """
    records = log_fields(parsed)
    main = F.struct(
        F.when(F.col("is_start"), "start").otherwise("page").alias("stream"),
        F.lit(None).cast("int").alias("display_index"),
        F.col("mid"), F.col("is_new_claimed"), F.col("claims_new"), F.col("page_id"), F.col("item"), F.col("ts"))
    displays = F.transform(
        F.coalesce(displays_of(F.col("doc")), F.array().cast("array<variant>")),
        lambda el, i: F.struct(
            F.lit("display").alias("stream"), i.alias("display_index"),
            F.lit(None).cast("string").alias("mid"),
            F.lit(None).cast("string").alias("is_new_claimed"), F.lit(False).alias("claims_new"),
            F.col("page_id").alias("page_id"),
            F.try_variant_get(el, "$.item", "string").alias("item"),
            F.lit(None).cast("bigint").alias("ts")))
    dirty = F.struct(
        F.lit("dirty").alias("stream"), F.lit(None).cast("int").alias("display_index"),
        F.lit(None).cast("string").alias("mid"), F.lit(None).cast("string").alias("is_new_claimed"),
        F.lit(False).alias("claims_new"), F.lit(None).cast("string").alias("page_id"), F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("bigint").alias("ts"))
    rows = (F.when(~F.col("valid"), F.array(dirty))
            .when(F.col("is_start"), F.array(main))
            .otherwise(F.concat(F.array(main), displays)))
    out = records.select("seq", F.explode(rows).alias("r")).select("seq", "r.*")
    fixed = fix_new_visitor(out, first_new_claims(log_records(parsed)))
    return fixed.select(*SPLIT_COLUMNS)


# ---- whole records -------------------------------------------------------------------------

RECORD_COLUMNS = ("stream", "seq", "display_index", "ts", "common", "start", "page", "err", "actions", "display")


def whole_records(records: DataFrame) -> DataFrame:
    """Start, page and display records with every field the app sent, known or not.

    Objects are maps from field name to text.  ``common`` has the corrected ``is_new`` where it has one.
    A page record keeps all but its displays; each of these is a record of its own with the
    page's ``page_id``.
    """
    def fields(value: Column, path: str) -> Column:
        return J.texts_of(F.try_variant_get(value, path, "map<string,variant>"))

    doc, no_map = F.col("doc"), F.lit(None).cast("map<string,string>")
    main = F.struct(
        F.when(F.col("is_start"), "start").otherwise("page").alias("stream"), F.lit(None).cast("int").alias("display_index"),
        F.col("ts"), *[fields(doc, f"$[0].{name}").alias(name) for name in ("common", "start", "page", "err")],
        F.transform(F.try_variant_get(doc, "$[0].actions", "array<variant>"), lambda el: fields(el, "$")).alias("actions"),
        no_map.alias("display"), F.col("is_new_claimed"), F.col("claims_new"))

    def display(el: Column, i: Column) -> Column:
        sent = F.coalesce(fields(el, "$"), F.create_map().cast("map<string,string>"))
        stamped = F.map_concat(F.map_filter(sent, lambda k, _: k != "page_id"), F.create_map(F.lit("page_id"), F.col("page_id")))
        return F.struct(
            F.lit("display").alias("stream"), i.alias("display_index"), F.lit(None).cast("long").alias("ts"),
            *[no_map.alias(name) for name in ("common", "start", "page", "err")],
            F.lit(None).cast("array<map<string,string>>").alias("actions"), stamped.alias("display"),
            F.lit(None).cast("string").alias("is_new_claimed"), F.lit(False).alias("claims_new"))

    displays = F.transform(F.coalesce(displays_of(doc), F.array().cast("array<variant>")), display)
    rows = F.when(F.col("is_start"), F.array(main)).otherwise(F.concat(F.array(main), displays))
    flagged = fix_new_visitor(records.select("seq", F.explode(rows).alias("r")).select("seq", "r.*"), first_new_claims(records))
    common = F.transform_values("common", lambda k, v: F.when(k == "is_new", F.col("is_new")).otherwise(v))
    return flagged.withColumn("common", common).select(*RECORD_COLUMNS)
