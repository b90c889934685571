"""Change-data-capture envelopes: normalisation, quarantine, current tables, retract streams.

A raw change record is (seq, topic, op, ts_ms, before, after) with ``topic`` of the form
``server.database.table`` and the images as JSON text.  An envelope is
(seq, database, table_name, type, before, after, ts_ms) with ``type`` one of
insert / update / delete and both images as ``map<string,string>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J

ENVELOPE_COLUMNS = ("seq", "database", "table_name", "type", "before", "after", "ts_ms")


def empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def _image_ok(text: Column, doc: Column) -> Column:
    return text.isNull() | (doc.isNotNull() & J.starts_object(text))


def classify_changes(raw: DataFrame) -> DataFrame:
    """Tag raw change records with ``reason`` (null when well formed) and parsed parts.

    Records repeated with the same ``seq`` are copies and count once.  Reasons, first failing
    check first: 'bad_topic' (not three non-empty dot-separated parts), 'bad_op' (not c, r, u
    or d after lower-casing), 'bad_image' (an image that is non-null but not one JSON object).
    """
    # copies are equal whole rows, so a hash distinct is the de-duplication
    once = raw.distinct()
    # The one-row generator keeps the parse out of that step.  Its rows are measured as they are shuffled, without
    # parsed documents; were these made in the same step, all that is selected from them would look some twenty times
    # smaller than it is, and joins would send large tables to every executor.
    return classify_changes_once(once.select("*", F.explode(F.array(F.lit(True))).alias("_once")).drop("_once"))


def classify_changes_once(deduped: DataFrame) -> DataFrame:
    """:func:`classify_changes` for records already unique by seq."""
    parts = F.split(F.col("topic"), r"\.", -1)
    topic_ok = (F.coalesce(F.size(parts) == 3, F.lit(False))
                & F.forall(parts, lambda p: F.length(p) > 0))
    op = F.lower(F.col("op"))
    tagged = (J.with_parsed(J.with_parsed(deduped, F.col("before"), "before_doc"), F.col("after"), "after_doc")
              .withColumn("op_lower", op))
    reason = (F.when(~topic_ok, "bad_topic")
              .when(~F.coalesce(F.col("op_lower").isin("c", "r", "u", "d"), F.lit(False)), "bad_op")
              .when(~(_image_ok(F.col("before"), F.col("before_doc"))
                      & _image_ok(F.col("after"), F.col("after_doc"))), "bad_image"))
    return tagged.withColumn("reason", reason)


def change_quarantine(classified: DataFrame) -> DataFrame:
    """Malformed records: seq, topic, op, reason."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "topic", "op", "reason")


def dirty_changes(classified: DataFrame) -> DataFrame:
    """Malformed records verbatim, with the reason."""
    return classified.filter(F.col("reason").isNotNull()).select("seq", "topic", "op", "ts_ms", "before", "after", "reason")


def envelopes(classified: DataFrame, *extra: Column) -> DataFrame:
    """Well-formed records as envelopes; a missing image becomes an empty map.

    ``extra`` columns of the raw record follow, such as an image's own text.
    """
    parts = F.split(F.col("topic"), r"\.", -1)
    kind = (F.when(F.col("op_lower").isin("c", "r"), "insert")
            .when(F.col("op_lower") == "u", "update")
            .when(F.col("op_lower") == "d", "delete"))
    return (classified.filter(F.col("reason").isNull())
            .select("seq",
                    F.get(parts, 1).alias("database"),
                    F.get(parts, 2).alias("table_name"),
                    kind.alias("type"),
                    F.coalesce(J.text_map(F.col("before_doc")), empty_map()).alias("before"),
                    F.coalesce(J.text_map(F.col("after_doc")), empty_map()).alias("after"),
                    "ts_ms", *extra))


def json_fields(doc: str) -> Column:
    """The fields of an image as JSON texts, which keep numbers and strings apart."""
    fields = F.try_variant_get(F.col(doc), "$[0]", "map<string,variant>")
    return F.coalesce(F.transform_values(fields, lambda _, value: F.to_json(value)), empty_map())


def topic_part(index: int) -> Column:
    """Part ``index`` (0 server, 1 database, 2 table) of the raw ``topic``; null if missing."""
    return F.get(F.split(F.col("topic"), r"\.", -1), index)


def change_envelopes(raw: DataFrame, database: str | None = None, tables: list[str] | None = None,
                     ops: tuple[str, ...] | None = None, table_filter: DataFrame | None = None,
                     extra: tuple[Column, ...] = ()) -> DataFrame:
    """Raw change records to envelopes, optionally keeping one database, some tables or ops.

    Copies of a record are whole-row equal, so selecting by topic and op before the
    de-duplication gives the same envelopes while shuffling and parsing only the records a
    job reads.  ``table_filter`` (one ``table_name`` column) keeps the tables it lists.  ``extra``
    columns of the raw records follow the envelope's.
    """
    if database is not None:
        raw = raw.filter(topic_part(1) == database)
    if tables is not None:
        raw = raw.filter(topic_part(2).isin(*tables))
    if ops is not None:
        raw = raw.filter(F.lower(F.col("op")).isin(*ops))
    if table_filter is not None:
        raw = raw.join(table_filter.select(F.col("table_name").alias("_keep")).distinct(),
                       topic_part(2) == F.col("_keep"), "left_semi")
    return envelopes(classify_changes(raw), *extra)


def drop_deletes(env: DataFrame) -> DataFrame:
    """Envelopes whose type is not 'delete' (a null type passes)."""
    return env.filter(~F.col("type").eqNullSafe("delete"))


def table_changes(env: DataFrame, table: str) -> DataFrame:
    return env.filter(F.col("table_name") == table)


def current_rows(env: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Current state of one table: per key the latest envelope by seq decides.

    A delete removes the row (its key is read from ``before``); otherwise the row is the
    latest ``after`` image.  Images without the key are skipped.
    """
    image = F.when(F.col("type") == "delete", F.col("before")).otherwise(F.col("after"))
    keyed = env.withColumn("k", image.getItem(key)).filter(F.col("k").isNotNull())
    latest = (keyed.groupBy("k")
              .agg(F.max_by(F.struct("seq", "type", "after"), F.col("seq")).alias("last"))
              .filter(F.col("last.type") != "delete"))
    return latest.select(F.col("k").alias(key),
                         *[F.col("last.after").getItem(c).alias(c) for c in columns if c != key])


def retract_stream(env: DataFrame, columns: list[str]) -> DataFrame:
    """Additions and retractions of whole rows.

    insert -> (step 0, add, after); delete -> (step 0, retract, before);
    update -> (step 0, retract, before) then (step 1, add, after).
    """
    msg = lambda step, add, image: F.struct(F.lit(step).alias("step"), F.lit(add).alias("is_add"),
                                            F.col(image).alias("image"))
    messages = (F.when(F.col("type") == "insert", F.array(msg(0, True, "after")))
                .when(F.col("type") == "delete", F.array(msg(0, False, "before")))
                .when(F.col("type") == "update", F.array(msg(0, False, "before"), msg(1, True, "after"))))
    out = env.select("seq", F.explode(messages).alias("m"))
    return out.select("seq", "m.step", "m.is_add",
                      *[F.col("m.image").getItem(c).alias(c) for c in columns])
