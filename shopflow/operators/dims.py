"""Dimension tables kept as cells: (sink_table, pk, column_name, value).

Upserts are column-wise: a column absent from an image keeps its value, an explicit JSON
null clears it, and deletes never remove rows.  Storing cells lets one aggregate apply any
number of changes at once: the latest image holding each column wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ("sink_table", "pk", "column_name", "value")


def change_cells(images: DataFrame) -> DataFrame:
    """Explode projected dimension images (seq, sink_table, image, primary_key) to cells."""
    keyed = images.withColumn("pk", F.col("image")[F.col("primary_key")]).filter(
        F.col("pk").isNotNull())
    return keyed.select("seq", "sink_table", "pk",
                        F.explode(F.col("image")).alias("column_name", "value"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Latest value per (sink_table, pk, column_name) by seq, with its seq.

    ``max`` over (seq, value) is a partial aggregate, so a hot key is combined map-side.
    Feeding the current cells together with new ones gives an upsert.
    """
    return (cells.groupBy("sink_table", "pk", "column_name")
            .agg(F.max(F.struct("seq", "value")).alias("last"))
            .select("sink_table", "pk", "column_name", "last.value", "last.seq"))


def upsert_cells(cells: DataFrame) -> DataFrame:
    return latest_cells(cells).drop("seq")


def build_dims(dim_images: DataFrame) -> DataFrame:
    return upsert_cells(change_cells(dim_images))


def dim_frame(cells: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension as a wide frame: pk plus the requested columns (null where never set)."""
    one = cells.filter(F.col("sink_table") == sink_table)
    return one.groupBy("pk").agg(*[
        F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(c) for c in columns])


def create_dim_tables(spark, schemas: DataFrame, properties: DataFrame, root: str) -> list[str]:
    """Create every dimension table that does not exist yet; returns the tables created.

    ``schemas`` is (sink_table, column_name, is_key) and ``properties`` (sink_table,
    primary_key, sink_extend), both derived from the routing rules and a handful of rows per
    table, so they are read on the driver.  Columns are all STRING; ``sink_extend`` is kept
    as a table property.  Names must be plain identifiers, so no value from the data reaches
    the DDL unchecked.
    """
    from shopflow.functions.names import check_identifier
    columns: dict[str, list[str]] = {}
    for row in schemas.orderBy("sink_table", "column_name").collect():
        columns.setdefault(row.sink_table, []).append(row.column_name)
    extras = {r.sink_table: (r.primary_key, r.sink_extend) for r in properties.collect()}
    created = []
    for table, cols in columns.items():
        name = check_identifier(table)
        if spark.catalog.tableExists(name):
            existing = {f.name for f in spark.table(name).schema.fields}
            missing = [check_identifier(c) for c in cols if c not in existing]
            if missing:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(f'`{c}` STRING' for c in missing)})")
            continue
        key, extend = extras.get(table, ("id", None))
        col_ddl = ", ".join(f"`{check_identifier(c)}` STRING" for c in cols)
        props = {"primary_key": key or "id"}
        if extend:
            props["sink_extend"] = extend
        prop_ddl = ", ".join(f"'{k}' = '{str(v).replace(chr(39), '')}'" for k, v in props.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({col_ddl}) USING parquet "
                  f"LOCATION '{root}/{name}' TBLPROPERTIES ({prop_ddl})")
        created.append(table)
    return created


def publish_dim_tables(spark, cells: DataFrame, tables: list[str], root: str) -> None:
    """Write the current rows of each table to its folder under ``root`` and point the table there.

    The new version is complete before its table names it, so readers see the old rows or the new
    ones.  ``root`` is fresh for each run; the folders of earlier versions stay.
    """
    from shopflow.functions.names import check_identifier
    for table in tables:
        name = check_identifier(table)
        columns = spark.table(name).columns
        dim_frame(cells, table, columns).select(*columns).write.mode("append").parquet(f"{root}/{name}")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{root}/{name}'")
        spark.catalog.refreshTable(name)


def cell_history(images: DataFrame) -> DataFrame:
    """Every value each dimension cell has held, with the commit-time interval it held it.

    images: (seq, sink_table, image, primary_key, ts_ms).  One row per change of a cell:
    sink_table, pk, column_name, value, valid_from_ms, valid_to_ms (null while current), seq.
    The window runs per cell, so no table or key concentrates the work in one task.
    """
    from pyspark.sql import Window
    keyed = images.withColumn("pk", F.col("image")[F.col("primary_key")]).filter(F.col("pk").isNotNull())
    cells = keyed.select("seq", "ts_ms", "sink_table", "pk",
                         F.explode(F.col("image")).alias("column_name", "value"))
    w = Window.partitionBy("sink_table", "pk", "column_name").orderBy("seq")
    # an update repeats the whole row: only changes of the value start an interval
    before = F.lag(F.struct("value")).over(w)
    changed = (cells.withColumn("same", F.coalesce(before.isNotNull() & before["value"].eqNullSafe(F.col("value")), F.lit(False)))
               .filter(~F.col("same")))
    return changed.select("sink_table", "pk", "column_name", "value",
                        F.col("ts_ms").alias("valid_from_ms"),
                        F.lead("ts_ms").over(w).alias("valid_to_ms"), "seq")


def dim_rows(cells: DataFrame) -> DataFrame:
    """One row per dimension row: sink_table, pk, attrs (column name to value).

    Each group holds the columns of one dimension row, so it is as small as the table is wide.
    """
    return cells.groupBy("sink_table", "pk").agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "value"))).alias("attrs"))


def dim_frame_from_rows(rows: DataFrame, sink_table: str, columns: list[str]) -> DataFrame:
    """One dimension as a wide frame from :func:`dim_rows`."""
    one = rows.filter(F.col("sink_table") == sink_table)
    return one.select("pk", *[F.col("attrs").getItem(c).alias(c) for c in columns])
