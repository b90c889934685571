"""Tables that change together: one version names the folders of all of them.

A table is cut into parts, such as days or groups of keys, and a part is one or more folders of Parquet
files that never change.  A load writes new folders and then one new version, so readers see all of a
load or none of it, parts that it does not touch keep their files, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.streaming.sinks import exists, list_dirs, rename

_BATCH = ""
_ENTRY = "name string, schema string, part string, folder string"


def versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the complete versions under ``root``, oldest first."""
    return sorted(int(d.split("=")[1]) for d in list_dirs(spark, f"{root}/_versions") if d.startswith("version="))


class Tables:
    """The tables of one version, and a load that makes the next one from them.

    What a load writes can be read through it at once; others see it after :meth:`publish`.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark, self.root = spark, root
        known = versions(spark, root)
        self.version = version if version is not None else (known[-1] if known else 0)
        self.schemas: dict[str, StructType] = {}
        self.folders: dict[str, dict[str, list[str]]] = {}
        self.changed, self.batch = False, -1
        self._load, self._writes = uuid.uuid4().hex[:12], 0
        if self.version:
            for e in spark.read.schema(_ENTRY).parquet(f"{root}/_versions/version={self.version}").collect():
                if e.name == _BATCH:
                    self.batch = int(e.part)
                    continue
                self.schemas[e.name] = StructType.fromDDL(e.schema)
                parts = self.folders.setdefault(e.name, {})
                if e.folder:
                    parts.setdefault(e.part, []).append(e.folder)

    def parts(self, name: str) -> set[str]:
        return set(self.folders.get(name, {}))

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame:
        """A table, or some parts of it; parts that it does not have are empty."""
        held = self.folders[name]
        wanted = held if parts is None else [p for p in set(parts) if p in held]
        return self._rows(name, [folder for part in wanted for folder in held[part]])

    def only_here(self, name: str, other: Tables) -> DataFrame:
        """The rows in folders that ``other``, a version under the same root, does not have."""
        shared = {folder for folders in other.folders.get(name, {}).values() for folder in folders}
        return self._rows(name, [f for folders in self.folders[name].values() for f in folders if f not in shared])

    def _rows(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def write(self, name: str, rows: DataFrame, replace: Iterable[str] = (), balance: bool = True) -> DataFrame:
        """Add ``rows`` to the parts that their column ``part`` names, and return what was added.

        Parts in ``replace`` lose their earlier rows.  The column ``part`` itself is not stored.  Without
        ``balance`` the rows are written as they are dealt, one file for each task and part.
        """
        self._writes += 1
        folder = f"data/{name}/{self._load}-{self._writes}"
        # parts are written by few tasks each, and a large part by several
        (rows.hint("rebalance", "part") if balance else rows).write.partitionBy("part").parquet(f"{self.root}/{folder}")
        stored = StructType([f for f in rows.schema.fields if f.name != "part"])
        self.schemas[name] = stored
        held = self.folders.setdefault(name, {})
        for part in replace:
            self.changed |= held.pop(part, None) is not None
        added = [d for d in list_dirs(self.spark, f"{self.root}/{folder}") if d.startswith("part=")]
        for part in added:
            held.setdefault(unquote(part.removeprefix("part=")), []).append(f"{folder}/{part}")
            self.changed = True
        return self._rows(name, [f"{folder}/{part}" for part in added])

    def publish(self, batch: int | None = None) -> int:
        """Make the next version of what was written; a load that changed nothing makes none.

        ``batch`` numbers the loads of a stream; a version knows the last one in it.  Of two loads that start from one version, the second to publish fails and leaves no trace.
        """
        if not self.changed:
            return self.version
        entries = [(name, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), part, folder)
                   for name, schema in self.schemas.items()
                   for part, folder in [(p, f) for p, fs in self.folders[name].items() for f in fs] or [("", "")]]
        if batch is not None:
            self.batch = batch
        entries.append((_BATCH, "", str(self.batch), ""))
        staging = f"{self.root}/_versions/_staging-{self._load}"
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.parquet(staging)
        final = f"{self.root}/_versions/version={self.version + 1}"
        if exists(self.spark, final):
            raise RuntimeError(f"another load has published version {self.version + 1}")
        rename(self.spark, staging, final)
        self.version, self.changed = self.version + 1, False
        return self.version


def part_names(rows: DataFrame) -> set[str]:
    """The parts that ``rows`` name; there are as many as days or key groups, whatever the rows."""
    return {r.part for r in rows.select("part").distinct().collect()}


def rows_of(tables: Tables, names: Iterable[str]) -> dict[str, int]:
    """Number of rows of each table, 0 for tables that are not there; Parquet keeps it in the footers."""
    return {name: tables.read(name).agg(F.count(F.lit(1))).first()[0] if name in tables.schemas else 0 for name in names}
