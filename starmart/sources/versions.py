"""Tables that change together, in versions that a log names.

Each publishing writes every table to a new folder, ``<root>/<table>/part=<id>``, and then adds one
row to the log, ``<root>/versions``: the version and the parts it consists of. That row is one file, which
appears as a whole, so all tables move to the new version at the same moment. Without it the new folders
belong to no version, and a publishing that stopped halfway has changed nothing.

A version that replaces the tables has one part. One that appends has its predecessor's parts and its own.
Publishing is for one writer at a time; readers need no lock.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmart.sources.catalog import ensure_database

_LOG = "number long, event string, version string, parts array<string>, tables array<string>, reader string"


@dataclass(frozen=True)
class Version:
    """A published version: its name, the parts of each table, and who is reading it."""

    name: str
    parts: tuple[str, ...]
    tables: tuple[str, ...]
    readers: frozenset[str] = frozenset()


class VersionedTables:
    """The tables under a folder, seen through the log of their versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: set[str] = set()

    def _log(self) -> list:
        path, files = self._hadoop(f"{self.root}/versions")
        if not files.exists(path):
            return []
        return self.spark.read.schema(_LOG).parquet(f"{self.root}/versions").orderBy("number").collect()

    def _record(self, event: str, version: str, parts=(), tables=(), reader: str | None = None) -> None:
        number = max((r.number for r in self._log()), default=-1) + 1
        row = self.spark.createDataFrame([(number, event, version, list(parts), list(tables), reader)], _LOG)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def _hadoop(self, path: str):
        """A path and its file system, as Spark sees them."""
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self) -> list[Version]:
        """Versions that can be read, the current one last."""
        found: dict[str, Version] = {}
        for r in self._log():
            if r.event == "published":
                found[r.version] = Version(r.version, tuple(r.parts), tuple(r.tables))
            elif r.event == "expired":
                del found[r.version]
            else:
                old = found[r.version]
                readers = old.readers | {r.reader} if r.event == "held" else old.readers - {r.reader}
                found[r.version] = Version(old.name, old.parts, old.tables, readers)
        return list(found.values())

    def published(self, version: str) -> bool:
        """Whether a version was ever published, expired ones included."""
        return any(r.event == "published" and r.version == version for r in self._log())

    def publish(self, version: str, tables: dict[str, DataFrame], append: bool = False) -> bool:
        """Store ``tables`` as a new version, or add their rows to the current one; False if the version was published before."""
        if self.published(version):
            return False
        before = self.versions()[-1].parts if append else ()
        part = f"p{uuid.uuid4().hex}"
        self._written.add(part)
        for name, table in tables.items():
            table.write.parquet(f"{self.root}/{name}/part={part}")
        self._record("published", version, [*before, part], tables)
        return True

    def tables(self, version: str | None = None) -> dict[str, DataFrame]:
        """The tables of a version, by default the current one."""
        found = next(v for v in reversed(self.versions()) if version in (None, v.name))
        return {t: self.spark.read.parquet(*[f"{self.root}/{t}/part={p}" for p in found.parts]) for t in found.tables}

    def register(self, db: str) -> None:
        """Make the current version readable as ``db.<table>``.

        Each is a view that asks the log for the current parts, so a new version needs no change to
        the catalog: all views show it as soon as it is in the log.
        """
        ensure_database(self.spark, db)
        current = f"SELECT max_by(parts, number) FROM parquet.`{self.root}/versions` WHERE event = 'published'"
        for name, table in self.tables().items():
            columns = ", ".join(f"`{c}`" for c in table.columns)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS SELECT {columns} FROM parquet.`{self.root}/{name}` WHERE array_contains(({current}), part)"
            )

    def hold(self, version: str, reader: str) -> None:
        """Keep a version from expiring until the reader lets it go."""
        self._record("held", version, reader=reader)

    def let_go(self, version: str, reader: str) -> None:
        self._record("let go", version, reader=reader)

    def expire(self, keep: int) -> list[str]:
        """End all versions but the newest ``keep`` and those being read, and delete the parts that no other version has.

        Only parts that this object wrote are deleted. The folders of others are returned, for their owner to delete.
        """
        if keep < 1:
            raise ValueError("the current version can't expire")
        versions = self.versions()
        ended = [v for v in versions[:-keep] if not v.readers]
        used = {part for v in versions if v not in ended for part in v.parts}
        left = []
        for v in ended:
            self._record("expired", v.name)
            for part in set(v.parts) - used:
                used.add(part)
                folders = [f"{self.root}/{table}/part={part}" for table in v.tables]
                if part not in self._written:
                    left += folders
                    continue
                for folder in folders:
                    path, files = self._hadoop(folder)
                    files.delete(path, True)
        return left
