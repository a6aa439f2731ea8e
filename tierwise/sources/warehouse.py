"""Warehouse storage: versioned Parquet tables under one root folder.

Each write goes to a new version folder.  A table is one or more such folders, so rows
can be appended without rewriting those that are there.  Readers follow the newest
release: a small numbered file that names the folders of every table.  Tables that
belong together are written first and then released together, so a load that fails
part-way leaves the complete previous set in place.

A release number can be taken once.  A job that finds its number taken reads the newer
release and adds its own tables to that, so jobs that run at the same time keep each
other's tables.  A release may also carry marks, such as the last micro-batch of a
stream: they become known together with the tables, so a replayed load adds nothing.

Nothing is deleted; older versions stay until an operator removes them (see
:meth:`Warehouse.superseded`).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierwise.session import shared_dir
from tierwise.sources import storage

PUBLISHED_LAYERS = ("gold",)
"""Layers whose tables any query of the session can read as ``layer.table``."""

_WAIT_SECONDS = 0.2
_WAITS = 50


def _version() -> str:
    return f"v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Layer tables (``bronze``, ``silver``, ``gold``, ...) under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, source: str) -> "Warehouse":
        """The warehouse of ``job`` over the inputs at ``source``, in the shared folder."""
        tag = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:12]
        return cls(spark, f"{shared_dir(spark)}/tierwise/{job}/{tag}")

    def table_dir(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    # Releases.

    def _newest(self) -> tuple[int, dict]:
        """Number and contents of the newest release.

        A release that another job is still writing is waited for; one that stays
        unfinished belongs to a job that died and is passed over."""
        for last_wait in [False] * _WAITS + [True]:
            found = storage.files(self.spark, f"{self.root}/releases")
            for path in reversed(found):
                try:
                    return int(found[-1].rsplit("/", 1)[-1].split(".")[0]), json.loads(storage.read_text(self.spark, path))
                except json.JSONDecodeError:
                    if not last_wait:
                        break
            else:
                return len(found), {"tables": {}, "marks": {}}
            time.sleep(_WAIT_SECONDS)
        raise AssertionError("the last wait returns")

    def release(
        self, *paths: str, appended: Iterable[str] = (), adopted: dict[str, str] | None = None,
        merged: Iterable[str] = (), marks: dict[str, int] | None = None,
    ) -> bool:
        """Make written folders current, all at once.

        Those in ``paths`` replace their tables, those in ``appended`` are added to theirs.
        ``adopted`` names tables (``layer/table``) whose rows lie outside the warehouse and stay there.
        With ``merged``, those in ``paths`` replace just these folders of their tables; nothing is
        released if one of them is no longer current.  With ``marks``, nothing is released and False returned if one of them has already
        reached its value."""
        appended, merged = list(appended), set(merged)
        while True:
            number, state = self._newest()
            if any(state["marks"].get(name, -1) >= value for name, value in (marks or {}).items()):
                return False
            tables = dict(state["tables"])
            if not merged.issubset(part for parts in tables.values() for part in parts):
                return False
            for path in paths:
                tables[self._name(path)] = [path, *(p for p in tables.get(self._name(path), []) if merged and p not in merged)]
            tables |= {name: [path] for name, path in (adopted or {}).items()}
            for path in appended:
                tables[self._name(path)] = [*tables.get(self._name(path), []), path]
            text = json.dumps({"tables": tables, "marks": state["marks"] | (marks or {})})
            if storage.create_text(self.spark, f"{self.root}/releases/{number + 1:010d}.json", text):
                break
        for name in sorted({self._name(path) for path in [*paths, *appended]}):
            layer, table = name.split("/")
            if layer in PUBLISHED_LAYERS:
                self.publish(layer, table)
        return True

    def _name(self, path: str) -> str:
        return "/".join(path.rstrip("/").split("/")[-3:-1])

    def reached(self, mark: str) -> int | None:
        """The value that released loads have brought ``mark`` to."""
        return self._newest()[1]["marks"].get(mark)

    def parts(self, layer: str, table: str) -> list[str]:
        """Folders of the released table; none if there is no such table."""
        return self._newest()[1]["tables"].get(f"{layer}/{table}", [])

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.parts(layer, table))

    def superseded(self) -> list[str]:
        """Version folders that the newest release doesn't name, oldest first.

        They still hold rows that were replaced or erased since.  Once no running query
        reads them and no load is under way, an operator can delete them."""
        used = {part for parts in self._newest()[1]["tables"].values() for part in parts}
        written = [
            path
            for layer, layer_path in storage.subdirs(self.spark, self.root) if layer != "releases"
            for _, table_path in storage.subdirs(self.spark, layer_path)
            for name, path in storage.subdirs(self.spark, table_path)
        ]
        used = {part.split(":", 1)[-1].replace("//", "/") for part in used}
        return sorted((p for p in written if p.split(":", 1)[-1].replace("//", "/") not in used), key=lambda p: p.rsplit("/", 1)[-1])

    # Tables.

    def new_folder(self, layer: str, table: str) -> str:
        """A folder for the next version of a table that a caller writes itself and then releases."""
        return f"{self.table_dir(layer, table)}/{_version()}"

    def write(
        self, df: DataFrame, layer: str, table: str, partition_by: list[str] | None = None, release: bool = True
    ) -> str:
        """Write ``df`` as the next version of a table and return its folder.

        Without ``release``, readers see it only after :meth:`release`."""
        path = self.new_folder(layer, table)
        writer = df.write.mode("errorifexists").option("compression", "zstd")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if release:
            self.release(path)
        return path

    def compact(self, layer: str, table: str, above: int = 1) -> bool:
        """Write a table of more than ``above`` folders into one.  Rows appended meanwhile stay."""
        parts = self.parts(layer, table)
        if len(parts) <= above:
            return False
        rows = self.spark.read.option("mergeSchema", "true").parquet(*parts)
        return self.release(self.write(rows, layer, table, release=False), merged=parts)

    def read(self, layer: str, table: str, schema: StructType | None = None) -> DataFrame:
        """The released table; without one, an empty table of ``schema`` if that is given."""
        parts = self.parts(layer, table)
        if parts:
            return (self.spark.read.schema(schema) if schema is not None else self.spark.read).parquet(*parts)
        if schema is not None:
            return self.spark.createDataFrame([], schema)
        raise FileNotFoundError(f"no released version of {layer}.{table} under {self.root}")

    def publish(self, layer: str, table: str) -> DataFrame:
        """Make the released table readable as ``layer.table`` by any query of the session, and read it so.

        Releases renew the names of :data:`PUBLISHED_LAYERS` themselves."""
        parts = " UNION ALL ".join(f"SELECT * FROM parquet.`{part}`" for part in self.parts(layer, table))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{table} AS {parts}")
        return self.spark.table(f"{layer}.{table}")


def scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    Cuts lineage like a checkpoint, with the rows on storage that survives
    lost executors; the folder is left for the operator to clear."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/scratch/{purpose}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def full_refresh(wh: Warehouse, df: DataFrame, layer: str, table: str) -> DataFrame:
    """Replace a table's contents with ``df`` (creating it if needed) and return
    the stored table.  The old contents stay readable until the new version
    is complete."""
    return wh.spark.read.parquet(wh.write(df, layer, table))


def table_scan(wh: Warehouse, layer: str, table: str) -> DataFrame:
    """Read a stored layer table (its newest complete version)."""
    return wh.read(layer, table)
