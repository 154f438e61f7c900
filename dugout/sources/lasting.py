"""Tables that last between runs and change together in one step.

Files are only ever added.  A small version file lists which folders make up
each table, and a change becomes visible when the next version file appears.  A
job that stops before that has changed nothing, whatever it had written, and can
simply run again; readers see the tables as one version has them.

Tables may be kept in blocks (``game_block``), so that a merge reads and rewrites
only the blocks that its rows touch.  Folders that no version lists any longer are left where they
are, for readers that still use an earlier version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dugout.sources.files import FileSystem

#: Column by which tables in blocks are divided.
BLOCK = "game_block"


class Stored(NamedTuple):
    """Rows as just written, and the blocks that hold them."""

    rows: DataFrame
    blocks: list[int]


def touched_blocks(rows: DataFrame) -> list[int]:
    """The blocks that ``rows`` lie in: one number for each thousand games."""
    return [r[0] for r in rows.select(BLOCK).distinct().collect()]


class LastingTables:
    """The tables under ``root``; one job at a time may change them."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self.root = spark, root.rstrip("/")
        self._files = FileSystem(spark, root)
        versions = [n for n in self._files.names(f"{self.root}/_versions") if n.endswith(".json")]
        self._number = int(versions[-1].removesuffix(".json")) if versions else 0
        latest = json.loads(self._files.read_text(self._version(self._number))) if versions else {}
        self._tables, self._progress = latest.get("tables", {}), latest.get("progress", {})

    def _version(self, number: int) -> str:
        return f"{self.root}/_versions/{number:012d}.json"

    def names(self) -> list[str]:
        return sorted(self._tables)

    def read(self, name: str, blocks: Iterable[int] | None = None) -> DataFrame:
        """The table's rows, or those in ``blocks``, changes not yet published included."""
        table = self._tables[name]
        wanted = table["folders"] if blocks is None else [str(b) for b in blocks]
        folders = [f"{self.root}/{f}" for block in wanted for f in table["folders"].get(block, [])]
        schema = StructType.fromJson(table["schema"])
        return self._spark.read.schema(schema).parquet(*folders) if folders else self._spark.createDataFrame([], schema)

    def append(self, name: str, rows: DataFrame) -> Stored:
        """Add ``rows`` to the table, which is made if needed."""
        return self._store(name, rows, lambda old, new: old + new)

    def replace(self, name: str, rows: DataFrame) -> Stored:
        """Put ``rows`` in place of all that the table holds in their blocks; without blocks, of all it holds."""
        return self._store(name, rows, lambda old, new: new)

    def _store(self, name: str, rows: DataFrame, joined: Callable[[list[str], list[str]], list[str]]) -> Stored:
        schema = StructType([f for f in rows.schema.fields if f.name != BLOCK])
        folder = f"{name}/{uuid.uuid4().hex}"
        if BLOCK in rows.columns:
            rows.repartition(BLOCK).write.partitionBy(BLOCK).parquet(f"{self.root}/{folder}")
            parts = [n for n in self._files.names(f"{self.root}/{folder}") if n.startswith(f"{BLOCK}=")]
            stored = {n.removeprefix(f"{BLOCK}="): [f"{folder}/{n}"] for n in parts}
        else:
            rows.write.parquet(f"{self.root}/{folder}")
            stored = {"": [folder]}
        old = self._tables.get(name, {"folders": {}})["folders"]
        merged = old | {block: joined(old.get(block, []), new) for block, new in stored.items()}
        self._tables = self._tables | {name: {"schema": schema.jsonValue(), "folders": merged}}
        paths = [f"{self.root}/{f}" for new in stored.values() for f in new]
        found = self._spark.read.schema(schema).parquet(*paths) if paths else self._spark.createDataFrame([], schema)
        return Stored(found, [int(block) for block in stored if block])

    def done(self, job: str, step: int) -> bool:
        """Whether a published change already includes this step of a job that counts its steps."""
        return self._progress.get(job, -1) >= step

    def publish(self, **steps: int) -> None:
        """Make all changes visible at once, and remember up to which step the named jobs have come."""
        following = self._version(self._number + 1)
        if self._files.exists(following):
            raise RuntimeError(f"another job has changed the tables under {self.root}")
        progress = self._progress | steps
        self._files.write_text(following, json.dumps({"tables": self._tables, "progress": progress}))
        self._number, self._progress = self._number + 1, progress


def in_blocks(rows: DataFrame, key: str = "game_id", size: int = 1000) -> DataFrame:
    """Add the block of each row: ``size`` consecutive ids share one."""
    return rows.withColumn(BLOCK, F.floor(F.col(key) / F.lit(size)).cast("bigint"))
