"""Tables stored in blocks, so that a change rewrites only the blocks that it touches.

A change, numbered by its caller, writes the new state of its blocks into a folder of its own, ``batch=<number>/block=<n>``,
which counts once Spark has marked it as finished. A reader takes each block from its newest finished folder. A change that is
stopped half-way thus leaves nothing that anyone reads, and its rerun under the same number replaces it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST = -1


def incident_block(incidents: int) -> Column:
    """The block of a row id when each holds ``incidents`` neighbouring incident numbers; changes mostly concern recent ones."""
    return F.coalesce(F.expr(f"pd_id DIV {incidents * 100_000}L"), F.lit(0))


class BlockTable:
    """A table of ``schema`` (DDL text) at ``path``, whose rows lie in the blocks that the whole number ``block`` names.

    ``block`` must stay the same for a table. Blocks that this object wrote and replaced at least two changes ago are removed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, block: Column):
        self.spark, self.path, self.schema, self.block = spark, path, schema, block
        self._made: dict[int, list[tuple[int, str]]] = {}

    def started(self) -> bool:
        return bool(self._folders(f"batch={FIRST}/_SUCCESS"))

    def start(self, rows: DataFrame) -> None:
        """Write the rows that the table holds before its first change."""
        self._write(rows, FIRST)

    def change(self, changes: DataFrame, combine: Callable[[DataFrame], DataFrame], number: int) -> list[int]:
        """Replace the touched blocks by ``combine`` of their rows and the changes, and return these blocks."""
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = [r[0] for r in changes.select(self.block).distinct().collect()]
            self._write(combine(self.blocks(touched, before=number).unionByName(changes)), number)
        finally:
            changes.unpersist()
        for block in touched:
            states = self._made.setdefault(block, [])
            while len(states) > 1 and states[1][0] <= number - 2:
                self._remove(states.pop(0)[1])
            states.append((number, f"{self.path}/batch={number}/block={block}"))
        return touched

    def blocks(self, wanted: list[int], before: float = float("inf")) -> DataFrame:
        """The rows of some blocks, as the changes numbered below ``before`` leave them."""
        newest = self._newest(before)
        return self._read([newest[b] for b in wanted if b in newest])

    def read(self) -> DataFrame:
        """All rows as of the newest finished change."""
        if not self._folders("batch=*/_SUCCESS"):
            raise FileNotFoundError(f"no table is published in {self.path}")
        return self._read(list(self._newest().values()))

    def _newest(self, before: float = float("inf")) -> dict[int, str]:
        finished = {_number(f, "batch") for f in self._folders("batch=*/_SUCCESS")}
        folders = [f for f in self._folders("batch=*/block=*") if _number(f, "batch") in finished and _number(f, "batch") < before]
        return {_number(f, "block"): f for f in sorted(folders, key=lambda f: _number(f, "batch"))}

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, number: int) -> None:
        rows.withColumn("block", self.block).hint("rebalance", "block").write.mode("overwrite").partitionBy("block").parquet(f"{self.path}/batch={number}")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _folders(self, pattern: str) -> list[str]:
        path, files = self._path(f"{self.path}/{pattern}")
        jvm = self.spark.sparkContext._jvm
        found = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(files.globStatus(path)) or []
        # One text for all names: a call to Java for each of some thousand folders would take seconds.
        return jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(found).mkString("\n").split("\n") if len(found) else []

    def _remove(self, folder: str) -> None:
        path, files = self._path(folder)
        files.delete(path, True)


def _number(folder: str, name: str) -> int:
    return int(folder.split(f"/{name}=")[-1].split("/")[0])
