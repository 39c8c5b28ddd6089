"""A series of whole warehouse loads, of which readers see one at a time.

Every load is a warehouse of its own, in a folder of its own.  A mark that is made last
says that it is finished, so all its tables appear at one moment; a load that failed or
was stopped stays unseen, and readers go on with the one before.  Open readers leave a
note in the folder they read, with the time until which it holds.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from roadstar.session import prepare
from roadstar.sources.warehouse import Warehouse

FINISHED, FREED, READERS = "_FINISHED", "_FREED", "_readers"


class Reader:
    """The tables of one load.  Close it after use, or use it in a ``with`` block."""

    def __init__(self, loads: "WarehouseLoads", load: str, seconds: float):
        self._loads, self.load = loads, load
        self._note = f"{load}/{READERS}/{int((time.time() + seconds) * 1000)}-{uuid.uuid4().hex[:12]}"
        loads._mark(self._note)
        self.warehouse = Warehouse.open(loads.spark, f"{loads.root}/{load}")

    def read(self, table: str) -> DataFrame:
        return self.warehouse.read(table)

    def close(self) -> None:
        self._loads._remove(self._note)

    def __enter__(self) -> "Reader":
        return self

    def __exit__(self, *_) -> None:
        self.close()


class WarehouseLoads:
    """Loads below the folder ``root``.  Readers may be many; one job loads and frees at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = prepare(spark), root.rstrip("/")
        self._made: set[str] = set()

    # -- small files ---------------------------------------------------------
    def _path(self, name: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _files(self):
        return self._path("x").getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _mark(self, name: str) -> None:
        self._files().create(self._path(name), False).close()

    def _remove(self, name: str) -> None:
        self._files().delete(self._path(name), True)

    def _found(self, pattern: str) -> list[str]:
        return sorted(f.getPath().getName() for f in self._files().globStatus(self._path(pattern)) or [])

    # -- loading -------------------------------------------------------------
    def finished(self) -> list[str]:
        """Names of the finished loads that are not freed, oldest first."""
        return [n for n in self._found("load-*") if self._found(f"{n}/{FINISHED}") and not self._found(f"{n}/{FREED}")]

    def begin(self) -> Warehouse:
        """An empty warehouse for the next load, unseen until ``finish``."""
        numbers = [int(n.split("-")[1]) for n in self._found("load-*")]
        name = f"load-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        self._made.add(name)
        return Warehouse.open(self.spark, f"{self.root}/{name}")

    def finish(self, warehouse: Warehouse) -> str:
        """Show a load to all readers that open from now on; returns its name."""
        name = warehouse.location.rsplit("/", 1)[1]
        self._mark(f"{name}/{FINISHED}")
        return name

    # -- reading -------------------------------------------------------------
    def open(self, seconds: float = 86_400) -> Reader:
        """Read the newest finished load.

        It stays until the reader is closed; a reader that ends without closing counts as
        reading for ``seconds``.
        """
        while True:
            loads = self.finished()
            if not loads:
                raise ValueError(f"no finished load below {self.root}")
            reader = Reader(self, loads[-1], seconds)
            if loads[-1] in self.finished():
                return reader
            reader.close()  # freed in the meantime

    # -- freeing -------------------------------------------------------------
    def free(self) -> list[str]:
        """Remove the replaced loads that nobody reads; returns their names.

        Only loads that this object made are removed.  Those of earlier jobs are left to
        whoever keeps the storage.
        """
        now, freed = time.time() * 1000, []
        def in_use(name):
            return any(int(note.split("-")[0]) > now for note in self._found(f"{name}/{READERS}/*"))

        for name in self.finished()[:-1]:
            if name not in self._made or in_use(name):
                continue
            self._mark(f"{name}/{FREED}")
            if in_use(name):  # opened just before the mark
                self._remove(f"{name}/{FREED}")
                continue
            self._remove(name)
            freed.append(name)
        return freed
