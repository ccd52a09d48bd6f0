"""Tables that change together: every run writes plain Parquet into a folder of its own, and one small file names the
folder readers use.

The file is replaced only after all tables of a run are complete. A run that fails earlier leaves readers with the
previous tables, and running it again starts from these.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class PublishedTables:
    spark: SparkSession
    root: str

    def _file(self, name: str):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def current(self) -> dict | None:
        """What the last finished run published: its folder, its tables and its notes."""
        path, files = self._file("current.json")
        if not files.exists(path):
            return None
        stream = files.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, name: str) -> DataFrame | None:
        """A published table, or None if there is none of that name yet."""
        current = self.current()
        if current is None or name not in current["tables"]:
            return None
        return self.spark.read.schema(current["tables"][name]).parquet(f"{current['folder']}/{name}")

    def publish(self, tables: dict[str, DataFrame | Callable[[], DataFrame]], notes: dict | None = None) -> None:
        """Write the tables in order and then make them current, together. A function is called when its turn comes."""
        folder, schemas = f"{self.root}/{uuid.uuid4().hex}", {}
        for name, table in tables.items():
            table = table() if callable(table) else table
            schemas[name] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema.fields)
            table.write.parquet(f"{folder}/{name}")
        self._point_to({"folder": folder, "tables": schemas, "notes": notes or {}})

    def _point_to(self, current: dict) -> None:
        jvm = self.spark.sparkContext._jvm
        new, files = self._file(f"{uuid.uuid4().hex}.json")
        stream = files.create(new)
        stream.write(bytearray(json.dumps(current), "utf-8"))
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        context.rename(context.makeQualified(new), context.makeQualified(self._file("current.json")[0]), options)
