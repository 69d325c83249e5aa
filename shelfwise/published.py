"""Partitioned Parquet tables that jobs update while others read them.

A publish writes the partitions it changes to a new folder, then adds a small
version file that says which folder holds each partition. Readers follow the
newest version file, so they see the table before or after a publish, never
between. A job that stops before the version file appears leaves the table as it
was, and running it again is safe. One job at a time may publish to a table.

    data/write=<number>-<id>/<partition>=<value>/...    rows
    versions/<number>.json                              schema, settings, folders of each partition

Rows can also be added to partitions, each time in a further folder; a partition of
many folders is then written anew as one.

Folders and version files that a job replaced are deleted one publish later, so that readers
of the version before can finish, and only if the same ``PublishedTable`` wrote them.
Folders left by earlier runs stay until someone deletes those that the newest
version file does not name.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.storage import delete_path, file_names, join, write_new_text

#: A partition that has this many folders is written anew when rows are added to it.
MAX_FOLDERS = 16


class PublishedTable:
    """The table at ``path``."""

    def __init__(self, path: str):
        self.path = path
        self._own: set[str] = set()
        self._replaced: list[str] = []
        self._last = 0

    def _version_path(self, number: int) -> str:
        return join(self.path, "versions", f"{number:08d}.json")

    def _latest(self, spark: SparkSession) -> tuple[int, dict]:
        names = file_names(spark, join(self.path, "versions"))
        number = max((int(name[:-5]) for name in names if name[:-5].isdigit() and name.endswith(".json")), default=0)
        if not number:
            return 0, {"parts": {}, "settings": {}}
        return number, json.loads(spark.read.text(self._version_path(number), wholetext=True).first()[0])

    def exists(self, spark: SparkSession) -> bool:
        """Whether a version has been published."""
        return self._latest(spark)[0] > 0

    def settings(self, spark: SparkSession) -> dict:
        """The settings stored with the table."""
        return self._latest(spark)[1]["settings"]

    def read(self, spark: SparkSession, values: list | None = None) -> DataFrame:
        """The newest version, or only its partitions of these ``values`` (numbers, dates, NULL); others aren't listed."""
        number, version = self._latest(spark)
        if not number:
            raise FileNotFoundError(f"no version of {self.path} has been published")
        schema = StructType.fromJson(version["schema"])
        data = join(self.path, "data")
        parts = version["parts"]
        if values is not None:
            wanted = set(map(_folder_value, values))
            parts = {part: writes for part, writes in parts.items() if part.partition("=")[2] in wanted}
        paths = [join(data, write, part) for part, writes in parts.items() for write in writes]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", data).parquet(*paths).select(*schema.names)

    def publish(self, rows: DataFrame, partition: str, settings: dict | None = None) -> None:
        """Replace the partitions that ``rows`` has; all others stay as they are.

        ``rows`` may read this table: nothing it reads is deleted before it is written.
        """
        self._write(rows, partition, settings or {}, added_to=set())

    def append(self, rows: DataFrame, partition: str, values: list, max_folders: int = MAX_FOLDERS) -> None:
        """Add ``rows`` to their partitions, whose values are all in ``values``.

        Partitions that have ``max_folders`` folders are written anew together with their new rows, so that
        small files don't pile up.
        """
        _, version = self._latest(rows.sparkSession)
        named = {f"{partition}={_folder_value(value)}": value for value in values}
        full = {part for part in named if len(version["parts"].get(part, [])) >= max_folders}
        if full:
            rows = rows.unionByName(self.read(rows.sparkSession, [named[part] for part in full]))
        self._write(rows, partition, {}, added_to=set(named) - full)

    def _write(self, rows: DataFrame, partition: str, settings: dict, added_to: set[str]) -> None:
        spark = rows.sparkSession
        number, version = self._latest(spark)
        write = f"write={number + 1:08d}-{uuid.uuid4().hex[:12]}"
        folder = join(self.path, "data", write)
        # Rebalancing writes few files a partition; adaptive execution splits a large one.
        rows.hint("rebalance", partition).write.partitionBy(partition).parquet(folder)
        before = version["parts"]
        written = [name for name in file_names(spark, folder) if name.startswith(f"{partition}=")]
        if number and not written and not settings:
            delete_path(spark, folder)
            return
        changed = {
            "schema": rows.schema.jsonValue(),
            "settings": version["settings"] | settings,
            "parts": before | {part: (before.get(part, []) if part in added_to else []) + [write] for part in written},
        }
        write_new_text(spark, self._version_path(number + 1), json.dumps(changed))
        for path in self._replaced:
            delete_path(spark, path)
        old = [(made, part) for part in written if part not in added_to for made in before.get(part, [])]
        self._replaced = [join(self.path, "data", made, part) for made, part in old if made in self._own]
        if number and number == self._last:
            self._replaced.append(self._version_path(number))
        self._own.add(write)
        self._last = number + 1


def _folder_value(value) -> str:
    """A partition's value as Spark writes it in the name of a folder."""
    return "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
