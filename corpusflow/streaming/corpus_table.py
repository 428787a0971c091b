"""The corpus table behind streaming ingestion, with compaction.

The table is a folder of folders. ``batch=<n>`` holds what micro-batch ``n`` delivered,
and ``upto=<n>`` everything that batches up to ``n`` left, one row per file name. A
folder counts once Spark has marked it as complete. Readers take the newest ``upto``
folder and the batches after it, so that mark switches them from the old files to the
compacted ones at once, while the stream goes on adding batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corpusflow.operators.corpus import latest_per_key
from corpusflow.sources import storage

COLUMNS = "filename string, folder string, file_id bigint, text string, ingested_at timestamp"
KEY = "filename"

# Size of the files that a compaction aims at.
FILE_BYTES = 128 << 20

_COMPLETE = "_SUCCESS"


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per file name the row with the greatest ``(ingested_at, file_id)``."""
    return latest_per_key(rows, KEY).select(*[c.split()[0] for c in COLUMNS.split(", ")])


class CorpusTable:
    """One corpus table: the latest version of every file name."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")
        self._made: set[str] = set()

    def _write(self, rows: DataFrame, folder: str) -> None:
        self._made.add(folder)
        rows.write.mode("overwrite").parquet(f"{self._path}/{folder}")

    def _complete(self, kind: str) -> dict[int, str]:
        """Complete folders of one kind by batch number."""
        names = [i.base_name for i in storage.list_folder(self._path) if not i.is_file]
        return {
            int(name.split("=")[1]): name
            for name in names
            if name.startswith(f"{kind}=") and any(i.base_name == _COMPLETE for i in self._files(name))
        }

    def _files(self, folder: str) -> list:
        return storage.list_folder(f"{self._path}/{folder}")

    def _live(self) -> tuple[int, list[str]]:
        """The last batch that was compacted, and the folders that readers need."""
        compacted, batches = self._complete("upto"), self._complete("batch")
        last = max(compacted, default=-1)
        later = [name for number, name in sorted(batches.items()) if number > last]
        return last, [compacted[last], *later] if compacted else later

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], COLUMNS)
        return self._spark.read.schema(COLUMNS).parquet(*[f"{self._path}/{f}" for f in folders])

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Adds a batch, reduced to its own latest versions. A batch that is delivered
        again after a failure replaces itself."""
        self._write(latest_versions(rows), f"batch={batch_id}")

    def read(self) -> DataFrame:
        """The latest version of every file name, in all columns."""
        return latest_versions(self._rows(self._live()[1]))

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Rewrites the table with one row per name and in files of about ``file_bytes``.

        Does nothing if no batch came since the last time. The files that this replaces
        are removed if this object wrote them; those of earlier processes stay,
        unread. Tables opened before have to be read anew.
        """
        last, folders = self._live()
        newest = max((int(f.split("=")[1]) for f in folders), default=last)
        if newest == last:
            return
        size = sum(info.size for folder in folders for info in self._files(folder) if info.is_file)
        rows = self._rows(folders).repartition(-(-size // file_bytes), KEY)
        self._write(latest_versions(rows), f"upto={newest}")
        for folder in folders:
            if folder in self._made:
                storage.remove_folder(f"{self._path}/{folder}")
                self._made.remove(folder)
