"""Keyed Parquet tables with upsert, which change in one step.

Rows are kept in hash buckets of their key. An upsert replaces whole rows by key: rows whose
key is in the update take the update's values (nulls included), new keys are inserted, other
rows stay as they were. Only the buckets holding updated keys are read and written anew.

  data/<id>/_bucket=<n>/   the rows of a bucket, as one merge wrote them; never changed again
  versions/<n>.json        which folder holds each bucket, and the batch that the merge applied

A merge writes its buckets to a new folder and then renames the next version's file into
place. Whoever stops before that leaves the old table as it was; after it, the new one holds
along with the note that its batch was applied. Readers keep the version they opened. If
another job has published in the meantime, the merge starts again from that job's version.
Files of old versions are kept, for readers and for going back; delete them when no job runs.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET = "_bucket"
#: How often a merge starts again when other jobs publish first.
ATTEMPTS = 20


@dataclass(frozen=True)
class Version:
    """``folders`` maps a bucket to the folder with its rows, ``last`` a source to its last batch."""

    number: int = 0
    buckets: int = 16
    folders: dict[str, str] = field(default_factory=dict)
    last: dict[str, str] = field(default_factory=dict)
    source: str | None = None
    batch: str | None = None


class KeyedTable:
    """A table at ``path`` whose rows are unique by ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], buckets: int = 16):
        """``buckets`` sets how finely an upsert can avoid rewriting rows: size it so that a
        bucket holds a few GB at most. A table keeps the number it was first written with."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self._seen = Version(buckets=buckets)

    def version(self) -> Version:
        """The latest published version; number 0 before the first merge."""
        number = self._seen.number
        if not number:
            number = max(self._numbers(), default=0)
        while self._files().exists(self._file(number + 1)):
            number += 1
        if number != self._seen.number:
            stream = self._files().open(self._file(number))
            try:
                self._seen = Version(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
            finally:
                stream.close()
        return self._seen

    def exists(self) -> bool:
        """Whether the table has rows."""
        return bool(self.version().folders)

    def read(self) -> DataFrame:
        """The rows of the latest version."""
        return self._read(self.version(), range(self.version().buckets))

    def applied(self, source: str, batches: Iterable[str]) -> set[str]:
        """Those of ``batches`` that were ever merged for ``source``."""
        if not self.version().number:
            return set()
        log = self.spark.read.schema("source string, batch string").json(f"{self.path}/versions")
        return {r["batch"] for r in log.filter((F.col("source") == source) & F.col("batch").isin(list(batches))).distinct().collect()}

    def merge(
        self,
        updates: DataFrame,
        combine: Callable[[DataFrame | None, DataFrame], DataFrame],
        source: str | None = None,
        batch: str | None = None,
    ) -> None:
        """Replace the buckets that ``updates`` touches by ``combine(current, updates)``.

        ``current`` holds the stored rows of those buckets (None if there are none) and
        ``combine`` returns every row those buckets must hold afterwards. ``updates`` is read
        more than once, for its keys and for its rows: persist it if it is costly to compute.

        With ``source`` and ``batch`` the merge is noted in the version that it publishes, and
        nothing happens if that was the source's last batch already.
        """
        touched = [r[0] for r in updates.select(self._bucket_of(self.version())).distinct().collect()]  # at most ``buckets``
        if not touched and batch is None:
            return
        for _ in range(ATTEMPTS):
            base = self.version()
            if batch is not None and base.last.get(source) == batch:
                return
            folder = f"data/{uuid4().hex}"
            if touched:
                result = combine(self._read(base, touched), updates)
                if BUCKET not in result.columns:
                    # Spark sizes the writing tasks by the rows; a large bucket is split over several.
                    result = result.withColumn(BUCKET, self._bucket_of(base)).hint("rebalance", F.col(BUCKET))
                result.write.partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
            last = base.last if batch is None else {**base.last, source: batch}
            folders = {**base.folders, **{str(b): folder for b in touched}}
            if self._publish(Version(base.number + 1, base.buckets, folders, last, source, batch)):
                return
        raise RuntimeError(f"other jobs kept changing {self.path}")

    def upsert(self, updates: DataFrame, dedupe: bool = True) -> None:
        """Insert or replace ``updates`` by key.

        With ``dedupe`` one row per key of the update is kept (any one: callers pass
        updates whose rows for a key are identical or already reduced).
        """

        def newest(current: DataFrame | None, new: DataFrame) -> DataFrame:
            """One row per key, the update's where it has one. Each row is shuffled once: to the
            task that compares the rows of its key and then writes that part of the bucket."""
            rows = new.select(F.struct(*new.columns).alias("row"), F.lit(True).alias("new"))
            if current is not None:
                rows = rows.unionByName(current.select(F.struct(*new.columns).alias("row"), F.lit(False).alias("new")))
            key = [F.col("row")[k] for k in self.key]
            placed = rows.withColumn(BUCKET, self._bucket_of(self._seen, key)).repartitionByRange(BUCKET, *key)
            one = placed.groupBy(BUCKET, *key).agg(F.max_by("row", "new").alias("row"))
            return one.select("row.*", BUCKET)

        def replace(current: DataFrame | None, new: DataFrame) -> DataFrame:
            if current is None:
                return new
            kept = current.join(new.select(*self.key), self.key, "left_anti")
            return kept.select(*new.columns).unionByName(new)

        self.merge(updates, newest if dedupe else replace)

    def _bucket_of(self, version: Version, key: Sequence[Column] | None = None) -> Column:
        return F.pmod(F.xxhash64(*(key or [F.col(k) for k in self.key])), F.lit(version.buckets)).cast("int")

    def _read(self, version: Version, buckets: Iterable[int]) -> DataFrame | None:
        folders = [f"{self.path}/{version.folders[str(b)]}/{BUCKET}={b}" for b in buckets if str(b) in version.folders]
        return self.spark.read.parquet(*folders) if folders else None

    def _files(self):
        """The file system of the table's folder, through Hadoop as Spark itself uses it."""
        return self._path("").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")

    def _file(self, number: int):
        return self._path(f"versions/{number:012d}.json")

    def _numbers(self) -> list[int]:
        if not self._files().exists(self._path("versions")):
            return []
        names = [s.getPath().getName() for s in self._files().listStatus(self._path("versions"))]
        return [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]

    def _publish(self, version: Version) -> bool:
        """Put the version's file in place, whole or not at all; False if its number is taken."""
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        draft = self._path(f"versions/_{uuid4().hex}")  # Spark and ``_numbers`` pass over such names
        out = self._files().create(draft)
        out.write((json.dumps(asdict(version)) + "\n").encode())
        out.close()
        context = hadoop.FileContext.getFileContext(draft.toUri(), self.spark._jsc.hadoopConfiguration())
        try:
            context.rename(draft, self._file(version.number), self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
                raise
            self._files().delete(draft, False)
            return False
        self._seen = version
        return True
