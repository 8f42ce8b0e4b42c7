"""Output tables with atomic, idempotent writes.

Each write goes to a new numbered subdirectory (a commit), which becomes visible only once Spark has written
its ``_SUCCESS`` marker. Readers therefore never see a partial write, and no data is ever overwritten or
deleted. Writing to an already completed commit number is a no-op, which makes batch retries
safe. Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelscore.concurrency import run_with_max_concurrency, run_concurrently
from reelscore.operators.ranking import first_per_group
from reelscore.scratch import new_scratch_path

_COMMIT_MARKER = re.compile(r"/((\d+)-([^/]+)-[0-9a-f]{8})/_SUCCESS")
_TAG = re.compile(r"[A-Za-z0-9_.-]+")


@dataclass(frozen=True)
class Commit:
    """A completed write."""

    number: int
    tag: str
    path: str


@dataclass
class _Table:
    """A directory of commits, with the file format and options shared by its readers and writers."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    fmt: str = "parquet"
    partition_by: Sequence[str] = ()
    options: Mapping[str, str] = field(default_factory=dict)

    def commits(self) -> list[Commit]:
        """Return the completed commits, oldest first."""
        markers = _COMMIT_MARKER.findall(
            _glob_listing(self.spark, f"{self.path}/*/_SUCCESS")
        )
        commits = [
            Commit(int(number), tag, f"{self.path}/{folder}")
            for folder, number, tag in markers
        ]
        return sorted(commits, key=lambda commit: commit.number)

    def exists(self) -> bool:
        """Return whether the table has at least one completed commit."""
        return bool(self.commits())

    def next_number(self) -> int:
        """Return the default number for the next commit."""
        return _next_commit_number(self.commits())

    def _commit(self, df: DataFrame, number: int | None, tag: str) -> DataFrame:
        if not _TAG.fullmatch(tag):
            raise ValueError(
                f"a tag consists of letters, digits, '_', '.' and '-', got {tag!r}"
            )
        self.schema = df.schema
        commits = self.commits()
        number = _next_commit_number(commits) if number is None else number
        existing_commit = next(
            (commit for commit in commits if commit.number == number), None
        )
        return self._read([existing_commit or self._write(df, number, tag)])

    def _write(self, df: DataFrame, number: int, tag: str) -> Commit:
        commit = Commit(
            number, tag, f"{self.path}/{number:06d}-{tag}-{uuid.uuid4().hex[:8]}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            commit.path, self.fmt, partitionBy=list(self.partition_by), **self.options
        )
        return commit

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no finished write in {self.path}")
        paths = [commit.path for commit in commits]
        return self.spark.read.load(paths, self.fmt, self.schema, **self.options)


class Snapshot(_Table):
    """A table that is fully replaced by each write. The previous version stays readable during the write."""

    def write(
        self, df: DataFrame, number: int | None = None, tag: str = "full"
    ) -> DataFrame:
        """Commit ``df`` as the new table version and return it as read back from storage."""
        return self._commit(df, number, tag)

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read the given commit, or the latest one by default."""
        return self._read([commit] if commit else self.commits()[-1:])

    def current_path(self) -> str:
        """Return the directory of the latest commit, for external readers."""
        return self.commits()[-1].path


class AppendLog(_Table):
    """An append-only table of batches that also supports a full refresh."""

    def append(
        self, df: DataFrame, number: int | None = None, tag: str = "batch"
    ) -> DataFrame:
        """Append a batch and return it as read back. A tag starting with ``full`` supersedes all earlier batches."""
        return self._commit(df, number, tag)

    def append_many(
        self, build_batch: Callable[[int], DataFrame], count: int, max_concurrency: int
    ) -> list[Commit]:
        """Append ``build_batch(0)`` to ``build_batch(count - 1)`` concurrently and return their commits.

        Batches commit independently and in any order, so an interruption can leave gaps in the commit numbers.
        """
        first_number = self.next_number()
        commits_by_index = {}

        def write_batch(index: int) -> None:
            df = build_batch(index)
            self.schema = df.schema
            commits_by_index[index] = self._write(df, first_number + index, "batch")

        run_with_max_concurrency(
            self.spark,
            (partial(write_batch, index) for index in range(count)),
            max_concurrency,
        )
        return [commits_by_index[index] for index in range(count)]

    def append_missing(self, df: DataFrame, *key: str) -> DataFrame:
        """Append the rows whose ``key`` is not yet in the table, as a single batch."""
        if self.exists():
            df = df.join(self.read(), list(key), "left_anti").select(df.columns)
        return self.append(df)

    def read(self, *commits: Commit) -> DataFrame:
        """Read the given commits, or all live commits by default."""
        return self._read(commits or self.live_commits())

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been superseded. All others can safely be expired."""
        commits = self.commits()
        return commits[
            max(
                (
                    i
                    for i, commit in enumerate(commits)
                    if commit.tag.startswith("full")
                ),
                default=0,
            ) :
        ]

    def glob(self) -> str:
        """Return a glob pattern that matches exactly the current live commits."""
        dir_names = ",".join(
            commit.path.rsplit("/", 1)[1] for commit in self.live_commits()
        )
        return f"{self.path}/{{{dir_names}}}"


@dataclass(kw_only=True)
class KeyedTable(_Table):
    """A merge-on-read table with one row per key. Upsert cost scales with the size of the change, not the table.

    An upsert writes only the changed rows. Reads deduplicate by key, keeping the first row in ``precedence``
    order and breaking ties by latest commit. Every 16th commit compacts the previous 15, every 256th the
    previous 255, and so on, which keeps both read and write amplification low.

    If ``bucket_by`` is set to a subset of the key columns, each commit is hash-partitioned into ``buckets``
    directories, and key lookups scan only the matching ones. Neither setting may change once the table exists.
    """

    key: Sequence[str]
    precedence: Sequence[Column] = ()
    fold_every: int = 16
    bucket_by: Sequence[str] = ()
    buckets: int = 32

    def __post_init__(self):
        self.partition_by = ["_bucket"] if self.bucket_by else []

    def upsert(
        self, df: DataFrame, number: int | None = None, deleted: Column | bool = False
    ) -> None:
        """Upsert the rows of ``df``. Rows where ``deleted`` is true are written as tombstones for their key."""
        commits = self.live_commits()
        if number is None:
            number = _next_commit_number(commits)
        elif number < _next_commit_number(commits):
            return
        compaction_span = 1
        while (number + 1) % (compaction_span * self.fold_every) == 0:
            compaction_span *= self.fold_every
        compaction_start = number + 1 - compaction_span

        changes_df = df.withColumns(
            {"_commit": lit(number).cast("bigint"), "_deleted": lit(deleted)}
        )
        if commits_to_compact := [
            commit for commit in commits if commit.number >= compaction_start
        ]:
            # Retain tombstones: they must still override late-arriving rows of lower precedence.
            changes_df = self._resolve(
                self._read(commits_to_compact).unionByName(changes_df)
            )
        if self.bucket_by:
            changes_df = changes_df.withColumn("_bucket", self._bucket()).hint(
                "rebalance", "_bucket"
            )
            self._columns().write(changes_df.limit(0), number=0)
        self._commit(changes_df, number, f"since_{compaction_start}")

    def winners(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` to the highest-precedence row per key. Only these rows need to be upserted."""
        return first_per_group(df, self.key, self.precedence)

    def replace(
        self, old: DataFrame, new: DataFrame, number: int | None = None
    ) -> None:
        """Replace the stored rows ``old`` with ``new``, writing only the difference."""
        signed_df = new.withColumn("_sign", lit(1)).unionByName(
            old.withColumn("_sign", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*new.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        changes_df = diff_df.withColumn("_deleted", col("_sign") < 0).drop("_sign")
        self.upsert(changes_df, number, col("_deleted"))

    def read(
        self, among: DataFrame | None = None, recent: Column | None = None
    ) -> DataFrame:
        """Read the current rows, applying the optional filters before any shuffle.

        ``among`` holds the values to look up for a subset of the key columns. ``recent`` is a predicate that can
        be pushed down to skip old files; once true for a row, it must be true for all later versions of that key.
        """
        bucket_ids = (
            among.agg(collect_set(self._bucket())).first()[0]
            if self.bucket_by and among is not None
            else None
        )
        versions_df = self._read(self.live_commits(), bucket_ids)
        if recent is not None:
            versions_df = versions_df.filter(recent)
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi").select(
                *versions_df.columns
            )
        return (
            self._resolve(versions_df)
            .filter("NOT _deleted")
            .drop("_commit", "_deleted")
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits that have not been compacted into a later one. All others can safely be expired."""
        live = []
        for commit in self.commits():
            compaction_start = int(commit.tag.removeprefix("since_"))
            live = [
                *(earlier for earlier in live if earlier.number < compaction_start),
                commit,
            ]
        return live

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(self.buckets))

    def _columns(self) -> Snapshot:
        """Return the empty snapshot that stores the schema. Empty bucketed commits have no files to infer it from."""
        return Snapshot(self.spark, f"{self.path}/columns")

    def _read(
        self, commits: Sequence[Commit], buckets: Sequence[int] | None = None
    ) -> DataFrame:
        read_commits = super()._read
        if not (self.bucket_by and commits):
            return read_commits(commits)
        self.schema = self.schema or self._columns().read().schema
        # Spark's partition discovery supports only one root path per read.
        versions_df = reduce(
            DataFrame.unionByName, (read_commits([commit]) for commit in commits)
        )
        return (
            versions_df
            if buckets is None
            else versions_df.filter(col("_bucket").isin(buckets))
        ).drop("_bucket")

    def _resolve(self, versions_df: DataFrame) -> DataFrame:
        return first_per_group(
            versions_df, self.key, [*self.precedence, desc("_commit"), "_deleted"]
        )


class Warehouse:
    """Output tables under a root directory, which defaults to a new one in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the directory of the output called ``name``."""
        return f"{self.folder}/{name}"

    def snapshot(self, name: str, **table_options) -> Snapshot:
        """Return the snapshot table called ``name``."""
        return Snapshot(self.spark, self.path(name), **table_options)

    def publish(self, **tables: DataFrame) -> list[DataFrame]:
        """Write multiple snapshots concurrently and return them as read back, in the order given."""
        return run_concurrently(
            self.spark,
            *(partial(self.snapshot(name).write, df) for name, df in tables.items()),
        )

    def log(self, name: str, **table_options) -> AppendLog:
        """Return the append-only table called ``name``."""
        return AppendLog(self.spark, self.path(name), **table_options)

    def keyed(
        self, name: str, key: Sequence[str], *precedence: Column, **table_options
    ) -> KeyedTable:
        """Return the keyed (upsert) table called ``name``."""
        return KeyedTable(
            self.spark, self.path(name), key=key, precedence=precedence, **table_options
        )


def _glob_listing(spark: SparkSession, pattern: str) -> str:
    """Return all paths matching a glob as a single string, to avoid one JVM call per path."""
    apache = spark._jvm.org.apache
    glob_path = apache.hadoop.fs.Path(pattern)
    file_statuses = glob_path.getFileSystem(
        spark._jsc.hadoopConfiguration()
    ).globStatus(glob_path)
    return apache.commons.lang3.ArrayUtils.toString(
        apache.hadoop.fs.FileUtil.stat2Paths(file_statuses)
    )


def _next_commit_number(commits: Sequence[Commit]) -> int:
    return commits[-1].number + 1 if commits else 0
