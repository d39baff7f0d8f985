"""Versioned table directories: publish a table only when its copy is complete.

A table is a folder ``T`` holding

* ``T/_data/<part>/``      Parquet written by Spark, one folder per write;
* ``T/_log/<n>.json``      commit ``n``: which parts make up version ``n``, its schema,
                           its row count and the batches appended so far.

A write first puts its rows in a new part folder and counts what was written; only then is
the next commit file created, with create-if-absent semantics.  Readers take the highest
commit, so a stopped or failed write is never visible and the previous version stays
readable.  Replacing a table starts a new version from the new part only; nothing is
deleted, so a replaced version stays on storage until an operator prunes it.

Folders without ``_log`` are read as plain Parquet, which is how exported source tables and
other engines' output are consumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_LOG = "_log"
_DATA = "_data"
#: Partition folders are named by a column of their own, so that the rows keep their exact values.
_FOLDER = "_by_"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _hadoop(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isDirectory() and not s.getPath().getName().startswith(("_", "."))
    )


def _write_new_file(spark: SparkSession, path: str, text: str) -> None:
    """Create ``path`` holding ``text``; fails if the file already exists.

    The text goes to a file of another name first, which is renamed once it is complete, so
    a writer that stops in between leaves nothing under ``path``.
    """
    fs, p = _hadoop(spark, f"{path}.{uuid.uuid4().hex}.new")
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc, hadoop = spark.sparkContext, spark.sparkContext._jvm.org.apache.hadoop.fs
    place = fs.makeQualified(p)
    context = hadoop.FileContext.getFileContext(place.toUri(), sc._jsc.hadoopConfiguration())
    no_overwrite = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    context.rename(place, fs.makeQualified(hadoop.Path(path)), no_overwrite)


def _read_file(spark: SparkSession, path: str) -> str:
    fs, p = _hadoop(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _folder(value: Column) -> Column:
    """The folder of a partition value; an empty text has its own, apart from NULL's."""
    text = value.cast("string")
    return F.when(text == "", "_empty").otherwise(text)


@dataclass(frozen=True)
class Commit:
    version: int
    parts: list[str]
    schema: str
    rows: int
    partition_by: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)

    @property
    def struct(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


def latest_commit(spark: SparkSession, table: str) -> Commit | None:
    fs, p = _hadoop(spark, f"{table}/{_LOG}")
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p)]
    versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
    if not versions:
        return None
    doc = json.loads(_read_file(spark, f"{table}/{_LOG}/{versions[-1]:020d}.json"))
    return Commit(**doc)


def is_versioned(spark: SparkSession, table: str) -> bool:
    return latest_commit(spark, table) is not None


def table_exists(spark: SparkSession, table: str) -> bool:
    return is_versioned(spark, table) or path_exists(spark, table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a versioned table, or a plain Parquet folder or file."""
    commit = latest_commit(spark, table)
    if commit is None:
        return spark.read.parquet(table)
    paths = [f"{table}/{_DATA}/{part}" for part in commit.parts]
    if not paths:
        return spark.createDataFrame([], commit.struct)
    reader = spark.read.schema(commit.struct)
    if not commit.partition_by:
        return reader.parquet(*paths)
    names = commit.struct.names
    frames = [reader.option("basePath", p).parquet(p).select(*names) for p in paths]
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def stored_bytes(spark: SparkSession, table: str) -> int:
    """Bytes of the files that hold a table's current rows.

    Files of replaced versions and of unfinished writes do not count.
    """
    commit = latest_commit(spark, table)
    folders = [table] if commit is None else [f"{table}/{_DATA}/{part}" for part in commit.parts]
    total = 0
    for folder in folders:
        fs, p = _hadoop(spark, folder)
        total += fs.getContentSummary(p).getLength()
    return total


@dataclass(frozen=True)
class WriteResult:
    version: int
    rows_written: int
    rows_read_back: int
    skipped: bool = False


class CountMismatch(RuntimeError):
    """The rows found in a written part differ from the rows the write produced."""


def write_table(
    df: DataFrame,
    table: str,
    mode: str = "replace",
    partition_by: list[str] | None = None,
    batch_id: str | list[str] | None = None,
    max_records_per_file: int = 5_000_000,
    long_values: bool = False,
) -> WriteResult:
    """Write ``df`` as a new version of ``table``.

    ``mode`` is ``replace`` (the new version holds only these rows) or ``append`` (it
    holds the previous version's rows too).  With ``batch_id`` an append is idempotent:
    a batch that an earlier commit already holds is skipped (batch ids are kept across
    replaces too, which makes a replayed stream batch a no-op).  Rows that come from several
    batches name them all, and are skipped only if all are held.  The write's own row count
    (an ``Observation``) is checked against a count read back from the written files
    before the commit is created.  ``long_values`` is for values of megabytes: Parquet then
    looks at the size of a page after every row, not after a hundred, which it holds in memory.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"unknown write mode {mode!r}")
    spark = df.sparkSession
    previous = latest_commit(spark, table)
    new_batches = [batch_id] if isinstance(batch_id, str) else list(batch_id or [])
    if new_batches and previous is not None and set(new_batches) <= set(previous.batches):
        return WriteResult(previous.version, 0, 0, skipped=True)
    partition_by = list(partition_by or [])
    if mode == "append" and previous is not None and previous.partition_by != partition_by:
        raise ValueError(f"{table} is partitioned by {previous.partition_by}, not {partition_by}")

    part = uuid.uuid4().hex
    target = f"{table}/{_DATA}/{part}"
    obs = Observation(f"write_{part}")
    folders = {f"{_FOLDER}{c}": _folder(F.col(c)) for c in partition_by}
    writer = (
        (df.withColumns(folders) if folders else df)
        .observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
    )
    if partition_by:
        writer = writer.partitionBy(*folders)
    if long_values:
        writer = writer.options(**{f"parquet.{unit}.size.row.check.min": 1 for unit in ("page", "block")})
    writer.parquet(target)
    written = int(obs.get["rows"])
    reader = spark.read.schema(df.schema)
    back = (reader.option("basePath", target) if partition_by else reader).parquet(target).count()
    if back != written:
        raise CountMismatch(f"{table}: the write produced {written} rows but {back} were found")

    parts = [part] if mode == "replace" or previous is None else previous.parts + [part]
    rows = written if mode == "replace" or previous is None else previous.rows + written
    batches = [] if previous is None else list(previous.batches)
    batches += new_batches
    version = 1 if previous is None else previous.version + 1
    commit = Commit(version, parts, df.schema.json(), rows, partition_by, batches)
    _write_new_file(spark, f"{table}/{_LOG}/{version:020d}.json", json.dumps(commit.__dict__))
    return WriteResult(version, written, back)
