"""Stored tables that survive reruns and crashes.

A table is a folder. Spark writes rows into new folders below it and never
touches old ones; a small manifest for each version then says which of them
make up the table. A manifest appears under its final name in one step, so a
job that dies leaves the last version as it was, and its half-written folders
are never read. Tables by day have one folder for each day, which later
versions replace one by one.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livecast.functions.times import utc_date

KEPT_VERSIONS = 3
WHOLE = ""  # name of the only part of a table without days
NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for a null
_WRITE = "table_write"

_written_here: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One version of a table: where its parts lie, and what its writer noted."""

    number: int
    schema: str
    folders: dict[str, str]  # part (a day, or WHOLE) -> folder below the table
    source: str | None = None
    notes: dict[str, str] = field(default_factory=dict)


class Files:
    """The few file operations that a table needs, on any file system Spark can reach."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop.Path(path).getFileSystem(self._conf)

    def names(self, folder: str) -> list[str]:
        """Names in a folder, in order; none if it doesn't exist."""
        where = self._hadoop.Path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(where)) if self._fs.exists(where) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._hadoop.Path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a file with all of its text in one step; fail if there is one."""
        folder, _, name = path.rpartition("/")
        draft = self._hadoop.Path(f"{folder}/.{name}.{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(text.encode())
        stream.close()
        context = self._hadoop.FileContext.getFileContext(draft.toUri(), self._conf)
        context.rename(draft, self._hadoop.Path(path), self._gateway.new_array(self._hadoop.Options.Rename, 0))

    def delete(self, path: str) -> None:
        self._fs.delete(self._hadoop.Path(path), True)


def _versions(files: Files, path: str) -> list[int]:
    return [int(name[:-5]) for name in files.names(f"{path}/_versions") if name.endswith(".json") and name[0] != "."]


def _manifest(path: str, number: int) -> str:
    return f"{path}/_versions/{number:09d}.json"


def latest_version(spark: SparkSession, path: str) -> Version | None:
    """The newest version of the table at ``path``, if there is one."""
    path, files = path.rstrip("/"), Files(spark, path)
    numbers = _versions(files, path)
    return Version(**json.loads(files.read(_manifest(path, numbers[-1])))) if numbers else None


def _read(spark: SparkSession, path: str, version: Version, folders: list[str] | None = None) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(version.schema))
    folders = sorted(set(version.folders.values())) if folders is None else folders
    if not folders:
        return spark.createDataFrame([], schema)
    with_write = T.StructType([*schema.fields, T.StructField(_WRITE, T.StringType())])
    found = spark.read.schema(with_write).option("basePath", path).parquet(*(f"{path}/{f}" for f in folders))
    return found.select(*schema.names)


def latest(spark: SparkSession, path: str, source: str | None = None) -> DataFrame | None:
    """The table at ``path`` as its newest version has it, if there is one; an error if it comes from another source."""
    version = _checked(spark, path.rstrip("/"), source)
    return version and _read(spark, path.rstrip("/"), version)


def _write(df: DataFrame, path: str, partition_by: list[str]) -> str:
    folder = f"{_WRITE}={uuid.uuid4().hex}"
    _written_here.add(f"{path}/{folder}")
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(f"{path}/{folder}")
    return folder


def _commit(
    spark: SparkSession, path: str, before: Version | None, schema: T.StructType, folders: dict[str, str],
    source: str | None, notes: dict[str, str] | None,
) -> Version:
    version = Version(before.number + 1 if before else 0, schema.json(), folders, source, notes or {})
    files = Files(spark, path)
    files.create(_manifest(path, version.number), json.dumps(asdict(version)))
    for folder in unused_folders(spark, path):
        if folder in _written_here:
            files.delete(folder)
            _written_here.discard(folder)
    return version


def _checked(spark: SparkSession, path: str, source: str | None) -> Version | None:
    """The newest version; an error if it holds the rows of another source."""
    before = latest_version(spark, path)
    if before and source and before.source and before.source != source:
        raise ValueError(f"{path} was written from {before.source}; name another output folder for {source}")
    return before


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that none of the last ``KEPT_VERSIONS`` versions needs.

    A table deletes such folders by itself only in the process that wrote
    them. Others may be deleted while no job writes to the table.
    """
    path, files = path.rstrip("/"), Files(spark, path)
    needed = set()
    for number in _versions(files, path)[-KEPT_VERSIONS:]:
        folders = json.loads(files.read(_manifest(path, number)))["folders"]
        needed |= {folder.partition("/")[0] for folder in folders.values()}
    return [f"{path}/{name}" for name in files.names(path) if name.startswith(_WRITE) and name not in needed]


def save(
    df: DataFrame, path: str, partition_by: list[str] | None = None, source: str | None = None,
    notes: dict[str, str] | None = None,
) -> DataFrame:
    """Replace the whole table at ``path`` by ``df`` and read it back.

    ``source`` names where the rows come from: a table never mixes sources.
    ``notes`` are kept with the version, for the next run of the same job.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = _checked(spark, path, source)
    folder = _write(df, path, partition_by or [])
    return _read(spark, path, _commit(spark, path, before, df.schema, {WHOLE: folder}, source, notes))


def _write_days(df: DataFrame, path: str, day_col: str) -> dict[str, str]:
    """Write ``df`` by day; the folder of each day that has rows."""
    folder = _write(df, path, [day_col])
    names = Files(df.sparkSession, path).names(f"{path}/{folder}")
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names if name.startswith(f"{day_col}=")}


def replace_days(
    df: DataFrame, path: str, time_col: str, covered: tuple[dt.date, dt.date] | None = None,
    source: str | None = None, day_col: str = "day",
) -> DataFrame:
    """Store ``df`` by the UTC date of ``time_col`` and return the whole table.

    ``covered`` is the first and last day that ``df`` speaks for. These days,
    those of its rows, and rows without a time replace what the table had,
    also where nothing is left of a day. All other days stay.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = _checked(spark, path, source)
    dated = df.withColumn(day_col, utc_date(time_col))
    first, last = map(str, covered) if covered else ("1", "0")
    kept = {d: f for d, f in (before.folders if before else {}).items() if d != NO_DAY and not first <= d <= last}
    folders = kept | _write_days(dated, path, day_col)
    return _read(spark, path, _commit(spark, path, before, dated.schema, folders, source, None))


def add_days(df: DataFrame, path: str, day_col: str = "day", source: str | None = None) -> DataFrame:
    """Store the days of ``df`` that the table lacks; return the whole table.

    A day is written once: later rows for it are left out. Rows without a day are not stored.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    before = _checked(spark, path, source)
    known = before.folders if before else {}
    days = [str(r[0]) for r in df.select(day_col).where(F.col(day_col).isNotNull()).distinct().collect()]
    new = [day for day in days if day not in known]
    if before and not new:
        return _read(spark, path, before)
    folders = known | _write_days(df.where(F.col(day_col).cast("string").isin(new)), path, day_col)
    return _read(spark, path, _commit(spark, path, before, df.schema, folders, source, None))
