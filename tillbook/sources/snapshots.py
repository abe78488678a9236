"""Versioned Parquet tables whose commits carry unchanged parts forward.

Parquet tables cannot be updated in place. A table is therefore a list of parts,
each a folder of Parquet files, and a commit record lists the parts of every
table in that version. A change writes only the parts that it touches and
commits a record that names them beside the untouched ones. Readers take a
committed record, so a half-written version is never seen, and writing a version
again (a replayed stream batch) replaces its own folders.

A table is written whole, or in buckets of a key, of which a change rewrites
those that hold its keys, or it is appended to.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = "version bigint, meta string, tables string"
_BUCKET = "_bucket"


class SnapshotStore:
    """Tables under ``<root>/<table>/v=<version>`` and their record under ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._records = {}  # version -> (meta, tables), as committed
        self._pending = {}  # version -> tables written but not committed yet
        self._made = set()  # folders that this object wrote

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/{table}/v={version}"

    # ------------------------------------------------------------ writing

    def _note(self, table: str, version: int, schema: T.StructType, parts: dict, **layout) -> None:
        own = self.path(table, version)
        self._made.update(p for p in parts.values() if p == own or p.startswith(own + "/"))
        self._pending.setdefault(version, {})[table] = {"schema": schema.jsonValue(), "parts": parts, **layout}

    def write(self, df: DataFrame, table: str, version: int, *, sort_by=None) -> None:
        """Writes a table whole, in ranges of ``sort_by`` if given."""
        if sort_by:
            df = df.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
        target = self.path(table, version)
        df.write.mode("overwrite").parquet(target)
        self._note(table, version, df.schema, {target: target})

    def write_buckets(self, df: DataFrame, table: str, version: int, key: str, *, since: int = None,
                      touched: list = None) -> None:
        """Writes a table in buckets of ``key``, as many as the session has shuffle partitions.

        With ``since``, ``df`` holds all rows of the buckets ``touched`` in that
        version's table, and its other buckets are carried forward unread."""
        if since is None:
            buckets, parts = int(self.spark.conf.get("spark.sql.shuffle.partitions")), {}
        else:
            before = self.tables(since)[table]
            buckets = before["buckets"]
            parts = {b: p for b, p in before["parts"].items() if int(b) not in set(touched)}
        target = self.path(table, version)
        # Rebalancing splits a bucket that holds a large share of the rows over several files.
        (df.withColumn(_BUCKET, _bucket(F.col(key), buckets)).hint("rebalance", _BUCKET)
         .sortWithinPartitions(_BUCKET, key).write.mode("overwrite").partitionBy(_BUCKET).parquet(target))
        for folder in self._folders(target):
            if folder.startswith(f"{_BUCKET}="):
                parts[folder.split("=")[1]] = f"{target}/{folder}"
        self._note(table, version, df.schema, parts, buckets=buckets, key=key)

    def append(self, df: DataFrame, table: str, version: int, since: int) -> None:
        """Adds rows to the table of version ``since``, whose parts stay as they are."""
        target = self.path(table, version)
        df.write.mode("overwrite").parquet(target)
        self._note(table, version, df.schema, {**self.tables(since)[table]["parts"], target: target})

    def adopt(self, other: "SnapshotStore", version: int, tables: list = None, into: int = 0) -> None:
        """Makes ``tables`` (default: all) of another store's version part of version ``into`` here, without copying."""
        found = other.tables(version)
        self._pending.setdefault(into, {}).update({t: found[t] for t in tables or found})

    def commit(self, version: int, meta: dict = None, since: int = None) -> None:
        """Makes ``version`` visible, after all its tables: those written, and the others as in ``since``."""
        tables = {**(self.tables(since) if since is not None else {}), **self._pending.get(version, {})}
        row = [(int(version), json.dumps(meta or {}, sort_keys=True), json.dumps(tables, sort_keys=True))]
        target = f"{self.root}/_commits/v={version}"
        self.spark.createDataFrame(row, _COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").json(target)
        self._made.add(target)
        self._records[version] = (json.loads(row[0][1]), tables)
        self._pending.pop(version, None)

    # ------------------------------------------------------------ reading

    def _files(self, path: str):
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), target

    def _folders(self, path: str) -> list:
        fs, target = self._files(path)
        return [s.getPath().getName() for s in fs.listStatus(target) if s.isDirectory()] if fs.exists(target) else []

    def versions(self) -> list:
        """Committed versions, oldest first: folders under ``_commits`` whose
        write finished (Spark's ``_SUCCESS`` marker is present)."""
        root = f"{self.root}/_commits"
        done = [int(f[2:]) for f in self._folders(root) if f.startswith("v=") and self._exists(f"{root}/{f}/_SUCCESS")]
        return sorted(done)

    def _exists(self, path: str) -> bool:
        fs, target = self._files(path)
        return fs.exists(target)

    def _record(self, version: int) -> tuple:
        if version not in self._records:
            row = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/_commits/v={version}").first()
            self._records[version] = (json.loads(row.meta), json.loads(row.tables))
        return self._records[version]

    def meta(self, version: int) -> dict:
        """The record written with ``commit(version, meta)``."""
        return self._record(version)[0]

    def tables(self, version: int) -> dict:
        """The layout and parts of each table in a committed version."""
        return self._record(version)[1]

    def commits(self) -> list:
        """All commit records as ``(version, meta)``, oldest first."""
        return [(v, self.meta(v)) for v in self.versions()]

    def latest(self, before: int = None):
        """Newest committed ``(version, meta)``, optionally below ``before``."""
        found = [v for v in self.versions() if before is None or v < before]
        return (found[-1], self.meta(found[-1])) if found else (None, None)

    def read(self, table: str, version: int, buckets: list = None) -> DataFrame:
        """A table of one version, or only some of its buckets."""
        pending = self._pending.get(version, {})
        found = pending[table] if table in pending else self.tables(version)[table]
        schema = T.StructType.fromJson(found["schema"])
        paths = [p for b, p in found["parts"].items() if buckets is None or int(b) in set(buckets)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_changed(self, table: str, version: int, other: int) -> DataFrame:
        """Rows in the parts of ``version`` that version ``other`` does not share."""
        found, known = self.tables(version)[table], set(self.tables(other)[table]["parts"].values())
        paths = [p for p in found["parts"].values() if p not in known]
        schema = T.StructType.fromJson(found["schema"])
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def buckets_of(self, keys: DataFrame, table: str, version: int) -> list:
        """The buckets of ``table`` that can hold any value of ``keys``' single column."""
        bucket = _bucket(F.col(keys.columns[0]), self.tables(version)[table]["buckets"])
        return sorted(r[0] for r in keys.select(bucket).distinct().collect())  # one number per bucket at most

    def lookup(self, table: str, version: int, keys: DataFrame) -> DataFrame:
        """Stored rows whose key is among the values of ``keys``' single column, each row once.

        Only the buckets of these values are read."""
        key = self.tables(version)[table]["key"]
        other = keys.select(F.col(keys.columns[0]).alias("_key")).distinct()
        near = self.read(table, version, self.buckets_of(other, table, version))
        return near.join(other, near[key] == other["_key"], "left_semi")

    # ------------------------------------------------------------ removing

    def remove_old(self, keep: int = 2) -> list:
        """Removes all versions but the last ``keep``, and the parts that only they use.

        Records go first, so that no reader finds a version with missing parts; a
        run that stopped halfway can be repeated. Only folders that this object
        wrote are removed. Returns the removed versions."""
        old = [v for v in self.versions()[:-keep] if f"{self.root}/_commits/v={v}" in self._made]
        for version in old:
            self._remove(f"{self.root}/_commits/v={version}")
            self._records.pop(version, None)
        used = {p for v in self.versions() for t in self.tables(v).values() for p in t["parts"].values()}
        used |= {p for tables in self._pending.values() for t in tables.values() for p in t["parts"].values()}
        for path in sorted(p for p in self._made - used if "/_commits/" not in p):
            self._remove(path)
        return old

    def discard(self) -> None:
        """Removes every folder that this object wrote."""
        for path in sorted(self._made):
            self._remove(path)

    def _remove(self, path: str) -> None:
        fs, target = self._files(path)
        fs.delete(target, True)
        self._made.discard(path)


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key.cast("bigint")), F.lit(buckets)).cast("int")


def conform(df: DataFrame, schema) -> DataFrame:
    """``df``'s columns in the order and types of a table's schema, ready to
    be appended to it (an ``INSERT ... SELECT`` by column list)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
