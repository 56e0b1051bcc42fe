"""A folder of versioned tables with atomic publication.

Each table is a folder holding numbered version folders:

    <root>/<table>/<number>-<kind>-<token>/part-*.parquet, _SUCCESS

``kind`` is ``snapshot`` (the whole table), ``append`` (rows added to the
previous state) or ``buckets`` (see ``sources.buckets``: some hash buckets are
new, and a list names the folders of all of them). A version exists once its ``_SUCCESS`` marker does: Spark's
output committer writes it only after every task has committed, so a reader
never sees half a version, and a version whose writer died stays invisible.
The table's rows are the newest whole state plus every later append.

Versions written through ``together(name)`` carry that name and stay invisible
to others until its ``commit``, which switches all their tables at once.

Writers never touch published folders; a new state is always a new folder, so
the previous state stays readable until the new one is complete. Merging a
table that the same plan reads is therefore safe. One writer per table is
assumed, as for any batch warehouse job.
"""

from __future__ import annotations

import copy
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sellstar.sources.tables import literal_path

_VERSION = re.compile(r"^(\d{10})-(snapshot|append|buckets)-([0-9a-f]+)(?:-in-([0-9a-f]+))?$")
SUCCESS_MARKER = "_SUCCESS"
BUCKET_LIST = "_buckets"
BUCKET = "_bucket"


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    path: str
    token: str = ""


class TableStore:
    """Versioned parquet tables under one root folder, on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.group: str | None = None
        self._made: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    # -- listing -----------------------------------------------------------
    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _all_versions(self, table: str) -> list[tuple[Version, bool]]:
        found = [m for m in map(_VERSION.match, self._names(f"{literal_path(self._table_dir(table))}/*")) if m]
        if not found:
            return []
        out, groups = [], self.commits() | {self.group, None}
        finished = {
            marker: set(self._names(f"{literal_path(self._table_dir(table))}/*/{marker}", -2))
            for marker in (SUCCESS_MARKER, BUCKET_LIST)
        }
        for m in found:
            marker = BUCKET_LIST if m.group(2) == "buckets" else SUCCESS_MARKER
            done = m.group(4) in groups and m.group() in finished[marker]
            out.append((Version(int(m.group(1)), m.group(2), f"{self._table_dir(table)}/{m.group()}", m.group(3)), done))
        return sorted(out, key=lambda v: v[0].number)

    def _names(self, pattern: str, part: int = -1) -> list[str]:
        """One ``part`` of every path that fits ``pattern``, by one call to the file system, however many there are."""
        jvm = self.spark.sparkContext._jvm
        found = self._fs.globStatus(self._Path(pattern))
        if found is None:
            return []
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(found)
        # The store's own names hold no commas or braces.
        depth = pattern.count("/*") + (not pattern.endswith("*"))
        text = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
        ends = re.findall(r"((?:/[^/,}]+){%d})(?=,|}$)" % depth, text)
        return [end.split("/")[part] for end in ends]

    def versions(self, table: str) -> list[Version]:
        """Published versions, oldest first."""
        return [v for v, done in self._all_versions(table) if done]

    def exists(self, table: str) -> bool:
        return bool(self.versions(table))

    def current_paths(self, table: str) -> list[str]:
        """Folders holding the table's rows: those of the newest whole state and later appends."""
        return self._paths(self.versions(table))

    def _paths(self, versions: list[Version]) -> list[str]:
        whole = [i for i, v in enumerate(versions) if v.kind != "append"]
        state = versions[whole[-1] if whole else 0 :]
        if state and state[0].kind == "buckets":
            folders = [path for path in self._bucket_list(state[0]) if path]
            # A table without rows has only the folder of its empty version.
            return (folders or [state[0].path]) + [v.path for v in state[1:]]
        return [v.path for v in state]

    # -- several tables at once ------------------------------------------------
    def together(self, name: str) -> TableStore:
        """The same store for one unit of work (``name``: lower-case hex) on several tables.

        It sees what it writes, others do so only after its ``commit``. A stopped
        unit goes on under the same name.
        """
        view = copy.copy(self)
        view.group = name
        return view

    def commits(self) -> set[str]:
        """Names of the committed units of work."""
        return set(self._names(f"{literal_path(self.root)}/_commits/*"))

    def commit(self) -> None:
        """Show all versions written through this view: one new file switches every table."""
        self._fs.create(self._Path(f"{self.root}/_commits/{self.group}"), True).close()

    # -- buckets -----------------------------------------------------------------
    def _bucket_list(self, version: Version) -> list[str]:
        stream = self._fs.open(self._Path(f"{version.path}/{BUCKET_LIST}"))
        try:
            return self._text_io().toString(stream, "UTF-8").split("\n")
        finally:
            stream.close()

    def _text_io(self):
        return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils

    def buckets(self, table: str) -> list[str]:
        """The folder of each bucket (empty: no rows), or nothing if the table is not held in buckets only."""
        versions = self.versions(table)
        return self._bucket_list(versions[-1]) if versions and versions[-1].kind == "buckets" else []

    def publish_buckets(self, table: str, df: DataFrame, folders: list[str], token: str | None = None) -> str:
        """Write ``df`` by the column ``_bucket`` as a new version beside the ``folders`` of the other buckets.

        ``folders`` has one place per bucket; places of new buckets are filled in.
        """
        path = self._write(df.hint("rebalance", BUCKET), table, "buckets", token)
        folders = list(folders)
        for st in self._fs.listStatus(self._Path(path)):
            name = st.getPath().getName()
            if name.startswith(f"{BUCKET}="):
                folders[int(name.partition("=")[2])] = f"{path}/{name}"
        draft = self._Path(f"{path}/{BUCKET_LIST}-draft")
        out = self._fs.create(draft, True)
        self._text_io().write("\n".join(folders), out, "UTF-8")
        out.close()
        if not self._fs.rename(draft, self._Path(f"{path}/{BUCKET_LIST}")):
            raise RuntimeError(f"could not finish {path}")
        return path

    def drop_replaced(self, table: str, keep: int = 2) -> None:
        """Delete folders that this store wrote itself and that none of the newest ``keep`` states reads any more.

        For jobs that replace a table many times; readers of older states must be done.
        """
        versions = self.versions(table)
        used = {path for end in range(len(versions) + 1 - keep, len(versions) + 1) for path in self._paths(versions[: max(end, 0)])}
        for version in versions[:-keep]:
            if version.path not in self._made:
                continue
            parts = [f"{version.path}/{st.getPath().getName()}" for st in self._fs.listStatus(self._Path(version.path)) if st.isDirectory()]
            if version.path not in used and not used.intersection(parts):
                self._fs.delete(self._Path(version.path), True)
                self._made.discard(version.path)
            elif version.kind == "buckets":
                for part in set(parts) - used:
                    self._fs.delete(self._Path(part), True)

    # -- reading -----------------------------------------------------------
    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        paths = self.current_paths(table)
        if not paths:
            raise FileNotFoundError(f"table {table!r} has no published version in {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # -- writing -----------------------------------------------------------
    def _new_version_path(self, table: str, kind: str, token: str | None = None) -> str:
        taken = [v.number for v, _ in self._all_versions(table)]
        number = (max(taken) if taken else 0) + 1
        group = f"-in-{self.group}" if self.group else ""
        return f"{self._table_dir(table)}/{number:010d}-{kind}-{token or uuid.uuid4().hex[:16]}{group}"

    def _write(self, df: DataFrame, table: str, kind: str, token: str | None = None) -> str:
        path = self._new_version_path(table, kind, token)
        df.write.mode("errorifexists").parquet(path, partitionBy=BUCKET if kind == "buckets" else None)
        self._made.add(path)
        return path

    def published_with_token(self, table: str, token: str) -> str | None:
        """The published version written under ``token``, if any."""
        for v in self.versions(table):
            if v.token == token:
                return v.path
        return None

    def publish(self, table: str, df: DataFrame, token: str | None = None) -> str:
        """Write ``df`` as the table's new full state; returns the version folder.

        With a ``token`` the state is written at most once, as in ``append``.
        """
        done = self.published_with_token(table, token) if token else None
        return done or self._write(df, table, "snapshot", token)

    def append(self, table: str, df: DataFrame, token: str | None = None) -> str:
        """Add ``df``'s rows to the table, creating it if absent.

        With a ``token`` (lower-case hex naming one unit of work, such as a
        stream's micro-batch) the append happens at most once: if a version
        with that token is already published, nothing is written again.
        """
        if token is not None:
            done = self.published_with_token(table, token)
            if done:
                return done
        kind = "append" if self.exists(table) else "snapshot"
        return self._write(df, table, kind, token)

    # -- run journal ---------------------------------------------------------
    def _marker(self, run: str, step: str) -> str:
        return f"{self.root}/_runs/{run}/{step}.done"

    def step_done(self, run: str, step: str) -> bool:
        return self._fs.exists(self._Path(self._marker(run, step)))

    def mark_step_done(self, run: str, step: str) -> None:
        """Record a finished step; written after the step's tables are published."""
        out = self._fs.create(self._Path(self._marker(run, step)), True)
        out.close()
