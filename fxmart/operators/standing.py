"""Tables that stay from run to run and change in one step.

A standing table is a folder with data folders, which are written once and never
changed, and numbered versions. A version is a small list of the data folders that
hold the table's current rows for each part, where a part is one month of some of
the feeds. A change writes the touched parts anew into a data folder of its own and then
adds the next version, which is a single rename. So a stop at any point leaves
either the old table or the new one, and whoever reads a version keeps seeing it.

A table can start from existing Parquet files without copying them: rows of parts
that were never replaced are read from there.

One writer at a time: of two that start from the same version, the second one to
finish fails and leaves the table as the first one made it. Replaced data stays on disk for readers of
older versions; ``superseded`` lists what no current part needs any more, so that
a clean-up job can remove it.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxmart.operators.storage import conform, rebalance_for_write, sized_keys
from fxmart.operators.windows import latest_version

PART = "part"


@dataclass(frozen=True)
class Version:
    """Where the rows of one version lie. number 0 is the empty table."""

    number: int = 0
    base: str | None = None
    #: Parts whose rows in ``base`` no longer count.
    replaced: tuple[str, ...] = ()
    #: The data folders of each part.
    folders: tuple[tuple[str, tuple[str, ...]], ...] = ()


@dataclass(frozen=True)
class StandingTable:
    """A table at ``path`` whose parts are the months of ``day_col`` and ``buckets`` groups of feeds."""

    spark: SparkSession
    path: str
    schema: T.StructType
    day_col: str
    order: tuple[str, ...]
    buckets: int = 4

    # ------------------------------------------------------------- versions

    def _file_system(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _path(self, *names: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path, *names]))

    def version(self) -> Version:
        """The newest version."""
        fs, folder = self._file_system(), self._path("versions")
        if not fs.exists(folder):
            return Version()
        names = [f.getPath().getName() for f in fs.listStatus(folder)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.removesuffix(".json").isdigit()]
        if not numbers:
            return Version()
        text = "".join(r.value for r in self.spark.read.text(f"{self.path}/versions/{max(numbers):08d}.json").collect())
        found = json.loads(text)
        folders = tuple((part, tuple(at)) for part, at in found["folders"].items())
        return Version(max(numbers), found["base"], tuple(found["replaced"]), folders)

    def _commit(self, new: Version) -> None:
        """Make ``new`` the version after the one it was made from."""
        fs = self._file_system()
        content = json.dumps({"base": new.base, "replaced": new.replaced, "folders": dict(new.folders)})
        draft, final = self._path("versions", f"draft-{uuid.uuid4().hex}"), self._path("versions", f"{new.number + 1:08d}.json")
        out = fs.create(draft, False)
        out.write(bytearray(content, "utf-8"))
        out.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{self.path} was changed by another writer since version {new.number}")

    # ----------------------------------------------------------------- read

    def _part(self) -> Column:
        month = F.date_format(self.day_col, "yyyy-MM")
        return F.concat_ws("_", month, F.pmod(F.xxhash64("feed_id"), F.lit(self.buckets)).cast("string"))

    def read(self, start=None, end=None, version: Version | None = None, parts: list[str] | None = None) -> DataFrame:
        """The rows of a version (the newest by default), for days ``start`` to ``end``; ``parts`` limits what is read."""
        version = version or self.version()
        months = [None if day is None else str(day)[:7] for day in (start, end)]

        def wanted(part: str) -> bool:
            return (parts is None or part in parts) and (months[0] or part) <= part and part[:7] <= (months[1] or part)

        paths = [f"{self.path}/data/{folder}/{PART}={part}" for part, folders in version.folders if wanted(part) for folder in folders]
        rows = self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)
        if version.base:
            base = self.spark.read.schema(self.schema).parquet(version.base)
            if parts is not None:
                first, last = min(parts, default="9999-01")[:7], max(parts, default="0001-01")[:7]
                base = base.where(F.col(self.day_col).between(F.lit(f"{first}-01").cast("date"), F.last_day(F.lit(f"{last}-01"))))
                base = base.where(self._part().isin(parts))
            replaced = [part for part in version.replaced if wanted(part)]
            rows = (base.where(~self._part().isin(replaced)) if replaced else base).unionByName(rows)
        if start is not None:
            rows = rows.where(F.col(self.day_col) >= F.lit(str(start)).cast("date"))
        if end is not None:
            rows = rows.where(F.col(self.day_col) <= F.lit(str(end)).cast("date"))
        return rows

    def superseded(self) -> list[str]:
        """Data folders of which the newest version uses nothing."""
        fs, folder = self._file_system(), self._path("data")
        used = {name for _, folders in self.version().folders for name in folders}
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(f"{self.path}/data/{name}" for name in names if name not in used)

    # ---------------------------------------------------------------- write

    def start_from(self, base: str) -> None:
        """Let the table begin with the rows of the Parquet files at ``base``, unless it has begun already."""
        if self.version().number == 0:
            self._commit(Version(base=base))

    def _write(self, rows: DataFrame, by_range: bool = False) -> tuple[str, list[str]]:
        """Write rows into a data folder of their own; its name and the parts in it.

        ``by_range`` cuts the files by ranges of ``order``, which takes one more look at the rows.
        """
        name = uuid.uuid4().hex
        rows = conform(rows, self.schema).withColumn(PART, self._part())
        in_order = [PART, *self.order]
        dealt = rows.repartitionByRange(*in_order).sortWithinPartitions(*in_order) if by_range else rebalance_for_write(rows, PART, self.order)
        dealt.write.partitionBy(PART).parquet(f"{self.path}/data/{name}")
        names = [f.getPath().getName() for f in self._file_system().listStatus(self._path("data", name))]
        return name, [n.removeprefix(f"{PART}=") for n in names if n.startswith(f"{PART}=")]

    def append(self, rows: DataFrame) -> None:
        """Add rows to those that are there."""
        before = self.version()
        name, parts = self._write(rows)
        folders = dict(before.folders)
        folders |= {part: (*folders.get(part, ()), name) for part in parts}
        if parts:
            self._commit(replace(before, folders=tuple(folders.items())))

    def overwrite(self, rows: DataFrame) -> None:
        """Rebuild the table in full; it may be read to make the rows."""
        before = self.version()
        name, parts = self._write(rows)
        self._commit(Version(before.number, None, (), tuple((part, (name,)) for part in parts)))

    def replace_keys(self, rows: DataFrame, keys: DataFrame) -> None:
        """Replace all rows of ``keys`` (feed_id, the day column, perhaps more) by ``rows``, which must belong to them.

        Only parts that hold such keys are read and written. Their number is
        bounded by the calendar and the buckets, not by the rows.
        """
        before, names = self.version(), keys.columns
        in_parts = keys.groupBy(self._part()).count().collect()
        touched, n_keys = [r[0] for r in in_parts], sum(r[1] for r in in_parts)
        if not touched:
            return
        stray = F.raise_error(F.lit(f"a new row has none of the replaced keys ({', '.join(names)})")).cast("boolean")
        known = rows.join(sized_keys(keys.distinct().withColumn("_known", F.lit(True)), n_keys), names, "left")
        known = known.where(F.when(F.col("_known"), True).otherwise(stray)).drop("_known")
        kept = self.read(version=before, parts=touched).join(sized_keys(keys, n_keys), names, "left_anti")
        name, parts = self._write(conform(kept, self.schema).unionByName(conform(known, self.schema)))
        self._replace_parts(before, touched, name, parts)

    def _replace_parts(self, before: Version, touched: list[str], name: str, parts: list[str]) -> None:
        """Let the data folder ``name``, which holds ``parts``, stand for everything in the ``touched`` parts."""
        folders = {part: at for part, at in before.folders if part not in touched} | {part: (name,) for part in parts}
        replaced = tuple(sorted({*before.replaced, *touched})) if before.base else ()
        self._commit(replace(before, replaced=replaced, folders=tuple(folders.items())))

    def compact(self, keys: list[str], version_col: str = "version") -> None:
        """Merge what appended runs have piled up: of the rows with equal ``keys`` only the newest stays.

        Only parts with appended rows are rewritten, so a second call does nothing.
        What ``latest_version`` reads stays the same, and earlier versions of the table
        can still be read. The new files are cut by ranges of ``order``: each holds few
        series, and the bounds in its footer let a query for one series skip the others.
        """
        before = self.version()
        grown = [part for part, at in before.folders if len(at) > 1 or (before.base and part not in before.replaced)]
        if grown:
            name, parts = self._write(latest_version(self.read(version=before, parts=grown), keys, version_col), by_range=True)
            self._replace_parts(before, grown, name, parts)
