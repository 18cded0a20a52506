"""Layered Parquet tables whose changes take effect in one step.

Each layer (``raw``, ``silver``, ``gold``) has one list of releases. A release is
a small text file that names, for every table of the layer, the folders that
hold its rows. Rows are written to a new folder first and count from the moment
a release lists it, so several tables change together, a write that stops
halfway changes nothing, and what is being read stays readable. Two writers
can't publish the same release: the later one repeats its change on top of the
earlier one's.

A table holds either one folder, which a refresh replaces, or one for each
delivery appended to it under a load id. SQL users see tables as views that
follow the newest release. Earlier folders and releases remain until the
storage's own retention removes them.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import create_text, list_names, read_text

LAYERS = ("raw", "silver", "gold")
_RELEASES = "releases"
# The only load of a table that refreshes replace.
REFRESH = "refresh"
_one_at_a_time = threading.RLock()
# Table, load id and folder of every part of a layer.
Parts = dict[str, dict[str, str]]


class Warehouse:
    """Tables of the three layers under ``root``, a folder every executor can reach."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace when absent."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    def exists(self, layer: str, name: str) -> bool:
        return name in self._parts(layer)[1]

    def loads(self, layer: str, name: str) -> set[str]:
        """The ids of all deliveries in a table."""
        return set(self.folders(layer, name))

    def folders(self, layer: str, name: str) -> dict[str, str]:
        """The folder of each delivery in a table; after a revision they share one."""
        return dict(self._parts(layer)[1].get(name, {}))

    def recreate_table(self, layer: str, name: str, schema) -> None:
        """Make the table an empty one with ``schema``."""
        self.write(layer, name, self.spark.createDataFrame([], schema))

    def recreate_tables(self, layer: str, schemas: dict) -> None:
        """Create the layer's namespace, then make each named table empty."""
        for name, schema in schemas.items():
            self.recreate_table(layer, name, schema)

    def stage(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a new folder that nobody reads before :meth:`switch`; returns the folder's name."""
        # Folders of equal columns lie together, so one view can read them.
        columns = sha256(f"{df.schema.simpleString()} {partition_by}".encode()).hexdigest()[:12]
        folder = f"{columns}/part=v{uuid.uuid4().hex}"
        writer = df.write.partitionBy(*partition_by) if partition_by else df.write
        writer.parquet(f"{self.root}/{layer}/{name}/{folder}")
        return folder

    def staged(self, layer: str, name: str, folder: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{layer}/{name}/{folder}")

    def switch(self, layer: str, folders: Mapping[str, str | dict[str, str]]) -> None:
        """Let each staged folder, or a folder for each load id, replace its table's contents, all in one step."""
        loads = {name: {REFRESH: held} if isinstance(held, str) else held for name, held in folders.items()}
        self._release(layer, lambda parts: parts.update(loads))
        self.create_layer(layer)
        for name in folders:
            self._show(f"{layer}.{name}", layer, name)

    def write(self, layer: str, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table's contents with ``df`` and return the table as written."""
        folder = self.stage(layer, name, df, partition_by)
        self.switch(layer, {name: folder})
        return self.staged(layer, name, folder)

    def deliver(self, layer: str, name: str, df: DataFrame, load_id: str) -> bool:
        """Append ``df`` to a table, made if absent, unless the delivery ``load_id`` is in it already.

        Returns whether rows were added. A delivery counts as a whole or not at
        all, so one that stopped halfway can simply be sent again. Columns are
        matched by name.
        """
        held = self._parts(layer)[1].get(name, {})
        if load_id in held:
            return False
        rows = df.select(*self.read(layer, name).columns) if held else df
        folder, added = self.stage(layer, name, rows), []

        def add(parts: Parts) -> None:
            loads = parts.setdefault(name, {})
            added[:] = [] if load_id in loads else [load_id]
            loads.setdefault(load_id, folder)

        self._release(layer, add)
        self.create_layer(layer)
        self._show(f"{layer}.{name}", layer, name)
        return bool(added)

    def revise(self, layer: str, change: Callable[[str, DataFrame], DataFrame | None]) -> None:
        """Rewrite rows of a layer's tables, all in one step; deliveries in them stay known by their ids.

        ``change`` takes a table's name and rows and returns its new rows, or None
        if it stays as it is. Deliveries in a table stay known by their ids. If one
        of the tables changes meanwhile, this fails and leaves them all as they are.
        """
        held, folders = self._parts(layer)[1], {}
        for name in held:
            rows = change(name, self._rows(layer, name, held))
            if rows is not None:
                folders[name] = self.stage(layer, name, rows)
        if not folders:
            return []

        def replace(parts: Parts) -> None:
            changed = [name for name in folders if parts.get(name) != held[name]]
            if changed:
                raise RuntimeError(f"{', '.join(changed)} changed during the revision of {layer}; start it again")
            parts.update({name: dict.fromkeys(held[name], folder) for name, folder in folders.items()})

        self._release(layer, replace)
        self.create_layer(layer)
        for name in folders:
            self._show(f"{layer}.{name}", layer, name)
        return list(folders)

    def outdated(self, layer: str) -> list[str]:
        """Folders that only earlier releases list, for the storage's clean-up."""
        base = f"{self.root}/{layer}"
        listed = self.spark.read.text(f"{base}/{_RELEASES}").select(F.split("value", "\t").alias("v"))
        folders = {f"{base}/{r.name}/{r.folder}" for r in listed.select(F.col("v")[1].alias("name"), F.col("v")[2].alias("folder")).distinct().collect()}
        current = {f"{base}/{name}/{folder}" for name, loads in self._parts(layer)[1].items() for folder in loads.values()}
        return sorted(folders - current)

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        """Add ``df``'s rows to an existing table, matching columns by name."""
        self.deliver(layer, name, df, uuid.uuid4().hex)

    def read(self, layer: str, name: str, cols: list[str] | None = None) -> DataFrame:
        """A whole table, or only ``cols`` (pruned at the scan)."""
        df = self.read_tables(layer, [name])[name]
        return df.select(*cols) if cols else df

    def read_tables(self, layer: str, names: Sequence[str]) -> dict[str, DataFrame]:
        """Several tables of one release, so that they belong together."""
        parts = self._parts(layer)[1]
        return {name: self._rows(layer, name, parts) for name in names}

    def _rows(self, layer: str, name: str, parts: Parts) -> DataFrame:
        # After a revision, deliveries share a folder.
        return self.spark.read.parquet(*(f"{self.root}/{layer}/{name}/{folder}" for folder in dict.fromkeys(parts[name].values())))

    def publish(self, name: str, layer: str = "gold") -> None:
        """Expose a written table under its bare name to SQL users of every session on this catalog."""
        self._show(name, layer, name)

    def _parts(self, layer: str) -> tuple[int, Parts]:
        """The newest release's number and what it lists."""
        with _one_at_a_time:
            return self._newest(f"{self.root}/{layer}/{_RELEASES}")

    def _newest(self, folder: str) -> tuple[int, Parts]:
        names = [name for name in list_names(self.spark, folder) if name.endswith(".txt")]
        parts: Parts = {}
        if not names:
            return 0, parts
        for line in read_text(self.spark, f"{folder}/{max(names)}").splitlines():
            _, name, path, load_id = line.split("\t", 3)
            parts.setdefault(name, {})[load_id] = path
        return int(max(names).removesuffix(".txt")), parts

    def _release(self, layer: str, change: Callable[[Parts], None]) -> None:
        """Publish the newest release with ``change`` made to it."""
        # Threads take turns; other drivers are told apart by the file that only one of them can make.
        with _one_at_a_time:
            while True:
                number, parts = self._parts(layer)
                change(parts)
                release = f"{number + 1:012d}"
                lines = [f"{release}\t{name}\t{path}\t{load_id}" for name, loads in parts.items() for load_id, path in loads.items()]
                if create_text(self.spark, f"{self.root}/{layer}/{_RELEASES}/{release}.txt", "\n".join(lines)):
                    return

    def _show(self, view: str, layer: str, name: str) -> None:
        """A view of the table as of the newest release at the time of each query.

        Its text depends only on the table's columns, so a refresh that stops
        before all views are made again leaves none behind.
        """
        columns = next(iter(self._parts(layer)[1][name].values())).split("/")[0]
        folder = f"{self.root}/{layer}/{name}/{columns}"
        names = ", ".join(f"`{c}`" for c in self.read(layer, name).columns)
        listed = f"SELECT split(value, '\t')[0] AS release, collect_list(split(value, '[=\t]')[3]) AS parts FROM text.`{self.root}/{layer}/{_RELEASES}`"
        newest = f"SELECT max_by(parts, release) FROM ({listed} WHERE split(value, '\t')[1] = '{name}' GROUP BY 1)"
        # Deliveries that arrive together make the same view, which Spark refuses if neither finds it there.
        with _one_at_a_time:
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {names} FROM parquet.`{folder}` WHERE array_contains(({newest}), part)")
