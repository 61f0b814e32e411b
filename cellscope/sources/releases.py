"""Warehouse tables that change together, in one switch.

Every load writes into a folder of its own, which readers don't see. Publishing
then adds one small file to the list of published versions: the loads that make
up each table from now on. Readers follow the newest entry, so they see all
tables of the old version or all of the new one, and a load that stops partway
changes nothing. Loads are never changed or removed, so an earlier version can
be published again, and a query that began before a switch ends on its old rows.
Storage rules may remove folders that no version in use names.

One process publishes at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

PUBLISHED = "published"
_ENTRY = "sequence long, version int, table_name string, load_day date, load_id string"


@dataclass(frozen=True)
class Load:
    """Rows written for one table, or for one day of a table that is kept by days."""

    table_name: str
    load_day: date | None
    load_id: str


class Releases:
    """Tables under ``root``, read in their published version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _published(self) -> DataFrame:
        try:
            return self.spark.read.schema(_ENTRY).parquet(f"{self.root}/{PUBLISHED}")
        except AnalysisException:
            return self.spark.createDataFrame([], _ENTRY)

    def current(self, version: int | None = None) -> DataFrame:
        """The loads of the version that readers see, or of the latest entry for ``version``."""
        entries = self._published()
        if version is not None:
            entries = entries.where(F.col("version") == version)
        latest = entries.agg(F.max("sequence")).first()[0]
        return entries.where(F.col("sequence") == F.lit(latest))

    def write(self, df: DataFrame, table: str, day: date | None = None) -> Load:
        """Write rows of ``table`` without showing them; with ``day``, the rows of that day only."""
        load = Load(table, day, f"load-{uuid.uuid4().hex}")
        df.write.parquet(self._path(load))
        return load

    def _path(self, load: Load) -> str:
        day = "" if load.load_day is None else f"/load_day={load.load_day.isoformat()}"
        return f"{self.root}/{load.table_name}{day}/load_id={load.load_id}"

    def publish(self, loads: list[Load], version: int | None = None, keep_others: bool = False) -> int:
        """Show ``loads`` to all readers at once, and nothing else; return the version's number.

        With ``keep_others``, other tables and other days of the same tables stay
        as they are. Without a number, the version follows the highest one.
        """
        last = self._published().agg(F.max("sequence"), F.max("version")).first()
        version = (last[1] or 0) + 1 if version is None else version
        shown = {(load.table_name, load.load_day): load for load in loads}
        if keep_others:
            for row in self.current().collect():
                shown.setdefault((row["table_name"], row["load_day"]), Load(*row[2:]))
        self._append([(version, load.table_name, load.load_day, load.load_id) for load in shown.values()], last[0])
        return version

    def republish(self, version: int) -> None:
        """Go back, or forward, to the tables of an earlier published version."""
        rows = [tuple(row[1:]) for row in self.current(version).collect()]
        if not rows:
            raise ValueError(f"version {version} was never published")
        self._append(rows, self._published().agg(F.max("sequence")).first()[0])

    def _append(self, rows: list[tuple], last: int | None) -> None:
        entry = self.spark.createDataFrame([((last or 0) + 1, *row) for row in rows], _ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/{PUBLISHED}")

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """The published rows of a table, with ``load_day`` where it is kept by days; ``schema`` names the other columns.

        Only folders of published loads are read. A table without any load is an
        error unless ``schema`` is given.
        """
        loads = [Load(*row[2:]) for row in self.current().where(F.col("table_name") == table).collect()]
        if not loads and schema is not None:
            return self.spark.createDataFrame([], schema)
        if not loads:
            raise ValueError(f"table {table} has no published rows")
        return self.spark.read.option("basePath", f"{self.root}/{table}").parquet(*map(self._path, loads)).drop("load_id")

    def register(self, database: str) -> list[str]:
        """Create catalog views, one for each published table, that follow every later switch.

        Any session of the catalog can query them by name. Their last column is
        the version that the reader sees.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        entries = f"parquet.`{self.root}/{PUBLISHED}`"
        names = sorted(r[0] for r in self.current().select("table_name").distinct().collect())
        for name in names:
            self.spark.sql(f"""
                CREATE OR REPLACE VIEW `{database}`.`{name}` AS
                SELECT rows.* EXCEPT (load_id), shown.version
                FROM parquet.`{self.root}/{name}` rows
                JOIN (SELECT load_id, version FROM {entries} WHERE table_name = '{name}'
                      AND sequence = (SELECT max(sequence) FROM {entries})) shown
                ON rows.load_id = shown.load_id""")
        return names
