"""Reading landed tables with their declared schemas.

A landed table sits at ``<root>/<name>.parquet`` (one file or a folder of
part files).  Reading with the declared schema, instead of inferring one,
keeps column types stable across loads and lets Parquet prune columns and
push filters into the scan.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.specs import SPECS, TableSpec


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class MissingColumnsError(RuntimeError):
    """A landed table lacks columns its declared schema requires."""


def scan_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read one landed table at ``location`` with its declared schema (no validation)."""
    return spark.read.schema(spec.schema).parquet(location)


def load_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read one landed table, failing when a declared column is missing.

    The stored schema comes from the Parquet footer.  Declared columns are
    selected in declared order; a column stored with another type is cast to
    the declared one (a cast between equal types is dropped by the optimizer,
    so filters on it still reach the scan).
    """
    stored = spark.read.parquet(location)
    fields = {f.name: f.dataType for f in stored.schema.fields}
    missing = [c for c in spec.column_names if c not in fields]
    if missing:
        raise MissingColumnsError(f"{spec.name} at {location} lacks declared columns {missing}")
    declared = spec.schema
    return stored.select(*[
        F.col(c) if fields[c] == declared[c].dataType else F.col(c).cast(declared[c].dataType).alias(c)
        for c in spec.column_names])


class LandedTables:
    """The landed tables under one root folder, read by name.

    >>> tables = LandedTables(spark, "/warehouse/landing")
    >>> tables["films"]          # DataFrame with the declared films schema

    Each table is checked against its declared columns when first opened.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def __getitem__(self, name: str) -> DataFrame:
        # One DataFrame per table: its files are listed and checked once per job.
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.path(name), SPECS[name])
        return self._frames[name]

    def many(self, *names: str) -> dict[str, DataFrame]:
        """Open several tables; their listings and footer reads run side by side."""
        missing = [n for n in names if n not in self._frames]
        if len(missing) > 1:
            with ThreadPoolExecutor(max_workers=min(len(missing), 8)) as pool:
                for name, df in zip(missing, pool.map(
                        lambda n: load_table(self.spark, self.path(n), SPECS[n]), missing)):
                    self._frames[name] = df
        return {n: self[n] for n in names}
