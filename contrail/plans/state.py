"""Screened feeds and current state of one delivery folder.

``Dataset`` wires the feeds together: bookings need the accepted customer
ids, and master data keeps only keys of its newest snapshot. Every accessor
returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import contracts
from contrail.operators import conform, versions
from contrail.session import ensure_utc
from contrail.sources import landing
from contrail.sources.extract_files import READERS
from contrail.sources.tables import read_feed, read_table


class Dataset:
    def __init__(self, spark: SparkSession, folder: str, as_of=None, materialize_to: str | None = None):
        """``as_of`` (a date) limits every feed to rows delivered on or before it.

        With ``materialize_to`` (a fresh folder), each current table is written
        there once on first use and read back, so jobs that check many rules
        compute the current state once and read compact Parquet afterwards.
        The written table also cuts the lineage, so a lost executor does not
        replay the screening.
        """
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.materialize_to = materialize_to
        self._screened: dict[str, DataFrame] = {}
        self._current: dict[str, DataFrame] = {}

    def raw(self, entity: str) -> DataFrame:
        df = read_feed(self.spark, self.folder, entity)
        if self.as_of is not None:
            df = df.where(F.col("extract_date") <= F.lit(self.as_of))
        return df

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def accepted_customers(self) -> DataFrame:
        """customer_id and extract_date of every accepted customer row."""
        return conform.accepted(self.screened("customers")).select("customer_id", "extract_date")

    def screened(self, entity: str) -> DataFrame:
        if entity not in self._screened:
            raw = self.raw(entity)
            if entity == "bookings":
                df = conform.screen_bookings(raw, self.accepted_customers)
            else:
                df = conform.SCREENS[entity](raw)
            self._screened[entity] = df
        return self._screened[entity]

    def stage(self, entity: str) -> None:
        """Write the screened rows of an entity below ``materialize_to``; all that follows reads them from there."""
        rows = self.screened(entity)
        path = f"{self.materialize_to.rstrip('/')}/screened/{entity}"
        rows.write.mode("errorifexists").parquet(path)
        self._screened[entity] = self.spark.read.schema(rows.schema).parquet(path)

    def current(self, entity: str) -> DataFrame:
        """Latest accepted version per key, with contract columns and ``extract_date``."""
        if entity not in self._current:
            c = contracts.BY_ENTITY[entity]
            cur = versions.current_versions(self.screened(entity), c.key,
                                            snapshot=entity in contracts.MASTER_DATA)
            cur = cur.select(*c.names, "extract_date")
            if self.materialize_to:
                path = f"{self.materialize_to.rstrip('/')}/current/{entity}"
                cur.write.mode("errorifexists").parquet(path)
                cur = self.spark.read.schema(cur.schema).parquet(path)
            self._current[entity] = cur
        return self._current[entity]

    def prepare(self, entities: list[str], workers: int = 4) -> None:
        """Build (and, when materialising, write) several current tables concurrently.

        The tables are independent Spark jobs; submitting them from a few driver
        threads lets the scheduler run their stages side by side.
        """
        from concurrent.futures import ThreadPoolExecutor

        _ = self.accepted_customers  # built once before the threads share it
        with ThreadPoolExecutor(max_workers=workers) as pool:
            list(pool.map(self.current, entities))

    def daily(self, entity: str) -> DataFrame:
        """Lake content: one accepted row per (key, extract_date)."""
        c = contracts.BY_ENTITY[entity]
        return versions.daily_versions(self.screened(entity), c.key)


class LandedExtracts(Dataset):
    """The feeds of a landing folder, ``<system code>/extract_date=<day>/<extract file>``."""

    @cached_property
    def files(self) -> DataFrame:
        """Every extract file, also empty ones."""
        ensure_utc(self.spark)
        return landing.discover(landing.list_landing(self.spark, self.folder))

    @cached_property
    def _paths(self) -> dict[str, tuple[tuple[str, str | None], list[str]]]:
        found: dict[str, tuple[tuple[str, str | None], list[str]]] = {}
        for r in self.files.where("size_bytes > 0").orderBy("path").collect():
            found.setdefault(r["entity"], ((r["format"], r["json_style"]), []))[1].append(f"{self.folder}/{r['path']}")
        return found

    @property
    def entities(self) -> list[str]:
        """Entities with at least one file that is not empty."""
        return [c.entity for c in contracts.ALL if c.entity in self._paths]

    def raw(self, entity: str) -> DataFrame:
        kind, paths = self._paths[entity]
        rows = READERS[kind](self.spark, paths, entity)
        return rows if self.as_of is None else rows.where(F.col("extract_date") <= F.lit(self.as_of))


def contract_columns(entity: str) -> list[str]:
    return contracts.BY_ENTITY[entity].names


def only_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.select(*[F.col(n) for n in names])
