"""The warehouse layers of one landing folder, as lazily built DataFrames.

``Warehouse(spark, base_dir)`` wires the operators from the landed tables
(Bronze deliveries, nightly master extracts, operational records, the
command log) up to facts and views.  Nothing runs until an action; each
property is built once per instance and reused by the layers above it.
Jobs that must persist a layer (Silver, staging, dimensions, facts) live in
``rxflow.plans.jobs`` and take these frames as input.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxflow.operators import commands as cmd
from rxflow.operators import dimensions as dims
from rxflow.operators import facts as fct
from rxflow.operators import inventory as inv
from rxflow.operators.events import DOMAINS, Domain
from rxflow.operators.silver import classify, quarantine_rows, silver_rows, staging_rows
from rxflow.session import configure
from rxflow.sources.tables import broadcast_if_small, latest_extract, latest_extract_rows, read_bronze, read_table

C = F.col

# Default clock for reports and loads: the first instant after the data window.
DEFAULT_AS_OF = dt.datetime(2026, 7, 1, 0, 0, 0)

EXTRACT_TABLES = {"product": "products", "supplier": "suppliers", "warehouse": "warehouse_locations"}


class Warehouse:
    def __init__(self, spark: SparkSession, base_dir: str, as_of: dt.datetime = DEFAULT_AS_OF):
        self.spark = configure(spark)
        self.base_dir = base_dir
        self.as_of = as_of
        self._classified: dict[str, DataFrame] = {}
        self._history: dict[str, DataFrame] = {}
        self._extract_rows: dict[str, int] = {}

    # --- landed tables --------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    def latest(self, name: str) -> DataFrame:
        """Latest nightly extract of a master table."""
        return latest_extract(self.table(name))

    @cached_property
    def bronze(self) -> DataFrame:
        return read_bronze(self.spark, self.base_dir)

    @cached_property
    def commands(self) -> DataFrame:
        return self.table("command_log")

    # --- Silver -----------------------------------------------------------
    def classified(self, domain: str | Domain) -> DataFrame:
        d = domain if isinstance(domain, Domain) else DOMAINS[domain]
        if d.name not in self._classified:
            self._classified[d.name] = classify(self.bronze, d)
        return self._classified[d.name]

    def silver(self, domain: str) -> DataFrame:
        return silver_rows(self.classified(domain), DOMAINS[domain])

    def quarantine(self, domain: str) -> DataFrame:
        return quarantine_rows(self.classified(domain), DOMAINS[domain])

    def staging(self, domain: str, loaded_at: dt.datetime | None = None) -> DataFrame:
        return staging_rows(self.silver(domain), DOMAINS[domain], loaded_at or self.as_of)

    # --- dimensions ---------------------------------------------------------
    def history(self, name: str) -> DataFrame:
        if name not in self._history:
            self._history[name] = dims.replay_extracts(self.table(EXTRACT_TABLES[name]), dims.DIMENSIONS[name])
        return self._history[name]

    def current(self, name: str) -> DataFrame:
        """Current versions, broadcast when the latest extract proves them small.

        Current versions are exactly the keys of the latest extract, so that
        extract's row count bounds their size; below the bound, joins against
        event-sized data broadcast the dimension instead of shuffling the events.
        """
        current = dims.current_versions(self.history(name), dims.DIMENSIONS[name])
        return broadcast_if_small(current, self.latest_extract_rows(name))

    def latest_extract_rows(self, name: str) -> int:
        if name not in self._extract_rows:
            self._extract_rows[name] = latest_extract_rows(self.table(EXTRACT_TABLES[name]))
        return self._extract_rows[name]

    @property
    def current_dims(self) -> dict[str, DataFrame]:
        return {name: self.current(name) for name in EXTRACT_TABLES}

    # --- facts (a first load into an empty warehouse) -------------------------
    def facts(self, domain: str, existing: DataFrame | None = None) -> DataFrame:
        loader = {"inventory": fct.inventory_facts, "procurement": fct.procurement_facts, "sales": fct.sales_facts}[domain]
        return loader(self.staging(domain), existing, self.current_dims, self.as_of)

    @cached_property
    def balances(self) -> DataFrame:
        return inv.lot_balances(self.facts("inventory"))

    # --- command log ----------------------------------------------------------
    def stock_events(self, id_seed: str = cmd.DEFAULT_ID_SEED) -> DataFrame:
        return cmd.stock_command_events(self.commands, id_seed)

    @cached_property
    def order_replay(self) -> DataFrame:
        return cmd.order_replay(self.commands)

    @cached_property
    def orders(self) -> DataFrame:
        return cmd.order_states(self.order_replay)

    @cached_property
    def policy_replay(self) -> DataFrame:
        return cmd.policy_replay(self.commands)

    @cached_property
    def policies(self) -> DataFrame:
        return cmd.policy_states(self.policy_replay)
