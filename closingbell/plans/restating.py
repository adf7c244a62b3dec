"""Incremental restatement of the price fact table. Cost scales with the changed bars, not the table's history."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

from closingbell.marts.prices import (
    resolve_bar_versions,
    restated_bars,
    collect_trade_dates,
)
from closingbell.marts.stretches import (
    find_neighbouring_dates,
    update_date_range_index,
    stock_stretches,
)
from closingbell.operators.skew import lookup_join
from closingbell.runtime import checkpoint, run_in_parallel
from closingbell.sources.tables import BAR_KEY, FACT_DAILY_PRICE, STOCK_DATE_RANGES
from closingbell.sources.warehouse import Warehouse

FACT_WITH_LINEAGE = FACT_DAILY_PRICE.with_origin


def has_current_index(warehouse: Warehouse) -> bool:
    """Return whether the date range index exists and reflects every write to the fact table."""
    return warehouse.has(STOCK_DATE_RANGES) and warehouse.writes(
        FACT_DAILY_PRICE
    ) <= warehouse.loads(STOCK_DATE_RANGES)


def get_or_build_date_range_index(warehouse: Warehouse) -> DataFrame:
    """Return the fact table's date range index, rebuilding it if it is missing or stale."""
    if not has_current_index(warehouse):
        write_ids = warehouse.writes(FACT_DAILY_PRICE)
        warehouse.reload(
            STOCK_DATE_RANGES, stock_stretches(warehouse.read(FACT_DAILY_PRICE))
        )
        warehouse.mark_applied(STOCK_DATE_RANGES, write_ids)
    return warehouse.read(STOCK_DATE_RANGES)


@dataclass(frozen=True)
class Restatement:
    """A fact table update that is computed but not yet written: the `changed` bars and their `dates`."""

    warehouse: Warehouse
    changed: DataFrame
    dates: list[dt.date]
    stretches: DataFrame

    @classmethod
    def of(
        cls, warehouse: Warehouse, incoming: DataFrame, overrule: bool = False
    ) -> Restatement:
        """Compute the changes from merging the `incoming` bars with the existing ones, using `resolve_bar_versions`.

        Reads only the dates selected through the index, and shuffles only the rows of the incoming stocks.
        """
        incoming = checkpoint(incoming)
        date_ranges = get_or_build_date_range_index(warehouse)
        neighbouring_bars = warehouse.read_dates(
            FACT_WITH_LINEAGE, find_neighbouring_dates(date_ranges, incoming)
        )
        existing = lookup_join(
            neighbouring_bars,
            incoming.select("stock_code").distinct(),
            ["stock_code"],
            "left_semi",
        )
        resolved = checkpoint(resolve_bar_versions(existing, incoming, overrule))
        changed = checkpoint(restated_bars(resolved))
        return cls(
            warehouse,
            changed,
            collect_trade_dates(changed),
            update_date_range_index(date_ranges, resolved),
        )

    def replaced(self) -> DataFrame:
        """Return all existing bars on the affected dates."""
        return self.warehouse.read_dates(FACT_WITH_LINEAGE, self.dates)

    def store(self) -> None:
        """Overwrite the affected dates and the date range index."""
        warehouse = self.warehouse
        unchanged = self.replaced().join(self.changed, list(BAR_KEY), "left_anti")
        bars = unchanged.unionByName(self.changed.filter("NOT gone").drop("gone"))
        if self.dates:
            run_in_parallel(
                warehouse.spark,
                lambda: warehouse.replace_dates(FACT_WITH_LINEAGE, bars, self.dates),
                lambda: warehouse.reload(STOCK_DATE_RANGES, self.stretches),
            )
            warehouse.mark_applied(
                STOCK_DATE_RANGES, warehouse.writes(FACT_DAILY_PRICE)
            )
