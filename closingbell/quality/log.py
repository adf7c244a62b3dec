"""Write check verdicts to the quality log, enforce quality gates, and report on the log's history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    trunc,
)

from closingbell.functions.times import date_of
from closingbell.operators.ordered import consecutive_runs
from closingbell.quality.checks import FAIL, PASS, WARN, CheckSuite
from closingbell.sources.tables import QUALITY_LOG
from closingbell.sources.warehouse import Warehouse


class QualityError(ValueError):
    """Raised when required quality checks do not pass."""

    def __init__(self, check_names: list[str]):
        super().__init__(f"Quality check failed: {', '.join(check_names)}")
        self.check_names = check_names


def log_verdicts(warehouse: Warehouse, verdicts: DataFrame, load_id: str) -> DataFrame:
    """Append verdicts to the quality log with new ids, and return the stored rows. Idempotent per `load_id`."""
    if not warehouse.has_load(QUALITY_LOG, load_id):
        # There is only one verdict per declared check, so it is safe to collect them into one row to assign ids.
        collected = verdicts.agg(
            sort_array(collect_list(struct(*verdicts.columns))).alias("verdicts")
        )
        with_ids = collected.select(
            posexplode("verdicts").alias("at", "verdict")
        ).select(
            (col("at").cast("bigint") + warehouse.last_id(QUALITY_LOG) + 1).alias("id"),
            "verdict.*",
        )
        warehouse.append(QUALITY_LOG, with_ids, load_id)
    return warehouse.read_loads(QUALITY_LOG, [load_id]).drop("load_id")


def run_suite(
    warehouse: Warehouse, suite: CheckSuite, clock: dt.datetime, load_id: str
) -> DataFrame:
    """Run a suite on its stored table, then log and return the verdicts. Failed checks do not raise."""
    verdicts = suite.verdicts(warehouse.read(suite.table), clock)
    return log_verdicts(warehouse, verdicts, suite_load_id(suite, load_id))


def suite_load_id(suite: CheckSuite, load_id: str) -> str:
    """Return the quality log load id for one run of a suite."""
    return f"{load_id}-{suite.table.name}"


def read_logged_verdicts(
    warehouse: Warehouse, load_id: str, *suites: CheckSuite
) -> DataFrame:
    """Return the verdicts that one run logged for the given suites."""
    return warehouse.read_loads(
        QUALITY_LOG, [suite_load_id(suite, load_id) for suite in suites]
    ).drop("load_id")


def require_pass(verdicts: DataFrame) -> None:
    """Raise `QualityError` unless every verdict is a PASS; a WARN also raises."""
    blocking_checks = (
        verdicts.filter(~col("status").eqNullSafe(PASS))
        .select("check_name")
        .distinct()
        .collect()
    )
    if blocking_checks:
        raise QualityError(sorted(name for (name,) in blocking_checks))


def find_incidents(quality_log: DataFrame) -> DataFrame:
    """Return each check's runs of consecutive non-PASS verdicts, with the time of the resolving PASS, if any."""
    status = col("status")
    runs = consecutive_runs(
        quality_log.filter(col("checked_at").isNotNull()).select(
            "check_name", "checked_at", "id", "status"
        ),
        keys=["check_name"],
        order=["checked_at", "id"],
        label=status.eqNullSafe(PASS),
        totals={"verdicts": lit(1), "failures": status.eqNullSafe(FAIL).cast("int")},
    )
    return runs.filter(~col("label")).select(
        col("first.id").alias("first_id"),
        "check_name",
        col("first.checked_at").alias("started_at"),
        col("last.checked_at").alias("last_seen_at"),
        col("next.checked_at").alias("resolved_at"),
        "verdicts",
        "failures",
    )


def weekly_scorecard(quality_log: DataFrame) -> DataFrame:
    """Return the verdict counts by status, pass rate and latest status per check and week (starting Monday)."""
    status, total = col("status"), count(lit(1))
    passed, warned, failed = (count_if(status == name) for name in (PASS, WARN, FAIL))
    week_start = trunc(date_of("checked_at"), "week").alias("week_start")
    return quality_log.groupBy("table_name", "check_name", week_start).agg(
        total.alias("verdicts"),
        passed.alias("passed"),
        warned.alias("warned"),
        failed.alias("failed"),
        (total - passed - warned - failed).alias("other"),
        (passed / total).alias("pass_rate"),
        max_by(status, struct("checked_at", "id")).alias("last_status"),
    )
