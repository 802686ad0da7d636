"""Incremental loads driven by a watermark control table."""

import logging
import re
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from revloom.session import literal_rows, run_concurrently
from revloom.storage.tables import Store

log = logging.getLogger(__name__)


class ControlTable:
    """Run history with one row per load run. A load's watermark is the maximum value of `column` loaded so far."""

    def __init__(self, store: Store, name: str, column: str, column_type: str):
        self.store = store
        self.table = store.table(name)
        self.column = column
        self.column_type = column_type

    def watermark(self, load_name: str) -> str | None:
        if not self.table.exists():
            return None
        runs = self.table.read().filter(col("load_name") == load_name)
        return runs.agg(F.max("watermark").cast("string")).first()[0]

    def run(
        self,
        load_name: str,
        run_date: date,
        df: DataFrame,
        write: Callable[[DataFrame, str], None],
    ) -> None:
        """Pass rows after the watermark to `write`, which stores them in the table `load_name`, and record the run.

        The watermark advances only if `write` succeeds. The batch name is derived from the starting watermark, so a
        retry uses the same name, which lets `write` overwrite any partial output from the interrupted run.
        """
        start = self.watermark(load_name)
        batch = (
            df
            if start is None
            else df.filter(col(self.column) > lit(start).cast(self.column_type))
        )
        try:
            row_count, end = batch.agg(
                count("*"), F.max(self.column).cast("string")
            ).first()
            write(
                batch,
                "first" if start is None else "after-" + re.sub(r"\D", "-", start),
            )
        except Exception:
            self._record(load_name, run_date, "failed", 0, start)
            raise
        self._record(load_name, run_date, "succeeded", row_count, end or start)

    def _record(
        self,
        load_name: str,
        run_date: date,
        status: str,
        rows_loaded: int,
        watermark: str | None,
    ) -> None:
        target = self.store.table(load_name)
        row = (
            load_name,
            run_date,
            status,
            rows_loaded,
            watermark,
            target.read().count() if target.exists() else 0,
        )
        schema = f"""load_name string, run_date date, status string, rows_loaded long,
            watermark {self.column_type}, stored_rows long"""
        self.table.append(literal_rows(self.store.spark, [row], schema))


def copy_landed_rows(
    tables: Mapping[str, DataFrame], store: Store, run_date: date
) -> DataFrame:
    """Append each table's rows that landed after its watermark and by `run_date` to a stored table of the same name.

    A failed load writes nothing, keeps its watermark and does not affect other loads; its next run catches
    up. Returns the `load_control` table, which records any failures.
    """
    control = ControlTable(store, "load_control", "landed_on", "date")

    def load_table(name: str) -> None:
        try:
            control.run(
                name,
                run_date,
                tables[name].filter(col("landed_on") <= run_date),
                store.table(name).put_batch,
            )
        except Exception as exc:
            log.error("the %s load of %s failed: %s", name, run_date, exc)

    run_concurrently(store.spark, [partial(load_table, name) for name in tables])
    return control.table.read()
