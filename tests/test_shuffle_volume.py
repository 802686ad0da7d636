"""Test that merges and reconciliation keep shuffle volume low and return the same rows under any join strategy."""

from collections.abc import Callable
from decimal import Decimal
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from revloom import Sources
from revloom.plans.warehouse import run_warehouse
from revloom.quality.stored import reconcile_facts
from revloom.warehouse.loads import (
    PARTITION_BY_UPDATE_MONTH,
    FACT_LOADS,
    Run,
    load_dim_accounts,
)
from tests.building import day
from tests.comparing import collect_sorted_rows
from tests.test_warehouse import make_change_timestamps, contract

# Synthetic random names. They do not compress, so every copy adds measurably to the shuffle size.
NAMES = [Random(seed).randbytes(500).hex() for seed in range(300)]
NAME_BYTES = sum(map(len, NAMES))


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    action()
    return sum(
        file.stat().st_size
        for file in list_shuffle_files() - files_before
        if file.exists()
    )


def test_reconciliation_does_not_shuffle_contracts_once_per_month(spark, tables, store):
    contracts = [
        contract(f"c{n}", "2024-01-01", "2025-01-01", contract_name=name)
        for n, name in enumerate(NAMES)
    ]
    source = tables(contracts=contracts)
    run_warehouse(spark, source, store.root)
    drift_df = reconcile_facts(spark, source, store.root)
    assert NAME_BYTES < measure_shuffle_bytes(spark, drift_df.collect) < 6 * NAME_BYTES
    assert drift_df.collect() == []


def test_reconciliation_compares_each_duplicate_and_never_matches_null_keys(
    spark, tables, store
):
    january = day("2024-01-01")
    source = tables(
        contracts=[
            contract(contract_id, "2024-01-01", "2024-02-01", 5)
            for contract_id in ("c", None)
        ]
    )
    run_warehouse(spark, source, store.root)
    fact = store.table("fact_arr", PARTITION_BY_UPDATE_MONTH)
    duplicate_df = fact.read().filter("contract_id = 'c'")
    renamed_df = duplicate_df.withColumn("contract_name", lit("renamed"))
    fact.append(
        duplicate_df.union(renamed_df)
        .union(renamed_df)
        .union(duplicate_df.withColumn("arr_month", lit(None)))
    )
    assert collect_sorted_rows(
        reconcile_facts(spark, source, store.root).drop("model_name")
    ) == [
        (None, january, "missing", None, None, Decimal(5)),
        (None, january, "surplus", None, Decimal(5), None),
        ("c", None, "surplus", None, Decimal(5), None),
        *[("c", january, "stale", "contract_name", Decimal(5), Decimal(5))] * 2,
    ]


def test_small_upsert_does_not_shuffle_unchanged_rows(spark, tables, store):
    source = tables(
        accounts=[
            {"account_id": f"a{n}", "account_name": name}
            for n, name in enumerate(NAMES)
        ]
    )
    table = store.table("accounts", PARTITION_BY_UPDATE_MONTH)
    stored_df = table.replace(Sources.open(spark, source).raw("accounts"))
    batch_df = stored_df.filter("account_id = 'a0'").withColumn(
        "account_name", lit("renamed")
    )
    assert (
        measure_shuffle_bytes(spark, lambda: table.upsert(batch_df, ["account_id"]))
        < NAME_BYTES / 10
    )
    assert collect_sorted_rows(table.read().select("account_name")) == sorted(
        (name,) for name in ["renamed", *NAMES[1:]]
    )


@pytest.mark.parametrize("fact", FACT_LOADS)
def test_small_batch_does_not_shuffle_large_dimension(
    spark, tables, store, configure, monkeypatch, fact
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    account_refs = {"known": "a7", "orphan": "unknown", "unowned": None}.items()
    source = tables(
        accounts=[
            {"account_id": f"a{n}", "account_name": name}
            for n, name in enumerate(NAMES)
        ],
        opportunities=[
            {"opportunity_id": key, "account_id": account_id}
            for key, account_id in account_refs
        ],
        contracts=[
            contract(key, "2024-01-01", "2024-02-01", account_id=account_id)
            for key, account_id in account_refs
        ],
        platform_usage=[
            {
                "workspace_id": key,
                "account_id": account_id,
                "snapshot_date": "2024-01-01",
            }
            for key, account_id in account_refs
        ],
    )
    sources = Sources.open(spark, source)
    dim_accounts = load_dim_accounts(sources, store, Run())

    def load_and_verify_fact(max_broadcast_bytes: int) -> None:
        monkeypatch.setattr(
            "revloom.operators.skew.MAX_BROADCAST_BYTES", max_broadcast_bytes
        )
        fact_df = FACT_LOADS[fact](sources, dim_accounts, store, Run()).select(
            "account_id", "account_name"
        )
        assert collect_sorted_rows(fact_df) == [
            (None, None),
            ("a7", NAMES[7]),
            ("unknown", None),
        ]

    # Run the initial full load, then a merge that exceeds the broadcast threshold.
    for _ in range(2):
        load_and_verify_fact(0)
    assert (
        measure_shuffle_bytes(spark, lambda: load_and_verify_fact(NAME_BYTES // 10))
        < NAME_BYTES / 10
    )
