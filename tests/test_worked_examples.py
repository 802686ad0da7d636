"""Test reports on small datasets with hand-calculated expected values and boundary cases."""

from revloom.crm.reports import large_active_contracts
from revloom.metrics import accounts, deals, revenue, stages
from revloom.quality import audits
from tests.building import day
from tests.comparing import collect_sorted_rows
from tests.test_warehouse import make_change_timestamps, contract


def deal(
    deal_id: str,
    account_id: str | None,
    amount: int | None,
    close_date: str | None = None,
    **overrides,
) -> dict:
    fields = {"is_won": False, "is_closed": False, **overrides}
    return {
        "opportunity_id": deal_id,
        "account_id": account_id,
        "amount": amount,
        "close_date": close_date,
        **fields,
    }


def make_won_deal(*args, **overrides) -> dict:
    return deal(*args, is_won=True, is_closed=True, **overrides)


def target(owner_id: str, kind: str, period_start: str, amount: int | None) -> dict:
    return {
        "owner_id": owner_id,
        "target_kind": kind,
        "period_start": period_start,
        "target_amount": amount,
    }


def test_bookings_waterfall(spark, tables):
    rows = [
        make_won_deal("b", "x", 30, "2024-03-31"),
        make_won_deal("a", "x", 100, "2024-03-31"),
        make_won_deal("c", "x", 5, "2024-07-01"),
    ]
    rows += [
        make_won_deal("d", None, 7, "2024-08-01"),
        make_won_deal("e", None, 8, "2024-09-30"),
        make_won_deal("f", "y", None, "2024-01-01"),
    ]
    rows += [
        make_won_deal("g", "y", 50, "2024-07-02"),
        make_won_deal("undated", "z", 1),
        deal("open", "z", 1, "2024-01-01"),
    ]
    rows += [make_won_deal("deleted", "x", 1, "2023-01-01", is_deleted=True)]
    assert collect_sorted_rows(
        deals.bookings_waterfall(spark, tables(opportunities=rows))
    ) == [
        (day("2024-01-01"), 0, 100, 30, 130),
        (day("2024-07-01"), 130, 15, 55, 200),
    ]


def test_quota_coverage_is_null_for_zero_or_missing_quota(spark, tables):
    rows = [
        deal("a", "x", 100, "2024-10-01"),
        deal("b", "x", 50, "2024-12-31"),
        deal("c", "x", 9, "2025-01-01"),
    ]
    rows += [
        deal("d", "unknown", None, "2024-11-01"),
        deal("undated", "x", 1),
        make_won_deal("won", "x", 1, "2024-11-01"),
    ]
    targets = [
        target("o", "quota", "2024-10-01", 60),
        target("o", "quota", "2025-01-01", 0),
    ]
    targets += [target("o", "net_new_arr", "2024-10-01", 999)]
    source_dir = tables(
        accounts=[{"account_id": "x", "owner_id": "o"}],
        opportunities=rows,
        owner_targets=targets,
    )
    assert collect_sorted_rows(deals.quota_coverage(spark, source_dir)) == [
        (None, day("2024-10-01"), 0, None, None),
        ("o", day("2024-10-01"), 150, 60, 2.5),
        ("o", day("2025-01-01"), 9, 0, None),
    ]


def test_net_new_arr_vs_plan(spark, tables):
    contracts = [
        contract("a", "2020-01-01", "2020-03-01", 200),
        contract("b", "2020-02-15", "2020-04-15", 50),
    ]
    targets = [
        ("o", "2020-01-01", 5),
        ("o", "2020-02-01", 150),
        ("p", "2020-02-01", 250),
        ("o", "2020-03-01", 0),
    ]
    source_dir = tables(
        contracts=contracts,
        owner_targets=[
            target(owner_id, "net_new_arr", *rest) for owner_id, *rest in targets
        ],
    )
    monthly_rows = collect_sorted_rows(revenue.net_new_arr_vs_plan(spark, source_dir))
    assert len(monthly_rows) == 60 and [row[1:] for row in monthly_rows[:5]] == [
        (1200, None, 5, None, None),
        (1500, 300, 400, -100, 0.75),
        (300, -1200, 0, -1200, None),
        (0, -300, None, None, None),
        (0, 0, None, None, None),
    ]


def test_days_in_stage(spark, tables):
    transitions = [
        ("a", "Demo", "12-01"),
        ("a", "Quote", "12-05"),
        ("a", "Demo", "12-05"),
        ("a", "Closed Won", "12-15"),
    ]
    transitions += [
        ("b", "Quote", "12-10"),
        ("b", None, "12-12"),
        ("b", "Demo", "12-30"),
    ]
    history = [
        {
            "history_id": history_id,
            "opportunity_id": deal_id,
            "stage_name": stage,
            "entered_at": f"2024-{month_day}",
        }
        for history_id, (deal_id, stage, month_day) in enumerate(transitions)
    ]
    history += [
        history[0],
        {
            "history_id": 9,
            "opportunity_id": "b",
            "stage_name": "Quote",
            "entered_at": "2025-01-09",
        },
    ]
    assert collect_sorted_rows(
        stages.days_in_stage(spark, tables(stage_history=history))
    ) == [("Demo", 3, 5.0), ("Quote", 2, 1.0)]


def test_account_overview_avoids_join_fanout(spark, tables):
    snapshots = [
        ("w1", "2024-11-30", 1000),
        ("w1", "2024-12-01", 3),
        ("w1", "2024-12-31", 4),
    ]
    snapshots += [("w2", "2024-12-02", None)]
    tickets = [("Open", None), ("In Progress", 2), ("Resolved", 5), ("open", None)]
    source_dir = tables(
        accounts=[{"account_id": "x", "account_name": "X"}, {"account_id": "y"}],
        contracts=[
            contract(contract_id, "2024-11-01", "2025-01-01", 100, account_id="x")
            for contract_id in "ab"
        ],
        opportunities=[
            deal("a", "x", 10),
            deal("b", "x", 10),
            make_won_deal("c", "x", 99),
        ],
        platform_usage=[
            {
                "account_id": "x",
                "workspace_id": workspace_id,
                "snapshot_date": snapshot_date,
                "recipe_runs": runs,
            }
            for workspace_id, snapshot_date, runs in snapshots
        ],
        support_tickets=[
            {
                "ticket_id": status,
                "account_id": "x",
                "status": status,
                "csat_score": score,
            }
            for status, score in tickets
        ],
    )
    overview_df = accounts.account_overview(spark, source_dir)
    assert collect_sorted_rows(overview_df) == [
        ("x", "X", 100, 20, 2, 7, 2, 3.5),
        ("y", None, 0, 0, 0, 0, 0, None),
    ]


def test_lookback_change_audit(spark, tables):
    late_changes = [
        make_change_timestamps(ts, landed="2024-12-01")
        for ts in ("2024-11-17", "2024-11-18", "2024-11-20", "2024-11-21")
    ]
    rows = [
        {"opportunity_id": str(i), **timestamps}
        for i, timestamps in enumerate(
            [make_change_timestamps("2024-11-20"), *late_changes]
        )
    ]
    audit_rows = collect_sorted_rows(
        audits.lookback_change_audit(spark, tables(opportunities=rows))
    )
    assert audit_rows[1:4] == [
        ("contracts", 3, None, 0, 0, 0),
        ("opportunities", 0, day("2024-11-20"), 1, 4, 3),
        ("opportunities", 3, day("2024-11-20"), 4, 4, 1),
    ]


def test_bookings_are_reconciled_to_first_contract(spark, tables):
    contracts = [
        contract("agrees", "2024-01-01", None, 10, opportunity_id="fine"),
        contract("renewal", "2025-01-01", None, 99, opportunity_id="fine"),
        contract("undated", None, None, 20, opportunity_id="differs"),
        contract(
            "first",
            "2024-01-01",
            None,
            21,
            opportunity_id="differs",
            contract_status="Expired",
        ),
        contract(
            "draft",
            "2024-01-01",
            None,
            30,
            opportunity_id="unsigned",
            contract_status="Draft",
        ),
        contract("early", "2024-01-01", None, 40, opportunity_id="open"),
    ]
    rows = [
        make_won_deal("fine", "x", 10),
        make_won_deal("differs", "x", 20),
        make_won_deal("unsigned", "x", 30),
        deal("open", "x", 40),
    ]
    assert collect_sorted_rows(
        audits.reconcile_bookings_to_contracts(
            spark, tables(opportunities=rows, contracts=contracts)
        )
    ) == [
        ("differs", "amount_differs", 20, "first", 21),
        ("open", "no_won_deal", None, "early", 40),
        ("unsigned", "no_contract", 30, None, None),
    ]


def test_deal_idle_exactly_fourteen_days_is_not_at_risk(spark, tables):
    rows = [
        deal("14", "x", 1, **make_change_timestamps("2024-12-17")),
        deal("15", "x", 1, **make_change_timestamps("2024-12-16")),
    ]
    at_risk_df = deals.at_risk_opportunities(spark, tables(opportunities=rows))
    assert collect_sorted_rows(at_risk_df.select("opportunity_id", "idle_days")) == [
        ("15", 15)
    ]


def test_employee_count_on_boundary_maps_to_higher_segment(spark, tables):
    employee_counts = [499, 500, 1999, 2000, None]
    source_dir = tables(
        accounts=[
            {"account_id": str(count), "employee_count": count}
            for count in employee_counts
        ],
        contracts=[
            contract(str(i), "2024-01-01", "2024-02-01", 10**i, account_id=str(count))
            for i, count in enumerate(employee_counts)
        ],
    )
    segments = collect_sorted_rows(
        revenue.arr_by_segment(spark, source_dir).drop("arr_month")
    )
    assert segments == [
        ("Enterprise", 12_000, 1),
        ("Mid-Market", 1320, 2),
        ("SMB", 12, 1),
        ("Unknown", 120_000, 1),
    ]


def test_large_contract_threshold_is_exclusive(spark, tables):
    values = ("100000.00", "100000.01")
    contracts = [
        contract(value, None, None, value, account_id="x", contract_name=value)
        for value in values
    ]
    large_contracts_df = large_active_contracts(
        spark, tables(accounts=[{"account_id": "x"}], contracts=contracts)
    )
    assert collect_sorted_rows(large_contracts_df.select("contract_name")) == [
        ("100000.01",)
    ]
