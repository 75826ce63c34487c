"""Compare each replay rule with a row-by-row reference implementation, on keys split into many blocks."""

from __future__ import annotations

import logging
import random
import re
from functools import reduce

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.compare import rows_of
from tests.support.parallel import run_ahead
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.office.lending import LENDING_RULE
from tillhouse.operators.ordering.replay import replay
from tillhouse.operators.ordering.slices import MIN_ROWS_SETTING
from tillhouse.operators.shop import stock_maps
from tillhouse.operators.shop.cycle import NO_FAILURE_SENTINEL, StockCartStateMachine
from tillhouse.operators.shop.stock import RESERVATION_STATE_MACHINE
from tillhouse.operators.shop.stock_maps import StockTransferFunction
from tillhouse.session import saved

NUM_EVENTS = 8_000
MICROS_PER_MINUTE = 60_000_000


@pytest.fixture(scope="module")
def cutting_spark(spark):
    """Return a session that splits keys with more than 2,000 events into blocks of 200."""
    session = spark.newSession()
    session.conf.set(MIN_ROWS_SETTING, "2000")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


def reserved(stock, change):
    return stock + change if change > 0 or stock + change >= 0 else stock


def stock_log(rng, stock, quantities, weights):
    """Yield the initial state, then (event, expected decision) pairs. The other log generators do the same."""
    yield {"stock": stock}
    for change in rng.choices(quantities, weights, k=NUM_EVENTS):
        previous_stock = stock
        stock = reserved(stock, change)
        yield {"change": change}, {
            "outcome": "insufficient" if stock == previous_stock else "accepted",
            "stock": stock,
        }


def cycle_log(rng, stock, quantities, relisting=0.0):
    yield {"stock": stock}
    carts = {0: 0}
    for index in range(1, NUM_EVENTS):
        kind = rng.choices(
            ["add", "remove", "restock", "failure", "listed"], [60, 8, 14, 3, relisting]
        )[0]
        quantity = rng.choice(quantities)
        cart_id = NO_FAILURE_SENTINEL
        returned = 0
        if kind == "failure" or kind in ("add", "remove") and rng.random() < 0.3:
            cart_id = rng.choice([*carts, index])
        change = {"add": -quantity, "failure": 0}.get(kind, quantity)
        if kind == "failure":
            returned = carts.pop(cart_id, 0)
            kind = "last_failure"
        elif cart_id != NO_FAILURE_SENTINEL and reserved(stock, change) != stock:
            carts[cart_id] = max(carts.get(cart_id, 0) - change, 0)
        stock = change if kind == "listed" else reserved(stock, change + returned)
        yield {"kind": kind, "change": change, "checkout": cart_id}, {
            "stock": stock,
            "returned": returned,
        }


def lending_log(rng, holder, members):
    yield {"holder": holder}
    for _ in range(NUM_EVENTS):
        kind = rng.choice(["borrow", "return"])
        member = str(rng.randrange(members))
        both_exist = rng.random() < 0.9
        if both_exist and holder == (None if kind == "borrow" else member):
            holder, outcome = (
                (member, "borrowed") if kind == "borrow" else (None, "returned")
            )
        else:
            outcome = (
                {"borrow": "unavailable", "return": "not_holder"}[kind]
                if both_exist
                else "not_found"
            )
        yield {"kind": kind, "member_id": member, "both_exist": both_exist}, {
            "outcome": outcome,
            "holder": holder,
        }


def login_log(rng, usable, failures, per_lock, forgiving, wild):
    """Generate ``per_lock`` attempts per lockout period; ``wild`` is the fraction with arbitrary timestamps."""
    lock_end = 20 * MICROS_PER_MINUTE
    yield {"usable": usable, "failures": failures, "lock_end": lock_end}
    for index in range(NUM_EVENTS):
        event_time = (
            (
                rng.randrange(NUM_EVENTS)
                if rng.random() < wild
                else index + rng.randint(-3, 3)
            )
            * 15
            * MICROS_PER_MINUTE
            // per_lock
        )
        kind = "unlock" if rng.random() < forgiving / 3 else "login"
        password_ok = rng.random() < forgiving or rng.choice([False, None])
        if kind == "unlock" or usable and (lock_end is None or event_time >= lock_end):
            failures, lock_end = (
                (0, None)
                if kind == "unlock" or password_ok
                else (failures + 1, lock_end)
            )
            failures, lock_end = (
                (0, event_time + 15 * MICROS_PER_MINUTE)
                if failures >= 5
                else (failures, lock_end)
            )
        yield {"kind": kind, "at": event_time, "password_ok": password_ok}, {
            "failures": failures,
            "lock_end": lock_end,
        }


SOLD_OUT = (stock_log, 3, [-500, -3, -2, 4], [1, 30, 30, 39])
CASES = {
    "stock": (
        RESERVATION_STATE_MACHINE,
        SOLD_OUT,
        (stock_log, 10**6, [-1, -5, 2], None),
        (stock_log, -900, [-1, -2, 1], None),
        (stock_log, 41, [-100, 300, 1 - 2**63], [80, 19, 1]),
        (stock_log, 10**9, range(-(10**8), 10**8 // 2, 1_000_003), None),
    ),
    "cycle": (
        StockCartStateMachine(),
        (cycle_log, 9, [1, 2, 5]),
        (cycle_log, 10**6, [1, 3]),
        (cycle_log, 50, [1, 2], 0.05),
    ),
    "lending": (
        LENDING_RULE,
        (lending_log, None, 2),
        (lending_log, "7", 300),
        (lending_log, "gone", 5),
    ),
    "lockout": (
        Lockout(),
        (login_log, True, 3, 700, 0, 0),
        (login_log, True, 9, 12, 0.05, 0.02),
        (login_log, True, -250, 150, 0.001, 0.3),
        (login_log, False, 2, 50, 0.001, 0),
    ),
}


def replay_actual_and_expected(spark, rule, *log_specs):
    """Replay each log under its own key, with some duplicate events, and return the actual and expected decisions."""
    rng, initial_states, events, expected = random.Random(0), [], [], []
    for key, (generate_log, *args) in enumerate(log_specs):
        initial_state, *steps = generate_log(rng, *args)
        initial_states.append({rule.key: str(key), **initial_state})
        events += [
            {rule.key: str(key), "seq": len(expected) + offset, **event}
            for offset, (event, _) in enumerate(steps)
        ]
        expected += [decision for _, decision in steps]
    input_dfs = (
        saved(spark.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in (events + events[::50], initial_states)
    )
    decisions = sorted(
        rows_of(replay(next(input_dfs), rule, next(input_dfs))),
        key=lambda row: row["seq"],
    )
    return [{name: row[name] for name in expected[0]} for row in decisions], expected


@pytest.fixture(scope="module")
def results(request, spark, cutting_spark):
    with run_ahead(
        request,
        lambda case, cut: replay_actual_and_expected(
            cutting_spark if cut else spark, *CASES[case]
        ),
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("cut", [True, False], ids=["in blocks", "whole"])
def test_replay_matches_sequential_reference(results, case, cut):
    actual, expected = results(case=case, cut=cut)
    assert len(actual) == len(expected)
    assert [
        (seq, *pair)
        for seq, pair in enumerate(zip(actual, expected))
        if pair[0] != pair[1]
    ][:1] == []


def test_lockout_pointer_traversal_matches_sequential_reference(
    cutting_spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.accounts.lockout.MAX_HANDED_BLOCKS", 0)
    actual, expected = replay_actual_and_expected(cutting_spark, *CASES["lockout"])
    assert actual == expected


def test_frequent_stockouts_do_not_trigger_sequential_fallback(
    cutting_spark, monkeypatch
):
    monkeypatch.setattr(stock_maps, "_after", None)
    actual, expected = replay_actual_and_expected(
        cutting_spark,
        RESERVATION_STATE_MACHINE,
        SOLD_OUT,
        (stock_log, 41, [-100, 300], [4, 1]),
    )
    assert actual == expected


def test_failed_payment_replay_converges_in_few_passes_without_single_unit_orders(
    cutting_spark, monkeypatch, caplog
):
    monkeypatch.setattr(stock_maps, "_after", None)
    with caplog.at_level(logging.INFO, "tillhouse.operators.shop.cycle"):
        actual, expected = replay_actual_and_expected(
            cutting_spark,
            StockCartStateMachine(),
            (cycle_log, 9, [2, 3]),
            (cycle_log, 7, [4, 8]),
        )
    assert actual == expected and len(caplog.records) <= 5


def test_replay_uses_one_shuffle_and_no_python_udfs_or_windows(spark):
    events_df = spark.range(60).selectExpr(
        *"'k' AS username, 'k' AS isbn, 'k' AS product_id, id AS seq, 'login' AS kind, id AS at".split(
            ", "
        ),
        *"false AS password_ok, 'm' AS member_id, true AS both_exist, -1L AS change, 1L AS checkout".split(
            ", "
        ),
    )
    for rule, *_ in CASES.values():
        plan = (
            replay(saved(events_df), rule)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        assert plan.count("Exchange") == 1 and not re.search(
            "Python|Pandas|Arrow|Window", plan
        )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    parts=st.lists(st.lists(st.integers(-9, 6), max_size=12), min_size=1, max_size=4),
    floor=st.integers(0, 12),
)
def test_composed_transfer_functions_match_sequential_reference_for_every_initial_stock(
    parts, floor
):
    transfer_functions, lower_bound = [], floor
    for changes in parts:
        transfer_functions.append(
            StockTransferFunction.of(changes, lower_bound, lower_bound + 20)
        )
        lower_bound = reduce(
            lambda level, change: max(level + change, 0), changes, lower_bound
        )
    composed = reduce(StockTransferFunction.then, transfer_functions)
    initial_stocks = range(floor, floor + 21)
    assert [composed(stock) for stock in initial_stocks] == [
        reduce(reserved, sum(parts, []), stock) for stock in initial_stocks
    ]
