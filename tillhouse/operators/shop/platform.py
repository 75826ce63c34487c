"""End-to-end shop processing for one run: accounts, logins, catalog changes, carts and payments.

The auth and shop logs share one ``seq`` ordering. Users, administrators and products can be created and deleted
during a run, and names or ids may be reused, so each request is evaluated against the state as of its ``seq``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillhouse.operators.accounts import logins, signups, tokens
from tillhouse.operators.accounts.appointments import find_new_administrators
from tillhouse.operators.accounts.deletions import effective_deletions
from tillhouse.operators.accounts.lockout import Lockout
from tillhouse.operators.accounts.permissions import (
    ADMIN,
    SHOP_ADMIN_ACTIONS,
    SHOPPER_ACTIONS,
    is_open_signup,
    with_caller,
)
from tillhouse.operators.keyed import (
    BEFORE_LOG_SEQ,
    filter_by_outcome,
    select_distinct_requests,
    lookup_join,
    filter_by_kind,
    stacked,
)
from tillhouse.operators.ordering.timeline import as_of
from tillhouse.operators.shop.catalog import (
    validate_catalog_changes,
    build_listing_events,
)
from tillhouse.operators.shop.stock import STOCK_KINDS
from tillhouse.operators.shop.trading import TradingBatch
from tillhouse.session import checkpoint_to_parquet, saved, run_concurrently


@dataclass(frozen=True)
class AccountsResult:
    """Updated ``users``, all accounts in the run with their lifetimes (``everyone``), and the outcome ``journal``."""

    users: DataFrame
    everyone: DataFrame
    journal: DataFrame


@dataclass(frozen=True)
class StoreResult:
    """Updated ``catalog``, ``new_orders`` in the stored orders schema, and the outcome ``journal``."""

    catalog: DataFrame
    new_orders: DataFrame
    journal: DataFrame


def process_shop_logs(
    users: DataFrame,
    catalog: DataFrame,
    auth_events: DataFrame,
    shop_events: DataFrame,
    last_id: int,
) -> tuple[AccountsResult, StoreResult]:
    """Process both logs. Once account lifetimes are known, the auth and store steps are independent and run concurrently."""
    registry, account_lifetimes = process_registry_events(users, auth_events, last_id)
    accounts_result, store_result = run_concurrently(
        users.sparkSession,
        lambda: _process_auth_events(users, auth_events, registry, account_lifetimes),
        lambda: _process_store_events(catalog, shop_events, account_lifetimes),
    )
    return accounts_result, store_result


def process_registry_events(
    users: DataFrame, events: DataFrame, last_id: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sign-up and deletion outcomes, and the lifetimes of all accounts.

    The two are interdependent because only an administrator can create or delete an administrator. New
    administrators are resolved first, from the few relevant requests. The ordered deletions then determine which
    are still active, so the full log is evaluated only once.
    """
    requests = saved(signups.registry_requests(events))
    existing_admins = users.filter(col("role") == ADMIN).select(
        "user_id", "username", lit(BEFORE_LOG_SEQ).alias("seq")
    )
    admins = stacked(
        existing_admins, find_new_administrators(requests, users, last_id)
    ).toDF("actor_id", "caller", "since")
    target_username = when(col("kind") == "delete_user", col("username")).alias(
        "username"
    )
    privileged_requests = lookup_join(
        requests.filter(~is_open_signup()).select("seq", "actor_id", target_username),
        admins,
        "actor_id",
    )
    admin_requests = saved(
        privileged_requests.filter(
            (col("since") < col("seq")) & ~col("caller").eqNullSafe(col("username"))
        )
    )

    flagged_requests = requests.join(
        effective_deletions(admin_requests).withColumn("permitted", lit(True)),
        "seq",
        "left",
    )
    flagged_requests = flagged_requests.withColumn(
        "permitted", coalesce("permitted", is_open_signup())
    )
    registry = checkpoint_to_parquet(signups.decide_registry(flagged_requests, users))
    return registry, saved(_build_account_lifetimes(users, registry, last_id))


def _process_auth_events(
    users: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    account_lifetimes: DataFrame,
) -> AccountsResult:
    """Process logins, password resets and session checks. A login to a locked account does not create a session."""
    # Key accounts by user id from here on, because usernames can be reused and ids cannot.
    accounts = account_lifetimes.withColumns(
        {"chosen_name": col("username"), "username": col("user_id").cast("string")}
    )
    events = _resolve_user_ids(events, account_lifetimes)
    resets = checkpoint_to_parquet(tokens.audit_resets(events, accounts))
    lock_events = logins.lock_events(
        events, filter_by_outcome(resets, "accepted"), staff=account_lifetimes
    )
    lock_states = checkpoint_to_parquet(
        logins.apply_lockout(lock_events, accounts, Lockout())
    )
    login_attempts = logins.login_outcomes(lock_states)
    session_events = events.join(
        login_attempts.filter(col("outcome") != "success"), "seq", "left_anti"
    )
    requests = tokens.audit_sessions(
        session_events, accounts, account_lifetimes.select("user_id", "end_seq")
    )

    active_accounts = logins.with_locks(
        accounts.filter(col("end_seq").isNull()),
        logins.get_final_lock_states(lock_states),
    )
    outcomes_by_kind = {
        "login": login_attempts,
        "reset_use": resets,
        "request": requests,
    }
    return AccountsResult(
        users=active_accounts.withColumn("username", col("chosen_name")).select(
            *users.columns
        ),
        everyone=account_lifetimes,
        journal=_build_journal(
            registry,
            *(
                df.withColumn("kind", lit(kind))
                for kind, df in outcomes_by_kind.items()
            ),
        ),
    )


def _process_store_events(
    catalog: DataFrame, events: DataFrame, account_lifetimes: DataFrame
) -> StoreResult:
    """Process catalog changes, carts, checkouts and confirmations, starting with empty carts and no receipts.

    Shoppers and administrators must be registered at request time. A confirmation uses the rule in effect for its
    receipt's payment method at confirmation time, and is rejected if the method has been removed.
    """
    catalog_changes, requests = run_concurrently(
        events.sparkSession,
        lambda: saved(validate_catalog_changes(events, catalog, account_lifetimes)),
        lambda: saved(_with_permission(events, account_lifetimes)),
    )
    accepted_changes = filter_by_outcome(catalog_changes, "accepted")
    permitted_requests = requests.filter("permitted")
    trading = TradingBatch(
        catalog,
        permitted_requests,
        method_log=events,
        relistings=build_listing_events(catalog, accepted_changes),
    )

    receipt_lookups = trading.find_receipts(
        filter_by_kind(permitted_requests, "view_payment")
    )
    access_checks = stacked(
        receipt_lookups,
        requests.filter(~col("permitted") | (col("kind") == "list_orders")),
    )
    outcome = (
        when(~col("permitted"), "denied")
        .when(~col("found"), "unknown_reference")
        .otherwise("allowed")
    )
    return StoreResult(
        catalog=trading.next_catalog(accepted_changes),
        new_orders=trading.stored_orders,
        journal=_build_journal(
            catalog_changes,
            access_checks.withColumn("outcome", outcome),
            trading.outcomes,
        ),
    )


def _build_account_lifetimes(
    users: DataFrame, registry: DataFrame, last_id: int
) -> DataFrame:
    """Return existing and new accounts, each valid from ``seq`` to ``end_seq`` (null if not deleted)."""
    new_accounts = signups.create_accounts(
        filter_by_outcome(registry, "registered"), last_id
    )
    accounts = stacked(users.withColumn("seq", lit(BEFORE_LOG_SEQ)), new_accounts)
    deletions = filter_by_outcome(registry, "deleted").select("username", "seq")
    joined = as_of(accounts, deletions, "username", "end_seq", following=True)
    return joined.withColumn("end_seq", col("end_seq.seq"))


def _resolve_user_ids(events: DataFrame, account_lifetimes: DataFrame) -> DataFrame:
    """Return login and token events with each username replaced by its owner's user id as of the event."""
    username_events = filter_by_kind(events, "login", "reset_request", "unlock")
    joined = as_of(
        username_events,
        account_lifetimes.select("username", "seq", "user_id", "end_seq"),
        "username",
        "owner",
    )
    owner_id = when(
        col("seq") <= coalesce("owner.end_seq", "seq"),
        col("owner.user_id").cast("string"),
    )
    resolved_events = checkpoint_to_parquet(
        joined.withColumn("username", owner_id).drop("owner")
    )
    return resolved_events.unionByName(
        filter_by_kind(events, "request", "logout", "reset_use")
    )


def _with_permission(events: DataFrame, account_lifetimes: DataFrame) -> DataFrame:
    """Return trading and lookup requests with a ``permitted`` flag. Restocks have no caller to authorize."""
    fields = [
        "user_id",
        "product_id",
        "quantity",
        "method",
        "reference",
        "code_ok",
        "transaction_id",
        "delivered",
    ]
    kinds = [*STOCK_KINDS, "checkout", "confirm", "list_orders", "view_payment"]
    requests = select_distinct_requests(events, kinds, "ts", "kind", *fields)
    kind = col("kind")
    is_permitted = (
        when(kind.isin(*SHOPPER_ACTIONS), col("caller").isNotNull())
        .when(kind.isin(*SHOP_ADMIN_ACTIONS), col("is_admin"))
        .otherwise(True)
    )
    return with_caller(requests, account_lifetimes).select(
        *requests.columns, is_permitted.alias("permitted")
    )


def _build_journal(*outcome_dfs: DataFrame) -> DataFrame:
    return stacked(*(df.select("seq", "kind", "outcome") for df in outcome_dfs))
