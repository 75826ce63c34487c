"""Find the administrators created during a run in which requests identify their caller by user id.

Ids are assigned sequentially, so resolving a new id depends on all previously accepted sign-ups, which in turn depend
on earlier admin actions. However, a username not involved in any admin sign-up or deletion always goes to its first
sign-up, so those sign-ups only need to be counted. Requests for the remaining usernames are replayed in order, which
resolves in one pass a chain of any length in which each administrator creates the next. If there are too many for one
task, they are split into slices that ``iterate_to_fixed_point`` replays in parallel. No pass reads the rest of the log.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillhouse.functions.numbers import or_zero
from tillhouse.operators.accounts.permissions import ADMIN, is_open_signup
from tillhouse.operators.keyed import lookup_join, stacked
from tillhouse.operators.ordering.settling import (
    ACTUAL,
    ASSUMED,
    CONVERGENCE_SLICE_FACTOR,
    sort_and_deduplicate_groups,
    iterate_to_fixed_point,
    apply_decider,
)
from tillhouse.operators.ordering.slices import SLICE_COLUMN, plan_slices
from tillhouse.operators.ordering.timeline import SkewAwareWindow
from tillhouse.session import saved


def find_new_administrators(
    requests: DataFrame, users: DataFrame, last_id: int
) -> DataFrame | None:
    """Return ``user_id``, ``username`` and ``seq`` of admins created before the last privileged request by a new id.

    ``requests`` must be deduplicated sign-ups and deletions, and new ids start after ``last_id``. Returns None, after a
    single aggregation, if no id that could be assigned in this run makes a privileged request.
    """
    needs_new_admin = ~is_open_signup() & (col("actor_id") > last_id)
    signup_count, min_actor_id, cutoff_seq = requests.agg(
        count_if(col("kind") == "signup"),
        F.min(when(needs_new_admin, col("actor_id"))),
        F.max(when(needs_new_admin, col("seq"))),
    ).first()
    if min_actor_id is None or min_actor_id > last_id + signup_count:
        return None

    def replay_slices(df: DataFrame) -> DataFrame:
        return apply_decider(
            sort_and_deduplicate_groups(df, [SLICE_COLUMN]),
            [SLICE_COLUMN],
            _UsernameRegistry.INPUTS,
            _UsernameRegistry.OUTPUTS,
            partial(_UsernameRegistry, last_id),
        )

    undecided = saved(
        _select_undecided_requests(
            requests.filter(col("seq") < cutoff_seq), users, last_id
        )
    )
    if slice_plan := plan_slices(undecided, [], ["seq"], CONVERGENCE_SLICE_FACTOR):
        decided = iterate_to_fixed_point(
            slice_plan.label(undecided),
            replay_slices,
            partial(_with_opening_state, last_id=last_id),
        )
    else:
        decided = saved(replay_slices(undecided.withColumn(SLICE_COLUMN, lit(0))))
    return _select_accepted_admins(decided, last_id)


def _select_undecided_requests(
    requests: DataFrame, users: DataFrame, last_id: int
) -> DataFrame:
    """Select the requests to replay. ``counted`` is the number of earlier sign-ups accepted without replay."""
    is_admin = col("role").eqNullSafe(ADMIN)
    flags = {
        "is_signup": col("kind") == "signup",
        "is_open": is_open_signup(),
        "is_admin": is_admin,
    }
    flagged = (
        requests.dropna(subset="username")
        .withColumns(flags)
        .select("seq", "username", "actor_id", *flags)
    )
    admins = (
        users.filter(is_admin)
        .select("user_id", "username")
        .toDF("actor_id", "stored_caller")
    )
    stored_names = (
        users.select("username").distinct().withColumn("is_stored", lit(True))
    )
    joined = lookup_join(
        lookup_join(flagged, admins, "actor_id"), stored_names, "username"
    ).fillna({"is_stored": False})
    candidates = saved(
        joined.filter(
            col("is_open") | isnotnull("stored_caller") | (col("actor_id") > last_id)
        )
    )

    first_signup = F.min(when(~col("is_stored"), col("seq"))).alias("seq")
    needs_replay = bool_or(col("is_admin") | ~col("is_open")).alias("is_walked")
    usernames = saved(candidates.groupBy("username").agg(first_signup, needs_replay))
    to_replay = lookup_join(
        candidates,
        usernames.filter("is_walked").select("username"),
        "username",
        "left_semi",
    )
    accepted = usernames.filter(~col("is_walked")).select("seq").dropna()
    timeline = SkewAwareWindow.of(stacked(to_replay, accepted), []).with_total(
        "counted", isnull("username").cast("bigint")
    )
    initial_state = _opening(
        lit(0).cast("bigint"), col("is_stored"), col("stored_caller")
    )
    return timeline.rows.dropna(subset="username").withColumn(ASSUMED, initial_state)


def _opening(prior_signups: Column, is_taken: Column, caller: Column) -> Column:
    """Build a request's opening state, the state it inherits from earlier slices.

    The struct holds the number of sign-ups those slices accepted, whether the username is taken at the start of the
    slice, and the caller's username if the caller is an administrator at that point.
    """
    return struct(
        prior_signups.alias("earlier"),
        is_taken.alias("is_taken"),
        caller.alias("caller"),
    )


def _with_opening_state(decided: DataFrame, last_id: int) -> DataFrame:
    """Add each request's opening state, recomputed from the current decisions."""
    new_admins = _select_accepted_admins(decided, last_id).toDF(
        "actor_id", "new_caller", "since"
    )
    with_caller = lookup_join(decided, new_admins, "actor_id").withColumn(
        "caller", coalesce("stored_caller", "new_caller")
    )
    joined = saved(
        lookup_join(with_caller, _count_prior_signups(decided), SLICE_COLUMN)
    )

    change = when(col("takes_effect"), struct("seq", "is_signup")).alias("change")
    changes = stacked(
        joined.select("username", SLICE_COLUMN, change),
        joined.select(col("caller").alias("username"), SLICE_COLUMN),
    )
    changes = changes.groupBy("username", SLICE_COLUMN).agg(
        F.max("change").alias("change")
    )
    last_changes = changes.select(
        "username",
        SLICE_COLUMN,
        F.max("change").over(_earlier_slices_window("username")),
    )
    for key in ("username", "caller"):
        joined = lookup_join(
            joined,
            last_changes.toDF(key, SLICE_COLUMN, f"{key}_change"),
            [key, SLICE_COLUMN],
        )
    is_taken = coalesce("username_change.is_signup", "is_stored")
    caller = when(col("caller_change.seq").eqNullSafe(col("since")), col("caller"))
    return joined.withColumn(ACTUAL, _opening(col("earlier"), is_taken, caller))


def _select_accepted_admins(decided: DataFrame, last_id: int) -> DataFrame:
    admins = lookup_join(
        decided.filter("is_admin").dropna(subset="place"),
        _count_prior_signups(decided),
        SLICE_COLUMN,
    )
    user_id = last_id + col("counted") + col("earlier") + col("place")
    return admins.select(user_id.alias("user_id"), "username", "seq")


def _count_prior_signups(decided: DataFrame) -> DataFrame:
    counts = decided.groupBy(SLICE_COLUMN).agg(count("place").alias("accepted"))
    return counts.select(
        SLICE_COLUMN,
        or_zero(F.sum("accepted").over(_earlier_slices_window())).alias("earlier"),
    )


def _earlier_slices_window(*partition_cols: str) -> WindowSpec:
    """Return a window over all preceding slices. Assumes one row per slice in each partition."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


class _UsernameRegistry:
    """Tracks username ownership within one slice. ``place`` is an accepted sign-up's 1-based rank in the slice."""

    INPUTS = (
        "username",
        "actor_id",
        "is_signup",
        "is_open",
        "is_admin",
        "counted",
        ASSUMED,
    )
    OUTPUTS = "takes_effect boolean, place bigint"

    def __init__(self, last_id: int, _slice: tuple) -> None:
        self._last_id, self._accepted = last_id, 0
        self._holders: dict[str, int | None] = {}
        self._admins: dict[int, str] = {}

    def __call__(
        self, username, actor_id, is_signup, is_open, is_admin, counted, opening_state
    ) -> tuple[bool, int | None]:
        prior_signups, is_taken, opening_caller = opening_state
        caller = self._caller(actor_id, opening_caller)
        is_permitted = is_open or (
            caller is not None and (is_signup or caller != username)
        )
        if username in self._holders:
            is_taken = self._holders[username] is not None
        if not is_permitted or is_taken == is_signup:
            return False, None
        if not is_signup:
            self._holders[username] = None
            return True, None
        self._accepted += 1
        user_id = self._holders[username] = (
            self._last_id + counted + prior_signups + self._accepted
        )
        if is_admin:
            self._admins[user_id] = username
        return True, self._accepted

    def _caller(self, actor_id: int | None, opening_caller: str | None) -> str | None:
        """Return the username for ``actor_id`` if it currently belongs to an administrator, otherwise None."""
        if (name := self._admins.get(actor_id)) is not None:
            return name if self._holders[name] == actor_id else None
        return None if opening_caller in self._holders else opening_caller
