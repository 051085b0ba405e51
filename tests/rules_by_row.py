"""Row-by-row statements of the alert and running rules, for checking.

Each walks one account's rows in order with explicit state, exactly as the
rules are worded; the Spark operators must agree with them.
"""

from __future__ import annotations

import math
from collections import defaultdict

SMALL, LARGE, TIMEOUT_US = 1.00, 500.00, 60_000_000


def _ok(a):
    return a is not None and not (isinstance(a, float) and math.isnan(a))


def clean_rows(rows, time_key="ts"):
    """Distinct txn_id, non-null account and time; grouped per account, sorted."""
    seen = set()
    per = defaultdict(list)
    for r in rows:
        if r["txn_id"] in seen:
            continue
        seen.add(r["txn_id"])
        if r["account_id"] is None or r[time_key] is None:
            continue
        per[r["account_id"]].append(r)
    for acc in per:
        per[acc].sort(key=lambda r: (r[time_key], r["txn_id"]))
    return per


def us(t):
    return int(round(t.timestamp() * 1_000_000)) if hasattr(t, "timestamp") else int(t)


def toggle(per, time_key="ts"):
    out = set()
    for acc, rows in per.items():
        armed, arm_t = False, None
        for r in rows:
            t, a = us(r[time_key]), r["amount"]
            if armed and t >= arm_t + TIMEOUT_US:
                armed = False
            if not armed:
                if _ok(a) and a <= SMALL:
                    armed, arm_t = True, t
            else:
                if _ok(a) and a >= LARGE:
                    out.add(r["txn_id"])
                armed = False
    return out


def toggle_state(per):
    """Accounts armed after their last row: {account: arming txn_id}."""
    out = {}
    for acc, rows in per.items():
        armed, arm_t, arm_id = False, None, None
        for r in rows:
            t, a = us(r["ts"]), r["amount"]
            if armed and t >= arm_t + TIMEOUT_US:
                armed = False
            if not armed:
                if _ok(a) and a <= SMALL:
                    armed, arm_t, arm_id = True, t, r["txn_id"]
            else:
                armed = False
        if armed:
            out[acc] = arm_id
    return out


def toggle_stale(per, time_key="ts"):
    """Toggle rule with disarm timers that are never cancelled."""
    out = set()
    for acc, rows in per.items():
        armed, timers = False, []
        for r in rows:
            t, a = us(r[time_key]), r["amount"]
            due = [x for x in timers if x <= t]
            if due:
                armed = False
                timers = [x for x in timers if x > t]
            if not armed:
                if _ok(a) and a <= SMALL:
                    armed = True
                    timers.append(t + TIMEOUT_US)
            else:
                if _ok(a) and a >= LARGE:
                    out.add(r["txn_id"])
                armed = False
    return out


def strict(per, stale=False):
    """Strict rule; with ``stale`` every small row's timer fires and disarms."""
    out = set()
    for acc, rows in per.items():
        flag, timers, timer = False, [], None
        for r in rows:
            t, a = us(r["ts"]), r["amount"]
            if stale:
                due = [x for x in timers if x <= t]
                if due:
                    flag = False
                    timers = [x for x in timers if x > t]
            elif flag and t >= timer:
                flag = False
            if flag:
                if _ok(a) and a > LARGE:
                    out.add(r["txn_id"])
                flag = False
                if not stale:
                    timer = None
            if _ok(a) and a < SMALL:
                flag = True
                if stale:
                    timers.append(t + TIMEOUT_US)
                else:
                    timer = t + TIMEOUT_US
    return out
