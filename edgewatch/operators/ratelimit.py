"""API quota decisions: a fixed window per client, anchored at the client's
first request after a reset, with a temporary block once the quota is exceeded.

Each decision depends on the client's earlier ones, so no window frame can
express it. But whenever a window opens, the past no longer matters: what follows
depends on the time of that request alone. So a client's requests are dealt to
tasks by slices of time, in three steps:

1. For each request that may open the first window of a slice, find when the last
   window of that slice, or its block, would end.
2. Per client, follow these links from slice to slice. This reads only two numbers
   for each moment at the start of a slice, about 3 % of a steady client's requests.
3. Decide the requests of each slice from the window that really opened there.

Steps 1 and 3 hold the requests of one client in one slice in memory; step 2
streams. Requests without a time get no decision.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewatch.config import DEFAULT_AS_OF, ts_lit

DECISION_SCHEMA = "seq BIGINT, ip STRING, ts TIMESTAMP, allowed BOOLEAN, remaining INT, block_until TIMESTAMP"


def resolve_client_ip(requests: DataFrame) -> DataFrame:
    """Client key: X-Real-IP, else the whole X-Forwarded-For, else the peer
    address, taking the first that is neither NULL nor empty, unchanged."""

    def present(c: str):
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))

    ip = F.coalesce(present("x_real_ip"), present("x_forwarded_for"), present("remote_addr"), F.lit(""))
    return requests.select("seq", "ts", "method", "path", ip.alias("ip"))


class QuotaState:
    """Per-client limiter state: requests in the window, window start, block end."""

    __slots__ = ("count", "start", "block_until")

    def __init__(self, count: int, start: int, block_until: int | None):
        self.count = count
        self.start = start
        self.block_until = block_until


#: Stands for "no block" among the block ends.
NO_BLOCK = np.iinfo(np.int64).min


def decide(state: QuotaState | None, times: np.ndarray, limit: int, window: int, block_for: int):
    """Decisions for one client's requests at ascending ``times`` (integer microseconds).

    All requests of a window, and all that a block refuses, are decided at
    once. Returns the new state and three arrays: allowed, remaining, block end
    (``NO_BLOCK`` where allowed).
    """
    n, at = len(times), 0
    allowed, remaining = np.zeros(n, bool), np.zeros(n, np.int32)
    until = np.full(n, NO_BLOCK)
    if state is None and n:
        state = QuotaState(1, int(times[0]), None)
        allowed[0], remaining[0], at = True, limit - 1, 1
    while at < n:
        if state.block_until is not None:
            end = int(np.searchsorted(times, state.block_until))
            if end > at:
                until[at:end] = state.block_until
                at = end
                continue
            state = QuotaState(0, int(times[at]), None)
        elif times[at] - state.start > window:
            state = QuotaState(0, int(times[at]), None)
        end = int(np.searchsorted(times, state.start + window, "right"))
        passed = max(0, min(end - at, limit - state.count))
        allowed[at : at + passed] = True
        remaining[at : at + passed] = limit - state.count - np.arange(1, passed + 1)
        state.count += passed
        at += passed
        if at < end:
            state.count += 1
            state.block_until = until[at] = int(times[at]) + block_for
            at += 1
    return state, allowed, remaining, until


def block_ends(until: np.ndarray) -> pd.Series:
    """Block ends as timestamps, NaT for ``NO_BLOCK`` (both are the smallest integer)."""
    return pd.Series(until.astype("datetime64[us]"))


#: The length of a slice of time, in windows with their blocks.
SLICE_LENGTH = 32

PASSAGE_SCHEMA = "ip STRING, slice BIGINT, opened BIGINT, free BIGINT"


class Windows:
    """What follows if a quota window opens at a request, for every request of some slices.

    ``slices`` numbers the slice of each request, ``since`` is its time from the start
    of that slice; both ascend. ``free`` is the time from which the next request opens
    a window, and ``following`` the position of that request: its own, if there is none.
    """

    def __init__(self, slices: np.ndarray, since: np.ndarray, limit: int, window: int, block_for: int):
        own = np.arange(len(since))
        over = np.minimum(own + limit, len(since) - 1)
        exceeded = (over == own + limit) & (slices[over] == slices) & (since[over] - since <= window)
        self.block_end = since[over] + block_for
        self.free = np.where(exceeded, self.block_end, since + window + 1)
        stride = 2 * SLICE_LENGTH * (window + block_for)  # more than any time in a slice
        at = np.minimum(np.searchsorted(slices * stride + since, slices * stride + self.free), len(since) - 1)
        self.following = np.where((slices[at] == slices) & (since[at] >= self.free), at, own)


def _stretches(*columns: np.ndarray) -> np.ndarray:
    """Where each stretch of rows with equal values in all columns begins."""
    changes = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return np.concatenate([[0], np.flatnonzero(changes) + 1])


def _whole_slices(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows anew in batches that split no client's slice, with the number of each row's slice."""

    def numbered(parts):
        rows = pd.concat(parts, ignore_index=True)
        begins = np.zeros(len(rows), np.int64)
        begins[_stretches(rows["ip"].to_numpy(), rows["slice"].to_numpy())[1:]] = 1
        return rows, np.cumsum(begins)

    held, last = [], None
    for pdf in batches:
        if pdf.empty:
            continue
        ips, slices = pdf["ip"].to_numpy(), pdf["slice"].to_numpy()
        begin = _stretches(ips, slices)[-1]
        if held and (begin or last != (ips[0], slices[0])):
            yield numbered([*held, pdf.iloc[:begin]])
            held = []
        elif begin:
            yield numbered([pdf.iloc[:begin]])
        held.append(pdf.iloc[begin:])
        last = ips[-1], slices[-1]
    if held:
        yield numbered(held)


def _find_passages(width: int, limit: int, window: int, block_for: int):
    """For each request that may open the first window of its slice: when the last window of the slice is over."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, slices in _whole_slices(batches):
            since = (rows["at"] - rows["slice"]).to_numpy()
            windows = Windows(slices, since, limit, window, block_for)
            leads = np.diff(slices, prepend=-1) > 0
            # Earlier windows and blocks are over by ``settled``; the first request from then on may open one too.
            settled = window + block_for
            early = leads | (np.roll(since, 1) < settled)
            first = np.flatnonzero((leads | (np.diff(since, prepend=-1) != 0)) & early & (since < width))
            onward = np.where(since[windows.following] < width, windows.following, np.arange(len(since)))
            reached = first
            while (onward[reached] != reached).any():
                reached = onward[reached]
            start = rows["slice"].to_numpy()[first]
            opened, free = start + since[first], start + windows.free[reached]
            yield pd.DataFrame({"ip": rows["ip"].to_numpy()[first], "slice": start, "opened": opened, "free": free})

    return find


def _follow_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of passages sorted by client and time, keep those that the client's windows really take."""
    current, free_from = None, 0
    for pdf in batches:
        if pdf.empty:
            continue
        ips, opened, free = (pdf[name].to_numpy() for name in ("ip", "opened", "free"))
        taken = []
        begins = _stretches(ips)
        for at, stop in zip(begins, [*begins[1:], len(ips)], strict=True):
            if ips[at] != current:
                current, free_from = ips[at], opened[at]
            at += np.searchsorted(opened[at:stop], free_from)
            while at < stop:
                taken.append(at)
                free_from = free[at]
                at += np.searchsorted(opened[at:stop], free_from)
        yield pdf.iloc[taken]


def _decide_slices(limit: int, window: int, block_for: int):
    """Decide the requests of each slice, which its passage leads, from ``opened`` until before ``free``."""

    def decide_slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, slices in _whole_slices(batches):
            times = rows["ts"].to_numpy(dtype="datetime64[us]").astype(np.int64)
            leader = np.flatnonzero(np.diff(slices, prepend=-1))[slices]
            opened, free, leads = (rows[name].to_numpy() for name in ("opened", "free", "leads"))
            own = np.flatnonzero(leads[leader] & ~leads & (times >= opened[leader]) & (times < free[leader]))
            if not len(own):
                continue
            start, slices = rows["slice"].to_numpy()[own], slices[own]
            windows = Windows(slices, times[own] - start, limit, window, block_for)
            opens = np.zeros(len(own), bool)
            at = np.flatnonzero(np.diff(slices, prepend=-1))
            while len(at):
                opens[at] = True
                at = windows.following[at][windows.following[at] != at]
            place = np.arange(len(own))
            opening = np.maximum.accumulate(np.where(opens, place, 0))
            earlier = place - opening
            allowed = earlier < limit
            yield pd.DataFrame({
                "seq": rows["seq"].to_numpy()[own],
                "ip": rows["ip"].to_numpy()[own],
                "ts": rows["ts"].to_numpy()[own],
                "allowed": allowed,
                "remaining": np.where(allowed, limit - 1 - earlier, 0).astype(np.int32),
                "block_until": block_ends(np.where(allowed, NO_BLOCK, start + windows.block_end[opening])),
            })

    return decide_slices


def quota_decisions(
    keyed: DataFrame,
    limit: int,
    window: _dt.timedelta,
    block_for: _dt.timedelta,
) -> DataFrame:
    """Decide ``(seq, ts, ip)`` rows, per client in (ts, seq) order.

    ``limit`` is at least 1 and ``block_for`` longer than nothing.
    """
    window_us = int(window.total_seconds() * 1_000_000)
    block_us = int(block_for.total_seconds() * 1_000_000)
    width = SLICE_LENGTH * (window_us + block_us)

    def slice_of(at):
        return at - F.pmod(at, F.lit(width))

    # A request soon after the start of a slice goes to the slice before as well, whose last window may cover it.
    at = F.unix_micros("ts")
    slices = F.array_distinct(F.array(slice_of(at), slice_of(at - F.lit(window_us + block_us))))
    dealt = keyed.where(F.col("ts").isNotNull()).select("ip", F.explode(slices).alias("slice"), "ts", "seq")
    passages = (
        dealt.select("ip", "slice", F.unix_micros("ts").alias("at"))
        .repartition("ip", "slice")
        .sortWithinPartitions("ip", "slice", "at")
        .mapInPandas(_find_passages(width, limit, window_us, block_us), PASSAGE_SCHEMA)
        .repartition("ip")
        .sortWithinPartitions("ip", "opened")
        .mapInPandas(_follow_passages, PASSAGE_SCHEMA)
    )
    none = F.lit(0).cast("long")
    requests = dealt.select("ip", "slice", "ts", "seq", F.lit(False).alias("leads"), none.alias("opened"), none.alias("free"))
    leaders = passages.select("ip", "slice", F.timestamp_micros("slice"), none, F.lit(True), "opened", "free")
    return (
        requests.union(leaders)
        .repartition("ip", "slice")
        .sortWithinPartitions("ip", "slice", "ts", F.desc("leads"), "seq")
        .mapInPandas(_decide_slices(limit, window_us, block_us), DECISION_SCHEMA)
    )


def is_api_path(path) -> F.Column:
    p = F.col(path) if isinstance(path, str) else path
    return (p == "/api/v1") | p.startswith("/api/v1/")


def rate_limit_decisions(
    requests: DataFrame,
    limit: int = 100,
    window: _dt.timedelta = _dt.timedelta(seconds=60),
    block_for: _dt.timedelta = _dt.timedelta(seconds=60),
) -> DataFrame:
    """Allowed/refused decision for every dashboard-API request (``/api/v1...``)."""
    keyed = resolve_client_ip(requests.filter(is_api_path("path")))
    return quota_decisions(keyed, limit, window, block_for)


def login_lockouts(
    requests: DataFrame,
    login_path: str = "/api/auth/login",
    limit: int = 5,
    window: _dt.timedelta = _dt.timedelta(seconds=60),
    block_for: _dt.timedelta = _dt.timedelta(seconds=300),
) -> DataFrame:
    """One row per lockout: the refused attempt that started it, its end and
    the number of refused attempts during it. Every attempt counts."""
    attempts = requests.filter((F.col("method") == "POST") & (F.col("path") == login_path))
    decisions = quota_decisions(resolve_client_ip(attempts), limit, window, block_for)
    block_us = int(block_for.total_seconds() * 1_000_000)
    return (
        decisions.filter(~F.col("allowed"))
        .groupBy("ip", "block_until")
        .agg(F.count(F.lit(1)).alias("denied"))
        .select(
            "ip",
            F.timestamp_micros(F.unix_micros("block_until") - F.lit(block_us)).alias("locked_at"),
            "block_until",
            "denied",
        )
    )


def blocked_clients(decisions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Clients whose latest block (among decisions up to ``as_of``) ends after ``as_of``."""
    return (
        decisions.filter(F.col("ts") <= ts_lit(as_of))
        .groupBy("ip")
        .agg(F.max("block_until").alias("block_until"))
        .filter(F.col("block_until") > ts_lit(as_of))
    )
