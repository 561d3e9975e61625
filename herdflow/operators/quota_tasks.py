"""Sequential quota admission logic that runs inside Spark tasks, one segment at a time."""

import heapq

import pyarrow as pa
import pyarrow.compute as pc

from herdflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A segment's opening allowance, the amount its requests consumed, and whether the opening
# allowance has since changed in a way that may invalidate the verdicts.
LEDGER_SCHEMA = pa.schema(
    {
        "tenant_id": pa.string(),
        "segment": pa.int32(),
        "room": pa.int64(),
        "slots": pa.int64(),
        "held": pa.list_(pa.int64()),
        "bytes_taken": pa.int64(),
        "slots_taken": pa.int64(),
        "newly_held": pa.list_(pa.int64()),
        "ran_short": pa.bool_(),
        "last_at": pa.int64(),
        "stale": pa.bool_(),
    }
)


def decide(requests: pa.Table, openings: pa.Table) -> pa.Table:
    """Sort one segment's requests by tenant and arrival, and fill in the null verdicts."""
    if not requests.num_rows:
        return requests
    requests = requests.sort_by(
        [(name, "ascending") for name in ("tenant_id", "at", "request_id")]
    )
    allowance_by_tenant = {
        allowance["tenant_id"]: allowance for allowance in openings.to_pylist()
    }
    verdicts = _to_list(requests["verdict"])
    current_tenant = None
    columns = (
        _to_list(requests[name])
        for name in ("tenant_id", "at", "size_bytes", "release")
    )
    for i, (tenant, arrival_time, size, release_time) in enumerate(zip(*columns)):
        if verdicts[i]:
            continue
        if tenant != current_tenant:
            current_tenant, allowance = tenant, allowance_by_tenant[tenant]
            available_bytes = allowance["room"]
            slots = allowance["slots"]
            release_heap = sorted(allowance["held"])
        while release_heap and release_heap[0] <= arrival_time:
            heapq.heappop(release_heap)
        if slots is not None and len(release_heap) >= slots:
            verdicts[i] = "too_many_files"
        elif available_bytes is not None and size > available_bytes:
            verdicts[i] = "over_quota"
        else:
            verdicts[i] = "accepted"
            available_bytes = _subtract_usage(available_bytes, size)
            if release_time is None:
                slots = _subtract_usage(slots, 1)
            elif slots is not None:
                heapq.heappush(release_heap, release_time)
    verdict_index = requests.schema.get_field_index("verdict")
    return requests.set_column(
        verdict_index, "verdict", pa.array(verdicts, requests["verdict"].type)
    )


def tally(requests: pa.Table, openings: pa.Table) -> pa.Table:
    """Compute ledger rows for a tenant's consecutive segments from the first opening allowance."""
    entries = openings.sort_by("segment").to_pylist()
    for previous, entry in zip([None, *entries], entries):
        entry.update(_closing_allowance(previous) if previous else {})
        segment_requests = requests.filter(pc.field("segment") == entry["segment"])
        decided = decide(segment_requests, pa.Table.from_pylist([entry], LEDGER_SCHEMA))
        accepted = decided.filter(pc.field("verdict") == "accepted")
        last_arrival = decided["at"][-1].as_py()
        release_times = accepted["release"].drop_null().to_pylist()
        entry.update(
            bytes_taken=pc.sum(accepted["size_bytes"], min_count=0).as_py(),
            slots_taken=accepted["release"].null_count,
            newly_held=_pending_releases(release_times, last_arrival, entry["slots"]),
            ran_short=pc.any(pc.equal(decided["verdict"], "over_quota")).as_py(),
            last_at=last_arrival,
            stale=False,
        )
    return pa.Table.from_pylist(entries, LEDGER_SCHEMA)


def carry_forward(ledger: pa.Table) -> pa.Table:
    """Propagate each closing allowance to the tenant's next segment, flagging stale segments."""
    entries = ledger.sort_by("segment").to_pylist()
    for previous, entry in zip(entries, entries[1:]):
        allowance = _closing_allowance(previous)
        quota_equivalent = allowance["room"] == entry["room"] or (
            not entry["ran_short"] and allowance["room"] >= entry["bytes_taken"]
        )
        slots_unchanged = (allowance["slots"], allowance["held"]) == (
            entry["slots"],
            entry["held"],
        )
        entry.update(
            allowance,
            stale=entry["stale"] or not (quota_equivalent and slots_unchanged),
        )
    return pa.Table.from_pylist(entries, LEDGER_SCHEMA)


def _to_list(column: pa.ChunkedArray) -> list:
    """Convert an Arrow column to a list, several times faster than ``to_pylist``."""
    values = column.to_pandas(integer_object_nulls=True)
    return values.to_numpy(object, na_value=None).tolist()


def _closing_allowance(entry: dict) -> dict:
    """Return the allowance remaining at the end of a segment."""
    slots = _subtract_usage(entry["slots"], entry["slots_taken"])
    release_times = _pending_releases(
        entry["held"] + entry["newly_held"], entry["last_at"], slots
    )
    return {
        "room": _subtract_usage(entry["room"], entry["bytes_taken"]),
        "slots": slots,
        "held": release_times,
    }


def _subtract_usage(limit: int | None, taken: int) -> int | None:
    """Subtract usage from a limit, clamping at -1 since all negative limits behave the same."""
    return None if limit is None else max(limit - taken, -1)


def _pending_releases(
    release_times: list[int], at: int, slots: int | None
) -> list[int]:
    """Return the latest ``slots`` release times after ``at``; only these can block a request."""
    return heapq.nlargest(
        slots or 0,
        (release_time for release_time in release_times if release_time > at),
    )
