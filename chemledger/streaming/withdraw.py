"""Take recalled frontfile days back out of the registry.

A recalled day may have overwritten older rows and been overwritten itself. Change
sets are kept, so the registry can be put together again without the day's own:
each compound returns to what the other days and the registry before them held.
"""

from __future__ import annotations

import datetime as dt

from chemledger.sources.store import RegistryStore, Version


def withdraw_days(store: RegistryStore, first_day: dt.date, last_day: dt.date) -> int:
    """Publish the registry as if the stream had passed over these days; returns the version.

    Both days are included. Days withdrawn before stay out, so the order of
    withdrawals does not matter. A compound that only withdrawn days brought is gone.
    Without a loaded day in the range nothing is published. The stream does not load
    a withdrawn day again.
    """
    log = store.commits().where("kind = 'withdraw' or kind = 'stream' and status = 'loaded'")
    log = log.select("version", "kind", "label").collect()
    loaded = {row.version: dt.date.fromisoformat(row.label) for row in log if row.kind == "stream"}
    ranges = [(store.version + 1, first_day, last_day)]
    for row in log:
        if row.kind == "withdraw":
            ranges.append((row.version, *map(dt.date.fromisoformat, row.label.split("/"))))
    if not any(first_day <= day <= last_day for day in loaded.values()):
        return store.version
    withdrawn = [
        version for version, day in loaded.items()
        if any(version < at and first <= day <= last for at, first, last in ranges)
    ]
    return store.publish(store.read_without(withdrawn), Version(f"{first_day}/{last_day}"), kind="withdraw")
