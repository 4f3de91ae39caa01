"""Aftershock windows by magnitude, and the search for the strongest event around each event.

This module only needs numpy and pyarrow, and it is shipped to executors by value, so Python
workers can run it without the package being installed there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Magnitude from which the duration of a window follows its second formula.
LONG_WINDOW_MAGNITUDE = 6.5
#: Order of main events: the strongest first, then the earliest, the lowest latitude, longitude and time text.
RANK = [("magnitud", "descending"), *[(name, "ascending") for name in ("instante", "latitud", "longitud", "hora_local", "fecha_local")]]
EVENT = ["fecha_local", "hora_local", "latitud", "longitud", "magnitud"]
#: Pairs of events compared at a time, and main events looked at for them.
PAIRS, MAINS = 1 << 19, 1 << 16
#: More seconds than lie between any two dates.
SPAN = 1 << 40


def window_km(magnitude):
    """Radius within which an event of this magnitude has aftershocks; for numbers, arrays and columns."""
    return 10.0 ** (magnitude * 0.1238 + 0.983)


def short_window_days(magnitude):
    return 10.0 ** (magnitude * 0.5409 - 0.547)


def long_window_days(magnitude):
    return 10.0 ** (magnitude * 0.032 + 2.7389)


def name_main_events(rows: pa.Table, radius_km: float) -> pa.Table:
    """Each row marked ``own`` with the strongest event in whose windows it lies, or with nulls.

    ``cell`` tells rows of different places and times apart; only rows of one cell are compared.
    Main events are gone through from the strongest on. An event leaves the search once it has
    found its main event or no stronger one is left, so crowded places do not compare all pairs.
    """
    rows = rows.sort_by(RANK)
    time, magnitude, latitude, longitude = (rows[name].to_numpy() for name in ("instante", "magnitud", "latitud", "longitud"))
    place = np.unique(rows["cell"].to_numpy(), return_inverse=True)[1] * SPAN + (time - time.min())
    km = window_km(magnitude)
    seconds = 86400 * np.where(magnitude >= LONG_WINDOW_MAGNITUDE, long_window_days(magnitude), short_window_days(magnitude))
    until = place + np.floor(seconds).astype("int64")
    phi, lam = np.radians(latitude), np.radians(longitude)
    own = np.flatnonzero(rows["own"].to_numpy())
    main = np.full(len(time), -1)
    left, done = own[np.argsort(place[own])], 0
    while done < len(time):
        left = left[(main[left] < 0) & (magnitude[left] < magnitude[done])]
        if not len(left):
            break
        at = place[left]
        first = np.searchsorted(at, place[done : done + MAINS])
        n = np.searchsorted(at, until[done : done + MAINS], "right") - first
        n = n[: max(1, np.searchsorted(np.cumsum(n), PAIRS, "right"))]
        a = np.repeat(np.arange(done, done + len(n)), n)
        b = left[np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first[: len(n)], n)]
        done += len(n)
        # The cheap comparisons come first; the distance is only worked out for what passes them.
        near = (magnitude[a] > magnitude[b]) & (np.abs(phi[a] - phi[b]) * radius_km <= 1.01 * km[a])
        a, b = a[near], b[near]
        h = np.sin((phi[b] - phi[a]) / 2) ** 2 + np.cos(phi[a]) * np.cos(phi[b]) * np.sin((lam[b] - lam[a]) / 2) ** 2
        near = 2.0 * radius_km * np.arcsin(np.sqrt(h)) <= km[a]
        # Written from the weakest to the strongest, so that the strongest stays.
        main[b[near][::-1]] = a[near][::-1]
    events = rows.select(EVENT)
    named = events.take(pa.array(main[own], mask=main[own] < 0))
    names = [*EVENT, *[f"principal_{name.removesuffix('_local')}" for name in EVENT]]
    return pa.table([*events.take(own).columns, *named.columns], names=names)
