"""One fleet's queues of cabs during one stretch of time, as a single task sees them."""

import numpy as np
import pyarrow as pa

TRIP_ORDER = ("begins", "ends", "origin", "target", "bill")


class LocationQueues:
    """The cabs and pickups of a stretch, each listed by location and then in their turn.

    ``trips`` are all those that begin in the stretch or whose cab may wait during it.
    """

    def __init__(self, trips: pa.Table, length: int, max_wait: int):
        self._trips = trips.sort_by([(name, "ascending") for name in TRIP_ORDER])
        begins, ends, origin, target, _ = self._columns()
        opens = trips["stretch"][0].as_py()
        cabs = np.flatnonzero(ends < opens + length)
        pickups = np.flatnonzero(begins >= opens)
        self._cabs = cabs = cabs[np.lexsort((ends[cabs], target[cabs]))]
        self._pickups = pickups = pickups[np.argsort(origin[pickups], kind="stable")]
        self._outlasts = ends + max_wait >= opens + length
        self._locations = np.union1d(target[cabs], origin[pickups])

        # Laid end to end, the locations' timelines can all be searched at once.
        span = length + abs(max_wait)
        starts = np.arange(len(self._locations)) * span
        arrivals = (
            starts[self._locations.searchsorted(target[cabs])] + ends[cabs] - opens
        )
        self._stands = self._locations.searchsorted(origin[pickups])
        calls = starts[self._stands] + begins[pickups] - opens
        self._expired = arrivals.searchsorted(calls - max_wait)
        self._arrived = arrivals.searchsorted(calls, "right")
        self._first_cab, self._first_new_cab, self._past_last_cab = (
            arrivals.searchsorted(starts + seconds)
            for seconds in (-max_wait, 0, length)
        )

    def changes(self) -> pa.Table:
        """What the stretch does to the length of each queue, as a single bounded step."""
        pickups = np.bincount(self._stands, minlength=len(self._locations))
        return self._table(
            location_id=self._locations,
            step=self._past_last_cab - self._first_new_cab - pickups,
            least=self._past_last_cab - self._serve(self._first_new_cab)[1],
            most=self._past_last_cab - self._serve(self._first_cab)[1],
        )

    def legs(self, openings: pa.Table) -> pa.Table:
        """Sum up each shift's trips that begin here, given the cabs ``waiting`` at the start.

        A trip is named by its two times and its number among its twins. ``previous_begins`` is null
        if the leg starts a shift, and ``last_begins`` if its cab gives up within the stretch.
        """
        fronts = self._first_new_cab.copy()
        listed = self._locations.searchsorted(openings["location_id"].to_numpy())
        fronts[listed] -= openings["waiting"].to_numpy()
        taken, _ = self._serve(fronts)
        begins, ends, origin, target, bill = self._columns()
        every = np.arange(len(begins))
        previous = np.full(len(begins), -1)
        previous[self._pickups[taken >= 0]] = self._cabs[taken[taken >= 0]]

        # The trips of earlier stretches come first, and belong to the legs made there.
        earlier = len(every) - len(self._pickups)
        heads = np.where(previous >= earlier, previous, every)
        while not np.array_equal(further := heads[heads], heads):
            heads = further
        own = every[earlier:]
        first, leg = np.unique(heads[own], return_inverse=True)
        last, before = first.copy(), previous[first]
        np.maximum.at(last, leg, own)

        # Trips with equal times are listed in the same stretches, so all number them alike.
        is_twin = (np.diff(begins, prepend=0) == 0) & (np.diff(ends, prepend=0) == 0)
        twin = every - np.maximum.accumulate(np.where(is_twin, 0, every))
        # Whole cents add up exactly, so what lies below a cent is added up separately.
        with np.errstate(invalid="ignore", over="ignore"):
            cents = np.rint(bill[own] * 100)
            rest = np.nan_to_num(bill[own] * 100 - cents)
        return self._table(
            begins=begins[first],
            origin=origin[first],
            ends=ends[last],
            target=target[last],
            trips=np.bincount(leg),
            seconds=np.bincount(leg, (ends - begins)[own]).astype(np.int64),
            cents=np.bincount(leg, cents).astype(float),
            rest=np.bincount(leg, rest).astype(float),
            last_begins=pa.array(begins[last], mask=~self._outlasts[last]),
            last_twin=twin[last],
            previous_begins=pa.array(begins[before], mask=before < 0),
            previous_ends=pa.array(ends[before], mask=before < 0),
            previous_twin=pa.array(twin[before], mask=before < 0),
        )

    def _serve(self, fronts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cab that each pickup takes, or -1, and the queues' front cabs afterwards."""
        fronts, taken = fronts.tolist(), []
        turns = zip(
            self._stands.tolist(), self._expired.tolist(), self._arrived.tolist()
        )
        for stand, expired, arrived in turns:
            cab = max(fronts[stand], expired)
            taken.append(cab if cab < arrived else -1)
            fronts[stand] = cab + (cab < arrived)
        return np.array(taken, np.int64), np.array(fronts, np.int64)

    def _columns(self) -> list[np.ndarray]:
        return [self._trips[name].to_numpy() for name in TRIP_ORDER]

    def _table(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        rows = len(next(iter(columns.values())))
        keys = {
            name: pa.repeat(self._trips[name][0], rows)
            for name in ("stretch", "taxi_type")
        }
        return pa.table(keys | columns)
