"""The performance fact worked out row by row in plain Python, to test the Spark plans with.

Everything follows the definition literally: a fact row counts once for each
known-domain row of its domain and once for each name of its device.
"""

from __future__ import annotations

from collections import defaultdict

from adgrain import columns as C
from adgrain.operators.metrics import ACTIVITY_MONEY, RATIOS
from adgrain.sources.tables import Tables


def _total(values):
    given = [v for v in values if v is not None]
    return sum(given) if given else None


def _divide(top, bottom, factor=1):
    return None if top is None or not bottom else float(top) / float(bottom) * factor


class FactModel:
    def __init__(self, tables: Tables, first=None, last=None, semi: bool = False, null_safe: bool = False):
        self.known = defaultdict(set)
        for r in tables.domain_app_dim.collect():
            if r.domain_name is not None:
                self.known[r.domain_name].add((r.id, r.APP_NAME, r.SourceTable))
        self.names = defaultdict(set)
        for r in tables.device_type_dim.collect():
            self.names[r.id].add(r.type_name)
        self.names.pop(None, None)
        self.days, self.semi, self.null_safe = (first, last), semi, null_safe
        self.bid = self.rollup(tables.bid_daily.collect(), C.BID_KEYS, C.BID_MEASURES)
        self.cpr = self.rollup(tables.cpr_daily.collect(), C.CPR_KEYS, C.CPR_MEASURES)

    def rollup(self, rows, keys, measures) -> list[dict]:
        groups = defaultdict(list)
        for row in rows:
            copies = len(self.known.get(row[C.FACT_DOMAIN], ()))
            day = row[C.DAY]
            if self.days[0] and (day is None or not self.days[0] <= day <= self.days[1]):
                continue
            for name in self.names.get(row[C.DEVICE], {None}):
                key = tuple(name if k == C.DEVICE else row[k] for k in keys)
                groups[key] += [row] * (min(copies, 1) if self.semi else copies)
        return [
            dict(zip(keys, key, strict=True)) | {out: _total(r[src] for r in rows) for src, out in measures}
            for key, rows in groups.items()
            if rows
        ]

    def rated(self, row: dict, names=RATIOS) -> dict:
        return row | {n: _divide(row[RATIOS[n][0]], row[RATIOS[n][1]], 100 if RATIOS[n][2] else 1) for n in names}

    def pairs(self) -> list[dict]:
        """Each bid group with its CPR groups, or alone."""
        partners = defaultdict(list)
        for group in self.cpr:
            partners[tuple(group[k] for k in C.BID_KEYS)].append(group)
        nothing = dict.fromkeys([*C.SLICE_KEYS, *C.CPR_SUMS])
        found = []
        for group in self.bid:
            key = tuple(group[k] for k in C.BID_KEYS)
            matches = partners.get(key, []) if self.null_safe or None not in key else []
            found += [match | group for match in matches] or [nothing | group]
        return found

    def fact(self) -> list[dict]:
        """The distinct fact rows with their copies and whether they are active, for rows with a day."""
        rows = []
        for pair in self.pairs():
            if pair[C.DAY] is None:
                continue
            pair = self.rated(pair) | {"CPRClicks": pair["Clicks"]}
            pair["active"] = any(pair[c] for c in [*RATIOS, *ACTIVITY_MONEY])
            if pair["PublisherAccountID"] is not None:
                pair["PublisherAccountID"] = str(pair["PublisherAccountID"])
            feeds = defaultdict(int)
            for domain_id, app, _ in self.known[pair[C.FACT_DOMAIN]]:
                feeds[domain_id, app] += 1
            for (domain_id, app), copies in feeds.items():
                named = {"domain_id": None if domain_id is None else str(domain_id), "app_name": app}
                rows.append(pair | named | {"copies": copies})
        return rows
