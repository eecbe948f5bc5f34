"""The models worked out in plain Python from the same Parquet tables, one loop at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import defaultdict
from statistics import mean

import pyarrow.parquet as pq

AS_OF = dt.date(2026, 9, 15)


def half_away(x, places):
    if x is None:
        return None
    scaled = abs(x) * 10**places
    whole = math.floor(scaled)
    return math.copysign((whole + (scaled - whole >= 0.5)) / 10**places, x) + 0.0


def usable(x):
    return x is not None and not math.isnan(x) and x > 0


def number(x):
    return None if x is None or math.isnan(x) else x


class Plain:
    """Rows of one folder; every method returns a list of tuples or a dict of them."""

    def __init__(self, folder: str):
        self.folder = folder
        self._tables: dict[str, list[dict]] = {}

    def table(self, name):
        if name not in self._tables:
            self._tables[name] = pq.read_table(os.path.join(self.folder, f"{name}.parquet")).to_pylist()
        return self._tables[name]

    def tickers(self):
        return {r["ticker"] for r in self.table("securities")}

    def prices(self):
        out = []
        for r in self.table("price_feed"):
            if usable(r["close"]):
                day = r["bar_time"].astimezone(dt.timezone.utc).date()
                out.append((r["ticker"], day, number(r["open"]), number(r["high"]), number(r["low"]), r["close"], r["volume"]))
        return out

    def dividends(self):
        rows = self.table("dividend_feed")
        return [(r["ticker"], r["Date"].astimezone(dt.timezone.utc).date(), r["Dividends"]) for r in rows if usable(r["Dividends"])]

    def fundamentals(self):
        """Snapshot rows with the universe row of their ticker."""
        known = {r["ticker"]: r for r in self.table("securities")}
        return [(r, known[r["ticker"]]) for r in self.table("fundamentals") if r["ticker"] in known]

    def totals(self):
        sums, counts = defaultdict(float), defaultdict(int)
        for ticker, day, amount in self.dividends():
            sums[ticker, day.year] += amount
            counts[ticker, day.year] += 1
        return {k: (sums[k], counts[k]) for k in sums}

    def annual(self):
        out, before = [], {}
        totals = self.totals()
        for ticker, year in sorted(totals):
            total, count = totals[ticker, year]
            prior = before.get(ticker)
            out.append((ticker, year, total, count, prior, None if prior is None else half_away((total / prior - 1) * 100, 2)))
            before[ticker] = total
        return out

    def cagr(self):
        totals = {k: v[0] for k, v in self.totals().items()}
        out = []
        for ticker in sorted({t for t, _ in totals}):
            now, five, ten = (totals.get((ticker, AS_OF.year - 1 - n)) for n in (0, 5, 10))
            rates = [half_away((now / base) ** (1 / n) - 1, 6) if now and base else None for base, n in ((five, 5), (ten, 10))]
            out.append((ticker, now, five, ten, *rates))
        return out

    def year_ends(self):
        best = {}
        for ticker, day, _, _, _, close, _ in self.prices():
            key = (ticker, day.year)
            best[key] = max(best.get(key, (day, close)), (day, close))
        return best

    def yields(self):
        ends, out, seen = self.year_ends(), [], defaultdict(list)
        for ticker, year, total, *_ in self.annual():
            if (ticker, year) in ends:
                price = ends[ticker, year][1]
                seen[ticker].append(half_away(total / price, 6))
                out.append((ticker, year, total, price, seen[ticker][-1], half_away(mean(seen[ticker][-5:]), 6)))
        return out

    def payload(self, text):
        try:
            found = json.loads(text)
        except ValueError:
            return {}
        return found if isinstance(found, dict) else {}


def alike(got, want, digits=1e-6):
    """Whether both hold the same rows in any order; numbers may differ by a rounding step at a midpoint."""
    def key(row):
        return tuple((v is None, str(v) if not isinstance(v, float) else "") for v in row) + tuple(v for v in row if isinstance(v, float))

    got, want = sorted(map(tuple, got), key=key), sorted(map(tuple, want), key=key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w, strict=True):
            close = a == b or (isinstance(a, float) and isinstance(b, (int, float)) and (math.isclose(a, b, rel_tol=1e-9, abs_tol=1.01 * digits) or (math.isnan(a) and math.isnan(b))))
            assert close, f"\ngot:  {g}\nwant: {w}"
    return len(got)
