"""Matching of purchases and sales against a loop over single units."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

from ledgerlake.plans.gains import matched_trades

CENT = Decimal("0.0001")


def test_matches_equal_a_loop_over_units(spark):
    r = random.Random(8)
    rows = []
    for k in range(300):
        day = dt.datetime(2024, 1, r.randint(1, 28), r.randint(0, 1))
        halves = r.randint(1, 9)
        price = Decimal(r.randint(1, 10**8)).scaleb(-6)
        rows.append((f"T{k:03}", f"A{r.randint(1, 4)}", r.choice(["S1", "S2", "S3"]), day, r.choice(["BUY", "SELL"]), Decimal(halves) / 2, price, r.choice(["USD", "USD", "EUR"])))
    rows += [(None, "A9", "S1", day, "SELL", Decimal(2), Decimal(3), "USD"), ("Z", "A9", "S1", day, "BUY", Decimal(5), Decimal(2), "USD"), ("Y", "A8", "S1", day, "BUY", Decimal(1), Decimal(2), None)]
    kind = "trade_id string, account_id string, security_id string, trade_date timestamp_ntz, trade_type string, quantity decimal(18,4), trade_price decimal(18,6), trade_currency string"

    want = Counter()
    holdings = defaultdict(list)
    for row in rows:
        holdings[row[1:3]].append(row)
    for holding, trades in holdings.items():
        trades.sort(key=lambda t: (t[3], t[0] is None, t[0]))
        units = {side: [t for t in trades if t[4] == side for _ in range(int(t[5] * 2))] for side in ("BUY", "SELL")}
        for (b, s), n in Counter(zip(units["BUY"], units["SELL"])).items():
            quantity, long = Decimal(n) / 2, trades.index(b) < trades.index(s)
            first, second = (b, s) if long else (s, b)
            money = lambda x: x.quantize(CENT, ROUND_HALF_UP)
            gain = money(quantity * s[6] - quantity * b[6]) if b[7] == s[7] else None
            want[(*holding, b[0], s[0], "LONG" if long else "SHORT", first[3].date(), second[3].date(), quantity, money(quantity * b[6]), money(quantity * s[6]), gain)] += 1
    got = Counter(tuple(row) for row in matched_trades(spark.createDataFrame(rows, kind)).collect())
    assert got == want and {row[4] for row in got} == {"LONG", "SHORT"}
