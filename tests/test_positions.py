"""Holdings valuation against a plain-Python computation over the same silver rows."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

from ledgerlake.plans.reports import holdings_valuation
from ledgerlake.plans.silver import silver_table


def _q(x, places):
    return None if x is None else x.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


def test_holdings_match_brute_force(spark, data_root):
    landing = f"{data_root}/sf0.01"
    trades = silver_table(spark, landing, "trades").collect()
    prices = silver_table(spark, landing, "market_prices").collect()
    latest = {}
    for p in prices:
        cur = latest.get(p["security_id"])
        if cur is None or p["price_date"] > cur["price_date"]:
            latest[p["security_id"]] = p
    with localcontext() as ctx:
        ctx.prec = 60
        tot = defaultdict(lambda: dict(buy=Decimal(0), sell=Decimal(0), net=Decimal(0), gross=Decimal(0), buys=0))
        for t in trades:
            g = _q(t["quantity"] * t["trade_price"], 4)
            d = tot[(t["account_id"], t["security_id"])]
            if t["trade_type"] == "BUY":
                d["buy"] += t["quantity"]; d["net"] += t["quantity"]; d["gross"] += g; d["buys"] += 1
            else:
                d["sell"] += t["quantity"]; d["net"] -= t["quantity"]
        expect = {}
        acct_total = defaultdict(Decimal)
        for (a, s), d in tot.items():
            avg = d["gross"] / d["buy"] if d["buys"] else None
            cost = d["net"] * d["gross"] / d["buy"] if d["buys"] else None
            p = latest.get(s)
            price = p["adjusted_close_price"] if p else Decimal(0)
            fx = p["fx_rate_to_base"] if p else Decimal(1)
            value = d["net"] * price * fx
            acct_total[a] += value
            expect[(a, s)] = (d, avg, cost, price, value, p)
        got = {(r["account_id"], r["security_id"]): r for r in holdings_valuation(spark, landing).collect()}
        assert set(got) == set(expect)
        for key, (d, avg, cost, price, value, p) in expect.items():
            r = got[key]
            assert r["net_quantity"] == d["net"]
            assert r["average_buy_price"] == _q(avg, 6)
            assert r["cost_basis_amount"] == _q(cost, 4), (r, cost)
            assert r["market_price"] == price
            assert r["market_value"] == _q(value, 4), (r, value)
            gain = value - cost if cost is not None else None
            assert r["unrealized_gain_loss"] == _q(gain, 4), (r, value, cost)
            pct = _q(100 * gain / cost, 4) if cost not in (None, Decimal(0)) else None
            if pct is not None and abs(pct) >= Decimal(10**6):
                pct = None
            assert r["unrealized_gain_loss_pct"] == pct, key
            total = acct_total[key[0]]
            w = _q(100 * value / total, 4) if total != 0 else None
            if w is not None and abs(w) >= Decimal(10**6):
                w = None
            assert r["portfolio_weight_pct"] == w, key
            assert r["base_currency"] == (p["price_currency"] if p else None)
