"""Plain-Python statements of the feed rules, applied row by row.

They serve as independent checks of the Spark jobs on small inputs: each
rule is written the direct way, one row after another, with no attempt at
speed.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
TIME = re.compile(r"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?", re.ASCII)
ZONE_MINUTES = 330


def clean_customer(row: dict) -> dict | None:
    r = {k: (None if row[k] in TOKENS else row[k]) for k in
         ("customer_id", "customer_name", "mobile_number", "region")}
    if r["customer_id"] is None or r["mobile_number"] is None:
        return None
    for k in ("customer_name", "region"):
        if r[k] is None:
            r[k] = "Unknown"
    out = {k: v.strip() for k, v in r.items()}
    out.update(file_name=row["file_name"], line_no=row["line_no"], load_date=row["load_date"])
    return out


def parse_time(text: str):
    m = TIME.fullmatch(text)
    if not m:
        return None
    frac = (m.group(3) or "")[1:7]
    try:
        wall = dt.datetime.fromisoformat(f"{m.group(1)} {m.group(2)}")
    except ValueError:
        return None
    if frac:
        wall = wall.replace(microsecond=int(frac.ljust(6, "0")))
    suffix = m.group(4)
    if not suffix:
        return wall
    if suffix == "Z":
        offset = 0
    else:
        hh, mm = int(suffix[1:3]), int(suffix[4:6])
        if hh > 23 or mm > 59:
            return None
        offset = (hh * 60 + mm) * (-1 if suffix[0] == "-" else 1)
    return wall + dt.timedelta(minutes=ZONE_MINUTES - offset)


def type_line(row: dict) -> dict | None:
    s = {k: (row[k].strip() if row[k] is not None else None) for k in
         ("order_id", "mobile_number", "order_date_time", "sku_id", "sku_count", "total_amount")}
    if any(s[k] in (None, "") for k in s):
        return None
    t = parse_time(s["order_date_time"])
    if t is None:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+", s["sku_count"]):
        return None
    count = int(s["sku_count"])
    if not -2**31 <= count < 2**31:
        return None
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s["total_amount"]):
        return None
    try:
        amount = Decimal(s["total_amount"]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(amount) >= Decimal(10) ** 16:
        return None
    return dict(order_id=s["order_id"], mobile_number=s["mobile_number"], order_date_time=t,
                sku_id=s["sku_id"], sku_count=count, total_amount=amount,
                file_name=row["file_name"], line_no=row["line_no"], load_date=row["load_date"])


def upsert_customer_rows(state: dict, rows) -> None:
    """Apply cleaned rows in order to ``state`` (id -> [phone, name, region])."""
    owner = {}
    for cid, (phone, _, _) in sorted(state.items()):
        owner.setdefault(phone, cid)
    for r in rows:
        cid, phone = r["customer_id"], r["mobile_number"]
        if cid in state:
            state[cid][1:] = [r["customer_name"], r["region"]]
        elif phone in owner:
            state[owner[phone]][1:] = [r["customer_name"], r["region"]]
        else:
            state[cid] = [phone, r["customer_name"], r["region"]]
            owner[phone] = cid


def daily_loads(customers, orders, items, customer_feed, order_lines):
    """Apply every load date in ascending order, one row at a time.

    ``customers``: list of dicts; ``orders``: dict order_id -> [phone, time,
    amount]; ``items``: list of (order_id, sku_id, sku_count). Returns the
    final state and the log as a list of dicts."""
    state = {c["customer_id"]: [c["mobile_number"], c["customer_name"], c["region"]] for c in customers}
    orders = {k: list(v) for k, v in orders.items()}
    items = list(items)
    days = sorted({r["load_date"] for r in customer_feed} | {r["load_date"] for r in order_lines})
    log = []
    for day in days:
        feed = sorted((r for r in customer_feed if r["load_date"] == day),
                      key=lambda r: (r["file_name"], r["line_no"]))
        cleaned = [c for c in (clean_customer(r) for r in feed) if c is not None]
        seen = set()
        unique_rows = []
        for c in cleaned:
            if (c["file_name"], c["line_no"]) not in seen:
                seen.add((c["file_name"], c["line_no"]))
                unique_rows.append(c)
        upsert_customer_rows(state, unique_rows)
        phones = {v[0] for v in state.values()}
        raw = [r for r in order_lines if r["load_date"] == day]
        typed = [t for t in (type_line(r) for r in raw) if t is not None]
        typed.sort(key=lambda t: (t["file_name"], t["line_no"]))
        headers = {}
        for t in typed:
            headers.setdefault((t["file_name"], t["order_id"]), t)
        ok = all(h["mobile_number"] in phones for h in headers.values())
        if ok:
            files_of = {}
            for (f, o), h in sorted(headers.items()):
                files_of.setdefault(o, []).append((f, h))
            for o, fh in files_of.items():
                first, last = fh[0][1], fh[-1][1]
                phone = orders[o][0] if o in orders else first["mobile_number"]
                orders[o] = [phone, last["order_date_time"], last["total_amount"]]
            items = [i for i in items if i[0] not in files_of]
            for o, fh in files_of.items():
                latest = fh[-1][0]
                items += [(t["order_id"], t["sku_id"], t["sku_count"]) for t in typed
                          if t["order_id"] == o and t["file_name"] == latest]
        n_orders = len({t["order_id"] for t in typed})
        log.append(dict(load_date=day, status="loaded" if ok else "orders_refused",
                        customers=len(cleaned), orders=n_orders, order_items=len(typed),
                        total_records=len(cleaned) + n_orders + len(typed),
                        rejected_lines=len(raw) - len(typed)))
    return state, orders, items, log
