"""Plain-Python versions of the payload jobs, row by row with the json module.

They are slow and simple on purpose: the tests compare the Spark jobs with them.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parsed(body):
    """(value, valid) for a JSON body."""
    try:
        return json.loads(body), True
    except (TypeError, ValueError):
        return None, False


def wall_clock(text):
    if text is None:
        return None
    t = text[:19]
    try:
        return dt.datetime.fromisoformat(t) if len(t) >= 10 else None
    except ValueError:
        return None


def half_up(text):
    if text is None:
        return None
    try:
        return int(Decimal(text.strip()).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except (InvalidOperation, ValueError):
        return None


def first(xs):
    return xs[0] if isinstance(xs, list) and xs else None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def page_walk(data_dir: str, page_size: int = 100) -> list[dict]:
    pages = load(data_dir, "flight_pages")
    keys: dict = {}
    for a in pages:
        body, valid = parsed(a["body"])
        usable = a["status"] == 200 and valid and isinstance(body, dict) and isinstance(body.get("data"), list)
        keys.setdefault((a["run_ts"], a["offset"]), []).append((usable, a, body))
    chosen = {}
    for k, attempts in keys.items():
        ok = [x for x in attempts if x[0]]
        if ok:
            best = max(ok, key=lambda x: (x[1]["fetched_at"], x[1]["response_id"]))
            chosen[k] = best
        else:
            chosen[k] = None
    ends: dict = {}
    for (run, off), c in chosen.items():
        if c is not None and len(c[2]["data"]) < page_size:
            ends[run] = min(ends.get(run, off), off)
    out = []
    for (run, off), c in chosen.items():
        end = ends.get(run)
        if end is not None and off > end:
            continue
        out.append({
            "run_ts": run, "offset": off,
            "response_id": c[1]["response_id"] if c else None,
            "n_flights": len(c[2]["data"]) if c else None,
            "state": "ok" if c else "failed",
            "is_end": end == off,
            "data": c[2]["data"] if c else None,
        })
    return out


def flatten_flights(data_dir: str) -> list[dict]:
    out = []
    for p in page_walk(data_dir):
        if p["state"] != "ok":
            continue
        for pos, e in enumerate(p["data"]):
            if not isinstance(e, dict):
                continue
            iata = get(e, "flight", "iata")
            dep = get(e, "departure", "scheduled")
            if iata is None or dep is None:
                continue
            out.append({
                "run_ts": p["run_ts"], "offset": p["offset"], "pos": pos, "flight_iata": iata,
                "departure_sched_time": wall_clock(dep), "arrival_city": get(e, "arrival", "iata"),
                "arrival_airport": get(e, "arrival", "airport"), "departure_airport": get(e, "departure", "airport"),
                "arrival_sched_time": wall_clock(get(e, "arrival", "scheduled")), "created_date": dep[:10],
            })
    return out


def flatten_offers(data_dir: str) -> list[dict]:
    keys: dict = {}
    for r in load(data_dir, "offer_responses"):
        body, valid = parsed(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        if r["status"] == 200 and valid and isinstance(data, list) and data:
            k = (r["run_ts"], r["destination"], r["departure_date"])
            if k not in keys or (r["fetched_at"], r["response_id"]) > (keys[k][0]["fetched_at"], keys[k][0]["response_id"]):
                keys[k] = (r, data)
    out = []
    for (run, dest, day), (_, data) in keys.items():
        for pos, o in enumerate(data):
            seg = first(get(first(get(o, "itineraries")), "segments"))
            tp = first(get(o, "travelerPricings"))
            carrier, number = get(seg, "carrierCode"), get(seg, "number")
            out.append({
                "run_ts": run, "destination": dest, "departure_date": day, "pos": pos,
                "flight_iata": None if carrier is None or number is None else f"{carrier}{number}",
                "departure_sched_time": wall_clock(get(seg, "departure", "at")),
                "price": half_up(get(tp, "price", "total")),
                "cabin": get(first(get(tp, "fareDetailsBySegment")), "cabin"),
            })
    return out


_TOKEN = re.compile(r"\S+")


def rate_snapshot_scan(data_dir: str) -> list[dict]:
    out = []
    for r in load(data_dir, "rate_responses"):
        body, valid = parsed(r["body"])
        if r["status"] != 200 or not valid or not isinstance(body, list):
            continue
        for pos, q in enumerate(body):
            name = q.get("cur_nm")
            tokens = _TOKEN.findall(name) if name is not None else []
            raw = q.get("deal_bas_r")
            try:
                rate = float(raw.replace(",", "")) if raw not in (None, "") else None
            except ValueError:
                rate = None
            out.append({
                "response_id": r["response_id"], "pos": pos, "run_ts": r["run_ts"], "fetched_at": r["fetched_at"],
                "cur_nm": name, "country": tokens[0] if tokens else None,
                "unit": tokens[1] if len(tokens) > 1 else None, "rate": rate,
            })
    return out


def flatten_forecast(data_dir: str) -> list[dict]:
    out = []
    for r in load(data_dir, "forecast_responses"):
        body, valid = parsed(r["body"])
        daily = body.get("daily") if isinstance(body, dict) else None
        if r["status"] != 200 or not valid or not isinstance(daily, list):
            continue
        for pos, d in enumerate(daily):
            weather = d.get("weather")
            epoch = d.get("dt")
            out.append({
                "response_id": r["response_id"], "pos": pos, "country": r["country"], "city": r["city"],
                "run_ts": r["run_ts"], "fetched_at": r["fetched_at"],
                "weather_date": None if epoch is None else (dt.date(1970, 1, 1) + dt.timedelta(days=epoch // 86400)),
                "weather_condition": get(weather[0], "main") if isinstance(weather, list) and weather else "",
                "max_temp": get(d, "temp", "max"), "min_temp": get(d, "temp", "min"),
                "rain_amount": d.get("rain") if d.get("rain") is not None else 0.0,
            })
    return out


def triage(data_dir: str) -> list[dict]:
    paths = {"flight_pages": "data", "offer_responses": "data", "forecast_responses": "daily",
             "rate_responses": None, "catalog_pages": "data"}
    out = []
    for name, field in paths.items():
        for r in load(data_dir, name):
            body, valid = parsed(r["body"])
            if r["status"] != 200 or not valid:
                state, n = "failed", None
            else:
                arr = body if field is None else (body.get(field) if isinstance(body, dict) else None)
                if isinstance(arr, list) and arr:
                    state, n = "ok", len(arr)
                else:
                    state, n = "empty", None
            out.append({"source": name, "response_id": r["response_id"], "status": r["status"], "state": state,
                        "n_items": n})
    return out


def flatten_catalog(data_dir: str) -> list[dict]:
    chosen: dict = {}
    for r in load(data_dir, "catalog_pages"):
        body, valid = parsed(r["body"])
        data = body.get("data") if isinstance(body, dict) else None
        if r["status"] != 200 or not valid or not isinstance(data, list):
            continue
        k = (r["kind"], r["offset"])
        if k not in chosen or (r["fetched_at"], r["response_id"]) > (chosen[k][0]["fetched_at"], chosen[k][0]["response_id"]):
            chosen[k] = (r, body)
    out = []
    for (kind, off), (_, body) in chosen.items():
        total = get(body, "pagination", "total")
        if total is not None and off >= total:
            continue
        for pos, e in enumerate(body["data"]):
            def g(f, e=e):
                return e.get(f) if isinstance(e, dict) else None
            if kind == "airports":
                vals = (g("city_iata_code"), g("airport_name"), g("country_iso2"), g("country_name"), None)
            elif kind == "cities":
                vals = (g("iata_code"), g("city_name"), g("country_iso2"), None, None)
            else:
                vals = (None, None, g("country_iso2"), g("country_name"), g("currency_name"))
            out.append(dict(zip(("kind", "offset", "pos", "code", "name", "country_code", "country_name", "currency"),
                                (kind, off, pos) + vals)))
    return sorted(out, key=lambda r: (r["kind"], r["offset"], r["pos"]))


def strip(s):
    return None if s is None else s.replace("\r", "").replace("\n", "")


def city_catalog(data_dir: str) -> list[dict]:
    entries = flatten_catalog(data_dir)
    cities, countries = {}, {}
    for e in entries:
        if e["kind"] == "cities" and e["code"] is not None and e["code"] not in cities:
            cities[e["code"]] = e
        if e["kind"] == "countries" and e["country_code"] not in countries:
            countries[e["country_code"]] = {**e, "country_name": strip(e["country_name"])}
    out = []
    for code, c in cities.items():
        m = countries.get(c["country_code"])
        out.append({"city_code": code, "city_name": c["name"], "country_code": c["country_code"],
                    "country_name": m["country_name"] if m else "", "currency": m["currency"] if m else ""})
    return out


def catalog_distincts(data_dir: str) -> list[dict]:
    air = [e for e in flatten_catalog(data_dir) if e["kind"] == "airports"]
    vals = {("country_name", strip(e["country_name"])) for e in air if e["country_name"] is not None}
    vals |= {("airport_name", e["name"]) for e in air}
    vals |= {("city_iata_code", e["code"]) for e in air}
    return [{"field": f, "value": v} for f, v in vals]


def catalog_profile(data_dir: str) -> list[dict]:
    fields = {"airports": (("country_name", "country_name"), ("airport_name", "name"), ("city_iata_code", "code")),
              "cities": (("iata_code", "code"), ("city_name", "name"), ("country_iso2", "country_code")),
              "countries": (("country_iso2", "country_code"), ("country_name", "country_name"),
                            ("currency_name", "currency"))}
    entries = flatten_catalog(data_dir)
    out = []
    for kind, fs in fields.items():
        rows = [e for e in entries if e["kind"] == kind]
        for name, col in fs:
            vals = [e[col] for e in rows]
            out.append({"kind": kind, "field": name, "n_rows": len(rows), "n_null": sum(v is None for v in vals),
                        "n_distinct": len({v for v in vals if v is not None})})
    return out


ALIASES = {"사우디": ["사우디아라비아"], "위안화": ["중국"], "덴마아크": ["덴마크"], "말레이지아": ["말레이시아"],
           "유로": ["네덜란드", "스페인", "독일", "아일랜드", "포르투갈", "이탈리아", "프랑스", "오스트리아", "룩셈부르크"]}


def expand_currency_aliases(data_dir: str) -> list[dict]:
    out = []
    for q in rate_snapshot_scan(data_dir):
        targets = ALIASES.get(q["country"])
        if targets is None:
            out.append({k: q[k] for k in ("response_id", "pos", "run_ts", "fetched_at", "country", "unit", "rate")})
        else:
            for t in targets:
                out.append({"response_id": q["response_id"], "pos": q["pos"], "run_ts": q["run_ts"],
                            "fetched_at": q["fetched_at"], "country": t,
                            "unit": q["unit"] if q["unit"] is not None else q["country"], "rate": q["rate"]})
    return out


def rate_conformance(data_dir: str) -> list[dict]:
    out = []
    for r in expand_currency_aliases(data_dir):
        missing = [n for n, v in (("country", r["country"]), ("exchange_rate", r["rate"]),
                                  ("currency_unit", r["unit"])) if v is None]
        out.append({"response_id": r["response_id"], "pos": r["pos"], "exchange_date": r["run_ts"].date(),
                    "country": r["country"], "exchange_rate": r["rate"], "currency_unit": r["unit"],
                    "created_date": r["run_ts"], "fetched_at": r["fetched_at"], "ok": not missing,
                    "reason": ",".join(missing) if missing else None})
    return out


def _latest(rows, key, order):
    best = {}
    for r in rows:
        k = key(r)
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    return list(best.values())


def _desc(v):
    """Sort key putting NULL below every value (for 'greater wins' comparisons)."""
    return (v is not None, v if v is not None else 0)


def rate_ingest(data_dir: str) -> list[dict]:
    stored = [{**r, "new": False, "fetched_at": None, "pos": None} for r in load(data_dir, "exchange_rate")]
    new = [{**r, "new": True} for r in rate_conformance(data_dir) if r["ok"]]
    def order(r):
        return (_desc(r["created_date"]), r["new"], _desc(r["fetched_at"]), _desc(r["pos"]),
                _desc(r["exchange_rate"]), _desc(r["currency_unit"]))
    return _latest(stored + new, lambda r: (r["exchange_date"], r["country"]), order)


WEATHER_RULES = (("weather_date", None), ("country", 2), ("city", 32), ("weather_condition", 32),
                 ("max_temp", None), ("min_temp", None), ("rain_amount", None))


def weather_conformance(data_dir: str) -> list[dict]:
    out = []
    for r in flatten_forecast(data_dir):
        r = {**r, "weather_condition": r["weather_condition"] or ""}
        v = []
        for col, n in WEATHER_RULES:
            if r[col] is None:
                v.append(f"{col}:null")
            elif n is not None and len(r[col]) > n:
                v.append(f"{col}:length")
        out.append({**r, "ok": not v, "violations": v})
    return out


def weather_ingest(data_dir: str) -> list[dict]:
    stored = [{**r, "new": False, "fetched_at": None, "pos": None} for r in load(data_dir, "weather")]
    new = [{**r, "new": True, "created_date": r["run_ts"]} for r in weather_conformance(data_dir) if r["ok"]]
    def order(r):
        return (_desc(r["created_date"]), r["new"], _desc(r["fetched_at"]), _desc(r["pos"]),
                _desc(r["max_temp"]), _desc(r["min_temp"]), _desc(r["rain_amount"]),
                _desc(r["weather_condition"]))
    return _latest(stored + new, lambda r: (r["weather_date"], r["country"], r["city"]), order)


def _latest_status(attempts):
    return max(attempts, key=lambda a: (a["fetched_at"], a["response_id"]))["status"]


def refetch_list(data_dir: str) -> list[dict]:
    states = {(t["source"], t["response_id"]): t["state"] for t in triage(data_dir)}
    out = []
    walk = {(p["run_ts"], p["offset"]) for p in page_walk(data_dir)}
    groups: dict = {}
    for a in load(data_dir, "flight_pages"):
        body, valid = parsed(a["body"])
        usable = a["status"] == 200 and valid and isinstance(body, dict) and isinstance(body.get("data"), list)
        groups.setdefault((a["run_ts"], a["offset"]), []).append((a, usable))
    for (run, off), atts in groups.items():
        if (run, off) in walk and not any(u for _, u in atts):
            out.append({"source": "flight_pages", "request": str(off), "run_ts": run, "attempts": len(atts),
                        "last_status": _latest_status([a for a, _ in atts])})
    others = {"offer_responses": ("destination", "departure_date"), "forecast_responses": ("country", "city"),
              "rate_responses": (), "catalog_pages": ("kind", "offset")}
    for name, parts in others.items():
        groups = {}
        for a in load(data_dir, name):
            groups.setdefault((a["run_ts"],) + tuple(a[p] for p in parts), []).append(a)
        for key, atts in groups.items():
            if not any(states[(name, a["response_id"])] in ("ok", "empty") for a in atts):
                out.append({"source": name, "request": "|".join("" if v is None else str(v) for v in key[1:]),
                            "run_ts": key[0], "attempts": len(atts), "last_status": _latest_status(atts)})
    return out


def fare_request_coverage(data_dir: str) -> list[dict]:
    rows = sorted(flatten_flights(data_dir), key=lambda r: (r["run_ts"], r["offset"], r["pos"]))
    anchor = {}
    for r in rows:
        anchor.setdefault(r["run_ts"], r["created_date"])
    requested = {(r["run_ts"], r["arrival_city"], anchor[r["run_ts"]]) for r in rows
                 if r["created_date"] == anchor[r["run_ts"]] and r["arrival_city"] is not None}
    states = {t["response_id"]: t for t in triage(data_dir) if t["source"] == "offer_responses"}
    attempts: dict = {}
    for a in load(data_dir, "offer_responses"):
        attempts.setdefault((a["run_ts"], a["destination"], a["departure_date"]), []).append(a)
    out = []
    for key in requested | set(attempts):
        atts = attempts.get(key, [])
        ts = [states[a["response_id"]] for a in atts]
        if key not in requested:
            state = "unrequested"
        elif not atts:
            state = "missing"
        elif any(t["state"] == "ok" for t in ts):
            state = "ok"
        elif any(t["state"] == "empty" for t in ts):
            state = "empty"
        else:
            state = "failed"
        ok = [a for a in atts if states[a["response_id"]]["state"] == "ok"]
        n = states[max(ok, key=lambda a: (a["fetched_at"], a["response_id"]))["response_id"]]["n_items"] if ok else 0
        out.append({"run_ts": key[0], "destination": key[1], "departure_date": key[2], "state": state,
                    "n_offers": n, "attempts": len(atts)})
    return out
