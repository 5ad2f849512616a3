"""Plain-Python statements of the delivered-line rules, used as test oracles.

Each line is decoded and parsed with the standard library, one at a time;
only suitable for the small test tables.
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone

REQUIRED = ["_id", "user_day_code", "idunplug_station", "idplug_station", "travel_time", "ageRange", "user_type"]
INTEGERS = ["idunplug_station", "idplug_station", "travel_time", "ageRange", "user_type"]


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _bike_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if _is_int(v):
        return str(v)
    return json.dumps(v, sort_keys=True, separators=(",", ":"))


def _instant(v):
    if not isinstance(v, str):
        return None
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})([+-]\d{2}):?(\d{2})|(.*)", v)
    if not m or m.group(9) is not None:
        return None
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    sign = 1 if m.group(7)[0] == "+" else -1
    offset = sign * (abs(int(m.group(7))) * 60 + int(m.group(8)))
    local = datetime(y, mo, d, h, mi, s, tzinfo=timezone.utc)
    return (local.timestamp() - offset * 60)


def parse_line(file_name: str, raw: bytes, latin1: bool) -> dict:
    """Validity, reason and typed fields of one delivered line."""
    text = raw.decode("latin-1") if latin1 else raw.decode("utf-8", errors="replace")
    out = {"text": text, "period": int(file_name[:6]), "valid": False, "reason": None}
    if re.fullmatch(r"[ \t\n\x0b\f\r]*", text):
        out["reason"] = "blank"
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        out["reason"] = "not_json"
        return out
    if any(k not in obj for k in REQUIRED):
        out["reason"] = "missing_key"
        return out
    ok = (obj["user_day_code"] is None or isinstance(obj["user_day_code"], str)) and all(
        obj[k] is None or _is_int(obj[k]) for k in INTEGERS
    )
    if not ok:
        out["reason"] = "bad_type"
        return out
    out.update(
        valid=True,
        user_day_code=obj["user_day_code"],
        bike_id=_bike_text(obj["_id"]),
        origin_station=obj["idunplug_station"],
        dest_station=obj["idplug_station"],
        travel_time=obj["travel_time"],
        age_range=obj["ageRange"],
        user_type=obj["user_type"],
        origin_dock=obj.get("idunplug_base") if _is_int(obj.get("idunplug_base")) else None,
        dest_dock=obj.get("idplug_base") if _is_int(obj.get("idplug_base")) else None,
        zip_code=obj.get("zip_code") if isinstance(obj.get("zip_code"), str) else None,
        unplug_epoch=_instant(obj.get("unplug_hourTime")),
        keys=sorted(set(obj)),
    )
    return out
