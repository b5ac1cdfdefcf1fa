"""Sequential brute-force versions of the distributed operators, used to check them."""

import json


def parse(payload):
    try:
        value = json.loads(payload)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def gate(rows):
    """rows: iterable of (rig_id, seq, recv_ms, channel, payload) -> kept rows and openings."""
    distinct = {}
    for r in rows:
        distinct.setdefault((r[0], r[1]), r)
    kept, openings = [], []
    current_rig, open_race, opening = None, None, None
    for key in sorted(distinct):
        rig, seq, recv_ms, channel, payload = distinct[key]
        if rig != current_rig:
            current_rig, open_race, opening = rig, None, None
        msg = parse(payload)
        if msg is None:
            continue
        sid = msg.get("sessionId")
        sid = sid if isinstance(sid, str) else None
        if channel == "gameEvent":
            if msg.get("eventType") == "raceStarted":
                if sid:
                    open_race = sid
                    opening = {"rig_id": rig, "opened_seq": seq, "session_id": sid, "close_seq": None}
                    openings.append(opening)
                    kept.append((rig, seq, sid, "event", _int_or_none(msg.get("player")), payload))
            elif sid is not None and sid == open_race:
                kept.append((rig, seq, sid, "event", _int_or_none(msg.get("player")), payload))
        elif channel == "eSense":
            player = _int_or_none(msg.get("player"))
            if open_race is not None and player:
                kept.append((rig, seq, open_race, "sample", player, payload))
        elif channel == "hasFinished":
            if open_race is not None and sid == open_race:
                opening["close_seq"] = seq
                open_race = None
    return kept, openings
