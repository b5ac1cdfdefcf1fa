"""Reference SQL (DuckDB dialect) for the jobs of ``device_jobs``: headset captures, raw files,
status reports and hand frames."""

from __future__ import annotations

from neurolap.plans.bus_sql import _int, _is_object, _str, _valid_doc

# Records of every capture: split on carriage return, numbered from 1, stripped of white space.
_RECORDS = f"""
split_bodies AS (
    SELECT capture_id, rig_id, player, string_split(body, chr(13)) AS parts FROM headset_captures
),
raw_records AS (
    SELECT capture_id, rig_id, player, CAST(i AS INTEGER) AS position, parts[i] AS raw, i = len(parts) AS is_last
    FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM split_bodies)
),
stripped AS (
    SELECT *, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS record FROM raw_records
),
documents AS (
    SELECT *, {_valid_doc('record')} AS doc FROM stripped
),
records AS (
    SELECT *, {_is_object()} AS parse_ok,
           {_is_object()} AND json_type(doc, '$.eSense') IS NOT NULL AS has_esense,
           coalesce({_is_object()} AND {_int('eSense.attention')} IS NOT NULL
                    AND {_int('eSense.meditation')} IS NOT NULL AND json_type(doc, '$.eegPower') = 'OBJECT', false)
               AS accepted
    FROM documents
)"""

_BANDS = ("delta", "theta", "lowAlpha", "highAlpha", "lowBeta", "highBeta", "lowGamma", "highGamma")

_SAMPLES = f"""
samples AS (
    SELECT capture_id, position, rig_id, player,
           CAST({_int('eSense.attention')} AS INTEGER) AS attention,
           CAST({_int('eSense.meditation')} AS INTEGER) AS meditation,
           CAST({_int('poorSignalLevel')} AS INTEGER) AS poor_signal_level,
           CASE WHEN {_int('poorSignalLevel')} IS NULL THEN 'unknown'
                WHEN {_int('poorSignalLevel')} >= 200 THEN 'no-signal'
                WHEN {_int('poorSignalLevel')} <= 0 THEN 'ok' ELSE 'poor' END AS status,
           {", ".join(f"{_int('eegPower.' + b)} AS {b}" for b in _BANDS)}
    FROM records WHERE accepted
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


INGEST_HEADSET_CAPTURES = _with(_RECORDS, _SAMPLES) + "SELECT * FROM samples"

STREAM_HEADSET_PACKETS = INGEST_HEADSET_CAPTURES

SMOOTH_ATTENTION = _with(_RECORDS, _SAMPLES) + """
SELECT capture_id, position, attention,
       avg(attention) OVER (PARTITION BY capture_id ORDER BY position ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
           AS smoothed_attention
FROM samples"""

BLINK_EVENTS = _with(_RECORDS) + f"""
SELECT capture_id, position, rig_id, player, CAST({_int('blinkStrength')} AS INTEGER) AS blink
FROM records WHERE parse_ok AND {_int('blinkStrength')} IS NOT NULL"""

CAPTURE_PARSE_REPORT = _with(_RECORDS) + """
SELECT capture_id,
       count(*) FILTER (WHERE record = '' AND NOT (is_last AND raw = '' AND position > 1)) AS blank,
       count(*) FILTER (WHERE record <> '' AND NOT parse_ok) AS malformed,
       count(*) FILTER (WHERE accepted) AS accepted,
       count(*) FILTER (WHERE has_esense AND NOT accepted) AS rejected,
       count(*) FILTER (WHERE parse_ok AND NOT has_esense AND NOT accepted) AS other
FROM records GROUP BY capture_id"""

PARSE_RAW_FILES = f"""
WITH lines AS (
    SELECT path, line_no, line, {_valid_doc('line')} AS doc,
           string_split(path, '/') AS parts FROM raw_lines
),
checked AS (
    SELECT *, parts[len(parts) - 1] AS session_id,
           CASE WHEN regexp_matches(parts[len(parts)], '^player_[0-9]+_eeg\\.jsonl$') THEN 'eeg'
                WHEN parts[len(parts)] = 'game_events.jsonl' THEN 'events' END AS kind,
           {_is_object()} AS ok
    FROM lines
),
bad_files AS (
    SELECT DISTINCT path FROM checked WHERE NOT ok
)
SELECT path, line_no, session_id, kind,
       CAST({_int('player')} AS INTEGER) AS player, CAST({_int('attention')} AS INTEGER) AS attention,
       CAST({_int('meditation')} AS INTEGER) AS meditation,
       CAST({_int('poorSignalLevel')} AS INTEGER) AS poor_signal_level,
       CASE WHEN kind = 'eeg' THEN {_int('timeStamp')} WHEN kind = 'events' THEN {_int('timestamp')} END AS time_ms,
       {_str('eventType')} AS event_type,
       CASE WHEN json_type(doc, '$.raceTimeSeconds') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
            THEN TRY_CAST(json_extract_string(doc, '$.raceTimeSeconds') AS DOUBLE) END AS race_time_seconds
FROM checked WHERE path NOT IN (SELECT path FROM bad_files)"""

DEVICE_HEALTH_ALERTS = """
SELECT device_id, ts_ms,
       CASE WHEN connected = false THEN 'disconnected' WHEN signalQuality < 2 THEN 'weak_signal' END AS alert,
       batteryLevel AS battery_level
FROM device_status
WHERE connected = false OR signalQuality < 2"""

STREAM_DEVICE_ALERTS = DEVICE_HEALTH_ALERTS

DEVICE_BATTERY_DAILY = """
SELECT device_id, CAST(epoch_ms(ts_ms) AS DATE) AS day, count(*) AS reports, min(batteryLevel) AS min_battery,
       avg(batteryLevel) AS mean_battery,
       count(*) FILTER (WHERE connected) / nullif(count(connected), 0) AS connected_share
FROM device_status GROUP BY ALL"""

DEVICE_DISCONNECT_EPISODES = """
WITH reports AS (
    SELECT DISTINCT * FROM device_status
),
ordered AS (
    SELECT *,
           sum(CASE WHEN connected = false THEN 0 ELSE 1 END) OVER (
               PARTITION BY device_id
               ORDER BY ts_ms, CASE WHEN connected IS NULL THEN 0 WHEN connected THEN 1 ELSE 2 END
               ROWS UNBOUNDED PRECEDING) AS episode
    FROM reports
)
SELECT device_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS reports
FROM ordered WHERE connected = false GROUP BY device_id, episode"""

_FRAMES = """
frames AS (
    SELECT DISTINCT ON (rig_id, player, seq) rig_id, player, seq, ts_ms, landmarks FROM hand_frames
),
closed_frames AS (
    SELECT *,
           coalesce(len(landmarks) >= 21 AND landmarks[9].y > landmarks[7].y AND landmarks[13].y > landmarks[11].y
                    AND landmarks[17].y > landmarks[15].y AND landmarks[21].y > landmarks[19].y, false) AS closed
    FROM frames
),
held_frames AS (
    SELECT *,
           count(*) OVER last5 = 5 AND sum(CASE WHEN closed THEN 1 ELSE 0 END) OVER last5 = 5 AS held
    FROM closed_frames
    WINDOW last5 AS (PARTITION BY rig_id, player ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
gestures AS (
    SELECT rig_id, player, seq, ts_ms
    FROM (SELECT *, lag(held, 1, false) OVER (PARTITION BY rig_id, player ORDER BY seq) AS was_held FROM held_frames)
    WHERE held AND NOT was_held
)"""

STREAM_GESTURE_EVENTS = "WITH" + _FRAMES + "\nSELECT * FROM gestures"

GESTURE_SUMMARY_BY_STREAM = "WITH" + _FRAMES + """
SELECT f.rig_id, f.player, count(*) AS frames, count(*) FILTER (WHERE landmarks IS NULL) AS no_hand,
       count(*) FILTER (WHERE closed) AS closed,
       coalesce(max(g.n), 0) AS gestures
FROM closed_frames f
LEFT JOIN (SELECT rig_id, player, count(*) AS n FROM gestures GROUP BY ALL) g USING (rig_id, player)
GROUP BY f.rig_id, f.player"""
