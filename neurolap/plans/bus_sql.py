"""Reference SQL (DuckDB dialect) for the bus-log jobs of ``bus_jobs`` and the live statistics.

The session gate is stated the direct way: per rig in seq order, the latest accepted start
at or before each message, and the first end signal naming that race after it. The Spark
gate reaches the same rows with a blocked scan that splits a busy rig over many tasks.
"""

from __future__ import annotations


def _int(field: str, doc: str = "doc") -> str:
    """An integer JSON field, NULL when absent, null or not an integer."""
    return (
        f"CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT') "
        f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS BIGINT) END"
    )


def _num(field: str, doc: str = "doc") -> str:
    """A numeric JSON field as a double, NULL when absent, null or not a number."""
    return (
        f"CASE WHEN json_type({doc}, '$.{field}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
        f"THEN TRY_CAST(json_extract_string({doc}, '$.{field}') AS DOUBLE) END"
    )


def _str(field: str, doc: str = "doc") -> str:
    """A string JSON field, NULL when absent or null."""
    return f"json_extract_string({doc}, '$.{field}')"


def _valid_doc(text: str = "payload") -> str:
    """The text when it is valid JSON, else NULL, so JSON functions never see malformed input."""
    return f"CASE WHEN json_valid({text}) THEN {text} END"


def _is_object(doc: str = "doc") -> str:
    return f"coalesce(json_type({doc}) = 'OBJECT', false)"


_MESSAGES = f"""
messages AS (
    SELECT DISTINCT rig_id, seq, recv_ms, channel, payload FROM bus_log
),
documents AS (
    SELECT *, {_valid_doc()} AS doc FROM messages
),
parsed AS (
    SELECT *, {_is_object()} AS parse_ok FROM documents
)"""

# The gate over distinct parsable gameEvent, eSense and hasFinished messages.
_GATE = f"""
gate_input AS (
    SELECT rig_id, seq, recv_ms, channel, payload, doc,
           {_str('sessionId')} AS sid, {_str('eventType')} AS event_type,
           CAST({_int('player')} AS INTEGER) AS player, {_int('timeStamp')} AS sample_ms
    FROM parsed
    WHERE parse_ok AND channel IN ('gameEvent', 'eSense', 'hasFinished')
),
flagged AS (
    SELECT *,
           channel = 'gameEvent' AND event_type IS NOT DISTINCT FROM 'raceStarted'
               AND sid IS NOT NULL AND sid <> '' AS is_start,
           channel = 'gameEvent' AND event_type IS NOT DISTINCT FROM 'raceStarted'
               AND (sid IS NULL OR sid = '') AS is_bad_start
    FROM gate_input
),
openings AS (
    SELECT rig_id, seq AS opened_seq, sid AS race, recv_ms AS opened_recv_ms FROM flagged WHERE is_start
),
with_race AS (
    SELECT f.*, o.opened_seq, o.race
    FROM (SELECT *, max(CASE WHEN is_start THEN seq END)
                    OVER (PARTITION BY rig_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS opened_seq
          FROM flagged) f
    LEFT JOIN openings o USING (rig_id, opened_seq)
),
closes AS (
    SELECT rig_id, opened_seq, arg_min(recv_ms, seq) AS close_recv_ms, min(seq) AS close_seq
    FROM with_race
    WHERE channel = 'hasFinished' AND sid = race
    GROUP BY rig_id, opened_seq
),
gate_state AS (
    SELECT w.*, c.close_seq, c.close_recv_ms,
           CASE WHEN w.opened_seq IS NOT NULL AND (c.close_seq IS NULL OR w.seq < c.close_seq) THEN w.race END
               AS open_race
    FROM with_race w LEFT JOIN closes c USING (rig_id, opened_seq)
),
gated AS (
    SELECT *,
           coalesce((channel = 'gameEvent' AND (is_start OR (NOT is_bad_start AND sid = open_race)))
                    OR (channel = 'eSense' AND open_race IS NOT NULL AND player IS NOT NULL AND player <> 0),
                    false) AS kept
    FROM gate_state
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


DEDUPE_BUS_LOG = "SELECT DISTINCT rig_id, seq, recv_ms, channel, payload FROM bus_log"

ROUTE_BUS_CHANNELS = _with(_MESSAGES) + f"""
SELECT rig_id, seq, recv_ms, channel, parse_ok,
       CASE WHEN parse_ok THEN {_str('sessionId')} END AS session_id,
       CAST(CASE WHEN parse_ok THEN {_int('player')} END AS INTEGER) AS player,
       CASE WHEN parse_ok THEN {_str('eventType')} END AS event_type,
       CASE WHEN parse_ok AND channel IN ('eSense', 'blink', 'handGesture') THEN {_int('timeStamp')}
            WHEN parse_ok AND channel = 'gameEvent' THEN {_int('timestamp')} END AS event_ms,
       CAST(CASE WHEN parse_ok AND channel = 'eSense' THEN {_int('attention')} END AS INTEGER) AS attention,
       CAST(CASE WHEN parse_ok AND channel = 'eSense' THEN {_int('meditation')} END AS INTEGER) AS meditation,
       CAST(CASE WHEN parse_ok AND channel = 'eSense' THEN {_int('poorSignalLevel')} END AS INTEGER)
           AS poor_signal_level,
       CASE WHEN parse_ok AND channel = 'eSense' THEN {_str('status')} END AS status,
       CASE WHEN parse_ok AND channel = 'eSense' THEN {_str('source')} END AS source,
       CASE WHEN parse_ok THEN {_num('raceTimeSeconds')} END AS race_time_seconds,
       CAST(CASE WHEN parse_ok THEN {_int('blink')} END AS INTEGER) AS blink,
       CAST(CASE WHEN parse_ok AND json_type(doc, '$.users') = 'ARRAY'
                 THEN json_array_length(doc, '$.users') END AS INTEGER) AS roster_size
FROM parsed
WHERE channel IN ('eSense', 'gameEvent', 'hasFinished', 'raceStarted', 'blink', 'handGesture')"""

BUS_DATA_QUALITY = f"""
WITH copies AS (
    SELECT rig_id, seq, any_value(channel) AS channel, any_value(payload) AS payload, count(*) AS copies
    FROM bus_log GROUP BY rig_id, seq
),
documents AS (
    SELECT *, {_valid_doc()} AS doc FROM copies
),
checked AS (
    SELECT *, {_is_object()} AS ok FROM documents
)
SELECT channel, sum(copies) AS rows, count(*) AS messages, sum(copies) - count(*) AS repeated,
       count(*) FILTER (WHERE NOT ok) AS unparsable,
       count(*) FILTER (WHERE ok AND channel IN ('gameEvent', 'hasFinished')
                        AND ({_str('sessionId')} IS NULL OR {_str('sessionId')} = '')) AS missing_session,
       count(*) FILTER (WHERE ok AND channel = 'eSense'
                        AND ({_int('player')} IS NULL OR {_int('player')} = 0)) AS bad_player
FROM checked GROUP BY channel"""

COLLECT_RACE_RAW = _with(_MESSAGES, _GATE) + """
SELECT rig_id, seq, open_race AS session_id, CASE WHEN channel = 'eSense' THEN 'sample' ELSE 'event' END AS kind,
       player, payload
FROM gated WHERE kept"""

UNCLOSED_RACES = _with(_MESSAGES, _GATE) + """,
kept_counts AS (
    SELECT rig_id, opened_seq, count(*) FILTER (WHERE channel = 'eSense') AS samples,
           count(*) FILTER (WHERE channel = 'gameEvent') AS events
    FROM gated WHERE kept GROUP BY rig_id, opened_seq
)
SELECT o.rig_id, o.opened_seq, o.race AS session_id,
       CASE WHEN EXISTS (SELECT 1 FROM openings l WHERE l.rig_id = o.rig_id AND l.opened_seq > o.opened_seq)
            THEN 'replaced' ELSE 'open_at_end' END AS reason,
       coalesce(k.samples, 0) AS samples, coalesce(k.events, 0) AS events
FROM openings o
LEFT JOIN closes c USING (rig_id, opened_seq)
LEFT JOIN kept_counts k USING (rig_id, opened_seq)
WHERE c.close_seq IS NULL"""

ORPHAN_GAME_EVENTS = _with(_MESSAGES, _GATE) + """
SELECT rig_id, seq, event_type, player, sid AS event_session_id, open_race AS open_session_id
FROM gated
WHERE channel = 'gameEvent' AND event_type IS DISTINCT FROM 'raceStarted' AND NOT kept"""

LATE_SAMPLES_PER_RACE = _with(_MESSAGES, _GATE) + """,
after_close AS (
    SELECT rig_id, opened_seq,
           count(*) FILTER (WHERE sample_ms < close_recv_ms) AS late_samples, count(*) AS dropped_samples
    FROM gated
    WHERE channel = 'eSense' AND player IS NOT NULL AND player <> 0 AND close_seq IS NOT NULL AND seq > close_seq
    GROUP BY rig_id, opened_seq
)
SELECT c.rig_id, c.close_seq AS closing_seq, o.race AS session_id,
       coalesce(a.late_samples, 0) AS late_samples, coalesce(a.dropped_samples, 0) AS dropped_samples
FROM closes c JOIN openings o USING (rig_id, opened_seq)
LEFT JOIN after_close a USING (rig_id, opened_seq)"""

RIG_DAILY_USAGE = _with(_MESSAGES) + f"""
SELECT rig_id, CAST(epoch_ms(recv_ms) AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE channel = 'eSense') AS samples,
       count(DISTINCT CASE WHEN parse_ok AND channel = 'gameEvent' AND {_str('eventType')} = 'raceStarted'
                                AND {_str('sessionId')} <> '' THEN {_str('sessionId')} END) AS races_started,
       count(*) FILTER (WHERE channel = 'hasFinished') AS end_signals,
       count(*) FILTER (WHERE NOT parse_ok) AS unparsable
FROM parsed GROUP BY ALL"""

_ESENSE = _with(_MESSAGES) + f""",
esense AS (
    SELECT rig_id, seq, recv_ms, CAST({_int('player')} AS INTEGER) AS player,
           CAST({_int('attention')} AS INTEGER) AS attention,
           CAST({_int('poorSignalLevel')} AS INTEGER) AS level, {_str('status')} AS status,
           {_int('timeStamp')} AS sample_ms
    FROM parsed WHERE parse_ok AND channel = 'eSense'
)
"""

SIGNAL_QUALITY_BY_RIG = _ESENSE + """
SELECT rig_id, count(*) AS samples,
       count(*) FILTER (WHERE level <= 0) / count(*) AS ok_share,
       count(*) FILTER (WHERE level BETWEEN 1 AND 199) / count(*) AS poor_share,
       count(*) FILTER (WHERE level >= 200) / count(*) AS no_signal_share,
       count(*) FILTER (WHERE level IS NULL) / count(*) AS unknown_share,
       count(*) FILTER (WHERE CASE WHEN status IS NULL OR status = '' THEN level IS NOT NULL
                                   ELSE status <> CASE WHEN level IS NULL THEN 'unknown'
                                                       WHEN level >= 200 THEN 'no-signal'
                                                       WHEN level <= 0 THEN 'ok' ELSE 'poor' END END)
           AS status_mismatch
FROM esense GROUP BY rig_id"""

CLOCK_LAG_BY_RIG = _ESENSE + """
SELECT rig_id, count(*) AS samples, avg(recv_ms - sample_ms) AS mean_lag_ms, max(recv_ms - sample_ms) AS max_lag_ms,
       count(*) FILTER (WHERE recv_ms - sample_ms > 1000) AS late_count
FROM esense WHERE sample_ms IS NOT NULL GROUP BY rig_id"""

ATTENTION_PERCENTILES_BY_RIG = _ESENSE + """
SELECT rig_id, count(*) AS samples, quantile_cont(attention, 0.5) AS p50, quantile_cont(attention, 0.9) AS p90
FROM esense WHERE attention IS NOT NULL GROUP BY rig_id"""

STREAM_LIVE_STATS = _ESENSE + """,
streams AS (
    SELECT *, row_number() OVER (PARTITION BY rig_id, player ORDER BY seq DESC) AS back
    FROM esense WHERE player IN (1, 2)
)
SELECT rig_id, player, readings, rolling_mean, peak, last.attention AS last_attention,
       coalesce(nullif(last.status, ''), 'unknown') AS last_status, last.level AS last_poor_signal_level, recent
FROM (
    SELECT rig_id, player, count(*) AS readings,
           avg(coalesce(attention, 0)) FILTER (WHERE back <= 300) AS rolling_mean,
           CAST(greatest(0, coalesce(max(attention), 0)) AS INTEGER) AS peak,
           arg_max({'attention': attention, 'status': status, 'level': level}, seq) AS last,
           list(attention ORDER BY seq) FILTER (WHERE back <= 100) AS recent
    FROM streams GROUP BY rig_id, player
)"""

STREAM_SESSION_GATE = COLLECT_RACE_RAW

# Races triggered by an end signal on the bus, and the timeline built from their gated rows.
_STREAM_TIMELINE = f"""
triggers AS (
    SELECT sid AS session_id, min(recv_ms) AS first_end_ms
    FROM gate_input WHERE channel = 'hasFinished' AND sid IS NOT NULL AND sid <> '' GROUP BY sid
),
triggered AS (
    SELECT * FROM gated WHERE kept AND open_race IN (SELECT session_id FROM triggers)
),
timeline AS (
    SELECT open_race AS session_id, seq, epoch_ms({_int('timeStamp')}) AS ts, {_int('timeStamp')} AS ts_ms, player,
           CAST({_int('attention')} AS INTEGER) AS attention, CAST({_int('meditation')} AS INTEGER) AS meditation,
           CAST({_int('poorSignalLevel')} AS INTEGER) AS poorSignalLevel,
           coalesce({_int('poorSignalLevel')} = 0, false) AS is_signal_valid,
           CAST(NULL AS VARCHAR) AS game_event_type,
           {_int('eegPower.delta')} AS delta, {_int('eegPower.theta')} AS theta,
           {_int('eegPower.lowAlpha')} AS lowAlpha, {_int('eegPower.highAlpha')} AS highAlpha,
           {_int('eegPower.lowBeta')} AS lowBeta, {_int('eegPower.highBeta')} AS highBeta,
           {_int('eegPower.lowGamma')} AS lowGamma, {_int('eegPower.highGamma')} AS highGamma
    FROM triggered WHERE channel = 'eSense'
    UNION ALL
    SELECT open_race, seq, epoch_ms({_int('timestamp')}), {_int('timestamp')}, player, NULL, NULL, NULL, false,
           event_type, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM triggered
    WHERE channel = 'gameEvent' AND open_race IN (SELECT open_race FROM triggered WHERE channel = 'eSense')
)"""


def _stream_kpis() -> str:
    from neurolap.plans import race_sql

    return _with(_MESSAGES, _GATE, _STREAM_TIMELINE, race_sql._EVENT_STUDY, race_sql._KPIS)


def _stream_refined() -> str:
    from neurolap.plans import race_sql

    return _stream_kpis() + f""",
ranked_races AS (
    SELECT session_id, row_number() OVER (ORDER BY first_end_ms, session_id) AS race_rank
    FROM triggers WHERE session_id IN (SELECT session_id FROM kpis)
),
ranked_kpis AS (SELECT k.*, r.race_rank FROM kpis k JOIN ranked_races r USING (session_id)),
cut_points AS (
    SELECT r.race_rank,
           {race_sql._round6('quantile_cont(k.tzf_pct, 0.5)')} AS p50,
           {race_sql._round6('quantile_cont(k.tzf_pct, 0.75)')} AS p75,
           {race_sql._round6('quantile_cont(k.tzf_pct, 0.9)')} AS p90,
           {race_sql._round6('quantile_cont(k.lfo_avg_seconds, 0.25)')} AS p25
    FROM ranked_races r JOIN ranked_kpis k ON k.race_rank <= r.race_rank
    GROUP BY r.race_rank
),
tiered_input AS (SELECT k.*, c.p50, c.p75, c.p90, c.p25 FROM ranked_kpis k JOIN cut_points c USING (race_rank))
SELECT session_id, player, race_rank, tzf_pct, lfo_avg_seconds, focus_tier, resilience_tier, coach_feedback
FROM ({race_sql._tiers('p50', 'p75', 'p90', 'p25')})"""


PROCESS_FINISHED_RACES = _stream_kpis() + "SELECT * FROM kpis"

STREAM_GLOBAL_STATS = _stream_kpis() + """
SELECT count(*) AS total_player_races, avg(tzf_pct) AS average_tzf, avg(lfo_avg_seconds) AS average_lfo_seconds,
       quantile_cont(tzf_pct, 0.25) AS tzf_p25, quantile_cont(tzf_pct, 0.5) AS tzf_p50,
       quantile_cont(tzf_pct, 0.75) AS tzf_p75, quantile_cont(tzf_pct, 0.9) AS tzf_p90,
       quantile_cont(lfo_avg_seconds, 0.25) AS lfo_p25, quantile_cont(lfo_avg_seconds, 0.5) AS lfo_p50,
       quantile_cont(lfo_avg_seconds, 0.75) AS lfo_p75, quantile_cont(lfo_avg_seconds, 0.9) AS lfo_p90
FROM kpis"""

STREAM_REFINED_SUMMARIES = _stream_refined()

RIG_RACE_THROUGHPUT = _with(_MESSAGES, _GATE) + """
SELECT o.rig_id, date_trunc('hour', epoch_ms(o.opened_recv_ms)) AS hour, count(*) AS races_opened,
       count(*) FILTER (WHERE c.close_seq IS NOT NULL) AS races_closed,
       count(*) FILTER (WHERE c.close_seq IS NULL
                        AND EXISTS (SELECT 1 FROM openings l WHERE l.rig_id = o.rig_id AND l.opened_seq > o.opened_seq))
           AS races_replaced,
       count(*) FILTER (WHERE c.close_seq IS NULL
                        AND NOT EXISTS (SELECT 1 FROM openings l WHERE l.rig_id = o.rig_id AND l.opened_seq > o.opened_seq))
           AS races_open_at_end,
       avg((c.close_recv_ms - o.opened_recv_ms) / 1000.0) AS mean_race_seconds
FROM openings o LEFT JOIN closes c USING (rig_id, opened_seq)
GROUP BY ALL"""

ROLLING_ATTENTION = _ESENSE + """,
rolling AS (
    SELECT rig_id, seq, player, attention,
           avg(coalesce(attention, 0)) OVER (w ROWS BETWEEN 299 PRECEDING AND CURRENT ROW) AS rolling_mean,
           greatest(0, max(attention) OVER (w ROWS UNBOUNDED PRECEDING)) AS peak
    FROM esense WHERE player IN (1, 2) WINDOW w AS (PARTITION BY rig_id, player ORDER BY seq)
)
SELECT *, CAST(floor(rolling_mean + 0.5) AS INTEGER) AS shown_mean FROM rolling"""


# Gestures with the race open on their rig when they arrive, and the race's samples that count.
GESTURE_FOCUS_CHANGES = _with(_MESSAGES, _GATE) + f""",
gestures AS (
    SELECT m.rig_id, m.seq, m.player, m.sample_ms AS t, o.race AS session_id
    FROM (SELECT rig_id, seq, CAST({_int('player')} AS INTEGER) AS player, {_int('timeStamp')} AS sample_ms
          FROM parsed WHERE parse_ok AND channel = 'handGesture') m
    ASOF JOIN openings o ON m.rig_id = o.rig_id AND m.seq > o.opened_seq
    LEFT JOIN closes c ON c.rig_id = o.rig_id AND c.opened_seq = o.opened_seq
    WHERE m.player <> 0 AND (c.close_seq IS NULL OR m.seq < c.close_seq)
),
samples AS (
    SELECT open_race AS session_id, player, sample_ms, {_int('attention')} AS attention, {_int('meditation')} AS meditation
    FROM gated
    WHERE kept AND channel = 'eSense' AND {_int('poorSignalLevel')} = 0
      AND {_int('eegPower.theta')} IS NOT NULL AND {_int('eegPower.highBeta')} IS NOT NULL
)
SELECT g.rig_id, g.seq, g.session_id, g.player, epoch_ms(g.t) AS gesture_ts,
       avg(s.attention) FILTER (WHERE s.sample_ms > g.t) - avg(s.attention) FILTER (WHERE s.sample_ms < g.t) AS focus_change,
       avg(s.meditation) FILTER (WHERE s.sample_ms > g.t) - avg(s.meditation) FILTER (WHERE s.sample_ms < g.t) AS calm_change
FROM gestures g
LEFT JOIN samples s
  ON s.session_id = g.session_id AND s.player = g.player AND s.sample_ms BETWEEN g.t - 5000 AND g.t + 5000
GROUP BY ALL"""


def _restated() -> str:
    """KPIs on the timelines of races with late samples, those samples included."""
    from neurolap.plans import race_sql

    timeline = _STREAM_TIMELINE.replace("SELECT * FROM gated WHERE kept AND", "SELECT * FROM with_late WHERE")
    late = """
late AS (
    SELECT * REPLACE (race AS open_race) FROM gate_state
    WHERE channel = 'eSense' AND player <> 0 AND seq > close_seq AND sample_ms < close_recv_ms
),
with_late AS (
    SELECT * EXCLUDE (kept) FROM gated WHERE kept AND open_race IN (SELECT open_race FROM late)
    UNION ALL BY NAME
    SELECT * FROM late
)"""
    return _with(_MESSAGES, _GATE, late, timeline, race_sql._EVENT_STUDY, race_sql._KPIS) + f"""
SELECT k.session_id, k.player, coalesce(l.n, 0) AS late_samples, p.tzf_pct AS published_tzf_pct, k.* EXCLUDE (session_id, player)
FROM kpis k
LEFT JOIN (SELECT open_race AS session_id, player, count(*) AS n FROM late GROUP BY ALL) l USING (session_id, player)
LEFT JOIN ({PROCESS_FINISHED_RACES}) p USING (session_id, player)"""


RESTATE_LATE_RACES = _restated()
