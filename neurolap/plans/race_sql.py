"""Reference SQL (DuckDB dialect) for the race-layer jobs of ``race_jobs``.

Each constant states what one job returns, written the plain way: one ordered window or
correlated lookup per question, over the tables registered as views under their own names
(``eeg_samples``, ``race_events``, ``player_accounts``). The tests run both and compare the
rows; the Spark jobs are written for scale and reach the same answers by other routes.
"""

from __future__ import annotations

from neurolap.operators.coaching import FOCUS_FEEDBACK, NO_RESILIENCE_FEEDBACK, RESILIENCE_FEEDBACK

# The trusted timeline: samples, plus the events of races that have samples.
_TIMELINE = """
timeline AS (
    SELECT session_id, seq, epoch_ms(timeStamp) AS ts, timeStamp AS ts_ms, player, attention, meditation,
           poorSignalLevel, coalesce(poorSignalLevel = 0, false) AS is_signal_valid,
           CAST(NULL AS VARCHAR) AS game_event_type,
           eegPower.delta AS delta, eegPower.theta AS theta, eegPower.lowAlpha AS lowAlpha,
           eegPower.highAlpha AS highAlpha, eegPower.lowBeta AS lowBeta, eegPower.highBeta AS highBeta,
           eegPower.lowGamma AS lowGamma, eegPower.highGamma AS highGamma
    FROM eeg_samples
    UNION ALL
    SELECT session_id, seq, epoch_ms("timestamp"), "timestamp", player, NULL, NULL, NULL, false, eventType,
           NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
    FROM race_events
    WHERE session_id IN (SELECT session_id FROM eeg_samples)
)"""

# Event study: eligible samples, the two five-second windows of every event, recoveries.
_EVENT_STUDY = """
eligible AS (
    SELECT session_id, player, seq, ts_ms, attention, meditation
    FROM timeline
    WHERE player IS NOT NULL AND is_signal_valid AND theta IS NOT NULL AND highBeta IS NOT NULL
),
game_events AS (
    SELECT session_id, seq, player, game_event_type AS event_type, ts AS event_ts, ts_ms
    FROM timeline
    WHERE game_event_type IS NOT NULL AND player IS NOT NULL AND ts_ms IS NOT NULL
),
event_windows AS (
    SELECT e.session_id, e.seq, e.player, e.event_type, e.event_ts, e.ts_ms,
           count(*) FILTER (WHERE s.ts_ms < e.ts_ms) AS n_before,
           count(*) FILTER (WHERE s.ts_ms > e.ts_ms) AS n_after,
           avg(s.attention) FILTER (WHERE s.ts_ms < e.ts_ms) AS attention_before,
           avg(s.attention) FILTER (WHERE s.ts_ms > e.ts_ms) AS attention_after,
           avg(s.meditation) FILTER (WHERE s.ts_ms < e.ts_ms) AS meditation_before,
           avg(s.meditation) FILTER (WHERE s.ts_ms > e.ts_ms) AS meditation_after
    FROM game_events e
    JOIN eligible s
      ON s.session_id = e.session_id AND s.player = e.player
     AND s.ts_ms BETWEEN e.ts_ms - 5000 AND e.ts_ms + 5000
    GROUP BY e.session_id, e.seq, e.player, e.event_type, e.event_ts, e.ts_ms
),
changes AS (
    SELECT session_id, seq, player, event_type, event_ts, ts_ms,
           attention_before, attention_after, attention_after - attention_before AS focus_change,
           meditation_before, meditation_after, meditation_after - meditation_before AS calm_change
    FROM event_windows
    WHERE n_before > 0 AND n_after > 0
),
recoveries AS (
    SELECT c.session_id, c.seq, c.player, c.event_ts,
           ((SELECT min(s.ts_ms) FROM eligible s
             WHERE s.session_id = c.session_id AND s.player = c.player
               AND s.ts_ms > c.ts_ms AND s.attention > 70) - c.ts_ms) / 1000.0 AS recovery_seconds
    FROM changes c
    WHERE c.event_type = 'collision' AND c.focus_change < 0
)"""

_KPIS = """
kpi_counts AS (
    SELECT session_id, player,
           count(*) AS n_rows,
           count(*) FILTER (WHERE is_signal_valid) AS n,
           count(*) FILTER (WHERE is_signal_valid AND attention > 70) AS focused,
           count(*) FILTER (WHERE is_signal_valid AND meditation > 60) AS calm,
           count(*) FILTER (WHERE is_signal_valid AND attention > 70 AND meditation > 60) AS calm_focused,
           stddev_samp(attention) FILTER (WHERE is_signal_valid) AS std_raw
    FROM timeline
    WHERE player IS NOT NULL
    GROUP BY session_id, player
),
indexed AS (
    SELECT session_id, player, CAST(theta AS DOUBLE) / (CAST(highBeta AS DOUBLE) + 1e-6) AS ratio,
           row_number() OVER (PARTITION BY session_id, player ORDER BY ts_ms NULLS LAST, seq) - 1 AS idx
    FROM timeline
    WHERE player IS NOT NULL AND is_signal_valid AND theta IS NOT NULL AND highBeta IS NOT NULL
),
slopes AS (
    SELECT session_id, player, regr_slope(ratio, idx) AS slope FROM indexed GROUP BY session_id, player
),
type_means AS (
    SELECT session_id, player, event_type, avg(focus_change) AS fc, avg(calm_change) AS cc
    FROM changes GROUP BY session_id, player, event_type
),
variations AS (
    SELECT session_id, player,
           map_from_entries(list({'k': event_type, 'v': CAST(fc AS DOUBLE)})) AS focus_variation,
           map_from_entries(list({'k': event_type, 'v': CAST(cc AS DOUBLE)})) AS calm_variation
    FROM type_means GROUP BY session_id, player
),
lfo AS (
    SELECT session_id, player, avg(recovery_seconds) AS lfo_raw FROM recoveries GROUP BY session_id, player
),
kpis AS (
    SELECT k.session_id, k.player,
           round_even(CAST(k.n AS DOUBLE) / k.n_rows * 100.0 * 100, 0) / 100 AS valid_pct,
           round_even(CAST(k.focused AS DOUBLE) / k.n * 100.0 * 100, 0) / 100 AS tzf_pct,
           round_even(CAST(k.calm AS DOUBLE) / k.n * 100.0 * 100, 0) / 100 AS tzc_pct,
           round_even(CAST(k.calm_focused AS DOUBLE) / k.n * 100.0 * 100, 0) / 100 AS calm_focus_pct,
           round_even(k.std_raw * 100, 0) / 100 AS std_dev,
           CASE WHEN k.std_raw < 15 THEN 'Estável' WHEN k.std_raw < 25 THEN 'Oscilante'
                ELSE 'Muito Oscilante' END AS cvf_label,
           round_even(coalesce(s.slope, 0.0) * 100000, 0) / 100000 AS fatigue_slope,
           coalesce(v.focus_variation, MAP([]::VARCHAR[], []::DOUBLE[])) AS focus_variation,
           coalesce(v.calm_variation, MAP([]::VARCHAR[], []::DOUBLE[])) AS calm_variation,
           round_even(l.lfo_raw * 100, 0) / 100 AS lfo_avg_seconds
    FROM kpi_counts k
    LEFT JOIN slopes s USING (session_id, player)
    LEFT JOIN variations v USING (session_id, player)
    LEFT JOIN lfo l USING (session_id, player)
    WHERE k.n >= 1
)"""

# Race order: the latest timeline instant of a race, then its id.
_RACE_ORDER = """
race_order AS (
    SELECT session_id, max(ts) AS race_ts FROM timeline GROUP BY session_id
)"""

# Rosters of each race's first start, repeated seats taking their last entry.
_ROSTERS = """
first_starts AS (
    SELECT session_id, "timestamp" AS start_ms, users
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY seq) AS rn
          FROM race_events WHERE eventType = 'raceStarted')
    WHERE rn = 1
),
roster_entries AS (
    SELECT session_id, start_ms, u.pos AS pos, u.entry.playerId AS player, u.entry.email AS email
    FROM (SELECT session_id, start_ms,
                 unnest(list_transform(users, lambda x, i: {'pos': i, 'entry': x})) AS u
          FROM first_starts)
),
rosters AS (
    SELECT session_id, player, email, start_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id, player ORDER BY pos DESC) AS rn
          FROM roster_entries WHERE player IS NOT NULL)
    WHERE rn = 1 AND email IS NOT NULL AND length(email) > 0
)"""

_RESULTS = """
finishes AS (
    SELECT session_id, player, seq, raceTimeSeconds
    FROM race_events
    WHERE eventType = 'hasFinished' AND player IS NOT NULL AND raceTimeSeconds IS NOT NULL
),
seat_times AS (
    SELECT session_id, player, arg_max(raceTimeSeconds, seq) AS race_time_seconds, min(seq) AS first_finish_seq
    FROM finishes GROUP BY session_id, player
),
race_results AS (
    SELECT session_id, player, race_time_seconds, first_finish_seq,
           row_number() OVER (PARTITION BY session_id
                              ORDER BY race_time_seconds, first_finish_seq, player) = 1 AS is_winner
    FROM seat_times
)"""

_USER_RACES = """
user_races AS (
    SELECT k.*, r.email, o.race_ts, coalesce(w.is_winner, false) AS is_winner, w.race_time_seconds
    FROM kpis k
    JOIN rosters r USING (session_id, player)
    JOIN race_order o USING (session_id)
    LEFT JOIN race_results w USING (session_id, player)
),
ranked_user_races AS (
    SELECT *,
           row_number() OVER (PARTITION BY email ORDER BY race_ts, session_id, player) - 1 AS pos,
           row_number() OVER (PARTITION BY email ORDER BY race_ts DESC, session_id DESC, player DESC) AS back
    FROM user_races
)"""

# New accounts: roster emails without an account, numbered in email order above the largest id.
_NEW_IDS = """
new_ids AS (
    SELECT email,
           (SELECT coalesce(max(user_id), 0) FROM player_accounts) + row_number() OVER (ORDER BY email) AS user_id
    FROM (SELECT DISTINCT email FROM rosters)
    WHERE email NOT IN (SELECT email FROM player_accounts)
),
user_ids AS (
    SELECT email, user_id FROM player_accounts
    UNION ALL
    SELECT email, user_id FROM new_ids
)"""


def _with(*parts: str) -> str:
    return "WITH" + ",".join(parts) + "\n"


def _tiers(p50: str, p75: str, p90: str, p25: str) -> str:
    """Tier and feedback columns for cut point expressions (already rounded)."""

    def lookup(table: dict[str, str], col: str) -> str:
        cases = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in table.items())
        return f"CASE {cases} END"

    focus = (
        f"CASE WHEN tzf_pct > {p90} THEN 'p90' WHEN tzf_pct > {p75} THEN 'p75' "
        f"WHEN tzf_pct > {p50} THEN 'p50' ELSE 'default' END"
    )
    resilience = (
        f"CASE WHEN lfo_avg_seconds IS NULL THEN NULL WHEN lfo_avg_seconds < {p25} THEN 'p25' ELSE 'default' END"
    )
    return f"""
    SELECT *,
           'Focus tier ' || focus_tier || ': ' || {lookup(FOCUS_FEEDBACK, 'focus_tier')} || ' ' ||
           CASE WHEN resilience_tier IS NULL THEN 'Resilience tier none: {NO_RESILIENCE_FEEDBACK}'
                ELSE 'Resilience tier ' || resilience_tier || ': ' || {lookup(RESILIENCE_FEEDBACK, 'resilience_tier')}
           END AS coach_feedback
    FROM (SELECT *, {focus} AS focus_tier, {resilience} AS resilience_tier FROM tiered_input)"""


def _round6(x: str) -> str:
    return f"round_even({x} * 1000000, 0) / 1000000"


BUILD_TRUSTED_TIMELINE = _with(_TIMELINE) + """
SELECT session_id, seq, ts, player, attention, meditation, poorSignalLevel, is_signal_valid, game_event_type,
       delta, theta, lowAlpha, highAlpha, lowBeta, highBeta, lowGamma, highGamma
FROM timeline"""

SESSION_KPIS = _with(_TIMELINE, _EVENT_STUDY, _KPIS) + "SELECT * FROM kpis"

EVENT_FOCUS_CHANGES = _with(_TIMELINE, _EVENT_STUDY) + """
SELECT session_id, seq, player, event_type, event_ts, attention_before, attention_after, focus_change,
       meditation_before, meditation_after, calm_change
FROM changes"""

COLLISION_RECOVERY_TIMES = _with(_TIMELINE, _EVENT_STUDY) + "SELECT * FROM recoveries"

GLOBAL_STATS = _with(_TIMELINE, _EVENT_STUDY, _KPIS) + """
SELECT count(*) AS total_player_races, avg(tzf_pct) AS average_tzf, avg(lfo_avg_seconds) AS average_lfo_seconds,
       quantile_cont(tzf_pct, 0.25) AS tzf_p25, quantile_cont(tzf_pct, 0.5) AS tzf_p50,
       quantile_cont(tzf_pct, 0.75) AS tzf_p75, quantile_cont(tzf_pct, 0.9) AS tzf_p90,
       quantile_cont(lfo_avg_seconds, 0.25) AS lfo_p25, quantile_cont(lfo_avg_seconds, 0.5) AS lfo_p50,
       quantile_cont(lfo_avg_seconds, 0.75) AS lfo_p75, quantile_cont(lfo_avg_seconds, 0.9) AS lfo_p90
FROM kpis"""

REFINED_RACE_SUMMARIES = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER) + f""",
ranked_races AS (
    SELECT session_id, row_number() OVER (ORDER BY race_ts NULLS FIRST, session_id) AS race_rank
    FROM race_order WHERE session_id IN (SELECT session_id FROM kpis)
),
ranked_kpis AS (SELECT k.*, r.race_rank FROM kpis k JOIN ranked_races r USING (session_id)),
cut_points AS (
    SELECT r.race_rank,
           {_round6('quantile_cont(k.tzf_pct, 0.5)')} AS p50, {_round6('quantile_cont(k.tzf_pct, 0.75)')} AS p75,
           {_round6('quantile_cont(k.tzf_pct, 0.9)')} AS p90, {_round6('quantile_cont(k.lfo_avg_seconds, 0.25)')} AS p25
    FROM ranked_races r JOIN ranked_kpis k ON k.race_rank <= r.race_rank
    GROUP BY r.race_rank
),
tiered_input AS (SELECT k.*, c.p50, c.p75, c.p90, c.p25 FROM ranked_kpis k JOIN cut_points c USING (race_rank))
SELECT session_id, player, race_rank, tzf_pct, lfo_avg_seconds, focus_tier, resilience_tier, coach_feedback
FROM ({_tiers('p50', 'p75', 'p90', 'p25')})"""

REFINED_RACE_SUMMARIES_LATEST = _with(_TIMELINE, _EVENT_STUDY, _KPIS) + f""",
cut_points AS (
    SELECT {_round6('quantile_cont(tzf_pct, 0.5)')} AS p50, {_round6('quantile_cont(tzf_pct, 0.75)')} AS p75,
           {_round6('quantile_cont(tzf_pct, 0.9)')} AS p90, {_round6('quantile_cont(lfo_avg_seconds, 0.25)')} AS p25
    FROM kpis
),
tiered_input AS (SELECT k.*, c.* FROM kpis k CROSS JOIN cut_points c)
SELECT session_id, player, tzf_pct, lfo_avg_seconds, focus_tier, resilience_tier, coach_feedback
FROM ({_tiers('p50', 'p75', 'p90', 'p25')})"""

FOCUS_TIER_DISTRIBUTION = (
    "SELECT focus_tier, coalesce(resilience_tier, 'none') AS resilience_tier, count(*) AS player_races\n"
    f"FROM ({REFINED_RACE_SUMMARIES})\nGROUP BY ALL"
)

PREVIEW_TIMELINE = _with(_TIMELINE) + """
SELECT session_id, rank, seq, ts, player, attention, meditation, poorSignalLevel, is_signal_valid, game_event_type
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY session_id ORDER BY ts NULLS LAST, seq) AS INTEGER) AS rank
      FROM timeline)
WHERE rank <= 10"""

ATTENTION_BY_PLAYER = _with(_TIMELINE) + """
SELECT session_id, player, avg(attention) AS avg_attention, count(*) AS total_readings
FROM timeline WHERE is_signal_valid GROUP BY session_id, player"""

ATTENTION_HISTORY = _with(_TIMELINE) + """
SELECT session_id, seq, player, strftime(ts, '%H:%M') AS time_label, attention
FROM timeline WHERE game_event_type IS NULL"""

RACE_OVERVIEW = _with(_TIMELINE) + """
SELECT session_id, min(ts) AS first_ts, max(ts) AS last_ts,
       (max(ts_ms) - min(ts_ms)) / 1000.0 AS duration_seconds,
       count(*) FILTER (WHERE game_event_type IS NULL) AS samples,
       count(*) FILTER (WHERE game_event_type IS NOT NULL) AS events,
       count(*) FILTER (WHERE is_signal_valid) AS valid_samples,
       count(DISTINCT player) FILTER (WHERE game_event_type IS NULL) AS players
FROM timeline GROUP BY session_id"""

FOCUS_STREAKS = _with(_TIMELINE) + """,
valid_rows AS (
    SELECT session_id, player, coalesce(attention > 70, false) AS focused,
           row_number() OVER w - row_number() OVER (PARTITION BY session_id, player, coalesce(attention > 70, false)
                                                    ORDER BY ts_ms NULLS LAST, seq) AS island
    FROM timeline
    WHERE player IS NOT NULL AND is_signal_valid
    WINDOW w AS (PARTITION BY session_id, player ORDER BY ts_ms NULLS LAST, seq)
),
runs AS (
    SELECT session_id, player, focused, island, count(*) AS len FROM valid_rows GROUP BY ALL
)
SELECT session_id, player,
       CAST(coalesce(max(len) FILTER (WHERE focused), 0) AS INTEGER) AS longest_streak,
       CAST(coalesce(sum(len) FILTER (WHERE focused), 0) AS BIGINT) AS focused_samples
FROM runs GROUP BY session_id, player"""

BAND_POWER_SUMMARY = _with(_TIMELINE) + """
SELECT session_id, player, count(*) AS samples,
       avg(delta) AS mean_delta, avg(theta) AS mean_theta, avg(lowAlpha) AS mean_lowAlpha,
       avg(highAlpha) AS mean_highAlpha, avg(lowBeta) AS mean_lowBeta, avg(highBeta) AS mean_highBeta,
       avg(lowGamma) AS mean_lowGamma, avg(highGamma) AS mean_highGamma,
       avg(CAST(theta AS DOUBLE) / (CAST(highBeta AS DOUBLE) + 1e-6)) AS theta_high_beta
FROM timeline WHERE player IS NOT NULL AND is_signal_valid GROUP BY session_id, player"""

POPULATION_EVENT_EFFECTS = _with(_TIMELINE, _EVENT_STUDY) + """
SELECT event_type, count(*) AS events, avg(focus_change) AS mean_focus_change, avg(calm_change) AS mean_calm_change
FROM changes GROUP BY event_type"""

DAILY_RACE_ACTIVITY = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER) + """
SELECT CAST(o.race_ts AS DATE) AS day, count(DISTINCT k.session_id) AS races, count(*) AS player_races,
       avg(k.tzf_pct) AS mean_tzf, avg(k.valid_pct) AS mean_valid_pct
FROM kpis k JOIN race_order o USING (session_id) GROUP BY ALL"""

BOT_VS_HUMAN_KPIS = _with(_TIMELINE, _EVENT_STUDY, _KPIS) + """,
bots AS (
    SELECT DISTINCT session_id, player FROM eeg_samples WHERE source = 'bot'
)
SELECT CASE WHEN b.session_id IS NULL THEN 'human' ELSE 'bot' END AS player_class,
       count(*) AS player_races, avg(tzf_pct) AS mean_tzf, avg(tzc_pct) AS mean_tzc,
       avg(std_dev) AS mean_std_dev, avg(fatigue_slope) AS mean_fatigue_slope
FROM kpis k LEFT JOIN bots b USING (session_id, player) GROUP BY ALL"""

RACE_RESULTS = _with(_RESULTS) + "SELECT * FROM race_results"

REGISTER_NEW_PLAYERS = _with(_ROSTERS, _NEW_IDS) + """,
first_race AS (
    SELECT email, arg_min(session_id, (start_ms, session_id)) AS first_session_id FROM rosters GROUP BY email
)
SELECT f.email, f.first_session_id, n.user_id FROM first_race f JOIN new_ids n USING (email)"""

HEAD_TO_HEAD_RECORDS = _with(_ROSTERS, _RESULTS) + """,
winners AS (SELECT session_id, player AS winner FROM race_results WHERE is_winner),
pairs AS (
    SELECT a.session_id, a.email AS email_a, b.email AS email_b,
           bool_or(w.winner = a.player) AS won_a, bool_or(w.winner = b.player) AS won_b
    FROM rosters a JOIN rosters b ON a.session_id = b.session_id AND a.email < b.email
    LEFT JOIN winners w ON w.session_id = a.session_id
    GROUP BY ALL
)
SELECT email_a, email_b, count(*) AS races,
       count(*) FILTER (WHERE coalesce(won_a, false)) AS wins_a,
       count(*) FILTER (WHERE coalesce(won_b, false)) AS wins_b
FROM pairs GROUP BY email_a, email_b"""

USER_PROFILES = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES, _NEW_IDS) + """,
totals AS (
    SELECT email, count(*) AS total_races, count(*) FILTER (WHERE is_winner) AS total_wins,
           min(race_time_seconds) FILTER (WHERE race_time_seconds <> 0) AS best_time_seconds,
           max(tzf_pct) FILTER (WHERE tzf_pct > 0) AS best_tzf
    FROM user_races GROUP BY email
),
kept AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS n_kept FROM ranked_user_races WHERE back <= 10
),
histories AS (
    SELECT email,
           list({'session_id': session_id, 'race_ts': race_ts, 'tzf': tzf_pct, 'tzc': tzc_pct,
                 'fatigue_slope': fatigue_slope, 'lfo_seconds': lfo_avg_seconds} ORDER BY back DESC) AS history,
           max(n_kept) AS n_kept,
           avg(tzf_pct) FILTER (WHERE back > n_kept - 3) AS first_mean,
           avg(tzf_pct) FILTER (WHERE back <= 3) AS last_mean
    FROM kept GROUP BY email
)
SELECT t.email, i.user_id, t.total_races, t.total_wins,
       CAST(t.total_wins AS DOUBLE) / t.total_races AS win_fraction,
       t.best_time_seconds, t.best_tzf, h.history,
       CASE WHEN h.n_kept < 3 THEN 'insufficient'
            WHEN h.last_mean > h.first_mean * 1.1 THEN 'improving'
            WHEN h.last_mean < h.first_mean * 0.9 THEN 'declining'
            ELSE 'steady' END AS evolution
FROM totals t JOIN histories h USING (email) JOIN user_ids i USING (email)"""

RECENT_SESSION_COMPARISON = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES) + """,
attention AS (
    SELECT session_id, player, avg(attention) AS avg_attention FROM timeline WHERE is_signal_valid GROUP BY ALL
),
last7 AS (
    SELECT *, count(*) OVER (PARTITION BY email) AS n_kept FROM ranked_user_races WHERE back <= 7
)
SELECT l.email, CAST(l.n_kept - l.back + 1 AS INTEGER) AS session_number, l.session_id, l.tzf_pct AS score,
       a.avg_attention
FROM last7 l LEFT JOIN attention a USING (session_id, player)"""

USER_TZF_TREND = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES) + """
SELECT email, count(*) AS races, arg_min(tzf_pct, pos) AS first_tzf, arg_max(tzf_pct, pos) AS last_tzf,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE regr_slope(tzf_pct, pos) END AS tzf_slope
FROM ranked_user_races GROUP BY email"""

USER_WEEKLY_ACTIVITY = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES) + """
SELECT email, CAST(date_trunc('week', race_ts) AS DATE) AS week_start, count(*) AS races,
       count(*) FILTER (WHERE is_winner) AS wins, avg(tzf_pct) AS mean_tzf
FROM user_races GROUP BY ALL"""

LEADERBOARD_BEST_TIMES = f"""
SELECT CAST(row_number() OVER (ORDER BY best_time_seconds, email) AS INTEGER) AS rank, email, best_time_seconds,
       total_races
FROM ({USER_PROFILES})
WHERE best_time_seconds IS NOT NULL
ORDER BY best_time_seconds, email
LIMIT 100"""

SAMPLE_CADENCE_CHECK = """
WITH rows AS (
    SELECT * FROM eeg_samples WHERE player IS NOT NULL AND timeStamp IS NOT NULL
),
marked AS (
    SELECT *,
           timeStamp - lag(timeStamp) OVER (PARTITION BY session_id, player ORDER BY timeStamp, seq) AS gap,
           timeStamp < max(timeStamp) OVER (PARTITION BY session_id, player ORDER BY seq
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
    FROM rows
),
distinct_rows AS (
    SELECT session_id, player, count(*) AS n_distinct
    FROM (SELECT DISTINCT session_id, player, timeStamp, attention, meditation, poorSignalLevel FROM rows)
    GROUP BY ALL
)
SELECT m.session_id, m.player, count(*) AS samples, max(gap) AS max_gap_ms,
       count(*) FILTER (WHERE gap > 2000) AS gaps_over_2s,
       count(*) FILTER (WHERE coalesce(late, false)) AS out_of_order,
       count(*) - max(d.n_distinct) AS repeated
FROM marked m JOIN distinct_rows d USING (session_id, player)
GROUP BY m.session_id, m.player"""

SIGNAL_DROPOUTS = _with(_TIMELINE) + """,
samples AS (
    SELECT *, count(*) FILTER (WHERE is_signal_valid) OVER (
                  PARTITION BY session_id, player ORDER BY ts_ms NULLS LAST, seq ROWS UNBOUNDED PRECEDING) AS run_id
    FROM timeline WHERE player IS NOT NULL AND game_event_type IS NULL
),
runs AS (
    SELECT session_id, player, run_id, count(*) AS run_samples, max(ts_ms) - min(ts_ms) AS run_ms
    FROM samples WHERE NOT is_signal_valid GROUP BY ALL
),
per_player AS (
    SELECT session_id, player, count(*) AS dropouts, sum(run_samples) AS dropout_samples,
           max(run_samples) AS longest_dropout, max(run_ms) AS longest_dropout_ms
    FROM runs GROUP BY ALL
)
SELECT s.session_id, s.player, s.samples, coalesce(p.dropouts, 0) AS dropouts,
       CAST(coalesce(p.dropout_samples, 0) AS BIGINT) AS dropout_samples,
       CAST(coalesce(p.longest_dropout, 0) AS INTEGER) AS longest_dropout, p.longest_dropout_ms
FROM (SELECT session_id, player, count(*) AS samples FROM samples GROUP BY ALL) s
LEFT JOIN per_player p USING (session_id, player)"""

LAP_TIMES = """
WITH laps AS (
    SELECT DISTINCT session_id, player, timestamp AS ms FROM race_events
    WHERE eventType = 'lapCompleted' AND player IS NOT NULL AND timestamp IS NOT NULL
),
timed AS (
    SELECT *, row_number() OVER w AS lap, (ms - lag(ms) OVER w) / 1000.0 AS gap
    FROM laps WINDOW w AS (PARTITION BY session_id, player ORDER BY ms)
)
SELECT session_id, player, CAST(lap AS INTEGER) AS lap, make_timestamp(ms * 1000) AS lap_ts, gap AS gap_seconds,
       gap IS NOT NULL AND row_number() OVER (PARTITION BY session_id, player ORDER BY gap NULLS LAST, lap) = 1 AS is_fastest
FROM timed"""

BOOST_FOCUS_EFFECT = _with(_TIMELINE, _EVENT_STUDY, _ROSTERS) + f"""
SELECT email, count(*) AS boosts, avg(focus_change) AS mean_focus_change, avg(calm_change) AS mean_calm_change,
       count(*) FILTER (WHERE focus_change > 0) AS focus_up, count(*) FILTER (WHERE focus_change < 0) AS focus_down
FROM ({EVENT_FOCUS_CHANGES}) JOIN rosters USING (session_id, player)
WHERE event_type = 'boost' GROUP BY email"""

USER_FOCUS_BY_HOUR = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES) + """
SELECT email, CAST(hour(race_ts) AS INTEGER) AS hour, count(*) AS races, avg(tzf_pct) AS mean_tzf
FROM user_races WHERE race_ts IS NOT NULL GROUP BY ALL"""


MERGE_USER_IDENTITIES = _with(_TIMELINE, _EVENT_STUDY, _KPIS, _RACE_ORDER, _ROSTERS, _RESULTS, _USER_RACES) + """,
spellings AS (
    SELECT email, lower(trim(email)) AS person_email FROM (SELECT email FROM player_accounts UNION SELECT email FROM rosters)
),
people AS (
    SELECT person_email, list(email ORDER BY email) AS emails FROM spellings WHERE person_email <> '' GROUP BY person_email
),
person_accounts AS (
    SELECT lower(trim(email)) AS person_email, arg_min(user_id, (created_at, user_id)) AS user_id
    FROM player_accounts GROUP BY ALL
),
person_races AS (
    SELECT lower(trim(email)) AS person_email, count(*) AS total_races, count(*) FILTER (WHERE is_winner) AS total_wins,
           min(nullif(race_time_seconds, 0)) AS best_time_seconds, max(tzf_pct) FILTER (WHERE tzf_pct > 0) AS best_tzf
    FROM user_races GROUP BY ALL
)
SELECT person_email, emails, user_id, coalesce(total_races, 0) AS total_races, coalesce(total_wins, 0) AS total_wins,
       best_time_seconds, best_tzf
FROM people LEFT JOIN person_accounts USING (person_email) LEFT JOIN person_races USING (person_email)"""
