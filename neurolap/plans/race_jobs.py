"""Jobs over the raw race layer (headset samples and game events of each race)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap import schemas
from neurolap.operators import coaching, drivers, identities, kpis, population, profiles, ratings, results, timeline
from neurolap.session import run_dir
from neurolap.sources import raw_files, sinks
from neurolap.sources.tables import read_table


def _timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.trusted_timeline(read_table(spark, folder, "eeg_samples"), read_table(spark, folder, "race_events"))


def _kpis(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.session_kpis(_timeline(spark, folder))


def _kpi_table(spark: SparkSession, folder: str) -> DataFrame:
    """The KPI rows checkpointed to the session's checkpoint folder.

    Jobs that use the KPIs several times (rankings, cut points, joins) read this small table
    (one row per player and race) instead of repeating the pass over every sample.
    """
    return _kpis(spark, folder).checkpoint(eager=True)


def _race_order(spark: SparkSession, folder: str) -> DataFrame:
    """(session_id, race_ts): the latest timeline instant of each race."""
    return timeline.race_end_times(_timeline(spark, folder)).withColumnRenamed("race_end_ts", "race_ts")


def _user_races(spark: SparkSession, folder: str) -> DataFrame:
    """User-races (one row per seat with an email and KPIs), checkpointed for reuse."""
    events = read_table(spark, folder, "race_events")
    races = profiles.user_races(
        _kpis(spark, folder), results.rosters(events), results.race_results(events), _race_order(spark, folder)
    )
    return races.checkpoint(eager=True)


def _created_accounts(spark: SparkSession, store: str | None) -> sinks.KeyedTable:
    """The accounts created by earlier runs; with no ``store``, a new table."""
    return sinks.KeyedTable(spark, store or run_dir(spark, "accounts"), schemas.PLAYER_ACCOUNTS, ["email"])


def build_trusted_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Samples and game events of every race that has samples, one time-ordered timeline."""
    return _timeline(spark, folder)


def session_kpis(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The ten focus, calm, consistency, fatigue and recovery indicators of every player-race.

    They go to the KPI table at ``store`` (a new one, if None), where they replace all rows of the same races;
    returns that table.
    """
    rows = _kpis(spark, folder)
    table = sinks.KeyedTable(spark, store or run_dir(spark, "kpis"), rows.schema, ["session_id"])
    table.replace(rows)
    return table.read()


def event_focus_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attention and meditation in the five seconds before and after each game event."""
    return kpis.event_focus_changes(_timeline(spark, folder))


def collision_recovery_times(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from each focus-lowering collision to the next focused sample."""
    return kpis.collision_recovery_times(_timeline(spark, folder))


def global_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Population count, means and interpolated quartiles of the indicators."""
    return population.global_stats(_kpis(spark, folder))


def refined_race_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Focus and resilience tiers of each player-race against the races up to it, with feedback."""
    order = _race_order(spark, folder).withColumnRenamed("race_ts", "order_key").checkpoint(eager=True)
    return coaching.refined_as_of(_kpi_table(spark, folder), order)


def refined_race_summaries_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Focus and resilience tiers of each player-race against all races, with feedback."""
    return coaching.refined_latest(_kpi_table(spark, folder))


def focus_tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Player-races per focus and resilience tier."""
    return coaching.focus_tier_distribution(refined_race_summaries(spark, folder))


def approx_tzf_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched population quartiles of the focus-zone share."""
    return population.approx_tzf_percentiles(_kpis(spark, folder))


def preview_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten timeline rows of every race, for inspection."""
    return timeline.preview_timeline(_timeline(spark, folder))


def attention_by_player(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attention and count of valid readings per race and player."""
    return timeline.attention_by_player(_timeline(spark, folder))


def attention_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every sample's attention labelled with its UTC hour and minute."""
    return timeline.attention_history(_timeline(spark, folder))


def race_overview(spark: SparkSession, folder: str) -> DataFrame:
    """One line per race: time span, players, sample and event counts."""
    return timeline.race_overview(_timeline(spark, folder))


def focus_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive focused samples per player and race."""
    return kpis.focus_streaks(_timeline(spark, folder))


def signal_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive samples without a perfect signal per player and race."""
    return kpis.signal_dropouts(_timeline(spark, folder))


def band_power_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of each EEG band over perfect-signal samples per player and race."""
    return kpis.band_power_summary(_timeline(spark, folder))


def population_event_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean attention and meditation change around each game event type, over all races."""
    changes = kpis.event_focus_changes(_timeline(spark, folder))
    return changes.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("focus_change").alias("mean_focus_change"),
        F.avg("calm_change").alias("mean_calm_change"),
    )


def daily_race_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Races, player-races, mean focus-zone share and signal validity per UTC day."""
    rows = _kpis(spark, folder).join(_race_order(spark, folder), "session_id")
    day = F.date_from_unix_date(F.floor(F.unix_millis("race_ts") / 86400000).cast("int"))
    return rows.groupBy(day.alias("day")).agg(
        F.count_distinct("session_id").alias("races"),
        F.count(F.lit(1)).alias("player_races"),
        F.avg("tzf_pct").alias("mean_tzf"),
        F.avg("valid_pct").alias("mean_valid_pct"),
    )


def bot_vs_human_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator means of simulated (bot) players against human players."""
    samples = read_table(spark, folder, "eeg_samples")
    bots = samples.groupBy("session_id", "player").agg(
        F.max(F.coalesce(F.col("source") == "bot", F.lit(False))).alias("is_bot")
    )
    rows = _kpis(spark, folder).join(bots, ["session_id", "player"], "left")
    label = F.when(F.coalesce("is_bot", F.lit(False)), F.lit("bot")).otherwise(F.lit("human"))
    return rows.groupBy(label.alias("player_class")).agg(
        F.count(F.lit(1)).alias("player_races"),
        F.avg("tzf_pct").alias("mean_tzf"),
        F.avg("tzc_pct").alias("mean_tzc"),
        F.avg("std_dev").alias("mean_std_dev"),
        F.avg("fatigue_slope").alias("mean_fatigue_slope"),
    )


def race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Finish time of every seat and the winner of every race."""
    return results.race_results(read_table(spark, folder, "race_events"))


def head_to_head_records(spark: SparkSession, folder: str) -> DataFrame:
    """Races and wins between every pair of users who raced each other."""
    return results.head_to_head_records(read_table(spark, folder, "race_events"))


def user_profiles(
    spark: SparkSession, folder: str, store: str | None = None, accounts_store: str | None = None
) -> DataFrame:
    """Long-term profile of each user: races, wins, bests, last ten races, evolution.

    Emails without an account get one first. Each profile replaces the stored one of its email in the table at
    ``store`` (a new one, if None); returns that table.
    """
    created = _created_accounts(spark, accounts_store)
    _register(spark, folder, created)
    accounts = read_table(spark, folder, "player_accounts").unionByName(created.read())
    rows = profiles.user_profiles(_user_races(spark, folder), accounts)
    table = sinks.KeyedTable(spark, store or run_dir(spark, "profiles"), rows.schema, ["email"])
    table.replace(rows)
    return table.read()


def _register(spark: SparkSession, folder: str, created: sinks.KeyedTable) -> DataFrame:
    seats = results.rosters(read_table(spark, folder, "race_events"))
    accounts = read_table(spark, folder, "player_accounts").unionByName(created.read())
    new = profiles.register_new_players(seats, accounts).checkpoint()
    created.replace(profiles.new_accounts(new, F.current_timestamp()))
    return new


def register_new_players(spark: SparkSession, folder: str, accounts_store: str | None = None) -> DataFrame:
    """Roster emails without an account, with the first race naming them and a new id.

    Their accounts are added, with the time of creation, to those that earlier runs created at
    ``accounts_store`` (a new table, if None), so a second run finds no new player.
    """
    return _register(spark, folder, _created_accounts(spark, accounts_store))


def recent_session_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last seven races, numbered from the oldest, with focus share and attention."""
    return profiles.recent_session_comparison(
        _user_races(spark, folder), timeline.attention_by_player(_timeline(spark, folder))
    )


def user_tzf_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's focus-zone share over all races: first, last and least-squares trend."""
    return profiles.user_tzf_trend(_user_races(spark, folder))


def user_weekly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Races, wins and mean focus-zone share of each user per calendar week."""
    return profiles.user_weekly_activity(_user_races(spark, folder))


def leaderboard_best_times(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred users with the best personal race times."""
    return profiles.leaderboard_best_times(profiles.user_totals(_user_races(spark, folder)))


def lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Every completed lap with the time since the lap before, the fastest marked."""
    return results.lap_times(read_table(spark, folder, "race_events"))


def boost_focus_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Attention and meditation change around boosts per user."""
    return kpis.boost_focus_effect(
        event_focus_changes(spark, folder), results.rosters(read_table(spark, folder, "race_events"))
    )


def user_focus_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's mean focus-zone share by UTC hour of day."""
    return profiles.user_focus_by_hour(_user_races(spark, folder))


def focus_duels(spark: SparkSession, folder: str) -> DataFrame:
    """How long either player of a race led in attention, how often the lead changed, and who won."""
    return kpis.focus_duels(_timeline(spark, folder), race_results(spark, folder))


def process_raw_race_files(spark: SparkSession, folder: str) -> DataFrame:
    """From raw JSON-lines files to player KPIs with each player's email and race result.

    Writes the trusted timeline, the rejected files (with their first bad line) and the races
    skipped for having no samples under the session's shared folder.
    """
    root, lines = run_dir(spark, "raw_races"), read_table(spark, folder, "raw_lines")
    samples, events = raw_files.raw_races(lines)
    raw_files.rejected_raw_files(lines).write.parquet(f"{root}/rejected_files")
    timeline.skipped_races(samples, events).write.parquet(f"{root}/skipped_races")
    sinks.write_trusted(timeline.trusted_timeline(samples, events), f"{root}/trusted")
    rows = kpis.session_kpis(sinks.read_trusted(spark, f"{root}/trusted"))
    seats = results.rosters(events).select(*timeline.KEY, "email")
    finishes = results.race_results(events).select(*timeline.KEY, "race_time_seconds", "is_winner")
    return rows.join(seats, list(timeline.KEY), "left").join(finishes, list(timeline.KEY), "left").select(
        *timeline.KEY,
        "email",
        "race_time_seconds",
        F.coalesce("is_winner", F.lit(False)).alias("is_winner"),
        *kpis.KPI_COLUMNS[len(timeline.KEY) :],
    )


def player_skill_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Racing strength of every user from all head-to-head results."""
    return ratings.skill_ratings(head_to_head_records(spark, folder))


def win_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each indicator goes with winning a race."""
    return drivers.win_drivers(_kpis(spark, folder), race_results(spark, folder))


def merge_user_identities(spark: SparkSession, folder: str) -> DataFrame:
    """People whose email was entered in several spellings, with their accounts and races united.

    Writes which account is folded into which under the session's shared folder.
    """
    accounts, events = read_table(spark, folder, "player_accounts"), read_table(spark, folder, "race_events")
    people = identities.merge_user_identities(accounts, results.rosters(events), _user_races(spark, folder)).checkpoint()
    identities.folded_accounts(people, accounts).write.parquet(f"{run_dir(spark, 'identities')}/folded_accounts")
    return people
