"""Jobs over the message bus log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from neurolap.operators import bus_metrics, gate, race_gestures, restate
from neurolap.session import run_dir
from neurolap.sources import bus
from neurolap.sources.sinks import KeyedTable
from neurolap.sources.tables import read_table, read_written


def _bus(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bus_log")


def _gate_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The bus log and its control table (starts and end signals), checkpointed once so the
    gate's several uses of it do not re-read and re-parse the log."""
    bus = _bus(spark, folder)
    return bus, gate.control_messages(bus).checkpoint(eager=True)


def dedupe_bus_log(spark: SparkSession, folder: str) -> DataFrame:
    """The bus log with every message once, written by rig and read back."""
    log, path = _bus(spark, folder), run_dir(spark, "deduplicated")
    bus.write_deduplicated(log, path)
    return read_written(spark, path, log.schema)


def route_bus_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the six known bus channels, with a flag for unparsable payloads: one table
    per channel, written and read back."""
    routed, path = bus.route_bus_channels(_bus(spark, folder)), run_dir(spark, "channels")
    bus.write_channel_tables(routed, path)
    return read_written(spark, path, routed.schema)


def bus_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: copies, unparsable payloads, missing race ids and bad seats."""
    return bus.bus_data_quality(_bus(spark, folder))


def collect_race_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Messages kept by the race gate, with their race: the raw layer's rows."""
    bus, control = _gate_inputs(spark, folder)
    return gate.collect_race_raw(bus, control=control)


def unclosed_races(spark: SparkSession, folder: str) -> DataFrame:
    """Races opened on the bus that never got their end signal."""
    bus, control = _gate_inputs(spark, folder)
    return gate.unclosed_races(bus, control=control)


def orphan_game_events(spark: SparkSession, folder: str) -> DataFrame:
    """Game events the gate dropped because they named a race other than the open one."""
    bus, control = _gate_inputs(spark, folder)
    return gate.orphan_game_events(bus, control=control)


def late_samples_per_race(spark: SparkSession, folder: str) -> DataFrame:
    """Samples that reached the bus after their race's end signal, per race closure."""
    bus, control = _gate_inputs(spark, folder)
    return gate.late_samples_per_race(bus, control=control)


def rig_race_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Races opened, closed, replaced and left open per installation and UTC hour."""
    bus, control = _gate_inputs(spark, folder)
    return gate.rig_race_throughput(bus, control=control)


def rig_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, samples, races and end signals per installation and UTC day."""
    return bus_metrics.rig_daily_usage(_bus(spark, folder))


def signal_quality_by_rig(spark: SparkSession, folder: str) -> DataFrame:
    """Shares of perfect, poor, absent and unknown signal per installation."""
    return bus_metrics.signal_quality_by_rig(_bus(spark, folder))


def clock_lag_by_rig(spark: SparkSession, folder: str) -> DataFrame:
    """Delay between headset time and bus arrival per installation."""
    return bus_metrics.clock_lag_by_rig(_bus(spark, folder))


def attention_percentiles_by_rig(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of attention per installation."""
    return bus_metrics.attention_percentiles_by_rig(_bus(spark, folder))


def approx_attention_quantiles_by_rig(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched attention quartiles per installation."""
    return bus_metrics.approx_attention_quantiles_by_rig(_bus(spark, folder))


def approx_distinct_players_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched count of distinct users starting races per UTC day."""
    return bus_metrics.approx_distinct_players_daily(_bus(spark, folder))


def approx_top_rigs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest installations by (sketched) message count."""
    return bus_metrics.approx_top_rigs(_bus(spark, folder))


def gesture_focus_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every hand gesture made in a race, with the player's change of focus and calm around it."""
    bus, control = _gate_inputs(spark, folder)
    return race_gestures.gesture_focus_changes(bus, control=control)


def restate_late_races(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Recompute the KPIs of finished races whose samples partly came late, and replace the published ones.

    ``store`` is the folder of the published KPI table; with none, the KPIs are first published to a new one. All
    rows of a restated race are replaced together, those of other races stay, and a second run changes nothing.
    """
    bus, control = _gate_inputs(spark, folder)
    root = run_dir(spark, "restated")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    messages = stored(restate.race_messages(gate.gate_states(bus, control=control), control), "messages")
    # Spark knows the size of a stored table: joins send these small ones to the messages and leave those in place.
    counts = stored(restate.sample_counts(messages), "sample_counts")
    late = stored(counts.where("late_samples > 0"), "late")
    published = restate.published_kpis(messages, counts).checkpoint()
    table = KeyedTable(spark, store or f"{root}/kpis", published.schema, ["session_id"])
    table.add_missing(published)
    restated = restate.restated_kpis(messages, late, published).checkpoint()
    table.replace(restated.select(published.columns), of=late.select("session_id"))
    return restated
