"""The race session gate: which bus messages belong to which race.

Per rig, in seq order, the gate holds the open race. An accepted start (a gameEvent
'raceStarted' with a non-empty sessionId) opens its race, replacing any open one; an end
signal on the hasFinished channel carrying the open race's id closes it. Samples (eSense,
seat not NULL or 0) are kept under the open race; other game events only when they name it.

The state at a message is a function of two things only: the latest accepted start at or
before it, and whether an end signal for that race came between. Both are prefix scans, so
the gate runs as a blocked parallel scan instead of one ordered pass per rig (a busy rig
holds a large share of all messages):

1. Starts and end signals (a few per race) form a small control table, parsed from the two
   control channels only. Its starts are reduced to one row per (rig, block of seq): the
   block's latest start; a window over the rig's blocks (listed from (rig_id, seq) alone)
   carries the latest start into every later block.
2. Each end signal finds its race from the carried start and the starts before it in its
   block; the first matching end of a race is its close.
3. Every message is shuffled once by (rig, block) and finds its race the same way, and the
   race's close from a row that the openings add in front of its start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neurolap import params
from neurolap.sources.bus import parse_payloads

GATED_CHANNELS = ("gameEvent", "eSense", "hasFinished")
GATED_COLUMNS = ("rig_id", "seq", "session_id", "kind", "player", "payload")


def gate_messages(
    bus: DataFrame, block: int = params.SEQ_BLOCK, channels: Sequence[str] = GATED_CHANNELS
) -> DataFrame:
    """Parsable messages of the given channels with the gate's flags (copies kept)."""
    parsed = parse_payloads(bus.filter(F.col("channel").isin(*channels))).filter("parse_ok")
    session = F.col("g.sessionId")
    has_session = session.isNotNull() & (session != "")
    game = F.col("channel") == "gameEvent"
    is_start = game & (F.col("g.eventType") == "raceStarted")
    return parsed.select(
        "rig_id",
        "seq",
        "recv_ms",
        "channel",
        "payload",
        F.floor(F.col("seq") / F.lit(block)).alias("block"),
        session.alias("msg_session"),
        F.when(game, F.col("g.player")).when(F.col("channel") != "hasFinished", F.col("s.player")).alias("player"),
        F.col("g.eventType").alias("event_type"),
        F.col("s.timeStamp").alias("sample_ms"),
        (is_start & has_session).alias("is_start"),
        (is_start & ~has_session).alias("is_bad_start"),
        (F.col("channel") == "hasFinished").alias("is_end"),
        F.when(is_start & has_session, F.struct(F.col("seq").alias("seq"), session.alias("session"))).alias("start_key"),
    )


def control_messages(bus: DataFrame, block: int = params.SEQ_BLOCK) -> DataFrame:
    """Accepted starts and end signals, one row per (rig_id, seq): a few rows per race.

    Only the gameEvent and hasFinished channels are parsed. Jobs that use the gate several
    times can checkpoint this small table and pass it to the functions below.
    """
    control = gate_messages(bus.filter(F.col("channel").isin("gameEvent", "hasFinished")), block)
    return control.filter(F.col("is_start") | F.col("is_end")).dropDuplicates(["rig_id", "seq"])


def carried_starts(bus: DataFrame, control: DataFrame, block: int = params.SEQ_BLOCK) -> DataFrame:
    """(rig_id, block, carry, last_seq): the latest start before each block of the rig's log, and the block's last message.

    The blocks come from (rig_id, seq) alone, so no payload is read for them; the starts come
    from the small control table. Jobs that use the gate several times can checkpoint this table
    too, one row per block, and pass it to the functions below.
    """
    blocks = bus.groupBy("rig_id", F.floor(F.col("seq") / F.lit(block)).alias("block")).agg(F.max("seq").alias("last_seq"))
    starts = control.filter("is_start").groupBy("rig_id", "block").agg(F.max("start_key").alias("last_start"))
    earlier = Window.partitionBy("rig_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(starts, ["rig_id", "block"], "left")
        .withColumn("carry", F.max("last_start").over(earlier))
        .select("rig_id", "block", "carry", "last_seq")
    )


def _race_of(carry: str = "carry") -> F.Column:
    """The open race candidate of a row: the later of the carried start and the block's own."""
    in_block = F.max("start_key").over(
        Window.partitionBy("rig_id", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.greatest(F.col(carry), in_block)


def _openings(control: DataFrame, carried: DataFrame) -> DataFrame:
    ends = control.join(carried, ["rig_id", "block"]).withColumn("race", _race_of()).filter(
        F.col("is_end") & F.col("race").isNotNull() & (F.col("msg_session") == F.col("race.session"))
    )
    closes = ends.groupBy("rig_id", F.col("race.seq").alias("opened_seq")).agg(
        F.min(F.struct("seq", "recv_ms")).alias("close")
    )
    starts = control.filter("is_start").select(
        "rig_id",
        F.col("seq").alias("opened_seq"),
        F.col("msg_session").alias("session_id"),
        F.col("recv_ms").alias("opened_recv_ms"),
    )
    return starts.join(closes, ["rig_id", "opened_seq"], "left").select(
        "rig_id",
        "opened_seq",
        "session_id",
        F.col("close.seq").alias("close_seq"),
        F.col("close.recv_ms").alias("close_recv_ms"),
        "opened_recv_ms",
    )


def race_openings(
    bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None, carried: DataFrame | None = None
) -> DataFrame:
    """One row per accepted start: (rig_id, opened_seq, session_id, close_seq, close_recv_ms,
    opened_recv_ms).

    ``close_seq`` is the first end signal naming the race before the next start, or NULL.
    """
    control = control_messages(bus, block) if control is None else control
    return _openings(control, carried_starts(bus, control, block) if carried is None else carried)


def gate_states(
    bus: DataFrame,
    block: int = params.SEQ_BLOCK,
    control: DataFrame | None = None,
    channels: Sequence[str] = GATED_CHANNELS,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Every distinct parsable gameEvent, eSense and hasFinished message with the gate's view; with more
    ``channels``, also their messages, which never change the gate's state and are never kept.

    Columns: rig_id, seq, recv_ms, channel, payload, player, event_type, msg_session,
    sample_ms, opened_seq and race_session (latest start), close_seq and close_recv_ms of that
    race, open_session (the race open when the message arrives, after a start opens it),
    kept and kind. The messages are parsed and shuffled once, by (rig, block); everything
    else is derived from the control table.
    """
    control = control_messages(bus, block) if control is None else control
    messages = gate_messages(bus, block, channels)
    carried = carried_starts(bus, control, block) if carried is None else carried
    openings = _openings(control, carried)
    # Every opening travels as one row in front of its start, and the race carried into a block as one row
    # in front of the block: a message never holds more than its own race, however many a block has.
    opening = F.struct(F.col("opened_seq").alias("seq"), "close_seq", "close_recv_ms").alias("opening")
    inside = openings.select("rig_id", F.floor(F.col("opened_seq") / F.lit(block)).alias("block"), F.col("opened_seq").alias("seq"), opening)
    carry_rows = (
        carried.filter(F.col("carry").isNotNull())
        .withColumn("opened_seq", F.col("carry.seq"))
        .join(openings.select("rig_id", "opened_seq", "close_seq", "close_recv_ms"), ["rig_id", "opened_seq"])
        .select("rig_id", "block", F.col("opened_seq").alias("seq"), F.col("carry").alias("start_key"), opening)
    )
    rows = messages.withColumn("is_message", F.lit(True))
    for added in (inside, carry_rows):
        rows = rows.unionByName(added.withColumn("is_message", F.lit(False)), allowMissingColumns=True)

    w = Window.partitionBy("rig_id", "block").orderBy("seq", "is_message")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    states = (
        rows.withColumn("_prev", F.lag(F.when(F.col("is_message"), F.col("seq"))).over(w))
        .withColumn("race", F.max("start_key").over(so_far))
        .withColumn("_close", F.last("opening", ignorenulls=True).over(so_far))
        .filter(F.col("is_message") & (F.col("_prev").isNull() | (F.col("_prev") != F.col("seq"))))
        .withColumn("_close", F.when(F.col("_close.seq") == F.col("race.seq"), F.col("_close")))
    )
    is_open = F.col("race").isNotNull() & (F.col("_close.close_seq").isNull() | (F.col("seq") < F.col("_close.close_seq")))
    open_session = F.when(is_open, F.col("race.session"))
    is_event = F.col("channel") == "gameEvent"
    kept_event = is_event & (F.col("is_start") | (~F.col("is_bad_start") & (F.col("msg_session") == open_session)))
    kept_sample = (F.col("channel") == "eSense") & open_session.isNotNull() & F.col("player").isNotNull() & (
        F.col("player") != 0
    )
    return states.select(
        "rig_id",
        "seq",
        "recv_ms",
        "channel",
        "payload",
        "player",
        "event_type",
        "msg_session",
        "sample_ms",
        "is_start",
        "is_bad_start",
        F.col("race.seq").alias("opened_seq"),
        F.col("race.session").alias("race_session"),
        F.col("_close.close_seq").alias("close_seq"),
        F.col("_close.close_recv_ms").alias("close_recv_ms"),
        open_session.alias("open_session"),
        F.coalesce(kept_event | kept_sample, F.lit(False)).alias("kept"),
        F.when(kept_sample, F.lit("sample")).when(kept_event, F.lit("event")).alias("kind"),
    )


def collect_race_raw(bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None) -> DataFrame:
    """Kept messages with their race: (rig_id, seq, session_id, kind, player, payload)."""
    return gate_states(bus, block, control).filter("kept").select(
        "rig_id", "seq", F.col("open_session").alias("session_id"), "kind", "player", "payload"
    )


def unclosed_races(bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None) -> DataFrame:
    """Openings that never got their end signal: replaced by a later start, or open at the end."""
    openings = race_openings(bus, block, control)
    last = openings.groupBy("rig_id").agg(F.max("opened_seq").alias("_last"))
    kept = gate_states(bus, block, control).filter("kept").groupBy("rig_id", "opened_seq").agg(
        F.count_if(F.col("kind") == "sample").alias("samples"), F.count_if(F.col("kind") == "event").alias("events")
    )
    return (
        openings.filter(F.col("close_seq").isNull())
        .join(last, "rig_id")
        .join(kept, ["rig_id", "opened_seq"], "left")
        .select(
            "rig_id",
            "opened_seq",
            "session_id",
            F.when(F.col("opened_seq") < F.col("_last"), F.lit("replaced")).otherwise(F.lit("open_at_end")).alias("reason"),
            F.coalesce("samples", F.lit(0)).alias("samples"),
            F.coalesce("events", F.lit(0)).alias("events"),
        )
    )


def orphan_game_events(bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None) -> DataFrame:
    """Game events other than starts that the gate dropped, with the race open at the time."""
    not_start = F.col("event_type").isNull() | (F.col("event_type") != "raceStarted")
    return (
        gate_states(bus, block, control)
        .filter((F.col("channel") == "gameEvent") & not_start & ~F.col("kept"))
        .select(
            "rig_id",
            "seq",
            "event_type",
            "player",
            F.col("msg_session").alias("event_session_id"),
            F.col("open_session").alias("open_session_id"),
        )
    )


def is_late() -> Column:
    """True for a seated sample that was taken before its race's end signal but reached the bus after it.
    For rows of ``gate_states``; the race is ``race_session``."""
    return (
        (F.col("channel") == "eSense")
        & (F.col("player") != 0)
        & (F.col("seq") > F.col("close_seq"))
        & (F.col("sample_ms") < F.col("close_recv_ms"))
    )


def late_samples_per_race(
    bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None
) -> DataFrame:
    """Per race closure: samples after the end signal (before the next start), and how many of
    them were stamped before the end signal arrived (late rather than stray)."""
    closures = race_openings(bus, block, control).filter(F.col("close_seq").isNotNull())
    seated = F.col("player").isNotNull() & (F.col("player") != 0)
    after = (
        gate_states(bus, block, control)
        .filter((F.col("channel") == "eSense") & seated & F.col("close_seq").isNotNull() & (F.col("seq") > F.col("close_seq")))
        .groupBy("rig_id", "opened_seq")
        .agg(
            F.count_if(F.col("sample_ms") < F.col("close_recv_ms")).alias("late_samples"),
            F.count(F.lit(1)).alias("dropped_samples"),
        )
    )
    return closures.join(after, ["rig_id", "opened_seq"], "left").select(
        "rig_id",
        F.col("close_seq").alias("closing_seq"),
        "session_id",
        F.coalesce("late_samples", F.lit(0)).alias("late_samples"),
        F.coalesce("dropped_samples", F.lit(0)).alias("dropped_samples"),
    )


def rig_race_throughput(bus: DataFrame, block: int = params.SEQ_BLOCK, control: DataFrame | None = None) -> DataFrame:
    """Per rig and UTC hour of the start: races opened, closed by their end signal, replaced by a
    later start, still open when the log ends, and the mean seconds from start to end signal
    of the closed ones. Built on the openings table (a few rows per race)."""
    openings = race_openings(bus, block, control)
    last = openings.groupBy("rig_id").agg(F.max("opened_seq").alias("_last"))
    closed = F.col("close_seq").isNotNull()
    hour = F.timestamp_millis(F.floor(F.col("opened_recv_ms") / F.lit(3_600_000)) * F.lit(3_600_000))
    return (
        openings.join(last, "rig_id")
        .groupBy("rig_id", hour.alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("races_opened"),
            F.count_if(closed).alias("races_closed"),
            F.count_if(~closed & (F.col("opened_seq") < F.col("_last"))).alias("races_replaced"),
            F.count_if(~closed & (F.col("opened_seq") == F.col("_last"))).alias("races_open_at_end"),
            F.avg(F.when(closed, (F.col("close_recv_ms") - F.col("opened_recv_ms")) / 1000.0)).alias("mean_race_seconds"),
        )
    )
