"""Declared schemas: the stored tables and the JSON payloads of the headset and the game."""

from pyspark.sql import types as T

BAND_NAMES = ("delta", "theta", "lowAlpha", "highAlpha", "lowBeta", "highBeta", "lowGamma", "highGamma")

BANDS = T.StructType([T.StructField(b, T.LongType()) for b in BAND_NAMES])

ROSTER = T.ArrayType(T.StructType([T.StructField("playerId", T.IntegerType()), T.StructField("email", T.StringType())]))

BUS_LOG = T.StructType(
    [
        T.StructField("rig_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("recv_ms", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("payload", T.StringType()),
    ]
)

EEG_SAMPLES = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("attention", T.IntegerType()),
        T.StructField("meditation", T.IntegerType()),
        T.StructField("eegPower", BANDS),
        T.StructField("poorSignalLevel", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
    ]
)

RACE_EVENTS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("sessionId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("raceTimeSeconds", T.DoubleType()),
        T.StructField("users", ROSTER),
    ]
)

RAW_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

HEADSET_CAPTURES = T.StructType(
    [
        T.StructField("capture_id", T.LongType()),
        T.StructField("rig_id", T.LongType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("started_ms", T.LongType()),
        T.StructField("body", T.StringType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.FloatType()), T.StructField("y", T.FloatType()), T.StructField("z", T.FloatType())])

HAND_FRAMES = T.StructType(
    [
        T.StructField("rig_id", T.LongType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("landmarks", T.ArrayType(POINT)),
    ]
)

DEVICE_STATUS = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("connected", T.BooleanType()),
        T.StructField("signalQuality", T.IntegerType()),
        T.StructField("batteryLevel", T.IntegerType()),
    ]
)

PLAYER_ACCOUNTS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

# Payload of an eSense message on the bus (one sample of one seat) and of a raw sample line.
ESENSE_PAYLOAD = T.StructType(
    [
        T.StructField("player", T.IntegerType()),
        T.StructField("attention", T.IntegerType()),
        T.StructField("meditation", T.IntegerType()),
        T.StructField("eegPower", BANDS),
        T.StructField("poorSignalLevel", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("timeStamp", T.LongType()),
    ]
)

# Payload of a gameEvent message and of a raw event line.
GAME_EVENT_PAYLOAD = T.StructType(
    [
        T.StructField("sessionId", T.StringType()),
        T.StructField("eventType", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("raceTimeSeconds", T.DoubleType()),
        T.StructField("users", ROSTER),
    ]
)

# Payload of the end-of-race signal and of the raceStarted channel.
END_SIGNAL_PAYLOAD = T.StructType([T.StructField("sessionId", T.StringType())])

# Blink and hand-gesture channel payloads.
BLINK_PAYLOAD = T.StructType(
    [T.StructField("player", T.IntegerType()), T.StructField("blink", T.IntegerType()), T.StructField("timeStamp", T.LongType())]
)
GESTURE_PAYLOAD = T.StructType([T.StructField("player", T.IntegerType()), T.StructField("timeStamp", T.LongType())])

# One packet of the headset's serial stream.
DEVICE_PACKET = T.StructType(
    [
        T.StructField("poorSignalLevel", T.IntegerType()),
        T.StructField(
            "eSense", T.StructType([T.StructField("attention", T.IntegerType()), T.StructField("meditation", T.IntegerType())])
        ),
        T.StructField("eegPower", BANDS),
        T.StructField("rawEeg", T.IntegerType()),
        T.StructField("blinkStrength", T.IntegerType()),
    ]
)

# One row of the trusted timeline: a sample or a game event.
TRUSTED_TIMELINE = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("player", T.IntegerType()),
        T.StructField("attention", T.IntegerType()),
        T.StructField("meditation", T.IntegerType()),
        T.StructField("poorSignalLevel", T.IntegerType()),
        T.StructField("is_signal_valid", T.BooleanType()),
        T.StructField("game_event_type", T.StringType()),
        *BANDS.fields,
    ]
)
