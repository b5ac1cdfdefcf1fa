"""Default thresholds and sizes of the analytics.

Every operator takes these as keyword arguments; the values here are the defaults.
"""

# Attention above this (strictly) counts as the focus zone; meditation above the calm one as calm.
FOCUS_THRESHOLD = 70
CALM_THRESHOLD = 60

# Population quantiles kept in the global statistics.
QUANTILES = (0.25, 0.5, 0.75, 0.9)

# Consistency label cut points on the attention standard deviation (strict "<").
STABLE_BELOW = 15.0
OSCILLATING_BELOW = 25.0

# Half width of the window around a game event, in milliseconds.
EVENT_WINDOW_MS = 5000

# Added to highBeta before dividing theta by it (fatigue ratio).
FATIGUE_EPSILON = 1e-6

# Race history kept in a profile; races averaged at each end of the history; improvement bands.
HISTORY_LENGTH = 10
EVOLUTION_SAMPLE = 3
IMPROVING_FACTOR = 1.1
DECLINING_FACTOR = 0.9

# Headset signal level at or below which the signal is 'ok', and the level meaning no signal.
POOR_SIGNAL_THRESHOLD = 0
NO_SIGNAL_LEVEL = 200

# Live dashboard: readings in the rolling mean, values in the recent series.
LIVE_MEAN_LENGTH = 300
LIVE_SERIES_LENGTH = 100

# Gestures: consecutive closed frames before a fist counts as held, and the fingertip landmarks.
DEBOUNCE_FRAMES = 5
FINGERTIPS = (8, 12, 16, 20)

# Cut points are rounded to this many decimals before strict comparisons.
CUT_POINT_DECIMALS = 6

# Sequence numbers per block of a chunked scan over one installation's log.
SEQ_BLOCK = 1 << 16
