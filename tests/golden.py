"""The two sample races of the game's own repository, as (t, attention, meditation, theta, highBeta).

Time offsets are milliseconds after each race's base time; the signal level is 0 throughout.
"""

RACE_A_BASE = 1761952135000
RACE_B_BASE = 1761947160000

T_A = [75, 1076, 2076, 3077, 4077, 5078, 6078, 7078, 8079, 9080, 10080, 11081, 12081, 13082, 14082]
T_B1 = [430, 1431, 2431, 3431, 4431, 5432, 6432, 7433, 8434, 9435, 10435, 11436, 12436, 13437, 14436]
T_B2 = [432, 1432, 2433, 3435, 4434, 5434, 6434, 7436, 8435, 9436, 10436, 11437, 12437, 13438, 14437]

SAMPLES = {
    ("A", 1): (
        T_A,
        [33, 37, 83, 18, 99, 53, 94, 4, 73, 92, 87, 71, 28, 58, 9],
        [41, 46, 79, 56, 85, 89, 99, 36, 97, 91, 44, 26, 24, 55, 1],
        [12862, 47906, 13079, 12432, 19902, 14298, 12912, 33042, 45444, 45046, 32394, 24609, 31217, 25562, 20221],
        [7433, 5957, 7829, 14815, 7791, 11680, 3547, 13723, 508, 2802, 5008, 14821, 14740, 8099, 2302],
    ),
    ("A", 2): (
        T_A,
        [8, 68, 65, 85, 10, 9, 95, 4, 77, 33, 58, 32, 6, 35, 87],
        [59, 63, 80, 62, 71, 10, 81, 53, 96, 82, 68, 54, 3, 56, 47],
        [48953, 36656, 17514, 11855, 20668, 32051, 45775, 17376, 35159, 10330, 45706, 47899, 27963, 23013, 33949],
        [7395, 3458, 9186, 5280, 7234, 14290, 14029, 12982, 11933, 3047, 10013, 880, 8924, 1199, 5526],
    ),
    ("B", 1): (
        T_B1,
        [58, 83, 10, 91, 51, 55, 27, 42, 64, 12, 23, 70, 86, 55, 100],
        [32, 41, 91, 13, 74, 9, 9, 39, 97, 0, 30, 77, 88, 25, 14],
        [18254, 12173, 37846, 48508, 35563, 18021, 24543, 47054, 13391, 25395, 41869, 31032, 49332, 19236, 10915],
        [599, 4800, 9566, 2521, 11962, 3667, 3587, 5407, 13757, 13561, 6705, 3272, 10922, 6056, 13253],
    ),
    ("B", 2): (
        T_B2,
        [29, 8, 25, 47, 72, 43, 48, 38, 49, 97, 33, 6, 28, 70, 26],
        [87, 25, 47, 40, 33, 44, 34, 8, 8, 19, 65, 88, 54, 77, 59],
        [46095, 15983, 35450, 47587, 15444, 25333, 14775, 12071, 16155, 19899, 36739, 27255, 26380, 10713, 23927],
        [11623, 2657, 1370, 11902, 8803, 2712, 14440, 11287, 12379, 6562, 3033, 7594, 12344, 13530, 12825],
    ),
}

# (race, player, event type, t)
EVENTS = [
    ("A", 1, "collision", 364),
    ("A", 1, "collision", 11370),
    ("A", 1, "overtake", 3366),
    ("A", 1, "overtake", 8368),
    ("B", 1, "overtake", 6044),
]


def sample_rows():
    rows = []
    seq = 0
    for (race, player), (ts, att, med, theta, high_beta) in SAMPLES.items():
        base = RACE_A_BASE if race == "A" else RACE_B_BASE
        for i, t in enumerate(ts):
            seq += 1
            bands = {"delta": 150000, "theta": theta[i], "lowAlpha": 5000, "highAlpha": 5000, "lowBeta": 5000,
                     "highBeta": high_beta[i], "lowGamma": 3000, "highGamma": 3000}
            rows.append((race, seq, player, att[i], med[i], bands, 0, "ok", None, base + t))
    return rows


def event_rows():
    rows = []
    for i, (race, player, kind, t) in enumerate(EVENTS):
        base = RACE_A_BASE if race == "A" else RACE_B_BASE
        rows.append((race, 1000 + i, race, kind, base + t, player, None, None))
    return rows
