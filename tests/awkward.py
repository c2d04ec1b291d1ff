"""A small warehouse of edge-case test data. All comments, paths and addresses are synthetic."""

import datetime
import random

from tests.brute_force import tokenise
from tests.support import at

TEXTS = [
    "So kind!! Very kind staff, thanks.",
    "kind kind kind kind staff... so so kind?",
    "Warmth everywhere, real Warmth",
    "  \tRude\xa0and\u2003slow\r\nvery slow\x1f ",
    "Love it 😀. kind 👩\u200d⚕\ufe0f staff ★ #1 🇬🇧",
    "İYİ ΉΡΕΜΟΣ cafe\u0301 𝓀𝒾𝓃𝒹 候诊室 kind_staff don’t",
    'He said "kind", then \\ left',
    "very kind staff and slow, rude desk. " * 70,
    "NA",
    "fine",
    "",
    " \n ",
    None,
]
THEMES = [
    ("Warmth", 1, "warmth", 0.4),
    ("Speed", 0, "speed", None),
    ("Manners", 2, "manners", 0.9),
]
WEIGHTS = {
    "kind": {"Warmth": 1.0, "Manners": 0.9375},
    "very": {"Warmth": 0.25, "Speed": 0.5, "Manners": 0.875},
    "staff": {"Warmth": 0.125},
    "slow": {"Speed": 1.0, "Retired": 1.0},
    "rude": {"Manners": 1.0, "Speed": 0.0},
    "warmth": {"Warmth": 1.0, "Speed": 1.0},
    "ήρεμος": {"Warmth": 0.75},
    "fine": {"Speed": 0.5},
    "😀": {"Warmth": 1.0},
    "!": {"Warmth": 0.25},
    "desk": {},
}


def _random_vector(rng: random.Random, length: int) -> list[float]:
    return [rng.randint(-64, 64) / 64 for _ in range(length)]


def _random_timestamp(rng: random.Random) -> datetime.datetime:
    return at("2024-01-29T23:30") + datetime.timedelta(hours=rng.randrange(0, 2400, 17))


def build_model_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    words = [
        (w, [*ws.items()], _random_vector(rng, 3), _random_vector(rng, 16))
        for w, ws in WEIGHTS.items()
    ]
    warmth_embedding = next(
        embedding for word, *_, embedding in words if word == "warmth"
    )
    points = [(_random_vector(rng, 16), rng.choice(THEMES)[0]) for _ in range(12)]
    points += [(warmth_embedding, "Warmth")] * 3 + [
        (points[0][0], "Speed"),
        (points[0][0], "Manners"),
    ]
    return {
        "theme_models": THEMES,
        "exclusion_lines": [("FINE",), (" fine\t",), ("",), ("\xa0İYİ",), ("unused",)],
        "model_words": words,
        "theme_neighbours": [(100 - i, *point) for i, point in enumerate(points)],
    }


def _spans(rng: random.Random, count: int) -> list[tuple]:
    """Generate random (key, theme, text, start, end, start token, end token), some invalid."""
    spans = []
    for _ in range(count):
        key = rng.randrange(len(TEXTS) + 1)
        text = (TEXTS[key] if key < len(TEXTS) else None) or "kind staff"
        tokens = tokenise(text) or [("", 0, 0)]
        first = rng.randrange(len(tokens))
        last = min(first + rng.randrange(4), len(tokens) - 1)
        start = tokens[first][1]
        end = min(tokens[last][2] + rng.randrange(2), len(text))
        invalid_offsets = [
            (start + 1, end + 1),
            (end, start),
            (-1, end),
            (start, 10**9),
            (start, start),
        ]
        offsets = rng.choice([(start, end)] * 20 + invalid_offsets)
        theme = rng.choice(["Warmth", "Warmth", "Speed", "Manners", "Retired", "Older"])
        spans.append((key, theme, text[start:end], *offsets, first, last + 1))
    return spans + rng.sample(spans, count // 8) + [(0, "Speed", "", 7, 7, 2, 2)]


def _build_request_rows(rng: random.Random) -> list[tuple]:
    day = datetime.date(2024, 2, 3)
    requests = [
        ("run-1", day, 1, "TIMED_OUT"),
        ("run-1", day, 2, "ABORTED"),
        ("run-1", None, 1, "QUEUED"),
        ("Run-1", day, 1, "QUEUED"),
        ("a/b=c %d", None, 2, "QUEUED"),
        ("007", None, 2, "QUEUED"),
        (None, None, 3, "QUEUED"),
        ("", day, 99, "QUEUED"),
        ("zero", day, 0, "QUEUED"),
        ("nobody", day, None, "QUEUED"),
        ("lower", day, 1, "queued"),
        ("", day, 1, "ABORTED"),
        *(
            (f"past-{n}", day, n % 4, rng.choice(["SUCCEEDED", "FAILED"]))
            for n in range(14)
        ),
    ]
    rows = []
    for request_id, request in enumerate(requests):
        started_at = _random_timestamp(rng)
        ended_at = rng.choice(
            [None, *(started_at + datetime.timedelta(hours=h) for h in (-1, 1, 4, 900))]
        )
        rows.append((request_id, started_at, *request, ended_at, None))
    return [*rows, (99, at("2024-04-20"), "run-1", day, 3, "TIMED_OUT", None, None)]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    keys = range(len(TEXTS) + 1)
    dates = [
        None,
        at("1970-01-01"),
        at("2024-02-03T00:00"),
        at("2024-02-03T23:59:59.999999"),
    ]
    facts = [
        (
            rng.choice(keys),
            rng.randint(1, 4),
            rng.choice([*dates, _random_timestamp(rng)]),
            _random_timestamp(rng),
        )
        for _ in range(30)
    ]
    labels = [
        (key, *span[:4], rng.choice(["yes", "no", None]))
        for key, *span in _spans(rng, 60)
    ]
    labels += [(9, None, None, None, None, None), (1, "Warmth", "kind", None, 4, "yes")]
    outputs = [
        (rng.randrange(4), rng.choice(["Warmth", "Retired"]), spans, scores)
        for spans in (None, [], [span[2:] for span in _spans(rng, 2)])
        for scores in (None, [], [0.9], [0.4, 0.1, 0.5, 0.7])
    ]
    raw_prefix = "s3://b/raw/run_date=2024-01-01/run_id="
    paths = [
        f"{raw_prefix}a-1/{name}"
        for name in ("", "x.PQ", "é/.csv", "Z z.parquet", "n.txt")
    ]
    paths += [
        f"{raw_prefix}a-12/_SUCCESS",
        f"{raw_prefix}/y.csv",
        "s3://b",
        "s3://b.c/",
        ".hidden",
        "d.x/..a.B",
    ]
    paths += [
        f"s3://b/scored/run_id=a-1/shard={n}/p.Parquet" for n in ("0", "1", "02", "12")
    ]
    return {
        **build_model_tables(),
        "cleaned_comments": [
            *enumerate(TEXTS),
            (2, TEXTS[2]),
            (2, TEXTS[2]),
            (12, None),
        ],
        "comment_facts": facts + facts[:4],
        "span_candidates": [
            (i, key, rng.choice([1, 2, None]), *span, score, _random_timestamp(rng))
            for i, (key, *span) in enumerate(_spans(rng, 320))
            for score in [rng.choice([0.4, 0.5, 0.9, 0.0, 1.0, rng.random()])]
        ],
        "retrained_outputs": [
            (i, *output, rng.choice(dates[1:])) for i, output in enumerate(outputs * 2)
        ],
        "labelled_spans": [
            (i, key, "test" if key % 3 == 0 else "train", *label)
            for i, (key, *label) in enumerate(labels)
            if key != 6
        ],
        "run_requests": _build_request_rows(rng),
        "scored_log": [
            (
                rng.choice(keys[::2]),
                rng.choice(["run-1", "Run-1"]),
                rng.randint(1, 3),
                _random_timestamp(rng),
            )
            for _ in range(12)
        ]
        + [(77, "idle", 1, dates[1])] * 2,
        "stored_files": [(path, i % 2, dates[1], None) for i, path in enumerate(paths)],
    }
