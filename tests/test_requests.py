import datetime
import json

import pytest
from spanloom.plans.runs.requests import run_notifications
from tests.support import assert_same_rows, at, run_sql, table, write_tables

# Synthetic workflow states; the email addresses and buckets do not exist.
PAYLOAD = {
    "run_id": "r",
    "run_date": "2024-01-01",
    "up_id": 7,
    "s3_prefix": "s3://b.invalid/r/",
}
TASKS = [{"Containers": [{"ExitCode": 0, "Reason": ""}, {"ExitCode": 9}]}]
STATES = [
    {
        "export": PAYLOAD,
        "Payload": {},
        "email": "a@example.invalid",
        "Ecs": {"Tasks": TASKS},
    },
    {
        "export": None,
        "Export": {"Payload": PAYLOAD},
        "email": None,
        "Email": "b@example.invalid",
    },
    {
        "Export": 3,
        "Payload": PAYLOAD,
        "email": "",
        "Email": "c@example.invalid",
        "ecs": [],
    },
    {
        "export": PAYLOAD,
        "email": 5,
        "ecs": {"tasks": [{"containers": [{"ExitCode": "1", "Reason": "é"}]}]},
    },
    {"export": PAYLOAD, "ecs": {"Tasks": [], "tasks": TASKS}},
    {"export": PAYLOAD, "ecs": {}, "Ecs": {"Tasks": TASKS}},
    {"export": {}, "Payload": PAYLOAD},
    {"EXPORT": PAYLOAD},
    *({"export": PAYLOAD | {"up_id": up_id}} for up_id in ("7", 7.0, True, None)),
    {"export": PAYLOAD | {"run_id": 1}},
    [{"export": PAYLOAD}],
]
GOOD = json.dumps(STATES[0])
STATE_TEXTS = [
    *map(json.dumps, STATES),
    GOOD[:-2],
    f"{GOOD} x",
    f"{GOOD}]",
    f"{GOOD},1",
    "",
    None,
]
STATE_TEXTS.append(GOOD.replace('"Payload"', '"email"'))


def first_present(node, *paths):
    for path in paths:
        value = node
        for key in path if isinstance(path, tuple) else [path]:
            children = dict(enumerate(value)) if isinstance(value, list) else value
            value = children.get(key) if isinstance(children, dict) else None
        if value is not None:
            return value
    return None


def build_expected_summary(state_json):
    def get_typed(expected_type, node, *paths):
        value = first_present(node, *paths)
        return value if type(value) is expected_type else None

    try:
        state = json.loads(state_json)
    except ValueError:
        return None
    payload = first_present(state, "export", ("Export", "Payload"), "Payload")
    required = [
        get_typed(type(example), payload, name) for name, example in PAYLOAD.items()
    ]
    if None in required:
        return None
    task = first_present(first_present(state, "ecs", "Ecs"), ("Tasks", 0), ("tasks", 0))
    container = first_present(task, ("Containers", 0), ("containers", 0))
    return (
        *required,
        f"s3://lake.invalid/scored/run_id={required[0]}/",
        get_typed(str, state, "email", "Email") or None,
        get_typed(int, container, "ExitCode"),
        get_typed(str, container, "Reason") or None,
    )


@pytest.fixture(scope="module")
def states_dir(spark, tmp_path_factory):
    rows = [
        (n, at("2024-01-01"), "r", None, 7, "FAILED", None, s)
        for n, s in enumerate(STATE_TEXTS)
    ]
    return write_tables(tmp_path_factory.mktemp("states"), run_requests=rows)


@pytest.mark.parametrize("folder", ["states_dir", "small_dir"])
def test_notifications_parse_all_state_formats_and_are_idempotent(
    spark, request, folder, tmp_path
):
    data_dir = request.getfixturevalue(folder)
    states = run_sql(
        data_dir, "FROM run_requests WHERE final_state IS NOT NULL"
    ).to_pylist()
    expected = {
        row["request_id"]: build_expected_summary(row["final_state"]) for row in states
    }

    run_notifications(spark, data_dir, str(tmp_path))
    actual_df = run_notifications(spark, data_dir, str(tmp_path))
    assert_same_rows(
        actual_df.drop("message"),
        [
            (key, bool(fields), *(fields or [None] * 8))
            for key, fields in expected.items()
        ],
    )
    for row in actual_df.collect():
        fields = {
            name: row[name] for name in actual_df.columns[2:-1] if row[name] is not None
        }
        assert json.loads(row.message or "null") == (fields or None)
    quarantined_df = spark.read.parquet(f"{tmp_path}/unusable_states").select(
        "request_id"
    )
    assert_same_rows(
        quarantined_df, [(key,) for key, fields in expected.items() if not fields]
    )
