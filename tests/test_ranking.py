"""Test ranking operators with many partitions, so that groups cross partition boundaries."""

import random
import statistics

import pytest
from pyspark.sql.functions import desc, lit

from spanloom.operators.ranking import exact_median, running_totals, explode_range
from tests.support import assert_same_rows, at, force_multiple_partitions, table


@pytest.fixture(autouse=True)
def sliced(spark):
    with force_multiple_partitions(spark):
        yield


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.randrange(5)) for position in range(300)
    ]
    expected = [
        (
            *row,
            sum(w for g, p, w in rows if g == row[0] and p > row[1]),
            sum(w for g, _, w in rows if g == row[0]),
        )
        for row in rows
    ]
    actual_df = running_totals(
        table(spark, rows, "g string, p int, w int"), ["g"], [desc("p")], "w"
    )
    assert_same_rows(actual_df, expected)


def test_exact_median(spark):
    rng = random.Random(1)
    groups = {
        size: [float(rng.randrange(size)) for _ in range(size)]
        for size in (1, 2, 5, 6, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    actual_df = exact_median(table(spark, rows, "g int, v double"), ["g"], "v")
    assert_same_rows(
        actual_df,
        [(size, statistics.median(values)) for size, values in groups.items()],
    )


def test_explode_range_emits_every_value_of_a_large_range(spark):
    numbers_df = explode_range(spark.range(1), lit(3), lit(250_002), "n")
    assert numbers_df.selectExpr("count(*)", "count(DISTINCT n)", "max(n)").first() == (
        250_000,
        250_000,
        250_002,
    )


@pytest.fixture(scope="module")
def warehouse():
    """Build comments and facts skewed towards one organisation.

    The data has few distinct dates, duplicate join keys on both sides and late-arriving rows.
    """
    rng = random.Random(2)
    comments = [(key, None if key % 11 == 0 else "text") for key in range(1500)]
    comments += comments[5:25] * 3
    days = [
        None,
        *(at(f"2024-01-0{day}T{hour}:00") for day in range(1, 8) for hour in (10, 20)),
    ]
    facts = [
        (
            rng.randrange(1600),
            rng.choice([1, 1, 1, 2]),
            rng.choice(days),
            rng.choice(days[1:]),
        )
        for _ in range(2400)
    ]
    return comments, facts


def get_latest_comments(comments, facts, up_id, limit):
    keys = [key for key, text in comments if text is not None]
    pairs = [
        (key, posted_at and posted_at.date())
        for key, fact_up_id, posted_at, _ in facts
        if fact_up_id == up_id
        for _ in range(keys.count(key))
    ]
    return sorted(
        pairs, key=lambda p: (p[1] is not None, p[1] and -p[1].toordinal(), p[0])
    )[:limit]
