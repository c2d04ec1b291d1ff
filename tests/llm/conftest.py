"""Run this package's Spark tests concurrently, since a single test leaves most cores idle.

This applies only to tests whose arguments are parametrised values and shared fixtures. Each test
still reports its own result, in the usual order.
"""

import inspect
from concurrent.futures import Future
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from spanloom.runtime.session import overridden
from tests.support import computed_ahead

SHARED_FIXTURES = {"spark", "tiny_dir", "small_dir"}
OUTCOME = pytest.StashKey[Future]()

settings.register_profile("beside-spark", suppress_health_check=[HealthCheck.too_slow])
settings.load_profile("beside-spark")


@pytest.fixture(scope="package", autouse=True)
def side_by_side(request, spark):
    jobs = {}
    for item in request.session.items:
        params = item.callspec.params if hasattr(item, "callspec") else {}
        fixtures = inspect.signature(item.function).parameters.keys() - params.keys()
        if (
            item.path.parent == Path(__file__).parent
            and {"spark"} <= fixtures <= SHARED_FIXTURES
        ):
            fixture_values = {name: request.getfixturevalue(name) for name in fixtures}
            jobs[item] = partial(item.function, **params, **fixture_values)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}), computed_ahead(
        jobs
    ) as futures:
        for item, future in futures.items():
            item.stash[OUTCOME] = future
        yield


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem):
    if OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[OUTCOME].result()
    return True
