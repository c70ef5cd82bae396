"""Run a module's independent tests concurrently, since a single small Spark job leaves most cores idle.

In a module marked `side_by_side`, a test is eligible if its function-scoped fixtures are limited to a temporary
directory and session configuration. Each eligible test gets its own SparkSession. All other tests run serially.
"""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import LARGE_DATA_CONF

_OUTCOME_KEY = pytest.StashKey[Future]()
_SUPPORTED_FIXTURES = {"request", "tmp_path", "as_if_large", "either_join"}


def get_test_outcome(test: pytest.Function) -> Future | None:
    """Return the completed future for `test`, or None if it must run serially.

    The first call for an eligible test runs all eligible tests in its module.
    """
    if _can_run_concurrently(test) and _OUTCOME_KEY not in test.stash:
        eligible_tests = [
            item
            for item in test.session.items
            if item.module is test.module and _can_run_concurrently(item)
        ]
        test_kwargs = [
            _resolve_test_arguments(item, test._request) for item in eligible_tests
        ]
        with ThreadPoolExecutor(6) as pool:
            for item, kwargs in zip(eligible_tests, test_kwargs):
                item.stash[_OUTCOME_KEY] = pool.submit(item.function, **kwargs)
    return test.stash.get(_OUTCOME_KEY, None)


def _get_test_params(test: pytest.Function) -> dict:
    return test.callspec.params if hasattr(test, "callspec") else {}


def _can_run_concurrently(test: pytest.Function) -> bool:
    function_fixtures = {
        name
        for name, defs in test._fixtureinfo.name2fixturedefs.items()
        if defs[-1].scope == "function"
    }
    return (
        bool(test.get_closest_marker("side_by_side"))
        and function_fixtures <= _SUPPORTED_FIXTURES | _get_test_params(test).keys()
    )


def _resolve_test_arguments(
    test: pytest.Function, request: pytest.FixtureRequest
) -> dict:
    session, overrides = request.getfixturevalue(
        "spark"
    ).newSession(), _get_test_params(test)
    for key, value in (
        LARGE_DATA_CONF
        if "as_if_large" in test.fixturenames
        else overrides.get("either_join", {})
    ).items():
        session.conf.set(key, value)
    tmp_dir = request.getfixturevalue("tmp_path_factory").mktemp("test")
    overrides = {
        "spark": session,
        "tmp_path": tmp_dir,
        "as_if_large": None,
        **overrides,
    }
    param_names = inspect.signature(test.function).parameters
    return {
        name: overrides[name] if name in overrides else request.getfixturevalue(name)
        for name in param_names
    }
