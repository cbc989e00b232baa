"""Run independent test cases concurrently on a shared SparkSession, since small jobs spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

NUM_THREADS = 5


def run_checks_concurrently(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` for each distinct `name` of the selected tests using the calling fixture; yield futures by name."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(NUM_THREADS) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
