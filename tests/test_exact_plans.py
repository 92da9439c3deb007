"""Compare every plan that has an exact result with its brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from feedweir.plans.index import all_plans
from tests.brute_force import employees, feeds, landing, patients, topics
from tests.helpers import assert_same_rows

REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for name in all_plans()
    for module in (feeds, landing, topics, patients, employees)
    if hasattr(module, name)
}


@pytest.fixture(scope="module")
def results(request, spark, archive):
    """Return a future per selected plan. Plans run concurrently, as jobs sharing a session must."""
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(all_plans()[name], spark, archive.folder)
            for name in selected
        }


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_plan_matches_brute_force(results, archive, name):
    assert_same_rows(results[name].result(), REFERENCE_IMPLEMENTATIONS[name](archive))
