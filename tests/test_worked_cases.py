from __future__ import annotations

import pytest

from auditweir.queries import catalog
from tests.builders import write_tables
from tests.support import side_by_side, collect_tuples
from tests.worked_cases import CASES


def round_and_sort(rows: list[tuple]) -> list[tuple]:
    rounded = (
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
    return sorted(rounded, key=repr)


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("worked")

    def run_job(name: str) -> list[tuple]:
        return collect_tuples(
            catalog()[name](spark, write_tables(base_dir / name, CASES[name][0]))
        )

    with side_by_side(request, run_job) as results:
        yield results


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(worked_results, name):
    assert round_and_sort(worked_results[name].result()) == round_and_sort(
        CASES[name][1]
    )
