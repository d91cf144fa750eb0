import pytest

from landfall.plans.facts import build_fact_table
from landfall.reports.admissions import link_traveller_records
from tests.comparing import sorted_tuples
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize("job", [build_fact_table, link_traveller_records])
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_tables, job):
    expected = sorted_tuples(job(spark, awkward_tables))
    with losing_shuffle_output(spark):
        actual = sorted_tuples(job(spark, awkward_tables))
    assert expected and actual == expected
