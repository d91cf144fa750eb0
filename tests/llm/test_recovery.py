import pytest

import corpus_pipeline
from landfall.llm import jobs
from tests.comparing import sorted_tuples
from tests.faults import losing_shuffle_output


@pytest.mark.parametrize("job", [corpus_pipeline.run, jobs.summarise_repeat_removal])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_tables, job):
    expected = sorted_tuples(job(spark, sample_tables))
    with losing_shuffle_output(spark):
        actual = sorted_tuples(job(spark, sample_tables))
    assert expected and actual == expected
