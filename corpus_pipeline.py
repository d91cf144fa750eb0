"""Pipeline from raw documents to training token files: filter, deduplicate, decontaminate, mix and tokenize.

Every stage takes the session, the previous stage's output, and the table directory described in
``landfall.llm.jobs``. All stages except the last preserve the input schema, including any extra columns. Empty
input produces empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from landfall.llm import jobs
from landfall.llm.corpus import read_table
from landfall.llm.decontamination import drop_contaminated
from landfall.llm.mixing import apply_mix
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.toxicity import drop_toxic
from landfall.storage.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents in ``sf_dir``.

    Each row is classified independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    examples, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(docs, jobs.train_toxicity_chain(examples, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null and empty texts form one cluster. Rows with a null id are kept; rows sharing an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept. Rows sharing an id (including null) are all dropped if any of them is contaminated.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, emitting one row each time a document is sampled.

    Null is treated as a regular source, and a null text has zero words. Rows sharing an id and source all get the
    highest repeat count among them. Ties on the sampling key are broken by id, so the result is deterministic.
    """
    return apply_mix(docs, jobs.build_source_mix_plan(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files, then read them back and return each document's position, length and checksum.

    Null and empty texts encode to just the end token. Duplicate rows are all written, and null ids sort first.
    """
    return jobs.token_files(docs, output_dir).checksums()


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each intermediate result, and return the final stage's output.

    Token files are written to ``tokens`` under ``output_dir``, or to scratch space if it is not given.
    """
    *document_stages, (_, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in document_stages:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release(docs)
        docs = stage_output
    return last_stage(spark, docs, sf_dir, output_dir)
