"""Jobs that run each operator with its production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.corpus import get_hot_join_keys, read_table
from landfall.llm.decontamination import find_contamination
from landfall.llm.html_text import extract_text
from landfall.llm.language import identify_languages, train_language_model
from landfall.llm.mixing import plain_text_score, plan_mix
from landfall.llm.quality import assess_quality
from landfall.llm.simhash import find_near_duplicate_groups
from landfall.llm.substrings import remove_repeats
from landfall.llm.token_files import TokenFiles, write_token_files
from landfall.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from landfall.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_rules,
)
from landfall.operators.grouping import summarise
from landfall.storage.scratch import materialize, resolve_output_path

# Assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2

URL_LIST = (
    ListedRule(ALLOW, "com"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)

# Hold out 25% of the documents from language model training to evaluate its accuracy.
_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 4 <=> 2"

_TITLE_LENGTH = 60


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(f"NOT {_HOLDOUT_CONDITION}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id among its near-duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item that would contaminate an evaluation."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def flag_toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_toxicity_chain(docs, read_table(spark, data_dir, "labels"))
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words to sample from each document for a data mix the same size as the corpus."""
    return build_source_mix_plan(read_table(spark, data_dir, "documents"))


def summarise_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate text against earlier documents, returning removed word counts and a hash of the remaining text."""
    deduplicated = remove_repeats(read_table(spark, data_dir, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files and read back each document's location, length and checksum."""
    return token_files(read_table(spark, data_dir, "documents"), output_dir).checksums()


def filter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from labelled pages."""
    pages, docs, labels = (
        read_table(spark, data_dir, name) for name in ("pages", "documents", "labels")
    )
    return classify_urls(
        pages, URL_LIST, mine_rules(build_labelled_urls(pages, docs, labels))
    )


def check_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    return assess_quality(read_table(spark, data_dir, "documents")).drop("failed_rule")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    return extract_text(read_table(spark, data_dir, "pages"))


def train_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Train a classifier chain that predicts spam first, then toxicity."""
    return train_chain(
        docs,
        labels.selectExpr("doc_id", "quality = 0 AS spam", "toxic"),
        ["spam", "toxic"],
    )


def build_source_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a data mix weighted by ``SOURCE_WEIGHTS``, prioritising plain prose in partial epochs."""
    return plan_mix(docs, SOURCE_WEIGHTS, quality=plain_text_score(F.col("text")))


def token_files(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> TokenFiles:
    """Write the ``tokens`` directory using the vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return write_token_files(
        docs,
        resolve_output_path(docs.sparkSession, output_dir, "tokens"),
        vocab_path,
        END_OF_DOCUMENT_ID,
    )


def build_labelled_urls(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Build ``url, blocked`` training rows from ``URL_LIST`` verdicts and document labels.

    Labels are keyed by document and pages have no document id, so page titles are joined to documents' first lines.
    A page inherits the label only if all matching documents agree, and is blocked if they are toxic or low quality.
    """
    rule_labels = apply_listed_rules(pages, URL_LIST).select(
        "url", (F.col("verdict") == BLOCK).alias("blocked")
    )
    first_line = F.substring_index(F.substring("text", 1, _TITLE_LENGTH), "\n", 1)
    doc_labels = labels.selectExpr("doc_id", "toxic = 1 OR quality = 0 AS blocked")
    headlines = docs.select(
        "doc_id", _extract_letters(first_line).alias("headline")
    ).join(doc_labels, "doc_id")
    headline_labels = summarise(
        headlines,
        ["headline"],
        blocked="if(min(blocked) = max(blocked), min(blocked), NULL)",
    )
    title = _extract_letters(F.regexp_extract("html", "(?i)<title>([^<]*)", 1))
    titles = materialize(pages.select("url", title.alias("headline"))).where(
        "headline != ''"
    )
    hot_keys = get_hot_join_keys(
        summarise(titles, ["headline"], pages="count(*)"), ["headline"], "pages"
    )
    return rule_labels.unionByName(
        hot_keys.join(titles, headline_labels, ["headline"], spread_by="url").drop(
            "headline"
        )
    )


def _extract_letters(text: Column) -> Column:
    return F.regexp_replace(text, r"&#?\w+;|\P{L}", "")
