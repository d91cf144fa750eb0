"""Mix sources to target weights: full epochs first, then a weighted sample up to each source's word budget.

Sampling follows Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006: a document's key is
an exponential variate divided by its quality weight, so selecting documents in ascending key order samples them
without replacement in proportion to their weights.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.codes import literal
from landfall.llm.corpus import get_hot_join_keys, materialize_for_join
from landfall.llm.prefix_sums import with_exclusive_prefix_sum
from landfall.llm.words import WORD_PATTERN
from landfall.operators.grouping import summarise
from landfall.operators.joins import join_null_safe
from landfall.storage.scratch import materialize, release

MAX_EPOCHS = 3

type SourceWeights = Mapping[str | None, float] | Sequence[float]


def plain_text_score(text: Column) -> Column:
    """Return a fallback quality weight from 0 to 1: 1 for plain prose, 0.5 at 2% markup characters."""
    markup_count = F.regexp_count(text, F.lit("[#*$%&|<>!]"))
    return 1 / (1 + 50 * markup_count / (F.octet_length(text) + 1))


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id, size, source_size, target, taken, source, copies`` for every row. Sizes are word counts.

    The budget, ``budget_share`` of the total word count, is divided among sources by ``weights``. This is either a
    mapping, where missing sources have weight 0, or a sequence assigned cyclically to sources in code point order,
    nulls last. Each ``target`` is capped at ``max_epochs`` times the source size, and the excess is redistributed.

    Each source contributes as many full epochs as fit in its target. To fill the remainder, whole documents are
    selected in key order while they bring the running total closer to the target, so the error is at most half a
    document. ``quality`` is a column over ``docs`` and defaults to 1; null or non-positive values sort last. Keys
    are derived from ``seed`` and ``doc_id``, with ties broken by id and size, so the result is deterministic.

    Null text has size 0, and null is treated as its own source. Duplicate rows count as separate documents, and
    rows with null ids share one random number. A source with no words contributes nothing.
    """
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long")), 12)
        + 0.5
    ) / 2.0**52
    weight = F.nanvl(
        F.lit(1.0) if quality is None else quality.cast("double"), F.lit(0.0)
    )
    doc_sizes = materialize(
        docs.select(
            F.col("doc_id").cast("long"),
            F.col("source").cast("string"),
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.coalesce(
                F.try_divide(-F.ln(uniform), F.greatest(weight, F.lit(0.0))),
                F.lit(float("inf")),
            ).alias("key"),
        )
    )
    sources = materialize(
        _with_weights(
            summarise(doc_sizes, ["source"], source_size="sum(size)", n="count(*)"),
            weights,
        )
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = "struct(source) AS slot"
    targets = _with_targets(sources, budget_share, max_epochs).selectExpr(
        join_key, "source_size", "target"
    )
    hot_keys = get_hot_join_keys(sources.selectExpr(join_key, "n"), ["slot"], "n")

    cumulative_sizes = with_exclusive_prefix_sum(
        doc_sizes,
        "size",
        "size_before",
        order_by=["key", "doc_id", "size"],
        within="source",
    )
    release(doc_sizes)
    with_targets = hot_keys.join(
        cumulative_sizes.selectExpr("*", join_key),
        targets,
        ["slot"],
        spread_by="doc_id",
    )
    epochs = "floor(target / greatest(source_size, 1))"
    in_last_epoch = f"{epochs} * source_size + size_before + size / 2 < target"
    plan = with_targets.selectExpr(
        "*", f"int({epochs}) + int({in_last_epoch}) AS copies"
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count in ``plan``, preserving all columns.

    Rows with the same id and source are indistinguishable, so they all use the highest copy count among them.
    """
    copies = summarise(
        plan.where("copies > 0"),
        ["doc_id", "xxhash64(source) AS source"],
        copies="max(copies)",
    )
    keyed_docs = docs.selectExpr(
        "doc_id", "xxhash64(string(source)) AS source", "struct(*) AS document"
    )
    sampled_docs = join_null_safe(
        keyed_docs, materialize_for_join(copies), ["doc_id", "source"]
    )
    return sampled_docs.selectExpr("document", "explode(sequence(1, copies))").select(
        "document.*"
    )


def _with_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("At least one weight is needed, and none may be negative")
    if isinstance(weights, Mapping):
        key, weights_by_key = F.col("source"), weights
    else:
        with_null_flag = sources.selectExpr("*", "source IS NULL AS unnamed")
        sources = with_exclusive_prefix_sum(
            with_null_flag, "1", "place", order_by=["unnamed", "source"]
        )
        key, weights_by_key = F.col("place") % len(values), dict(enumerate(values))
    cases = (
        F.when(key.eqNullSafe(name), float(weight))
        for name, weight in weights_by_key.items()
    )
    return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target`` by water-filling until no more sources reach their cap. Each iteration collects one row."""
    cap = f"source_size * {max_epochs:d}"
    words_per_weight = 0.0
    previous_count = None
    while True:
        is_uncapped = f"weight > 0 AND weight * {literal(words_per_weight)} < {cap}"
        total_words, capped_words, uncapped_weight, uncapped_count = sources.selectExpr(
            "sum(source_size)",
            f"sum(if(weight > 0 AND NOT ({is_uncapped}), {cap}, 0))",
            f"double(sum(if({is_uncapped}, CAST(weight AS DECIMAL(38, 18)), 0)))",
            f"count_if({is_uncapped})",
        ).first()
        if not uncapped_weight or uncapped_count == previous_count:
            return sources.selectExpr(
                "*",
                f"least(double({cap}), weight * {literal(words_per_weight)}) AS target",
            )
        words_per_weight = max(
            words_per_weight,
            (total_words * budget_share - capped_words) / uncapped_weight,
        )
        previous_count = uncapped_count
