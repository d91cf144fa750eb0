"""Classify pages by URL, using a curated list first and then association rules mined from labelled URLs.

The rules are class association rules (Liu, Hsu and Ma, "Integrating classification and association rule mining",
1998): sets of URL tokens that predict the label "blocked" with high confidence.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.codes import literal
from landfall.llm.corpus import get_hot_join_keys, materialize_for_join
from landfall.operators.grouping import summarise
from landfall.operators.partitioning import repartition_by_hash
from landfall.storage.scratch import (
    materialize,
    materialize_and_measure,
    release,
    temporary_tables,
)

ALLOW, BLOCK = "allow", "block"

MIN_SUPPORT = 0.002
MIN_URLS = 5
MIN_CONFIDENCE = 0.9
SHORT_URL_TOKENS = 8
MAX_CANDIDATES = 200_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_PART_NAMES = ("host", "path", "query")
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# (sorted tokens, number of blocked URLs containing the itemset, total number of URLs containing it)
_CountedItemset = tuple[tuple[str, ...], int, int]


class ListedRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


class MinedRule(NamedTuple):
    """A rule that blocks URLs with all ``tokens``. ``support`` and ``confidence`` are measured on the labelled URLs."""

    tokens: tuple[str, ...]
    support: float
    confidence: float


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return ``page_id, url, host, path, rule, verdict`` for every row; the last two are null if no rule matches.

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty if the URL is null or has no
    ``://``. The longest matching rule takes precedence, with ties broken by list order.
    """
    parsed = pages.select(
        "page_id",
        "url",
        _ascii_lower(_extract_url_part("host")).alias("host"),
        _extract_url_part("path").alias("path"),
    )
    host = F.concat(F.lit("."), "host")
    path = F.col("path")
    match_exprs = [
        F.when(
            host.endswith(f".{rule.host}") & path.startswith(rule.path),
            F.lit([rule.name, rule.verdict]),
        )
        for rule in sorted(listed_rules, key=lambda rule: -len(rule.name))
    ]
    matched = parsed.withColumn(
        "chosen", F.coalesce(*match_exprs, F.lit(None).cast("array<string>"))
    )
    return matched.selectExpr(
        *parsed.columns, "chosen[0] AS rule", "chosen[1] AS verdict"
    )


@temporary_tables()
def mine_rules(
    examples: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
    short_url_tokens: int = SHORT_URL_TOKENS,
) -> list[MinedRule]:
    """Mine all rules from all ``url, blocked`` rows, sorted by descending confidence and then support.

    An itemset is frequent if the number of blocked URLs containing it is at least ``min_urls`` and at least
    ``min_support`` of all labelled URLs. It becomes a rule if it reaches ``min_confidence`` over all labelled URLs and
    no proper subset does. Tokens that occur in the same URLs are mined as one item, then expanded into separate rules.

    A URL with n frequent tokens has up to 2 ** n frequent itemsets, so FP-growth runs only on URLs with at most
    ``short_url_tokens``. Itemsets from longer URLs are mined level-wise and pruned once they cannot lead to a rule.
    The setting only divides the work and does not affect the result. FP-growth produces at most
    ``2 ** short_url_tokens / min_support`` candidates; settings that allow more than ``MAX_CANDIDATES`` are rejected.

    Rows with a null are ignored. Duplicate URLs count once, and are blocked if any of their rows is.
    """
    if 2**short_url_tokens > min_support * MAX_CANDIDATES:
        raise ValueError(
            f"2 ** short_url_tokens / min_support must not exceed {MAX_CANDIDATES}"
        )
    distinct_urls = summarise(
        examples.select("url", "blocked").dropna(),
        ["url"],
        blocked="max(boolean(blocked))",
    )
    labelled, totals = materialize_and_measure(
        distinct_urls.select("url", "blocked", _tokenize_url().alias("tokens")),
        urls="count(*)",
    )
    min_count = max(min_urls, min_support * totals["urls"])
    baskets, equivalent_tokens = _build_baskets(labelled, min_count)
    baskets, url_counts = materialize_and_measure(
        baskets.selectExpr(
            "*", f"blocked AND size(tokens) > {short_url_tokens:d} AS is_long"
        ),
        short_urls="count_if(blocked AND NOT is_long)",
        long_urls="count_if(is_long)",
    )
    basket_stats = summarise(
        baskets,
        ["tokens"],
        blocked="count_if(blocked)",
        urls="count(*)",
        is_long="any(is_long)",
    )
    candidates = _mine_frequent_itemsets(
        baskets.where("blocked AND NOT is_long"), url_counts["short_urls"], min_count
    )
    itemsets = _filter_by_confidence(basket_stats, candidates, min_confidence)
    if url_counts["long_urls"]:
        itemsets += _grow_itemsets(materialize(basket_stats), min_count, min_confidence)
    itemset_metrics = {
        tokens: (blocked / totals["urls"], blocked / urls)
        for tokens, blocked, urls in itemsets
    }
    minimal_rules = [
        MinedRule(tuple(sorted(rule_tokens)), *metrics)
        for tokens, metrics in itemset_metrics.items()
        if not any(
            subset in itemset_metrics
            for size in range(1, len(tokens))
            for subset in combinations(tokens, size)
        )
        for rule_tokens in product(
            *(equivalent_tokens.get(token, [token]) for token in tokens)
        )
    ]
    return sorted(
        minimal_rules, key=lambda rule: (-rule.confidence, -rule.support, rule.tokens)
    )


def classify_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: Sequence[MinedRule],
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, mined_rule`` for every ``page_id, url`` row.

    ``rule`` comes from ``apply_listed_rules`` and takes precedence. Otherwise the page is blocked if its URL contains
    all tokens of a mined rule, and allowed if not, as are null and malformed URLs. ``mined_rule`` names the first
    matching mined rule, even if a listed rule overrides it. Null ids and duplicate rows are preserved.
    """
    listed_columns = ["page_id", "url", "host", "path", "rule", "verdict"]
    token_matches = _with_matches(
        apply_listed_rules(pages, listed_rules).withColumn("tokens", _tokenize_url()),
        [r.tokens for r in mined_rules],
    )
    page_matches = summarise(
        token_matches,
        listed_columns,
        number="min(array_min(matches))",
        copies="count_if(coalesce(place, 0) = 0)",
    )
    rule_names = [
        (rule_id, " ".join(rule.tokens)) for rule_id, rule in enumerate(mined_rules)
    ]
    rule_lookup = pages.sparkSession.createDataFrame(
        rule_names, "number int, mined_rule string"
    ).hint("broadcast")
    classified = page_matches.join(rule_lookup, "number", "left").selectExpr(
        "*", "explode(sequence(1, copies))"
    )
    verdict_expr = f"coalesce(verdict, if(mined_rule IS NULL, {literal(ALLOW)}, {literal(BLOCK)})) AS verdict"
    return classified.selectExpr(
        "page_id", "host", "path", "rule", verdict_expr, "mined_rule"
    )


def _extract_url_part(name: str) -> Column:
    return F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PATTERN, _PART_NAMES.index(name) + 1
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _tokenize_url() -> Column:
    """Extract the distinct alphabetic tokens of a URL, each prefixed with its URL part, as in ``host:casino``."""

    def tokenize_part(name: str) -> Column:
        tokens = F.regexp_extract_all(
            _ascii_lower(_extract_url_part(name)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{name}:"), token))

    return F.array_distinct(F.concat(*map(tokenize_part, _PART_NAMES)))


def _build_baskets(
    labelled: DataFrame, min_count: float
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return ``blocked, tokens`` with each URL's sorted frequent tokens, and equivalent tokens keyed by representative.

    Tokens are equivalent if they occur in the same URLs, which is detected by equal counts and equal URL digests.
    """
    url_tokens = labelled.selectExpr("url", "blocked", "explode(tokens) AS token")
    counts = summarise(
        url_tokens,
        ["token"],
        hits="count_if(blocked)",
        urls="count(*)",
        digest="bit_xor(xxhash64(url))",
    )
    frequent = counts.where(counts.hits >= min_count)
    token_groups = materialize(
        summarise(
            frequent,
            ["hits", "urls", "digest"],
            token="min(token)",
            twins="collect_list(token)",
        )
    )
    basket_items = get_hot_join_keys(token_groups, ["token"], "urls").join(
        url_tokens, token_groups.select("token"), ["token"], spread_by="url"
    )
    baskets = summarise(
        basket_items, ["url", "blocked"], tokens="sort_array(collect_list(token))"
    ).drop("url")
    return baskets, dict(
        token_groups.where("size(twins) > 1").select("token", "twins").collect()
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, basket_count: int, min_count: float
) -> list[tuple[str, ...]]:
    if basket_count < min_count:
        return []
    n_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    # Subtract 0.5 so that rounding the support fraction cannot raise the minimum count by one URL.
    min_support = max(min_count - 0.5, 0) / max(basket_count, 1)
    model = FPGrowth(
        itemsCol="tokens", minSupport=min_support, numPartitions=n_partitions
    ).fit(baskets)
    itemsets = (
        model.freqItemsets.where(F.col("freq") >= min_count)
        .select(F.sort_array("items"))
        .collect()
    )
    return sorted(tuple(tokens) for (tokens,) in itemsets)


def _filter_by_confidence(
    basket_stats: DataFrame,
    candidates: Sequence[tuple[str, ...]],
    min_confidence: float,
) -> list[_CountedItemset]:
    token_matches = _with_matches(
        repartition_by_hash(basket_stats, "tokens", "urls"), candidates
    )
    candidate_matches = token_matches.selectExpr(
        "blocked", "urls", "explode(matches) AS candidate"
    )
    counts = summarise(
        candidate_matches, ["candidate"], blocked="sum(blocked)", urls="sum(urls)"
    )
    confident = counts.where(counts.blocked / counts.urls >= min_confidence)
    return [
        (candidates[itemset_id], blocked, urls)
        for itemset_id, blocked, urls in confident.collect()
    ]


def _grow_itemsets(
    basket_stats: DataFrame, min_count: float, min_confidence: float
) -> Iterator[_CountedItemset]:
    """Yield the minimal frequent, confident itemsets that occur in a long URL, counted level-wise over all URLs.

    An itemset is pruned only if no superset can be a rule: it is infrequent, it already reaches ``min_confidence``,
    no distinct basket containing it does, or one of its tokens excludes no additional allowed URL.
    """
    is_confident = F.col("blocked") / F.col("urls") >= min_confidence
    flagged_baskets = repartition_by_hash(basket_stats, "tokens", "urls").withColumn(
        "is_confident", is_confident
    )
    occurrences = flagged_baskets.selectExpr(
        "*", "explode(tokens) AS token"
    ).withColumn("items", F.array("token"))
    later_tokens = F.expr(
        "explode(slice(tokens, int(array_position(tokens, token)) + 1, size(tokens)))"
    )
    frontier = None
    while True:
        counts = summarise(
            occurrences,
            ["items"],
            blocked="sum(blocked)",
            urls="sum(urls)",
            is_wanted="any(is_long) AND any(is_confident)",
        )
        frequent = counts.where(counts.is_wanted & (counts.blocked >= min_count)).drop(
            "is_wanted"
        )
        level = materialize(
            frequent
            if frontier is None
            else _generate_candidate_itemsets(frequent, frontier)
        )
        yield from (
            (tuple(items), blocked, urls)
            for items, blocked, urls in level.where(is_confident).collect()
        )
        frontier = materialize_for_join(
            level.where(~is_confident).selectExpr("items", "urls - blocked AS allowed")
        )
        release(level)
        if frontier.isEmpty():
            return
        occurrences = occurrences.join(frontier, "items", "semi").withColumn(
            "token", later_tokens
        )
        occurrences = occurrences.withColumn(
            "items", F.array_append("items", F.col("token"))
        )


def _generate_candidate_itemsets(counts: DataFrame, frontier: DataFrame) -> DataFrame:
    """Keep the k-itemsets whose (k-1)-subsets are all in ``frontier`` and each match more allowed URLs."""
    exploded = counts.selectExpr(
        "items AS whole", "blocked", "urls", "explode(items) AS token"
    )
    subset_matches = exploded.withColumn(
        "items", F.expr("array_remove(whole, token)")
    ).join(frontier, "items")
    subset_counts = summarise(
        subset_matches,
        ["whole", "blocked", "urls"],
        wider="count_if(allowed > urls - blocked)",
    )
    return subset_counts.where("wider = size(whole)").selectExpr(
        "whole AS items", "blocked", "urls"
    )


def _with_matches(urls: DataFrame, itemsets: Sequence[tuple[str, ...]]) -> DataFrame:
    """Return one row per URL and token, with its position (``place``) and matching itemset indices (``matches``).

    The inverted index lists each itemset once, under its token that appears in the fewest itemsets. A URL is tested
    only against the itemsets indexed under its own tokens.
    """
    token_counts = Counter(token for tokens in itemsets for token in tokens)
    postings = defaultdict(list)
    for itemset_id, tokens in enumerate(itemsets):
        postings[min(tokens, key=token_counts.get)].append((itemset_id, list(tokens)))
    schema = "token string, sets array<struct<number: int, needed: array<string>>>"
    index = urls.sparkSession.createDataFrame(list(postings.items()), schema).hint(
        "broadcast"
    )
    joined = urls.selectExpr("*", "posexplode_outer(tokens) AS (place, token)").join(
        index, "token", "left"
    )
    match_expr = "filter(sets, listed -> forall(listed.needed, token -> array_contains(tokens, token)))"
    return joined.selectExpr(*urls.columns, "place", f"{match_expr}.number AS matches")
