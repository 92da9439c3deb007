"""Allowing and blocking URLs by written rules and by mined ones, with built-in functions only.

FP-growth finds the combinations of tokens that are frequent among blocked URLs. Each is then
counted against all labelled URLs, and kept if it has the support and confidence asked for. A rule
is indexed under its rarest token, so a URL meets only the rules that share a token with it.

URLs are mined whole, less the tokens that no smallest rule combines: the infrequent ones, and those
that are a rule alone. Since n tokens have 2**n combinations, those of a URL that is still long are
grown a token at a time instead, and only while they can lead to a new rule.
"""

import functools
import math
import string
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweir.functions.binding import let
from feedweir.llm.expressions import unused_column_name, with_struct_fields
from feedweir.llm.joins import add_lookup_column, inner_join
from feedweir.llm.workers import get_shuffle_partitions
from feedweir.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class SiteRule:
    """A verdict on a host, its subdomains, and the paths there that start with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as it is written, such as `example.com/en/`."""
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """What a mined rule must reach.

    Its tokens must be in `min_support` of the blocked URLs, and in `min_urls` of them at least; and
    `min_confidence` of the labelled URLs that have them must be blocked. FP-growth takes the URLs
    that have up to `short_basket` tokens to combine; that number doesn't change the rules.
    """

    min_support: float = 0.02
    min_urls: int = 2
    min_confidence: float = 0.9
    short_basket: int = 8


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def extract_url_tokens(url: Column) -> Column:
    """The distinct runs of letters in a URL, lower-cased and marked by where they stand."""

    def of_part(group: int, mark: str) -> Column:
        runs = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(runs, lambda run: F.concat(F.lit(f"{mark}:"), run))

    return F.array_distinct(
        F.concat(of_part(1, "host"), of_part(2, "path"), of_part(3, "query"))
    )


def label_by_host_words(pages: DataFrame, words: Collection[str]) -> DataFrame:
    """`url, blocked`: weak labels for a crawl that has none, by words that give a host away."""
    seeds = F.lit([f"host:{word}" for word in words])
    return pages.select(
        "url",
        F.arrays_overlap(extract_url_tokens(F.col("url")), seeds).alias("blocked"),
    )


def _mine_frequent_itemsets(baskets: DataFrame, needed: int) -> DataFrame:
    miner = FPGrowth(
        itemsCol="tokens",
        minSupport=min((needed - 0.5) / max(baskets.count(), 1), 1.0),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    return miner.fit(baskets).freqItemsets.select(F.sort_array("items").alias("items"))


def _join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Each row with each rule whose `items` are all among its `tokens`."""
    postings = inner_join(rows.withColumn("token", F.explode("tokens")), rules, "token")
    return postings.filter(F.size(F.array_except("items", "tokens")) == 0)


def _with_support(
    combinations: DataFrame, shapes: DataFrame, singles: DataFrame
) -> DataFrame:
    """Add each combination's rarest `token`, its `support`, and how many `urls` have it."""
    keys = combinations.columns
    index = materialize(
        combinations.withColumn("token", F.explode("items"))
        .join(singles.select("token", "urls"), "token")
        .groupBy(*keys)
        .agg(F.min_by("token", F.struct("urls", "token")).alias("token"))
    )
    return materialize(
        _join_matching_rules(shapes, index).groupBy(*keys, "token").agg(*_sum_counts())
    )


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("support", "urls")]


def _generate_candidate_itemsets(
    baskets: DataFrame, shapes: DataFrame, singles: DataFrame, weak: Column
) -> Iterator[DataFrame]:
    """The counted combinations of `baskets` that may be smallest rules, one table for each size.

    All parts of such a rule are `weak`. Each of its tokens also rules out some allowed URL that the
    others don't, or the rule would be as confident without it; and the same holds in every part.
    """
    allowed = F.col("urls") - F.col("support")
    growing = singles
    while not growing.isEmpty():
        stems = _join_matching_rules(baskets, growing).select(
            "items", F.explode("tokens").alias("extra")
        )
        longer = stems.filter(F.col("extra") > F.element_at("items", -1))
        longer = longer.select(
            F.array_append("items", F.col("extra")).alias("items")
        ).distinct()
        parts = longer.select("items", F.explode("items").alias("extra")).join(
            growing.select(F.col("items").alias("part"), allowed.alias("allowed")),
            F.array_remove("items", F.col("extra")) == F.col("part"),
        )
        candidates = parts.groupBy("items").agg(
            F.count("*").alias("parts"), F.min("allowed").alias("allowed_before")
        )
        counted = _with_support(
            candidates.filter(F.col("parts") == F.size("items")), shapes, singles
        )
        yield counted
        growing = counted.filter(weak & (allowed < F.col("allowed_before")))


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """The rules that don't merely add tokens to another one."""
    within = _join_matching_rules(rules.select(F.col("items").alias("tokens")), rules)
    extended = within.filter(F.size("items") < F.size("tokens"))
    return rules.join(
        extended.select(F.col("tokens").alias("items")), "items", "left_anti"
    )


def mine_block_rules(
    labelled: DataFrame, mining: MiningConfig = MiningConfig()
) -> DataFrame:
    """From `url, blocked`, a stored table of rules: `items, token, support, confidence`.

    `token` is the rarest of the `items`, and `support` the number of blocked URLs that have them
    all. Rows without a label are ignored, and repeated rows count again. With no blocked URL there
    are no rules.
    """
    examples = labelled.filter(F.col("blocked").isNotNull())
    examples = materialize(
        examples.select(extract_url_tokens(F.col("url")).alias("tokens"), "blocked")
    )
    n_blocked = examples.filter("blocked").count()
    needed = max(mining.min_urls, math.ceil(mining.min_support * n_blocked), 1)
    frequent = F.col("support") >= needed
    confidence = F.col("support") / F.col("urls")
    strong = frequent & (confidence >= mining.min_confidence)
    weak = frequent & ~strong

    shapes = materialize(
        examples.groupBy("tokens").agg(
            F.count_if("blocked").alias("support"), F.count("*").alias("urls")
        )
    )
    postings = shapes.withColumn("shape", F.xxhash64("tokens")).select(
        "shape", "support", "urls", F.explode("tokens").alias("token")
    )
    singles = postings.groupBy("token").agg(*_sum_counts()).filter(frequent)
    singles = materialize(singles.withColumn("items", F.array("token")))
    combinable = singles.filter(weak)
    kept = postings.join(combinable.select("token"), "token").groupBy(
        "shape", "support", "urls"
    )
    kept = kept.agg(F.sort_array(F.collect_list("token")).alias("tokens"))
    shapes = materialize(
        kept.filter(F.size("tokens") > 1).groupBy("tokens").agg(*_sum_counts())
    )

    baskets = shapes.filter(F.col("support") > 0)
    is_short = F.size("tokens") <= mining.short_basket
    # FP-growth takes no weights. More repeats than are needed make nothing else frequent.
    repeats = F.array_repeat("tokens", F.least("support", F.lit(needed)).cast("int"))
    short = materialize(
        baskets.filter(is_short).select(F.explode(repeats).alias("tokens"))
    )
    combinations = _mine_frequent_itemsets(short, needed).filter(F.size("items") > 1)
    counted = [singles, _with_support(combinations, shapes, combinable)]
    if not (long := baskets.filter(~is_short).select("tokens")).isEmpty():
        counted += _generate_candidate_itemsets(long, shapes, combinable, weak)

    columns = "items", "token", "support", confidence.alias("confidence")
    rules = (table.filter(strong).select(*columns) for table in counted)
    rules = materialize(functools.reduce(DataFrame.union, rules).distinct())
    return materialize(_prune_redundant_rules(rules))


def _match_site_rules(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    def prefer(otherwise: Column, rule: SiteRule) -> Column:
        on_host = (host == rule.host) | host.endswith(f".{rule.host}")
        verdict = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return otherwise.when(on_host & path.startswith(rule.path), verdict)

    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK))
    none = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return functools.reduce(prefer, ordered, none)


def classify_urls(
    pages: DataFrame, mined: DataFrame, written: Sequence[SiteRule] = ()
) -> DataFrame:
    """Add `host, path, rule, verdict`, and the `mined_rule` that fits with its `confidence`.

    The longest of the `written` rules that fits decides; of two as long, the one that blocks. Where
    none fits, a URL is blocked if one of the `mined` rules does, and the most confident is named.

    A null URL, or one without `://`, has an empty host and path and is allowed. Long URLs are read
    whole. Every row is returned, equal URLs get equal verdicts, and no rows give no rows.
    """
    url = F.col("url")
    urls = with_struct_fields(
        pages.select(url), F.struct(extract_url_tokens(url).alias("tokens"))
    )
    best = F.max(F.struct("confidence", "support", "items")).alias("best")
    name = unused_column_name(pages, "mined")
    judged = add_lookup_column(
        pages,
        url,
        materialize(_join_matching_rules(urls, mined).groupBy(url).agg(best)),
        name,
    )
    found = F.col(name)

    def verdict(place: Column) -> Column:
        decided = _match_site_rules(place.host, place.path, written)
        by_mining = F.when(found.isNull(), ALLOW).otherwise(BLOCK)
        return F.struct(
            place.host.alias("host"),
            place.path.alias("path"),
            decided.rule.alias("rule"),
            F.coalesce(decided.verdict, by_mining).alias("verdict"),
            F.array_join(found["items"], " ").alias("mined_rule"),
            found.confidence.alias("confidence"),
        )

    host = F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )
    place = F.struct(host.alias("host"), _extract_url_part(url, 2).alias("path"))
    return with_struct_fields(judged, let(place, verdict)).drop(name)
