"""URL filtering with manual site rules and mined association rules, using only built-in functions.

FP-growth finds the itemsets of URL tokens that frequently occur with a label. Those with enough
support and confidence become rules. Each rule is indexed by its rarest token, so a URL is only
tested against the rules indexed by one of its own tokens.
"""

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featuresieve.llm.columns import column, pack, text_or_empty, unpack
from featuresieve.operators.lookup import Lookup
from featuresieve.sources.workspace import checkpoint, stage

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class SiteRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for rule mining.

    A rule must hold for a ``min_support`` fraction of the labelled URLs, and for at least
    ``min_examples`` of them.
    """

    min_support: float = 0.002
    min_examples: int = 10
    min_confidence: float = 0.8


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, _URL_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct runs of two or more letters, prefixed with their URL component name."""

    def tokenize(group: int, name: str) -> Column:
        component = F.lower(F.regexp_extract(url, _URL_PATTERN, group))
        words = F.regexp_extract_all(component, F.lit(r"\p{L}{2,}"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{name}:"), word))

    tokens = F.concat(tokenize(1, "host"), tokenize(2, "path"), tokenize(3, "query"))
    return F.sort_array(F.array_distinct(tokens))


def mine_rules(
    labelled_urls: DataFrame,
    settings: MiningSettings = MiningSettings(),
    url_column: str = "url",
    unwanted_column: str = "unwanted",
) -> DataFrame:
    """Mine association rules from URLs with a boolean label.

    The output columns are tokens, verdict, confidence, support and rarest_token.

    All tokens of every URL are mined and counted. A rule is dropped if removing one of its tokens
    gives equal or higher confidence. Rows with a null label are ignored, duplicate rows count once,
    and an empty input produces no rules.
    """
    verdict = F.when(column(unwanted_column), BLOCK).when(
        ~column(unwanted_column), ALLOW
    )
    examples = labelled_urls.select(
        text_or_empty(url_column).alias("url"), verdict.alias("verdict")
    )
    baskets = (
        examples.dropna().distinct().groupBy(tokenize_url(F.col("url")).alias("basket"))
    )
    verdict_counts = (
        F.count_if(F.col("verdict") == name).alias(name) for name in (ALLOW, BLOCK)
    )
    baskets = stage(baskets.agg(*verdict_counts))
    n_examples = baskets.selectExpr("sum(allow + block)").first()[0] or 1
    # Subtract an epsilon so that floating-point error in the product cannot raise the count by one.
    min_count = math.ceil(
        max(settings.min_examples, settings.min_support * n_examples, 1) - 1e-6
    )
    itemsets = reduce(
        DataFrame.unionByName, _mine_frequent_itemsets(baskets, min_count)
    )

    def build_rule(name: str) -> Column:
        def confidence(url_counts: Column) -> Column:
            return url_counts[name] / (url_counts[ALLOW] + url_counts[BLOCK])

        counts = F.col("counts")
        is_strong = (counts[name] >= min_count) & (
            confidence(counts) >= settings.min_confidence
        )
        is_productive = F.forall(
            "simpler", lambda subset: confidence(counts) > confidence(subset)
        )
        metrics = confidence(counts).alias("confidence"), (
            counts[name] / n_examples
        ).alias("support")
        return F.when(
            is_strong & is_productive, F.struct(F.lit(name).alias("verdict"), *metrics)
        )

    rule = F.explode(F.array_compact(F.array(build_rule(ALLOW), build_rule(BLOCK))))
    return itemsets.withColumn("rule", rule).selectExpr(
        "sort_array(tokens) AS tokens", "rule.*", "tokens[0] AS rarest_token"
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule] | DataFrame,
    mined_rules: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence``.

    The longest matching site rule takes precedence, followed by the highest-confidence mined rule
    whose tokens all appear in the URL. If no rule matches, the URL is allowed. Ties favour
    blocking and then, among mined rules, higher support.

    A list of site rules compiles to one expression, which suits a few hundred rules. A blocklist of
    any size can be passed as a DataFrame of ``verdict``, ``host`` and ``path``, with the same
    semantics. In that DataFrame a null path is treated as empty, and rows with a null host or an
    invalid verdict are ignored.

    A null URL, or one without ``://``, has an empty host and path and no tokens. Duplicate rows are
    preserved, an empty input returns no rows, and output columns replace input columns of the same
    name.
    """
    url = text_or_empty(url_column)
    df = pack(
        pages, host=extract_host(url), path=extract_path(url), tokens=tokenize_url(url)
    )
    mined_lookup = _best_mined_rules(df, mined_rules)
    if isinstance(site_rules, DataFrame):
        df = _best_listed_rules(df, site_rules).attach_to(df, ["host", "path"])
    else:
        df = df.withColumn("site", _best_site_rule(df.host, df.path, site_rules))
    df = mined_lookup.attach_to(df, ["tokens"])
    output_columns = {
        "host": df.host,
        "path": df.path,
        "rule": df.site["rule"],
        "verdict": F.coalesce(df.site["verdict"], df.mined["verdict"], F.lit(ALLOW)),
        "mined_rule": F.array_join(df.mined["tokens"], " "),
        "confidence": df.mined["confidence"],
    }
    return unpack(df, output_columns)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield, for each length, the frequent itemsets that can form a rule or a subset of one.

    ``tokens`` is ordered rarest first, ``counts`` holds URL counts by verdict, and ``simpler``
    holds the counts of each subset with one token removed. As in FP-growth, an itemset is extended
    within its conditional pattern base: the more frequent tokens of its URLs, with identical paths
    merged. Spark ML's miner cannot prune during growth, and would enumerate all 2**n subsets of n
    co-occurring tokens.
    """
    totals = [F.sum(name).alias(name) for name in (ALLOW, BLOCK)]
    # Extending an itemset can only raise its confidence if it covers URLs of both verdicts.
    is_mixed = "counts.allow > 0 AND counts.block > 0"

    def count_frequent(df: DataFrame) -> DataFrame:
        itemset_counts = df.groupBy("tokens").agg(F.struct(*totals).alias("counts"))
        return itemset_counts.filter(
            F.greatest("counts.allow", "counts.block") >= min_count
        )

    singletons = baskets.selectExpr(
        "*", "explode(transform(basket, token -> array(token))) AS tokens"
    )
    no_subsets = F.array().cast("array<struct<allow:long,block:long>>")
    itemsets = Lookup.of(count_frequent(singletons).withColumn("simpler", no_subsets))
    yield itemsets.table

    token_counts = itemsets.view(
        is_mixed, ["tokens", "counts.allow + counts.block AS n_urls"]
    )
    path = F.expr(
        "sort_array(collect_list(struct(n_urls, tokens[0] AS token))).token AS rest"
    )
    eligible_tokens = token_counts.attach_to(singletons, ["tokens"]).filter(
        "n_urls IS NOT NULL"
    )
    paths = eligible_tokens.groupBy(*baskets.columns).agg(path)
    candidates = _extend_itemsets(
        paths.withColumn("tokens", F.array().cast("array<string>"))
    )
    while True:
        pattern_bases = stage(
            candidates.filter("size(rest) > 0").groupBy("tokens", "rest").agg(*totals)
        )
        if pattern_bases.isEmpty():
            return
        candidates = _extend_itemsets(pattern_bases)
        itemsets = Lookup.of(
            _prune_redundant_itemsets(count_frequent(candidates), itemsets, min_count)
        )
        yield itemsets.table
        extendable = itemsets.view(is_mixed, ["tokens", "true AS grows"])
        candidates = extendable.attach_to(candidates, ["tokens"]).filter("grows")


def _extend_itemsets(pattern_bases: DataFrame) -> DataFrame:
    """Extend ``tokens`` by each token in ``rest``, keeping the suffix after it as ``rest``."""
    return pattern_bases.selectExpr(
        "*", "posexplode(rest) AS (place, token)"
    ).selectExpr(
        "concat(tokens, array(token)) AS tokens",
        "slice(rest, place + 2, size(rest)) AS rest",
        ALLOW,
        BLOCK,
    )


def _prune_redundant_itemsets(
    itemsets: DataFrame, prev_level: Lookup, min_count: int
) -> DataFrame:
    """Keep itemsets where, for a frequent verdict, every token excludes a URL of the other verdict.

    A token that excludes none cannot raise the confidence of this itemset or any superset, so no
    rule is lost. For the same reason, an itemset is pruned if any of its subsets was pruned.
    """
    subsets = itemsets.selectExpr(
        "*", "explode(transform(tokens, token -> array_remove(tokens, token))) AS part"
    )
    subset_counts = prev_level.view("true", ["tokens AS part", "counts AS part_counts"])

    def is_non_redundant(verdict: str, other: str) -> Column:
        excludes_other = F.forall(
            "simpler", lambda subset: F.col("counts")[other] < subset[other]
        )
        return (F.col("counts")[verdict] >= min_count) & excludes_other

    return (
        subset_counts.attach_to(subsets, ["part"])
        .groupBy("tokens", "counts")
        .agg(F.collect_list("part_counts").alias("simpler"))
        .filter("size(simpler) = size(tokens)")
        .filter(is_non_redundant(ALLOW, BLOCK) | is_non_redundant(BLOCK, ALLOW))
    )


def _best_mined_rules(df: DataFrame, rules: DataFrame) -> Lookup:
    """Return the best rule, as ``mined``, for each distinct token set that matches one."""
    rule_struct = F.struct("confidence", "verdict", "support", "tokens")
    index = rules.groupBy(F.col("rarest_token").alias("token")).agg(
        F.collect_list(rule_struct).alias("rules")
    )
    probes = (
        df.select("tokens")
        .distinct()
        .select("tokens", F.explode("tokens").alias("token"))
    )
    best = F.expr(
        "array_max(filter(rules, rule -> size(array_except(rule.tokens, tokens)) = 0))"
    )
    matches = (
        Lookup.of(index)
        .attach_to(probes, ["token"])
        .select("tokens", best.alias("mined"))
    )
    return Lookup.of(
        matches.groupBy("tokens").agg(F.max("mined").alias("mined")).dropna()
    )


def _best_listed_rules(df: DataFrame, site_rules: DataFrame) -> Lookup:
    """Return the best rule, as ``site``, for each distinct host and path that matches one.

    Each URL looks up only the rule path lengths for its host and parent domains. Its path is then
    truncated to those lengths and equi-joined to the rules. The cost per URL therefore depends on
    the number of distinct path lengths in a domain, not on the number of rules.
    """
    valid_rules = site_rules.filter(
        F.col("host").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)
    )
    domain = _lower_ascii(F.col("host"))
    prefix = text_or_empty("path")
    name = F.concat("host", prefix)
    rules = Lookup.of(
        valid_rules.groupBy(domain.alias("domain"), prefix.alias("prefix")).agg(
            F.max(F.struct(F.length(name), "verdict", name.alias("rule"))).alias("site")
        )
    )
    lengths = rules.table.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )
    max_labels = (
        rules.table.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    depths = F.sequence(
        F.lit(1), F.least(F.size(F.split("host", r"\.")), F.lit(max_labels))
    )
    domains = df.select("host", "path", F.explode(depths).alias("depth")).selectExpr(
        "host", "path", "substring_index(host, '.', -depth) AS domain"
    )
    probes = Lookup.of(lengths).attach_to(domains, ["domain"])
    probes = probes.selectExpr(
        "*", "explode(transform(lengths, n -> left(path, n))) AS prefix"
    )
    matches = rules.attach_to(probes.drop("lengths"), ["domain", "prefix"]).dropna(
        subset="site"
    )
    return Lookup.of(matches.groupBy("host", "path").agg(F.max("site").alias("site")))


def _best_site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    def match_rule(rule: SiteRule) -> Column:
        host_matches = F.concat(F.lit("."), host).endswith(
            _lower_ascii(F.lit(f".{rule.host}"))
        )
        name = F.lit(rule.name)
        verdict = F.lit(rule.verdict)
        rule_struct = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(host_matches & path.startswith(rule.path), rule_struct)

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict, rule.name)
    )
    no_rule = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*map(match_rule, reversed(sorted_rules)), no_rule)
