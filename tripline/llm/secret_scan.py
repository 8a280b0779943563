"""Find credentials in documents using a trigram index and only built-in expressions.

Each rule's pattern is compiled to a Boolean trigram query. Postings are intersected per document, and a
pattern runs only on the documents that satisfy its query. Rules without a query run on every document.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    get,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tripline.llm.frames import (
    with_columns_evaluated_once,
    null_to_empty,
    pack_row,
    unpack_row,
)
from tripline.llm.trigram_query import TrigramQuery, build_trigram_query
from tripline.operators.joins import lookup_table


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that captures a secret in ``group``. Matches must be non-empty and end with that group.

    Matches whose secret is shorter than ``min_length`` characters are dropped. The reported span
    covers only the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
        whole_match=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Documented formats of common tokens and keys.
TOKEN_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt",
        r"(?<![\w-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/:@]+)(?=@)", 1, 3),
)
RULES = (*BASE_RULES, *TOKEN_RULES)


def build_trigram_postings(docs: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Return a ``(trigram, text_key)`` posting for each case-insensitive occurrence of the given trigrams.

    The key is a hash of the text. A collision only causes the affected texts to be scanned with extra rules.
    """
    texts = docs.select(
        xxhash64("text").alias("text_key"), lower("text").cast("binary").alias("bytes")
    )
    texts = texts.select(inline(array(struct("text_key", "bytes"))))
    positions = texts.select(
        "*", explode(sequence(lit(1), length("bytes"))).alias("place")
    )
    postings = positions.select(
        substring("bytes", col("place"), lit(3)).cast("string").alias("trigram"),
        "text_key",
    )
    return postings.filter(col("trigram").isin(sorted(trigrams)))


def _candidates(docs: DataFrame, queries: dict[int, TrigramQuery]) -> DataFrame:
    """Return the ``text_key`` of each text that satisfies a query, with the candidate rule ids in ``rules``."""
    postings = build_trigram_postings(
        docs, set().union(*(query.trigrams() for query in queries.values()))
    )
    candidate_rule_ids = (
        when(
            query.evaluate(lambda trigram: array_contains("present", trigram)), rule_id
        )
        for rule_id, query in queries.items()
    )
    return (
        postings.groupBy("text_key")
        .agg(collect_set("trigram").alias("present"))
        .select("text_key", array_compact(array(*candidate_rule_ids)).alias("rules"))
        .filter(size("rules") > 0)
    )


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums by recursive doubling, which takes log n passes instead of n array appends."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            totals,
            lambda total, index: total + coalesce(get(totals, index - stride), lit(0)),
        )

    return aggregate(sequence(lit(0), log2(count + 1).cast("int")), values, scan_step)


def _secret_spans(
    text: Column, matches: Column, rule: SecretRule, rule_id: int
) -> Column:
    """Return the spans of a rule's secrets. End offsets are the cumulative lengths of the gaps and matches."""
    gaps = F.slice(split(text, rule.pattern), 1, size(matches))
    segment_lengths = zip_with(
        gaps, matches, lambda gap, match: length(gap) + length(match)
    )
    secrets = (
        regexp_extract_all(text, lit(rule.pattern), rule.group)
        if rule.group
        else matches
    )

    def build_span(finding: Column, end: Column) -> Column:
        start = end - length(finding["match" if rule.whole_match else "secret"])
        span = struct(
            start.alias("start"), lit(rule_id).alias("rule"), end.alias("end")
        )
        return when(length(finding["secret"]) >= rule.min_length, span)

    findings = zip_with(
        matches,
        secrets,
        lambda match, secret: struct(match.alias("match"), secret.alias("secret")),
    )
    spans = zip_with(findings, _prefix_sums(segment_lengths, size(matches)), build_span)
    return when(size(matches) > 0, F.filter(spans, isnotnull)).otherwise(array())


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)`` with zero-based, end-exclusive code point offsets.

    Each rule finds its leftmost non-overlapping matches; matches from different rules may overlap.
    Spans are sorted by start offset, then by rule order. All rows are returned, including
    duplicates, and null or empty text produces an empty array.
    """
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)).terms
    }
    df = pack_row(docs, text=null_to_empty("text"), text_key=xxhash64("text"))
    text = col("text")
    if queries:
        df = df.join(lookup_table(_candidates(docs, queries)), "text_key", "left")

    def extract_matches(rule_id: int, rule: SecretRule) -> Column:
        matches = regexp_extract_all(text, lit(rule.pattern), 0)
        return (
            when(array_contains("rules", rule_id), matches)
            if rule_id in queries
            else matches
        )

    df = with_columns_evaluated_once(
        df,
        matches=array(
            *(extract_matches(rule_id, rule) for rule_id, rule in enumerate(rules))
        ),
    )
    spans = concat(
        *(
            _secret_spans(text, col("matches")[rule_id], rule, rule_id)
            for rule_id, rule in enumerate(rules)
        )
    )
    kinds = lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return unpack_row(df, secrets=transform(sort_array(spans), label_span))
