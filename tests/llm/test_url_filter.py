import random
from collections import Counter

from tests.llm.corpora import SYLLABLES, tally, with_conflicting_columns
from tripline.llm.url_filter import UrlRule, classify_urls, train_url_model

LABELLED_SCHEMA = "url string, blocked boolean"


def generate_urls(seed, count):
    """Yield random ``(url, blocked)`` pairs, where a keyword in the host or path determines the label."""
    rng = random.Random(seed)
    for _ in range(count):
        host_prefix = "".join(rng.choices(SYLLABLES, k=4))
        block_reason = rng.choice(["host", "path", None, None])
        host_keyword = rng.choice(
            ["casino", "pills"]
            if block_reason == "host"
            else ["garden", "news", "school"]
        )
        path_keyword = rng.choice(
            ["crack", "jackpot"]
            if block_reason == "path"
            else ["about", "blog", "docs"]
        )
        yield f"https://{host_prefix}{host_keyword}.example/{path_keyword}/{rng.randrange(999)}", block_reason is not None


def test_classifies_held_out_urls_accurately(spark):
    train_df = spark.createDataFrame(
        [*generate_urls(0, 600), (None, True), ("http://x.example", None)],
        LABELLED_SCHEMA,
    )
    model = train_url_model(train_df, max_examples=300)
    confusion_matrix = tally(
        classify_urls(
            spark.createDataFrame([*generate_urls(1, 500)], LABELLED_SCHEMA), model
        ),
        "blocked",
        "verdict",
    )
    assert confusion_matrix[True, "block"] + confusion_matrix[False, "allow"] >= 490


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    rules = [UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/")]
    long_path = "/" + "é" * 300_000
    cases = [
        (
            "HTTP://A.Example.NET/en/1?x#y",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net?u=http://b.net/", "example.net", "", None, "allow"),
        (f"x://Éplanet{long_path}", "Éplanet", long_path, None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    urls_df = with_conflicting_columns(
        spark.createDataFrame([case[:1] for case in cases], "url string")
    )
    untrained_model = train_url_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert tally(
        classify_urls(urls_df, untrained_model, rules),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    ) == Counter(cases)
    assert classify_urls(urls_df.limit(0), untrained_model, rules).collect() == []
