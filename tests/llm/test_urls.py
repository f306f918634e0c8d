from collections import Counter

import pytest

from terrace.llm.urls import apply_url_rules
from tests.llm.prose import with_extra_columns
from tests.support import collect_multiset

RULES = [
    ("Shop.example", "/", "block"),
    ("shop.example", "/docs", "allow"),
    ("shop.example", "/docs", "allow"),
    ("a.shop.example", "/do", "block"),
    ("open.example", None, "allow"),
    ("both.example", "/", "allow"),
    ("both.example", "/", "block"),
    (None, "/", "block"),
    ("example", "/", "maybe"),
]
CASES = [
    ("https://SHOP.example/cart?x=/docs", "shop.example/", "block"),
    ("https://b.shop.example/docs2#top", "shop.example/docs", "allow"),
    ("https://shop.example/Docs", "shop.example/", "block"),
    ("https://a.shop.example/docs", "a.shop.example/do", "block"),
    ("https://myshop.example/", None, None),
    ("https://shop.example", None, None),
    ("https://shop.example:80/", None, None),
    ("https://open.example?next=http://shop.example/", "open.example", "allow"),
    ("https://both.example/", "both.example/", "block"),
    (
        f"https://{'a.' * 5000}x.shop.example/docs/{'é' * 100_000}",
        "shop.example/docs",
        "allow",
    ),
    ("shop.example/", None, None),
    ("", None, None),
    (None, None, None),
    (None, None, None),
]


@pytest.fixture
def rules(frame):
    return frame("host string, path string, verdict string", *RULES)


@pytest.mark.parametrize(
    ("default", "broadcast_limit"), [("allow", "10m"), ("block", "-1")]
)
def test_applies_longest_matching_rule(frame, rules, setting, default, broadcast_limit):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    pages_df = with_extra_columns(
        frame("url string", *((url,) for url, _, _ in CASES)), "Rule", "digest"
    )
    result_df = apply_url_rules(pages_df, rules, default)
    assert result_df.columns == [*pages_df.columns, "host", "path", "verdict"]
    expected = Counter((url, rule, verdict or default) for url, rule, verdict in CASES)
    assert collect_multiset(result_df.select("url", "rule", "verdict")) == expected


def test_hash_prefix_collisions_do_not_match(frame, rules, monkeypatch):
    monkeypatch.setattr("terrace.llm.urls._PREFIX_HEX_DIGITS", 1)
    pages_df = frame(
        "url string", *((f"http://site{i}.example/docs",) for i in range(50))
    )
    assert collect_multiset(apply_url_rules(pages_df, rules).select("rule")) == {
        (None,): 50
    }


def test_empty_tables(frame, rules):
    pages_df = frame("url string", ("http://shop.example/",))
    assert apply_url_rules(pages_df.limit(0), rules).isEmpty()
    assert collect_multiset(
        apply_url_rules(pages_df, rules.limit(0)).select("rule", "verdict")
    ) == {(None, "allow"): 1}
