"""Test URL rules on handwritten cases and against brute-force matching of a large rule set."""

import random
import re

from daybook.llm import queries, sql
from daybook.llm.bloom import BlockedBloomFilter
from daybook.llm.urls import apply_url_rules
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    get_physical_plan,
    make_df,
    values,
)
from tests.llm.texts import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def test_parses_urls_and_applies_matching_rules(spark):
    cases = {
        "https://A.Example.ORG/es/x?q#f": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/en/29": ("example.org", "/en/29", "org/", "allow"),
        "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "http://É.com?to=http://x.com/de/": ("É.com", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://me@x.com.:80/de/": ("me@x.com.:80", "/de/", None, "block"),
        f"http://{'a.' * 50_000}com/de/": (
            f"{'a.' * 50_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        "x.com/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), *enumerate(cases), (None, "")]
    pages = with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows))
    result_df = apply_url_rules(pages, make_df(spark, RULES_SCHEMA, queries.URL_RULES))
    assert values(result_df) == row_multiset(
        *((n, url, *cases[url]) for n, url in rows)
    )


def test_paths_are_normalized_before_matching(spark):
    blocked = [
        "/%64e/",
        "/d%65/%zz%ff",
        "//de//x",
        "/./de/.",
        "/a/b/../../../de/",
        "/a/%2E%2e/de/",
    ]
    blocked += [
        "/de/x/..",
        "/café",
        "/caf%c3%a9",
        "/c%2b+",
        f"{'/a' * 20_000}{'/..' * 20_000}/de/",
    ]
    allowed = ["/%2564e/", "/.de/", "/.../de/", "//de", "/a/./de/", "/c%20%20", "/%"]
    paths = dict(enumerate(blocked + allowed))
    pages = make_df(
        spark, PAGES_SCHEMA, ((n, f"http://x.com{path}") for n, path in paths.items())
    )
    rules = make_df(
        spark,
        RULES_SCHEMA,
        [("com", p, "block") for p in ("/de/", "/caf%C3%A9", "/c++")],
    )
    expected = row_multiset(
        *((n, "block" if path in blocked else "allow") for n, path in paths.items())
    )
    assert values(apply_url_rules(pages, rules), "page_id", "verdict") == expected


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4))).lstrip("/")

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    urls = dict(enumerate(generate_host_and_path() for _ in range(1500)))

    def find_longest_match(host: str, path: str) -> tuple[str | None, str]:
        matches = [
            (len(h + p), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return rule, verdict

    pages = make_df(
        spark, PAGES_SCHEMA, ((n, f"http://{h}{p}") for n, (h, p) in urls.items())
    )
    rules_df = make_df(
        spark, RULES_SCHEMA, [*rules, (None, "/", "allow"), ("a", "/", None)]
    )
    result_df = apply_url_rules(pages, rules_df, default="block")
    expected = row_multiset(
        *((n, *find_longest_match(*url)) for n, url in urls.items())
    )
    assert values(result_df, "page_id", "rule", "verdict") == expected


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(60_000).selectExpr("id", "concat('host', id, '/') AS key")
    bloom = BlockedBloomFilter.of(keys.filter("id < 10000"), key_count=10_000)
    candidates_df = bloom.probe(keys).filter("maybe_listed")
    assert candidates_df.filter("id < 10000").count() == 10_000
    assert 0 < candidates_df.filter("id >= 10000").count() < 150


def test_empty_tables(spark):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "a://b/")])
    rules = make_df(spark, RULES_SCHEMA, [("b", None, "block")])
    assert values(apply_url_rules(pages, rules), "rule", "verdict") == row_multiset(
        ("b/", "block")
    )
    assert values(
        apply_url_rules(pages, rules.limit(0)), "rule", "verdict"
    ) == row_multiset((None, "allow"))
    assert apply_url_rules(pages.limit(0), rules).isEmpty()


def test_query_matches_reference_sql_without_python_udfs(spark, data_root):
    verdicts = queries.url_verdicts(spark, str(data_root / "sf0.01"))
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(verdicts))
    assert_matches_sql(verdicts, sql.URL_VERDICTS_SQL, data_root / "sf0.01")
