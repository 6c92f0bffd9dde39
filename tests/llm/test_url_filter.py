from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql.functions import col, lit

from placesieve.llm.queries import URL_RULES
from placesieve.llm.url_filter import UrlRule, classify_pages, create_rules_df
from placesieve.llm.urls import resolve_url
from tests.support import assert_df_rows


def create_df(spark, column_names: str, rows):
    schema = pa.schema(dict.fromkeys(column_names.split(), pa.string()))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def pages(spark, rows):
    """Create a pages DataFrame with null IDs and column names that collide with the result's."""
    colliding_columns = dict.fromkeys(["host", "rule", "node"], lit("mine"))
    return create_df(spark, "url html", rows).withColumns(
        {"page_id": lit(None).cast("long"), **colliding_columns}
    )


def make_canonical_link(url: str) -> str:
    return f'<link href="{url}" rel="canonical">'


def test_longest_matching_rule_takes_precedence(spark):
    long_host = "a." * 50_000 + "net"
    expected = [
        ("https://Shop.COM/x?y#z", "shop.com", "/x", "com/", "allow"),
        (
            "http://m.example.com/en/1",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://a.net/fr/?u=http://b.com/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.net/fr/?u=http://b.com/", "a.net", "/fr/", "net/fr/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "allow"),
        ("http://É.com?/en/", "É.com", "", None, "allow"),
        ("http://tie.org/", "tie.org", "/", "tie.org/", "allow"),
        (f"http://{long_host}/es/", long_host, "/es/", "net/es/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rules = [
        *URL_RULES,
        UrlRule("block", "tie.org", "/"),
        UrlRule("allow", "tie.org", "/"),
        UrlRule("block", None, "/"),
    ]
    classified_df = classify_pages(
        pages(spark, [(row[0], None) for row in expected]),
        create_rules_df(spark, rules),
    )
    assert_df_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_block_propagates_to_all_aliases_unless_one_is_allowed(spark):
    cases = [
        (
            "http://mirror.org/a",
            make_canonical_link("https://uncrawled.net/es/1"),
            "net/es/",
            "block",
        ),
        ("https://MIRROR.org:443/a?utm_source=feed#top", "", "net/es/", "block"),
        ("http://mirror.org/a?page=2", "", None, "allow"),
        (
            "http://mirror.org/b/c",
            "<META content='0; URL=../a' http-equiv=Refresh>",
            "net/es/",
            "block",
        ),
        (
            "http://x.net/fr/2",
            make_canonical_link("//target.org/?a=1&amp;b=2"),
            None,
            "block",
        ),
        ("http://target.org?a=1&b=2", None, "net/fr/", "block"),
        ("http://hop.org/0", "", "net/es/", "block"),
        ("http://fine.com/", make_canonical_link("http://x.net/fr/3"), None, "allow"),
        ("http://x.net/fr/3", "", None, "block"),
        ("http://both.org/", make_canonical_link("http://x.net/fr/3"), "com/", "allow"),
        (
            "http://comment.org/",
            f"<!-- {make_canonical_link('http://x.net/fr/2')} -->",
            None,
            "allow",
        ),
        (
            "http://script.org/",
            f"<script>'{make_canonical_link('http://x.net/fr/2')}'</script>",
            None,
            "allow",
        ),
        (
            "http://itself.org/",
            make_canonical_link("/") + "<link " * 20_000,
            None,
            "allow",
        ),
        (None, make_canonical_link("http://x.net/fr/2"), None, "allow"),
    ]
    redirect_loop = [
        (f"http://hop.org/{n}", f"http://hop.org/{(n + 1) % 12}") for n in range(12)
    ]
    redirects_df = create_df(
        spark,
        "source target",
        [*redirect_loop, ("http://hop.org/7", "http://mirror.org/a"), (None, "x")],
    )
    classified_df = classify_pages(
        pages(spark, [case[:2] for case in cases]),
        create_rules_df(spark, URL_RULES),
        redirects_df,
    )
    assert_df_rows(
        classified_df.select("url", "alias_rule", "verdict"),
        [(url, *outcome) for url, _, *outcome in cases],
    )


def test_resolve_url_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//o/p",
        "?y",
        "g?y/../x",
        "#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "ftp://z/",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "https://a")
        for reference in references
    ]
    resolved_df = create_df(spark, "base reference", pairs).select(
        "*", resolve_url(col("base"), col("reference"))
    )
    assert_df_rows(resolved_df, [(*pair, urljoin(*pair)) for pair in pairs])


def test_handles_empty_pages_and_rules(spark):
    assert classify_pages(pages(spark, []), create_rules_df(spark, [])).collect() == []
