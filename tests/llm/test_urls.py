from lakegate.llm.urls import ALLOW, BLOCK, PAGE_ENTRIES, Entry, build_trie, judge_urls, match, page_url_verdicts

import pytest


def longest(entries, host, path):
    """The entry with most host labels, then the longest path, by trying all."""
    fits = [e for e in entries if ("." + host).endswith("." + e.host) and path.startswith(e.path)]
    return max(fits, key=lambda e: (e.host.count("."), len(e.path), e.verdict == BLOCK), default=None)


@pytest.mark.parametrize("host", ["com", "example.com", "www.example.com", "a.www.example.com", "myexample.com", "x.net", "net", "", "example.com.", "a..com"])
@pytest.mark.parametrize("path", ["", "/", "/en", "/en/", "/en/1", "/english/", "/es/x", "/fr/", "//en/"])
def test_trie_agrees_with_trying_every_entry(host, path):
    entries = [*PAGE_ENTRIES, Entry("com", "/en", BLOCK), Entry("com", "/en", ALLOW), Entry("com", "/engl", ALLOW)]
    for known in (PAGE_ENTRIES, entries):
        assert match(build_trie(known), host, path) == longest(known, host, path)


def test_odd_urls_have_a_defined_verdict(spark):
    rows = [(None, "x"), ("", "x"), ("no scheme", "x"), ("HTTP://WWW.Example.COM/en/A?b/c#d", "x"),
            ("https://example.com?/en/", "x"), ("a://b://example.net/fr/", "x"), ("https://shop.net/es/1#top", "x")]
    pages = spark.createDataFrame(rows, "url string, url_verdict string")
    got = [tuple(r.url_verdict) for r in judge_urls(pages, PAGE_ENTRIES).collect()]
    assert got == [("", "", None, ALLOW)] * 3 + [
        ("www.example.com", "/en/A", "www.example.com/en/", ALLOW), ("example.com", "", None, ALLOW),
        ("b:", "//example.net/fr/", None, ALLOW), ("shop.net", "/es/1", "net/es/", BLOCK)]
    assert judge_urls(pages.limit(0), PAGE_ENTRIES).count() == 0


def test_every_page_gets_a_verdict(spark, data_root):
    tables = f"{data_root}/odd"
    rows = page_url_verdicts(spark, tables).collect()
    assert len(rows) == spark.read.parquet(f"{tables}/pages.parquet").count()
    for r in rows:
        entry = longest(PAGE_ENTRIES, r.host, r.path)
        assert (r.rule, r.verdict) == ((entry.host + entry.path, entry.verdict) if entry else (None, ALLOW))
