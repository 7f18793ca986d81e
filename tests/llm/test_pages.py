"""Main text, archives and URL rules of made-up pages."""

import base64
import hashlib
import random
import re
import time

import pytest

from eventlens.llm.html_text import extract_text, main_text
from eventlens.llm.url_rules import Automaton, Rule, as_pattern, judge_urls, read_globs
from eventlens.llm.warc import index_archives, ranges, read_records, write_archives
from eventlens.llm.storage import stored

MENU = "<nav><ul><li><a href='/a'>Home</a><li><a href='/b'>News</a></ul></nav>"
LONG = "A sentence that is long enough to be the main matter of the page, and then some more of it."


@pytest.mark.parametrize("html, text", [
    ("", ""),
    ("plain words", "plain words"),
    (f"<html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>{MENU}<!-- ad --><div class='ad'>Buy now</div>"
     f"<article><h1>Caf&eacute; &amp;  tea</h1><p><b>{LONG}<br><p>Short.</p><p>{LONG}\n next</article><footer>&copy; us</footer></body></html>",
     f"Café & tea\n{LONG}\nShort.\n{LONG} next"),
    (f"<body>{MENU}<div id='content'><p>{LONG}</p><p>Yes.</p><div class='side-bar sidebar'>Links</div><p>{LONG}</p></div>"
     f"<div id=comments><p>{LONG}</p></div><div class='cookie-notice'>We use cookies</div><form><label>Mail</label><input></form><aside>More</aside>",
     f"{LONG}\nYes.\n{LONG}"),
    (f"<article><p>{LONG}<p>cut off &am", f"{LONG}\ncut off &am"),
    (f"{MENU}<script>only this", ""),
    (f"<body><form id=aspnetForm>{MENU}<label>Search<input></label><button>Go</button><div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div></form>", f"Title\n{LONG}\n{LONG}"),
    *((f"<body><div class='{name}'><p>{LONG}</p><p>{LONG}</p><div class=sidebar>Links</div></div><p>Bye.</p>", f"{LONG}\n{LONG}\nBye.") for name in ("site has-sidebar", "content no-sidebar", "comments-open")),
    (f"<body><p>{LONG}</p><div id=comments><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<body><div class=ad>{LONG}</div><article><h1>Brief</h1></article>", "Brief"),
    (f"<body><div><h1>Title</h1><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div>The end.</div></div>", f"Title\n{LONG}\n{LONG}\n{LONG}\nThe end."),
    (f"<main><article><p>{LONG}</p><p>{LONG}</p></article><section><p>{LONG}</p></section></main>", f"{LONG}\n{LONG}\n{LONG}"),
    (f"<body><article><p>{LONG} One.</p></article><article><p>{LONG} Two.</p></article>", f"{LONG} One.\n{LONG} Two."),
    (f"<article><p>{LONG}</p><section class=side-effects><p>Rash.</p></section><section class='notice-of-rights'><p>Yes.</p></section><div class=side-box>No</div></article>",
     f"{LONG}\nRash.\nYes."),
    (f"<article><p>{LONG} <a class=share>Share</a> On<span class=ad>!</span>. <b>End</b></p><p>{LONG}</p></article>", f"{LONG} On. End\n{LONG}"),
])
def test_main_text(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("part", ["<div>word ", "<div class=comment>what a reader wrote</div>", "<div class=sidebar>word ", "<p><b>word</q>", "<header>word "])
def test_time_grows_with_the_page(part):
    """Unclosed and repeated tags: ten times the page takes about ten times as long, not a hundred times."""
    def seconds(n):
        start = time.process_time()
        main_text(part * n)
        return time.process_time() - start

    assert seconds(40_000) < 35 * max(min(seconds(4_000) for _ in range(3)), 0.01)


def test_extract_table(spark):
    table = spark.createDataFrame([(1, "u", None, 5), (2, None, f"<p>{LONG}é", 6)], "page_id long, url string, html string, text int")
    assert sorted(map(tuple, extract_text(table).collect())) == [(1, "u", "", 0), (2, None, LONG + "é", len(LONG) + 1)]
    assert extract_text(table.limit(0)).count() == 0


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é x", "same"), (2, None, "same"), (3, "http://c", "é\r\n\r\nWARC/1.1"), (4, "http://d", None), (5, "http://e", ""), (6, "http://f", "x" * 90_000)]
    pages += [(i, f"http://g/{i}", f"page {i % 40}") for i in range(10, 200)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    files = stored(write_archives(table, str(tmp_path / "archives"), "2025-01-01T00:00:00Z"), "test-archives")
    records = read_records(index_archives(files)).collect()
    newest = {}
    for i, _, html in pages:
        newest[html or ""] = max(i, newest.get(html or "", i))
    assert len(records) == len(pages)
    by_id = {int(r.record_id): r for r in records}
    for i, url, html in pages:
        r, payload = by_id[i], (html or "").encode()
        first = newest[html or ""] == i
        assert r.record_type == ("response" if first else "revisit")
        assert r.refers_to == (None if first else str(newest[html or ""]))
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert bytes(r.payload) == (payload if first else b"")
    chosen = read_records(index_archives(files).where("url = 'http://c'")).collect()
    assert [bytes(r.payload).decode() for r in chosen] == ["é\r\n\r\nWARC/1.1"]
    assert read_records(index_archives(files.limit(0))).count() == 0


def test_near_ranges_are_read_together():
    places = [("a", 0, 10), ("a", 15, 10), ("a", 100, 10), ("b", 105, 10), ("b", 115, 90)]
    assert list(ranges(places, gap=5, most=50)) == [("a", 0, 25, [0, 1]), ("a", 100, 110, [2]), ("b", 105, 115, [3]), ("b", 115, 205, [4])]


def test_url_rules_equal_definition(spark):
    rng = random.Random(9)
    rules = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"), *(Rule("block", f"site{i}.org", "/a/b") for i in range(30))]
    hosts = ["net", "example.net", "a.Example.NET", "badexample.net", "x.example.com", "a.org", "fr.org", "site7.org", "w.site29.org", "casino.com", "ok.com", "", "x.netto"]
    paths = ["", "/", "/en/", "/en/1", "/de/9.html", "/fr/", "/a/b/c", "/a/x.net/", "/casino"]
    urls = [None, "", "no scheme", "//a.net/", "x://y://a.net/"] + [f"http{rng.choice(['', 's'])}://{h}{p}{e}" for h in hosts for p in paths for e in ("", "?q=/en/", "#.net/")]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    for r in judge_urls(table, rules).collect():
        found = re.search(r"://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [x for x in rules if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.host + x.path), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.host + best.path), urls[r.page_id]
        assert r.verdict == (best.verdict if best else "block" if "casino" in host else "allow")
    assert judge_urls(table.limit(0), rules).count() == 0


def test_default_hosts(spark):
    """Well-known sites whose names only look like unwanted ones stay; those with such a word of its own go."""
    hosts = {"spamassassin.org": 0, "essex.ac.uk": 0, "sussexwildlifetrust.org.uk": 0, "alphabet.com": 0, "downloads.apache.org": 0, "betterexplained.com": 0,
             "crackerbarrel.com": 0, "ad.doubleclick.net": 1, "online-casino.example": 1, "casino777.example": 1, "poker.example": 1, "www.viagra.example": 1}
    table = spark.createDataFrame([(h, f"https://{h}{p}") for h in hosts for p in ("", "/", "/casino/x")], "page_id string, url string")
    assert all(r.verdict == ("block" if hosts[r.page_id] else "allow") for r in judge_urls(table, []).collect())


def test_globs_equal_regular_expressions(spark, tmp_path):
    rng = random.Random(2)
    part = lambda: "".join(rng.choice("ab-.*^") for _ in range(rng.randint(1, 5)))
    globs = sorted({part() + rng.choice(["", "", "/" + part(), "/"]) for _ in range(60)} - {"*"})

    def plain(glob):
        host, slash, path = glob.partition("/")
        change = lambda text, any_: "".join({"*": any_, "^": "(?:[._/0-9-]|$)"}.get(c, re.escape(c)) for c in text)
        start = "" if host[:1] in "*^" else r"\."
        kept = host if slash else host.rstrip("*^")
        inner = change(kept.replace("^", "\0"), "[^/]*").replace(re.escape("\0"), "[._0-9-]")
        return start + inner + change(host[len(kept):], "[^/]*") + ("/" + change(path, ".*") + "$" if slash else "" if host[-1] in "*^" else "(?:[._/0-9-]|$)")

    urls = ["".join(rng.choice("ab-.") for _ in range(rng.randint(1, 8))) + rng.choice(["", "/", "/a", "/b-a/b"]) for _ in range(300)]
    for glob in globs:
        found = Automaton([as_pattern(glob)]).first([f".{u}\3".encode() for u in urls])
        assert [f == 0 for f in found] == [bool(re.match(plain(glob), "." + u)) for u in urls], glob
    (tmp_path / "globs.txt").write_text("# made up\n\n example.com/ads/*\n*.bad.example\n")
    table = spark.createDataFrame(list(enumerate(["http://example.com/ads/1", "http://example.com/", "http://x.bad.example/", None])), "page_id int, url string")
    got = judge_urls(table, [], unwanted=read_globs(spark, str(tmp_path / "globs.txt"))).orderBy("page_id").collect()
    assert [r.verdict for r in got] == ["block", "allow", "block", "allow"]


def test_many_rules_take_little_memory():
    automaton = Automaton([f"\0.site{i}.example/" for i in range(100_000)])
    assert automaton.step.nbytes + automaton.stay.nbytes < 20_000_000
    assert list(automaton.first([b".a.site99999.example/", b".site7.example/x", b".site7.exampl"])) == [99_999, 7, -1]
