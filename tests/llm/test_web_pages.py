"""Archives, URL rules and main text on pages built by the tests."""

import base64
import hashlib
import time
from collections import Counter, defaultdict

import pytest

from burstwatch.llm import main_text, url_rules, warc

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING, digest STRING, section INT"


def page(page_id, html, url="http://a.example/x"):
    """A page row with further columns whose names the jobs use themselves."""
    return (page_id, url, html, "other", 3)


@pytest.mark.parametrize("min_bytes", [0, 5])
def test_archives_keep_one_payload_and_resolve_the_rest(spark, tmp_path, min_bytes):
    bodies = ["<p>same</p>", "<p>same</p>", "<p>same</p>", "WARC/1.1\r\n\r\n\r\nx", "é\n\n", None, "", "ab", "ab"]
    pages = [page(k, body) for k, body in enumerate(bodies)] + [page(2, "<p>same</p>"), page(None, "ab", None)]
    pages.append(page(9, "long " * 50_000))
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), path, min_bytes)

    groups = defaultdict(list)
    for page_id, _, html, _, _ in pages:
        groups[(html or "").encode()].append(page_id)
    want = Counter()
    for body, ids in groups.items():
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        ids.sort(key=lambda i: -1 if i is None else i)
        for k, page_id in enumerate(ids):
            original = len(body) < min_bytes or k == len(ids) - 1
            want[page_id, len(body), digest, "response" if original else "revisit", None if original else ids[-1]] += 1
    read = warc.read_archives(spark, path)
    got = read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, got)) == want


def test_large_payloads_share_a_file_with_few_others(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FILE_LIMITS", ((100, 50), (1_000, 3), (None, 1)))
    sizes = [10, 99, 100, 500, 999, 1_000, 5_000]
    pages = [page(100 * size + k, chr(97 + k % 5) * size) for size in sizes for k in range(10)]
    path = tmp_path / "archive"
    warc.write_archives(spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1), str(path), 50)
    for file in path.glob("*.gz"):
        payloads = [len(payload) for _, payload in warc.parse_records(file.read_bytes())]
        assert len(payloads) <= (1 if max(payloads, default=0) >= 1_000 else 3 if max(payloads, default=0) >= 100 else 50)
    got = warc.read_archives(spark, str(path)).collect()
    assert Counter((r.page_id, r.payload_bytes) for r in got) == Counter((p[0], len(p[2])) for p in pages)
    assert sum(r.record_type == "revisit" for r in got) == 5 * (len(sizes) - 1)


def test_a_page_stored_in_two_versions_is_revisited_once(spark, tmp_path):
    pages = [page(9, "first version"), page(9, "second version"), page(1, "first version"), page(2, "second version")]
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), path)
    got = warc.read_archives(spark, path).select("page_id", "payload_bytes", "refers_to").collect()
    assert Counter(map(tuple, got)) == Counter([(9, 13, None), (9, 14, None), (1, 13, 9), (2, 14, 9)])


def test_archives_of_no_pages(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archives(spark.createDataFrame([], PAGE_SCHEMA), path)
    assert warc.read_archives(spark, path).count() == 0


def plain_verdict(url, rules, default):
    """Host, path, rule and verdict by trying every rule."""
    if url is None or "://" not in url:
        return "", "", None, default
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = rest[:end], rest[end:].split("?")[0].split("#")[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, *((best[0] + best[1], best[2]) if best else (None, default))


def test_url_rules_match_trying_every_rule(spark):
    rules = [*url_rules.RULES, ("a.example.com", "/en/x", "block"), ("org", "/", "block"), ("b.org", "/ok", "allow")]
    hosts = ["example.com", "WWW.Example.com", "xexample.com", "a.example.com", "net", "m.t.net", "b.org", "com", "é.com", ""]
    paths = ["", "/", "/en/", "/en/x?q=/es/", "/es/#top", "/fr/1", "/ok/1", "?x=/en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "://x.com/a", "http://a.com/://b.net/es/"]
    pages = [page(k, "", url) for k, url in enumerate(urls)] + [page(0, "", urls[0])]
    table = spark.createDataFrame([*rules, (None, "/", "block")], "host STRING, path STRING, verdict STRING")
    got = url_rules.judge_urls(spark.createDataFrame(pages, PAGE_SCHEMA), table).collect()
    assert Counter(map(tuple, got)) == Counter((p[0], *plain_verdict(p[1], rules, "allow")) for p in pages)
    assert url_rules.judge_urls(spark.createDataFrame([], PAGE_SCHEMA), table).count() == 0


# Made-up page with every kind of boilerplate around an article.
FULL_PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><h1>Site name</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies.</div><div id="wrap"><main><article><h1>A  title &amp; more</h1>
<p>First,
 with <b>bold</b> words. And more of them, as articles have.<p>Short.<ul><li>one<li>two</ul>
<div class="ad">Buy this now, cheap.</div><form><label>Name</label><input></form></article>
<section class="comments"><article class="comment"><p>Nice text, really. I liked it, a lot.</p></article></section></main>
<aside><p>Related, and other texts. They are long, too.</p></aside></div><footer>&copy; Site</footer></body></html>"""


def test_main_text_is_the_article_alone():
    lines = ["A title & more", "First, with bold words. And more of them, as articles have.", "Short.", "one", "two"]
    assert main_text.extract(FULL_PAGE) == "\n".join(lines)


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("plain, text only.", "plain, text only."),
        ("<nav>menu</nav>", ""),
        ("<body><article><h1>T</h1><p>Cut, off. here<foot", "T\nCut, off. here"),
        ("<article><p>a &lt; b</p><p>" + "long, text. " * 20_000 + "</p></article>", "a < b\n" + ("long, text. " * 20_000).strip()),
    ],
)
def test_main_text_of_odd_pages(html, text):
    assert main_text.extract(html) == text


@pytest.mark.parametrize(
    "wrapper",
    ['<div class="layout has-sidebar"><article>{}</article>{}</div>', '<body class="comments-open">{}{}</body>']
    + ['<article class="post no-comments">{}</article>{}', '<div class="layout has-sidebar"><div>{}</div>{}</div><div>Imprint.</div>'],
)
def test_a_label_on_a_wrapper_keeps_the_article(wrapper):
    article = "A long sentence, as articles have. " * 10
    beside = '<div class="sidebar">Other texts, and more.</div><div class="comments"><p>Nice, really.</p></div>'
    got = main_text.extract(wrapper.format(f"<p>{article}</p><p>Short.</p>", beside)).split("\n")
    assert got[:2] == [article.strip(), "Short."]
    assert not {"Other texts, and more.", "Nice, really."} & set(got)


@pytest.mark.parametrize(
    "page_body",
    [
        "<div><div><p>A lead, in short.</p></div><div><h2>Part</h2><p>{}</p></div></div>",
        "<div><p>A lead, in short.</p><h2>Part</h2><blockquote><p>{}</p></blockquote></div>",
        "<div><p>A lead, in short.</p><h2>Part</h2><table><tr><td>{}</td></tr></table></div>",
        "<div>A lead, in short.</div><h2>Part</h2><div><div>{}</div></div>",
        "<div>A lead, in short.</div><ul><li>Part</ul><div><div>{}</div></div>",
        "A lead, in short.<p>Part</p><table><tr><td>{}</td></tr></table>",
    ],
)
def test_text_beside_the_longest_element_stays(page_body):
    body = ("A long sentence, as articles have. " * 100).strip()
    links = '<div><a href="/a">One, two.</a> <a href="/b">Three.</a></div>'
    assert main_text.extract(f"<body>{links}{page_body.format(body)}</body>") == f"A lead, in short.\nPart\n{body}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p>One.</p><p>See <a href="/x">a long linked sentence</a>.</p>', "One.\nSee a long linked sentence."),
        ('<h2><a href="/x">Linked heading</a></h2><p>Text, and more.</p>', "Linked heading\nText, and more."),
        ('<p>Text.</p><ul><li><a href="/a">Source A</a><li><a href="/b">Source B</a></ul>', "Text.\nSource A\nSource B"),
    ],
)
def test_linked_text_of_an_article_stays(html, text):
    links = '<div><a href="/c">Other page</a> <a href="/d">One more</a></div>'
    assert main_text.extract(f"<body>{links}<article>{html}</article>{links}</body>") == text
    assert main_text.extract(f"<body>{links}<main>{html}</main>{links}</body>") == text
    assert main_text.extract(f"<main><article>{html}</article>{links}</main>") == text


@pytest.mark.parametrize("tag", ["<div>", "<b>", "<a href='/x'>", "<ul><li>", '<div class="menu">', '<b class="ad">'])
def test_time_does_not_grow_with_the_square_of_open_tags(tag):
    def seconds(count):
        start = time.process_time()
        main_text.extract("<body>" + f"{tag}some text. " * count)
        return time.process_time() - start

    seconds(1_000)
    assert seconds(40_000) < 40 * max(seconds(4_000), 0.01)


def test_main_texts_keep_every_row(spark):
    pages = [page(1, FULL_PAGE), page(1, FULL_PAGE), page(2, None), page(None, "<p>é</p>", None)]
    got = main_text.main_texts(spark.createDataFrame(pages, PAGE_SCHEMA))
    text = main_text.extract(FULL_PAGE)
    want = [(1, pages[0][1], text, len(text))] * 2 + [(2, pages[0][1], "", 0), (None, None, "é", 1)]
    assert Counter(map(tuple, got.collect())) == Counter(want)
    assert main_text.main_texts(spark.createDataFrame([], PAGE_SCHEMA)).count() == 0
