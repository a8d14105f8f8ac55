"""Language ID, main text of pages, URL rules, benchmark passages and quality rules against plain versions of them."""

import hashlib
import random
import re
from collections import Counter

import pytest

from haulstar.llm import queries
from haulstar.llm.decontaminate import decontaminate, match_report
from haulstar.llm.html_text import main_text, parse, train_content_model
from haulstar.llm.labelled_pages import labelled_pages
from haulstar.llm.language_id import holds_letter, identify_languages, train_language_model
from haulstar.llm.quality_rules import host_rates, judge_quality
from haulstar.llm.url_filter import RULES, judge_urls

DOCS = "doc_id long, text string, source string, m string, slot int"


def docs_of(spark, texts, source="a"):
    """Documents with extra columns whose names the operators might use themselves."""
    return spark.createDataFrame([(i, t, source, "x", 1) for i, t in enumerate(texts)], DOCS)


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    found = queries.documents_by_language(spark, f"{data_dir}/sf0.01")
    labels = queries.read_table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "lang")
    right, n = found.where("held_out").join(labels, "doc_id").selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert n > 200 and right / n > 0.97
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame(
        [("the house and the garden of the king", "en"), ("das haus und der garten des königs", "de"),
         ("la maison et le jardin du roi", "fr"), (None, "fr"), ("123", "de"), ("no label here", None)] * 5, "text string, lang string")
    model = train_language_model(train)
    docs = docs_of(spark, [None, "", "12 34 !?", "the garden and the house", "der garten und das haus", "le jardin et la maison " * 60_000])
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "de", "fr"]
    assert found[0].score == 0 and all(0 < found[i].score <= 1 for i in (3, 4, 5))
    untrained = train_language_model(train.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, untrained).collect()} == {"und"}


@pytest.fixture(scope="module")
def content_model():
    return train_content_model(labelled_pages())


def test_main_text_of_unseen_layouts(content_model):
    right = total = 0
    for html in labelled_pages(150, seed=99):
        bare = re.sub(r' data-content="\w+"', "", html)
        page, marked = parse(bare), parse(html)
        labels = [int('data-content="true"' in marked.nodes[0].rest)]
        for node in marked.nodes[1:]:
            own = re.search('data-content="(true|false)"', node.rest)
            labels.append(labels[node.parent] if own is None else int(own[1] == "true"))
        odds = content_model.marginals(page)
        for node, text in page.blocks:
            total += len(text)
            right += len(text) * ((odds[node] > 0) == labels[node])
    assert right / total > 0.97


def test_main_text_keeps_the_article_only(content_model):
    html = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
      <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- ad --><div class="ad">Buy now.</div>
      <div class="cookie-notice">We use cookies.</div>
      <article><h1>Fish &amp; chips</h1><p><b>First   line<br><p>Second&nbsp;line &lt;b&gt; &#233;.</p>
      <aside class="related"><a href="/c">Read this too</a></aside><p>Last.</p></article>
      <section class="comments"><h3>Comments</h3><div class="comment"><p>Nice one, thanks.</p></div></section>
      <form class="newsletter"><p>Subscribe</p><input></form><footer>&copy; example</footer></body></html>"""
    assert content_model.main_text(html) == "Fish & chips\nFirst line\nSecond line <b> é.\nLast."


@pytest.mark.parametrize("odd", [
    "<svg class='x'/>", "<math/>", "<button>", "<select>", "<object data='x'>", "<video src='x'>", "<iframe src='x'/>", "<svg><title/><path/></svg>",
    "<button><div>Buy</div></button>", "<select><option>One<option>Two</select>", "<noscript><p>No</p></noscript>", "<TITLE>No</p></Title >"])
def test_hidden_elements_hide_only_what_they_hold(content_model, odd):
    first, last = "The first line of the article. " * 5, "The last line of the article. " * 5
    for html in (f"<body>{odd}<article><p>{first}</p><p>{last}</p></article><button>Like</button></body>",
                 f"<body><article><p>{first}</p>{odd}<p>{last}</p></article><svg></svg></body>"):
        assert content_model.main_text(html) == f"{first.strip()}\n{last.strip()}"


def test_custom_elements_and_formulas_are_text(content_model):
    html = """<body><article><title-block><h1>On energy and mass</h1></title-block><video-player><p>What the film shows.</p></video-player>
      <p>So <math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation>E=m</annotation></semantics></math> holds.</p></article></body>"""
    assert content_model.main_text(html) == "On energy and mass\nWhat the film shows.\nSo E=m holds."


@pytest.mark.parametrize("html", [None, "", "<", "<button>" * 20_000 + "x", "<svg><p>" * 20_000 + "</svg>" * 20_000, "<div", "</p></div>", "<script>x", "<!-- x", "<a href='x>y", "&am", "<p " * 2000,
                                  "<div>" * 20_000 + "x", "<p>" + "word " * 200_000])
def test_main_text_of_broken_pages(content_model, html):
    assert isinstance(content_model.main_text(html), str)


def plain_rule(url):
    _, mark, rest = (url or "").partition("://")
    host = re.split(r"[/?#]", rest)[0] if mark else ""
    path = re.split(r"[?#]", rest[len(host):])[0] if mark else ""
    host = host.translate({c: c + 32 for c in range(65, 91)})
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, None, "allow"))
    return host, path, best[1], best[2]


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://A.Example.NET/en/x?q=/de/", "https://example.net/EN/", "http://xnet/",
            "http://b.example.com/de/1#x", "http://example.com/de", "http://b.org/fr/1", "http://b.org?x://net/", "a://b.net://c/", "http://a..net/\n/en/",
            "http://example.net/en/", "http://example.net/en/"]
    rng = random.Random(1)
    urls += [f"http://{rng.choice(['a.', ''])}{rng.choice(['example.', 'b.', ''])}{rng.choice(['net', 'com', 'org'])}/{rng.choice(['en', 'de', 'fr'])}/{i}" for i in range(200)]
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], "page_id long, url string, prefix string, digest string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert found == {i: plain_rule(u) for i, u in enumerate(urls)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def words_of(text):
    low = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_matches(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        windows = {tuple(own[i:i + 10]) for i in range(max(1, len(own) - 9))} if own else set()
        for w in windows:
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found - {"None"})


def test_benchmark_passages(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "Ä", "ß1", "x", "y9", "and", "to"]

    def text(n):
        return " ".join(rng.choice(vocabulary) for _ in range(n))

    items = [(1, text(30)), (2, text(12)), (30, "zz Qq"), (4, None), (5, "!!"), (6, text(10)), (6, text(11)), (7, "the of the of the of the of the of the of"),
             (None, "an item without an id that some text holds word for word"), (8, "two short passages of ten words each side by side"),
             (9, "and the second one that follows right after the first")]
    docs = [None, "", "...", text(400), "a " + items[0][1].upper() + ". b", items[0][1][9:], "x-zz,qq-zz qq", "The of " * 30,
            items[1][1] + " " + items[1][1], "qq zz", items[5][1] + text(50), "so an item without an id that some text holds word for word", items[9][1] + " " + items[10][1]] + [text(25) + items[5][1] for _ in range(5)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = match_report(docs_of(spark, docs), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {i: plain_matches(t, items) for i, t in enumerate(docs)}
    side_by_side = next(r for r in found if r.doc_id == 12)
    assert side_by_side.longest == 10 and [tuple(m) for m in side_by_side.matches] == [(0, 10, ["8"]), (10, 20, ["9"])]
    in_blocks = match_report(docs_of(spark, docs), table, limit=100).collect()
    assert sorted(in_blocks) == sorted(found)


def test_contaminated_documents_go_also_with_items_in_blocks(spark):
    items = spark.createDataFrame([(i, f"w{i} is a question that only benchmark number {i} asks of you") for i in range(20)], "item_id long, text string")
    docs = docs_of(spark, [None, "clean", "so: w3 is a question that only benchmark number 3 asks of you", "w3 is a question"])
    for limit in (1 << 20, 200):
        kept = decontaminate(docs, items, limit=limit)
        assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 3] and kept.columns == docs.columns
    assert decontaminate(docs, items.limit(0)).count() == 4


def plain_quality(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_quality_counts(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "# *$%&|<> 😀 \x0b b\u00a0c", "one\ntwo\none\n\n\n \n two\none", "a b c d e f g h " * 9, "w " * 5000,
             " ".join(str(i) for i in range(60)) + "\n" + " ".join(str(i) for i in range(20, 31))]
    texts += [" ".join(rng.choice("ab") for _ in range(n)) for n in range(5, 80, 5)]
    docs = docs_of(spark, texts)
    found = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judge_quality(docs).collect()}
    assert found == {i: plain_quality(t) for i, t in enumerate(texts)}
    assert judge_quality(docs.limit(0)).count() == 0


def test_hosts_are_judged_by_shrunken_rates(spark):
    judged = spark.createDataFrame(
        [(h, i < bad) for h, n, bad in [("good", 900, 9), ("bad", 900, 870), ("tiny", 1, 1), (None, 400, 4)] for i in range(n)], "source string, base_failed boolean")
    rates = {r.source: r.rate for r in host_rates(judged).collect()}
    assert rates["good"] < 0.05 and rates[None] < 0.05 and rates["bad"] > 0.9 and 0.3 < rates["tiny"] < 0.9


def test_item_digest(spark, data_dir):
    found = queries.benchmark_overlap(spark, f"{data_dir}/sf0.001")
    clean = found.where("not contaminated").first()
    assert clean.items_sha256 == hashlib.sha256(b"").hexdigest() and clean.n_items == 0


def test_only_letters_make_a_text_of_some_language():
    assert [holds_letter(t) for t in (None, "", "½ ² ① Ⅷ 12_", "½ ª", "12 ж", "x")] == [False, False, False, True, True, True]


@pytest.mark.parametrize("page,text", [
    ('<a name="top"><h1>Big news today</h1><p>{}</p>', "Big news today\n{}"),
    ('<article><p>See <a name="n1"/>note one.</p><p>{}</p></article>', "See note one.\n{}"),
    ("{}", "{}"),
    ("<body>{}<br><br>More text.<p>{}</p></body>", "{} More text.\n{}"),
    ('<nav><a href="/">Home</a></nav><article><h1>On the road</h1><p>In short.</p><p><a href="/x">{}</a></p></article>', "On the road\nIn short.\n{}"),
])
def test_anchors_and_bare_text_are_content(content_model, page, text):
    words = "Drivers wait longer at docks than they did last year, and shippers pay for it. " * 3
    assert content_model.main_text(page.replace("{}", words)) == text.replace("{}", words.strip())


def test_main_text_of_a_table(spark, content_model):
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p>One and two</p>"), (3, "<p>One and two</p>")], "page_id long, html string")
    found = pages.select("page_id", main_text("html", content_model).alias("text"))
    assert sorted(map(tuple, found.collect())) == [(1, ""), (2, ""), (3, "One and two"), (3, "One and two")]
    assert pages.limit(0).select(main_text("html", content_model)).count() == 0


def test_a_host_of_many_labels_is_judged_at_once(spark):
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 60_000 + "net/x", 5)], "page_id long, url string, _seen long")
    judged = judge_urls(pages, rules).collect()[0]
    assert (judged.rule, judged.verdict, judged["_seen"]) == ("net/", "block", 5)
