from blotter.llm.quality import held_out, score_quality
from blotter.llm.url_filter import Rule, host_and_path, judge_urls
from tests.llm.rows import DOCUMENTS, words

RULES = (Rule("org", "/", "allow"), Rule("shop.org", "/es/", "block"), Rule("com", "/de/", "block"))


def test_quality_is_learned_and_holds_on_rows_kept_apart(spark):
    rows = []
    for i in range(900):
        own = words(20 + i % 50, i)
        good = i % 3 > 0
        rows.append((i, " ".join(own) + "." if good else " ".join(w.upper() + "!!" for w in own), int(good)))
    rows += [(1000, None, None), (1001, "", None), (1002, "x" * 100_000, 2)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t, _ in rows], "doc_id long, text string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, labels).select("*", held_out().alias("held_out")).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 and r.lang == "kept" for r in scored)
    truth = {i: q for i, _, q in rows if q in (0, 1)}
    apart = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(apart) > 200 and sum((r.score >= 0.5) == truth[r.doc_id] for r in apart) > 0.97 * len(apart)
    assert [r.score for r in scored if not r.text] == [next(r.score for r in scored if r.text == "")] * 2


def test_quality_without_rows_or_labels(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(spark.createDataFrame([], DOCUMENTS), labels).count() == 0
    docs = spark.createDataFrame([(1, "some text", 9.0)], "doc_id long, text string, score double")
    assert [r.score for r in score_quality(docs, labels).collect()] == [0.5]


def test_rules_and_parts_of_addresses(spark):
    cases = {
        "https://A.Shop.ORG/es/x?q": ("a.shop.org", "/es/x", "shop.org/es/", "block"),
        "http://shop.org/en#/es/": ("shop.org", "/en", "org/", "allow"),
        "http://notshop.org/es/": ("notshop.org", "/es/", "org/", "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://org?x=/": ("org", "", None, None),
        "no address": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases], "url string, rule string")
    labelled = spark.createDataFrame([], "host string, path string, verdict string")
    rows = judge_urls(pages, RULES, labelled).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == {u: (*c[:3], c[3] or "allow") for u, c in cases.items()}
    assert judge_urls(pages.limit(0), RULES, labelled).count() == 0


def test_judgement_is_learned_from_labelled_addresses(spark):
    host, path = host_and_path()
    address = lambda i: f"http://{'cheap-pills' if i % 3 == 0 else 'library'}{i}.net/{words(1, i)[0]}"
    make = lambda ids: spark.createDataFrame([(i, address(i), "block" if i % 3 == 0 else "allow") for i in ids], "i int, url string, verdict string")
    labelled = make(range(400)).select(host.alias("host"), path.alias("path"), "verdict")
    rows = judge_urls(make(range(1000, 1400)), (), labelled).collect()
    assert sum((r.verdict == "block") == (r.i % 3 == 0) for r in rows) > 380
