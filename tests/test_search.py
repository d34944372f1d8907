"""Keyword search against a plain-Python BM25 over the same corpus."""

import datetime as dt

import pytest

from shoplens.plans import orders, search, staff
from tests import brute
from tests.conftest import data_dir

DAY = dt.date(2026, 3, 5)
KEYWORDS = ["蓝色 手机", "Blue phone 8GB", "耳机"]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = orders.sale_detail_index(spark, data_dir("sf0.01")).where(f"dt = DATE'{DAY}'").collect()
    return {r.order_detail_id: r for r in rows}


def expected_ranking(corpus, keyword):
    scores = brute.bm25({i: r.sku_name for i, r in corpus.items()}, keyword)
    return sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))


@pytest.mark.parametrize("keyword", KEYWORDS)
def test_rank_matches_equals_brute_force(spark, corpus, keyword):
    got = [(r.rank, r.order_detail_id, r.score) for r in
           search.rank_matches(spark, data_dir("sf0.01"), DAY, keyword).orderBy("rank").collect()]
    exp = expected_ranking(corpus, keyword)
    assert [g[0] for g in got] == list(range(1, len(exp) + 1))
    assert [g[1] for g in got] == [e[0] for e in exp]
    assert all(abs(g[2] - e[1]) < 1e-6 for g, e in zip(got, exp))


def test_default_search_has_hits(spark, corpus):
    assert expected_ranking(corpus, "蓝色 手机")


def test_match_text_counts_distinct_keyword_tokens(spark, corpus):
    got = {r.order_detail_id: r.matched for r in search.match_text(spark, data_dir("sf0.01"), DAY, "蓝色 手机").collect()}
    kw = set(brute.tokens("蓝色 手机"))
    exp = {i: len(kw & set(brute.tokens(r.sku_name))) for i, r in corpus.items()}
    assert got == {i: n for i, n in exp.items() if n}


def test_pages_partition_the_hits(spark, corpus):
    exp = expected_ranking(corpus, "蓝色 手机")
    seen = []
    for p in range(1, len(exp) // 7 + 3):
        rows = search.page_hits(spark, data_dir("sf0.01"), DAY, "蓝色 手机", startpage=p, size=7).orderBy("rank").collect()
        assert all((p - 1) * 7 < r.rank <= p * 7 for r in rows)
        seen += [r.doc_id for r in rows]
    assert seen == [e[0] for e in exp]


def test_facets_and_shares(spark, corpus):
    hits = [corpus[i] for i, _ in expected_ranking(corpus, "蓝色 手机")]
    facets = search.terms_facet(spark, data_dir("sf0.01"), DAY).collect()
    genders = {r.value: r.hits for r in facets if r.facet == "gender"}
    exp_g = {}
    for h in hits:
        if h.user_gender is not None:
            exp_g[h.user_gender] = exp_g.get(h.user_gender, 0) + 1
    assert genders == exp_g
    ages = {int(r.value): r.hits for r in facets if r.facet == "age"}
    bands = [sum(n for a, n in ages.items() if a < 20), sum(n for a, n in ages.items() if 20 <= a < 30),
             sum(n for a, n in ages.items() if a >= 30)]
    shares = [r.share for r in search.age_shares(spark, data_dir("sf0.01"), DAY).orderBy("ord").collect()]
    total = sum(bands)
    assert shares == [float(f"{b / total * 100:.2f}") for b in bands]
    male = [r.share for r in search.gender_shares(spark, data_dir("sf0.01"), DAY).orderBy("ord").collect()]
    m = float(f"{exp_g.get('M', 0) / sum(exp_g.values()) * 100:.2f}")
    assert male == [m, 100 - m]
    stats = search.hit_stats(spark, data_dir("sf0.01"), DAY).first()
    assert stats.total == len(hits)


def test_no_hits(spark):
    assert search.hit_stats(spark, data_dir("sf0.01"), DAY, "zzzzqqq").first().asDict() == {"total": 0, "max_score": None}
    assert [r.share for r in search.age_shares(spark, data_dir("sf0.01"), DAY, "zzzzqqq").collect()] == [None] * 3
    assert search.search_sales(spark, data_dir("sf0.01"), DAY, "zzzzqqq").count() == 0


def test_search_sales_page_carries_totals(spark, corpus):
    exp = expected_ranking(corpus, "蓝色 手机")
    rows = search.search_sales(spark, data_dir("sf0.01"), DAY, size=5, startpage=2).orderBy("rank").collect()
    assert [r.order_detail_id for r in rows] == [e[0] for e in exp[5:10]]
    assert all(r.total == len(exp) for r in rows)


def test_staff_search_matches_brute_force(spark):
    docs = {(r.index_name, r.doc_id): r for r in staff.union_indexes(spark, data_dir("sf0.01")).collect()}
    scores = brute.bm25({k: r.hobby for k, r in docs.items()}, "篮球")
    exp = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))
    rows = staff.search_documents(spark, data_dir("sf0.01"), size=1000).collect()
    hits = sorted((r for r in rows if r.kind == "hit"), key=lambda r: r.rank)
    assert [(r.index_name, r.doc_id) for r in hits] == [e[0] for e in exp]
    assert all(r.total == len(exp) for r in rows)
    buckets = {r.key: r.n for r in rows if r.kind == "bucket"}
    exp_b = {}
    for k, _ in exp:
        g = docs[k].gender
        if g is not None:
            exp_b[g] = exp_b.get(g, 0) + 1
    assert buckets == exp_b
