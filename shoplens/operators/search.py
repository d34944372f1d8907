"""Keyword search: tokens, matching, BM25 ranking and facets.

Tokens: the text lower-cased; every Han character is a token of its own
and every maximal run of other letters or digits is one token.  A
document matches when it shares any token with the keyword.  Relevance is
BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75 and the
non-negative idf ``ln(1 + (N - n + 0.5) / (n + 0.5))``, scores rounded to
six places before ranking.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import percent, tokens
from shoplens.operators.ranking import top_per_group

BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DIGITS = 6

# Age bands of the search report and their display names, in order.
AGE_BANDS = [("20岁以下", None, 20), ("20岁到30岁", 20, 30), ("30岁及30岁以上", 30, None)]
# Gender shares: "M" against every other recorded value.
MALE = "M"
GENDER_NAMES = ["男", "女"]


def keyword_tokens(keyword: str) -> Column:
    """Distinct tokens of a keyword, as a constant array column."""
    return F.array_distinct(tokens(F.lit(keyword)))


def match_text(docs: DataFrame, field: str, keyword: str) -> DataFrame:
    """Documents sharing at least one token with ``keyword``; ``matched`` counts the distinct keyword tokens found."""
    matched = F.size(F.array_intersect(tokens(F.col(field)), keyword_tokens(keyword)))
    return docs.withColumn("matched", matched.cast("int")).where(F.col("matched") > 0)


def bm25(docs: DataFrame, field: str, keyword: str, corpus: list[str], k1: float = BM25_K1, b: float = BM25_B) -> DataFrame:
    """Scores the documents of each corpus that match ``keyword``.

    ``corpus`` names the columns that split documents into separate corpora
    (for example the day); N, the mean length and the document frequencies
    are computed per corpus.  Returns the matching documents with a
    ``score`` column rounded to six places.

    Corpus statistics come from one aggregate (one row per corpus) and the
    document frequencies from the matched tokens (at most one row per
    corpus and keyword token); both are broadcast back, which is safe
    because their size is bounded by corpora x keyword tokens, not by the
    data.  Each document is scored in place, with no shuffle by document.
    """
    kw = keyword_tokens(keyword)
    single = not corpus
    if single:
        docs, corpus = docs.withColumn("_corpus", F.lit(0)), ["_corpus"]
    d = docs.withColumn("_tok", tokens(F.col(field))).withColumn("_dl", F.size("_tok")).withColumn(
        "_m", F.array_intersect("_tok", kw)
    )
    stats = d.groupBy(*corpus).agg(F.count(F.lit(1)).alias("_N"), F.avg("_dl").alias("_avgdl"))
    freq = (
        d.select(*corpus, F.explode("_m").alias("_t"))
        .groupBy(*corpus, "_t")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*corpus)
        .agg(F.map_from_entries(F.collect_list(F.struct("_t", "_n"))).alias("_df"))
    )
    hits = d.where(F.size("_m") > 0)
    hits = hits.join(F.broadcast(stats), corpus).join(F.broadcast(freq), corpus)

    def term(acc, t):
        tf = F.size(F.filter("_tok", lambda x: x == t)).cast("double")
        n = F.element_at("_df", t).cast("double")
        idf = F.log(F.lit(1.0) + (F.col("_N") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.col("_avgdl"))
        return acc + idf * tf * F.lit(k1 + 1.0) / (tf + norm)

    score = F.aggregate("_m", F.lit(0.0), term)
    scored = hits.withColumn("score", F.round(score, SCORE_DIGITS)).drop("_tok", "_dl", "_m", "_N", "_avgdl", "_df")
    return scored.drop("_corpus") if single else scored


def terms_facet(hits: DataFrame, field: str, top: int) -> DataFrame:
    """Values of ``field`` among the hits with their counts, the ``top`` most frequent, NULLs skipped.

    Ordered by count descending, then value ascending as text; ``rank`` from 1.
    """
    counts = (
        hits.where(F.col(field).isNotNull())
        .groupBy(F.lit(field).alias("_facet"), F.col(field).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    return top_per_group(counts, ["_facet"], [F.desc("hits"), F.asc("value")], top).drop("_facet")


def terms_facet_avg(hits: DataFrame, field: str, metric: str) -> DataFrame:
    """Per value of ``field`` among the hits: the hit count ``n`` and the mean of ``metric``, NULL values skipped."""
    return (
        hits.where(F.col(field).isNotNull())
        .groupBy(F.col(field).cast("string").alias("key"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg(metric).alias(f"avg_{metric}"))
    )


def age_shares(age_facet: DataFrame) -> DataFrame:
    """Percent of hits per age band from an age facet; three rows always, shares NULL without hits.

    Each band is rounded on its own, so the three need not sum to 100.
    """
    age = F.col("value").cast("int")
    sums = []
    for i, (_, lo, hi) in enumerate(AGE_BANDS):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age < hi)
        sums.append(F.coalesce(F.sum(F.when(cond, F.col("hits"))), F.lit(0)).alias(f"_b{i}"))
    agg = age_facet.agg(*sums)
    total = F.col("_b0") + F.col("_b1") + F.col("_b2")
    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("ord"), F.lit(name).alias("name"), percent(F.col(f"_b{i}"), total).alias("share"))
            for i, (name, _, _) in enumerate(AGE_BANDS)
        ]
    )
    return agg.select(F.inline(rows))


def gender_shares(gender_facet: DataFrame) -> DataFrame:
    """Percent of hits from ``M`` against all other recorded genders; two rows always."""
    agg = gender_facet.agg(
        F.coalesce(F.sum(F.when(F.col("value") == F.lit(MALE), F.col("hits"))), F.lit(0)).alias("_m"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("_t"),
    )
    male = percent(F.col("_m"), F.col("_t"))
    rows = F.array(
        F.struct(F.lit(1).alias("ord"), F.lit(GENDER_NAMES[0]).alias("name"), male.alias("share")),
        F.struct(F.lit(2).alias("ord"), F.lit(GENDER_NAMES[1]).alias("name"), (F.lit(100.0) - male).alias("share")),
    )
    return agg.select(F.inline(rows))


def hit_stats(hits: DataFrame) -> DataFrame:
    """Number of hits and the best score; one row, NULL score without hits."""
    return hits.agg(F.count(F.lit(1)).alias("total"), F.max("score").alias("max_score"))
