"""Keyword search over one day's sale details: matches, ranking, pages and facets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.defaults import REPORT_DATE, SALES_KEYWORD
from shoplens.operators import search as S
from shoplens.operators.ranking import global_rank, page
from shoplens.plans.orders import sale_details
from shoplens.plans.sql import IMAGES, SALE_DETAILS, TOKEN_RE2
from shoplens.sources.checkpoints import materialize

AGE_FACET_SIZE = 100
GENDER_FACET_SIZE = 10


def hit_order():
    """Score descending, ties by document id."""
    return [F.desc("score"), F.asc("order_detail_id")]


def _corpus(spark: SparkSession, data_dir: str, date) -> DataFrame:
    """The day's sale-detail index, written once so every branch of a search scans it instead of rebuilding it."""
    return materialize(sale_details(spark, data_dir, dt=date), "sale_detail_index")


def scored_hits(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Sale details of ``date`` matching ``keyword`` with their BM25 score (unranked)."""
    return S.bm25(_corpus(spark, data_dir, date), "sku_name", keyword, corpus=["dt"])


def match_text(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """One day's sale details whose sku name shares a token with the keyword."""
    return S.match_text(sale_details(spark, data_dir, dt=date), "sku_name", keyword).select(
        "order_detail_id", "sku_name", "matched"
    )


MATCH_TEXT_SQL = f"""
WITH {IMAGES}, {SALE_DETAILS},
kw AS (SELECT list_distinct(regexp_extract_all(lower('蓝色 手机'), '{TOKEN_RE2}')) AS k),
x AS (
  SELECT order_detail_id, sku_name,
         len(list_intersect(list_distinct(regexp_extract_all(lower(sku_name), '{TOKEN_RE2}')), (SELECT k FROM kw)))
           AS matched
  FROM sd WHERE dt = DATE '2026-03-05'
)
SELECT order_detail_id, sku_name, CAST(matched AS INTEGER) AS matched FROM x WHERE matched > 0
"""


def rank_matches(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Every match ranked by BM25 score, ties by document id."""
    hits = scored_hits(spark, data_dir, date, keyword).select("order_detail_id", "score")
    return global_rank(hits, hit_order()).select("rank", "order_detail_id", "score")


def page_hits(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD,
              startpage: int = 2, size: int = 5) -> DataFrame:
    """One 1-based page of ranked hits, each with its document id."""
    hits = scored_hits(spark, data_dir, date, keyword)
    rows = page(hits, hit_order(), (startpage - 1) * size, size)
    return rows.select(
        "rank", F.col("order_detail_id").alias("doc_id"), "order_id", "sku_name", "sku_price", "user_id", "score"
    )


def _facets(hits: DataFrame) -> DataFrame:
    gender = S.terms_facet(hits, "user_gender", GENDER_FACET_SIZE).withColumn("facet", F.lit("gender"))
    age = S.terms_facet(hits, "user_age", AGE_FACET_SIZE).withColumn("facet", F.lit("age"))
    return gender.unionByName(age).select("facet", "rank", "value", "hits")


def terms_facet(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Hit counts by buyer gender (top 10) and by buyer age (top 100)."""
    return _facets(scored_hits(spark, data_dir, date, keyword))


def age_shares(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Percent of hits under 20, 20 to 29, and 30 and over."""
    hits = scored_hits(spark, data_dir, date, keyword)
    return S.age_shares(S.terms_facet(hits, "user_age", AGE_FACET_SIZE))


def gender_shares(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Percent of hits from male buyers against all other recorded genders."""
    hits = scored_hits(spark, data_dir, date, keyword)
    return S.gender_shares(S.terms_facet(hits, "user_gender", GENDER_FACET_SIZE))


def hit_stats(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD) -> DataFrame:
    """Number of hits before paging and the best score."""
    return S.hit_stats(scored_hits(spark, data_dir, date, keyword))


def search_summary(hits: DataFrame) -> dict[str, Column]:
    """The searched day's total hits and its age and gender shares, as scalar subqueries.

    Each value comes from a one-row aggregate of the hits or of a facet, so
    attaching it to the page rows needs no join: Spark runs the aggregates
    once as subqueries (merging those over the same plan) and reads their
    results as constants.
    """
    ages = S.age_shares(S.terms_facet(hits, "user_age", AGE_FACET_SIZE))
    genders = S.gender_shares(S.terms_facet(hits, "user_gender", GENDER_FACET_SIZE))
    values = {"total": hits.agg(F.count(F.lit(1)).alias("v")).scalar()}
    for shares, names in [(ages, ["age_under_20", "age_20_29", "age_30_up"]), (genders, ["male", "female"])]:
        for i, name in enumerate(names, start=1):
            values[name] = shares.agg(F.max(F.when(F.col("ord") == i, F.col("share"))).alias("v")).scalar()
    return values


def search_sales(spark: SparkSession, data_dir: str, date=REPORT_DATE, keyword: str = SALES_KEYWORD,
                 startpage: int = 1, size: int = 20) -> DataFrame:
    """One page of a keyword search with the total and the age and gender shares on every row."""
    hits = scored_hits(spark, data_dir, date, keyword)
    rows = page(hits, hit_order(), (startpage - 1) * size, size)
    summary = search_summary(hits)
    return rows.select(
        "rank", "order_detail_id", "score", "sku_name", "user_id", "user_age", "user_gender",
        *[value.alias(name) for name, value in summary.items()],
    )
