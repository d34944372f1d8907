"""Secrets in texts: fixed rules, and character Markov models for random strings that no rule describes.

Two first-order models give the probability of each character after the one
before it, in random strings and in ordinary words.  A string is a secret
if its log-likelihood ratio between the two models is high enough.  The strings
to judge are not themselves taken as ordinary, or a corpus with many keys would
teach that keys are ordinary.  Everything is built from DataFrame functions and runs inside the scan; only the table of
transitions, whose size the alphabet fixes, leaves the executors.
"""

import math
import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.documents import read_documents
from shoplens.sources.checkpoints import materialize

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE_CHARS = 6
#: Kind of each fixed rule and what it matches; "assign" also needs a value of ASSIGNED_VALUE_CHARS.
RULES = {"assign": ASSIGNED, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"(?<![0-9a-f])[0-9a-f]{24,}"}
#: Strings that the Markov models judge.
CANDIDATE_CHARS = 16
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{CANDIDATE_CHARS},}}"
MARKOV = "markov"
KINDS = [*RULES, MARKOV]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Texts in which a shorter string must stand to count as an ordinary word.
WORD_TEXTS = 2
#: Log-likelihood ratio in nats from which a string counts as random: odds of about 3,000 to 1.
MIN_RATIO = 8.0
#: Matches of a text that are worked on together.
BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """What ``use`` makes of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array joined with all before it, as running sums or maxima; numbers are 0 or more.

    Appending copies an array, so the numbers are joined in blocks first and then the blocks' totals.
    """

    def joined(part: Column) -> Column:
        last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))
        return F.aggregate(part, F.expr("cast(array() as array<int>)"), lambda done, n: F.array_append(done, join(last(done), n)))

    def carried(blocks: Column) -> Column:
        totals = joined(F.transform(blocks, lambda block: F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0))))
        before = lambda sums, i: F.coalesce(F.get(sums, i - 1), F.lit(0))
        return _bound(
            totals, lambda sums: F.flatten(F.transform(blocks, lambda block, i: F.transform(block, lambda n: join(before(sums, i), n))))
        )

    def in_blocks(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(numbers), F.lit(1)), F.lit(BLOCK))
        return _bound(F.transform(starts, lambda start: joined(F.slice(numbers, start, F.lit(BLOCK)))), carried)

    return _bound(values, in_blocks)


def _matches(text: Column, pattern: str, kind: str, possible: Column) -> Column:
    """Leftmost non-overlapping matches as structs (start, kind, end, value), in code points, end exclusive.

    ``possible`` is a cheap test that every text with a match passes.  Each extracted piece runs from the end of the match before it, so lengths add up to positions.
    """
    steps = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(rf"\G((?s:.*?))({pattern})"), F.lit(1)).alias("gap"),
        F.regexp_extract_all(text, F.lit(rf"\G((?s:.*?))({pattern})"), F.lit(2)).alias("value"),
    )

    def placed(steps: Column) -> Column:
        ends = _running(F.transform(steps, lambda step: F.length(step["gap"]) + F.length(step["value"])), operator.add)
        return F.zip_with(
            steps,
            ends,
            lambda step, end: F.struct(
                (end - F.length(step["value"])).alias("start"),
                F.lit(KINDS.index(kind)).alias("kind"),
                end.alias("end"),
                step["value"].alias("value"),
            ),
        )

    none = F.expr("cast(array() as array<struct<start:int,kind:int,end:int,value:string>>)")
    return F.when(possible, _bound(steps, placed)).otherwise(none)


def _apart(candidates: Column, rules: Column) -> Column:
    """The candidates that no rule's match overlaps; candidates do not overlap each other."""
    is_candidate = lambda m: m["kind"] == KINDS.index(MARKOV)

    def free(spans: Column) -> Column:
        reach = _running(F.transform(spans, lambda m: F.when(is_candidate(m), 0).otherwise(m["end"])), F.greatest)
        # Only what stands next can begin inside a candidate; any rule's match before it may reach into it.
        return _bound(
            reach,
            lambda ends: F.filter(
                spans,
                lambda m, i: is_candidate(m)
                & (F.coalesce(F.get(ends, i - 1), F.lit(0)) <= m["start"])
                & (F.coalesce(F.get(spans, i + 1)["start"], m["end"]) >= m["end"]),
            ),
        )

    return F.when(F.size(rules) == 0, candidates).otherwise(_bound(F.array_sort(F.concat(rules, candidates)), free))


def with_candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with two arrays of structs (start, kind, end, value): ``secret_rules`` and ``secret_candidates``.

    The first holds the matches of the fixed rules, ordered by start, then kind;
    the second the strings left for the models to judge, which no rule's match
    overlaps.  Columns of these names are replaced.
    """
    text, has_long = F.coalesce("text", F.lit("")), F.col("secret_candidates")
    possible = {"assign": text.contains(":") | text.contains("="), "access": text.contains("AKIA"), "hex": has_long}
    found = {kind: _matches(text, pattern, kind, possible[kind]) for kind, pattern in RULES.items()}
    valued = F.filter(
        found["assign"], lambda m: F.length(F.regexp_extract(m["value"], ASSIGNED, 1)) >= ASSIGNED_VALUE_CHARS
    )
    free = _apart(_matches(text, CANDIDATE, MARKOV, has_long), F.col("secret_rules"))
    return (
        docs.withColumn("secret_candidates", text.rlike(CANDIDATE))
        .withColumn("secret_rules", F.array_sort(F.concat(valued, found["access"], found["hex"])))
        .withColumn("secret_candidates", free)
    )


def _codes(value: Column) -> Column:
    """Positions of the characters in ALPHABET, from 1; other characters are left out."""
    chars = F.filter(F.split(value, ""), lambda c: c != "")
    return F.filter(F.transform(chars, lambda c: F.position(c, F.lit(ALPHABET))), lambda code: code > 0)


def ordinary_words(docs: DataFrame) -> DataFrame:
    """``(value)``: each string that is too short for a candidate and stands in several texts, once.

    A key is too long to be among them, and short random strings rarely recur.
    """
    words = F.array_distinct(F.split("text", "[^A-Za-z0-9+/_=-]+"))
    return (
        docs.select(F.explode(words).alias("value"))
        .where(F.length("value").between(2, CANDIDATE_CHARS - 1))
        .groupBy("value")
        .agg(F.count("value").alias("texts"))
        .where(F.col("texts") >= WORD_TEXTS)
        .select("value")
    )


def labelled_strings(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``(value, is_random)``: samples to learn from, out of ``docs`` and what ``with_candidates`` found in them.

    Values that a fixed rule catches are random.  As the rules mostly catch
    hexadecimal digits, the Base64 digest of every candidate is a random sample
    too.  The candidates themselves have no label, as any of them may be a key.
    """
    secret = F.transform(
        "secret_rules", lambda m: F.when(m["kind"] == 0, F.regexp_extract(m["value"], ASSIGNED, 1)).otherwise(m["value"])
    )
    digests = F.transform("secret_candidates", lambda m: F.base64(F.unhex(F.sha2(m["value"], 256))))
    random = found.select(F.explode(F.concat(secret, digests)).alias("value"))
    return random.withColumn("is_random", F.lit(True)).unionByName(ordinary_words(docs).withColumn("is_random", F.lit(False)))


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every pair of neighbouring characters.

    Entry ``a * (n + 1) + b`` belongs to characters a and b of an alphabet of n,
    counted from 1.  At most n * n sums reach the driver.  Without samples
    all ratios are 0 and nothing counts as random.
    """
    n = len(ALPHABET)
    codes = samples.select("is_random", _codes(F.col("value")).alias("codes")).where(F.size("codes") > 1)
    pairs = F.zip_with(
        F.slice("codes", F.lit(1), F.size("codes") - 1),
        F.slice("codes", F.lit(2), F.size("codes") - 1),
        lambda a, b: a * (n + 1) + b,
    )
    counts = (
        codes.select("is_random", F.explode(pairs).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
        .collect()
    )
    ratios = [0.0] * (n + 1) ** 2
    if not counts:
        return ratios
    after = {kind: [0] * (n + 1) for kind in ("random", "ordinary")}
    pair_counts = {row["pair"]: row for row in counts}
    for pair, row in pair_counts.items():
        for kind, totals in after.items():
            totals[pair // (n + 1)] += row[kind]
    for a in range(1, n + 1):
        for b in range(1, n + 1):
            row = pair_counts.get(a * (n + 1) + b, {"random": 0, "ordinary": 0})
            random, ordinary = (math.log((row[k] + 0.5) / (after[k][a] + 0.5 * n)) for k in ("random", "ordinary"))
            ratios[a * (n + 1) + b] = random - ordinary
    return ratios


def _ratio(value: Column, ratios: list[float]) -> Column:
    """Log-likelihood ratio of a string under the two models."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    start = F.struct(F.lit(0).alias("before"), F.lit(0.0).alias("total"))
    return F.aggregate(
        _codes(value),
        start,
        lambda seen, code: F.struct(
            code.alias("before"),
            (seen["total"] + F.get(table, seen["before"] * (len(ALPHABET) + 1) + code)).alias("total"),
        ),
        lambda seen: seen["total"],
    )


def with_secrets(found: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """What ``with_candidates`` returned, with one column ``secrets`` in place of the two it added.

    ``secrets`` is an array of structs (start, kind, end, value), ordered by
    start, then kind, a position in KINDS.  Positions count code points and
    ``end`` is exclusive.  A null or empty text has an empty array.  A column
    already called ``secrets`` is replaced; repeated rows stay repeated.
    """
    random = F.filter("secret_candidates", lambda m: _ratio(m["value"], ratios) >= min_ratio)
    return found.withColumn("secrets", F.array_sort(F.concat("secret_rules", random))).drop(
        "secret_rules", "secret_candidates"
    )


def scan_secrets(docs: DataFrame, min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with the column ``secrets``, judged by models trained on these documents.

    The texts are searched for secrets once; the written copy serves both training and judging.
    """
    found = materialize(with_candidates(docs), "secret_candidates")
    return with_secrets(found, transition_ratios(labelled_strings(found, docs)), min_ratio)


def redact(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """The text with every stretch that secrets cover replaced by ``mask``.

    Cutting a piece out of a text takes longer the further in it stands, so pieces are cut out of
    the part that holds a block of secrets.
    """

    def clean(ends: Column) -> Column:
        count = F.size(secrets)
        done = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))

        def block(first: Column) -> Column:
            last = F.least(first + BLOCK, count) - 1

            def piece(part: Column, i: Column) -> Column:
                start = F.get(secrets, i)["start"]
                before = F.substring(part, done(i) - done(first) + 1, start - done(i))
                return F.when(start >= done(i), F.concat(before, F.lit(mask))).otherwise(F.lit(""))

            part = F.substring(text, done(first) + 1, done(last + 1) - done(first))
            return _bound(part, lambda part: F.array_join(F.transform(F.sequence(first, last), lambda i: piece(part, i)), ""))

        blocks = F.transform(F.sequence(F.lit(0), count - 1, F.lit(BLOCK)), block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, done(count) + 1, F.length(text)))

    return F.when(F.size(secrets) == 0, text).otherwise(
        _bound(_running(F.transform(secrets, lambda m: m["end"]), F.greatest), clean)
    )


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda m: F.concat_ws(":", F.get(kinds, m["kind"]), m["start"], m["end"])), ","
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of each fixed rule, a digest of their spans, and all spans."""
    docs = read_documents(spark, data_dir)
    candidates = materialize(with_candidates(docs).select("doc_id", "secret_rules", "secret_candidates"), "secret_candidates")
    found = with_secrets(candidates, transition_ratios(labelled_strings(candidates, docs)))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda m: m["kind"] == KINDS.index(kind))).cast("bigint")
    by_rule = F.filter("secrets", lambda m: m["kind"] < len(RULES))
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in RULES),
        F.sha2(_listed(by_rule), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
        of_kind(MARKOV).alias(f"n_{MARKOV}"),
    )
