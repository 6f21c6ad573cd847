"""Secret scan: fixed patterns plus random-looking strings found by character Markov models.

Two models give the chance of each character after the one before it: one learned from
strings known to be secret, one from ordinary long words and identifiers.  A string whose
log-likelihood under the first exceeds that under the second by a margin is reported.

A key may stand in thousands of copied documents, so it must not vouch for itself.  Strings
are dealt into folds by their own text, and each is judged by models that learned from the
other folds only.  How often a string occurs counts by its logarithm, so no single one
dominates a model.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm.spans import matched_spans
from quotaflow.llm.texts import read_documents, whole_text
from quotaflow.session import scratch_path

# Kind, pattern, and how long the pattern's second group must be for a match to count.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0),
    ("hex", r"[0-9a-f]{16,}", 0),
]
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"  # strings that the models judge
CODES = 128     # the candidates' characters all lie below
SMOOTHING = 20  # weight of the overall frequencies, in observed pairs
MARGIN = 12.0   # natural logarithm of the least likelihood ratio that is reported
FOLDS = 8


def _codes(text: Column) -> Column:
    """Code of each character pair of an ASCII text: first * CODES + second."""
    letters = F.transform(F.split(text, ""), lambda c: F.ascii(c))
    pairs = F.zip_with(letters, F.slice(letters, F.lit(2), F.size(letters)), lambda a, b: a * CODES + b)
    return F.filter(pairs, lambda p: p.isNotNull())


def _chances(counts: Counter[int]) -> list[float]:
    """Chance of each character after each other one, for all pair codes.

    Pairs are smoothed towards the characters' overall frequencies, and those by one for
    each of the 65 characters a candidate can have; without samples all are equally likely.
    """
    singles, firsts = [1] * CODES, [0] * CODES
    for pair, n in counts.items():
        firsts[pair // CODES] += n
        singles[pair % CODES] += n
    total = sum(singles) - CODES + 65
    return [(counts[pair] + SMOOTHING * singles[pair % CODES] / total)
            / (firsts[pair // CODES] + SMOOTHING) for pair in range(CODES ** 2)]


def _fold(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(FOLDS)).cast("int")


def _fold_ratios(samples: DataFrame) -> tuple[Column, int]:
    """Log-likelihood ratio of each character pair for each fold, from (text, secret, weight).

    The number is how many weighted pairs the ordinary samples have.
    """
    counted = (samples.select(_fold(F.col("text")).alias("fold"), "secret", "weight",
                              F.explode(_codes(F.col("text"))).alias("pair"))
               .groupBy("fold", "secret", "pair").agg(F.sum("weight").alias("n"))
               .collect())  # at most 2 * FOLDS * CODES ** 2 rows
    own = {(fold, kind): Counter() for fold in range(FOLDS) for kind in (True, False)}
    for r in counted:
        own[r.fold, r.secret][r.pair] = r.n
    ratios = []
    for fold in range(FOLDS):
        secret, ordinary = (_chances(sum((own[f, kind] for f in range(FOLDS) if f != fold), Counter()))
                            for kind in (True, False))
        ratios += [f"{math.log(a / b):.6f}" for a, b in zip(secret, ordinary)]
    # One literal text, which is parsed once, instead of an expression for every number.
    return (F.split(F.lit(",".join(ratios)), ",").cast("array<double>"),
            sum(r.n for r in counted if not r.secret))


def train_ratio(samples: DataFrame) -> Column:
    """What likelihood_ratio needs, from distinct samples (text, secret boolean, weight).

    Ordinary samples are only those not known to be secret, so those that look secret are
    left out of the next training, until that no longer makes the ordinary ones fewer.
    """
    ratio, size = _fold_ratios(samples)
    while size:
        before = size
        ratio, size = _fold_ratios(
            samples.where(F.col("secret") | (likelihood_ratio(F.col("text"), ratio) <= 0)))
        if size >= before:
            break
    return ratio


def likelihood_ratio(text: Column, ratio: Column) -> Column:
    """How much likelier (natural logarithm) the text is as a secret than as an ordinary word."""
    first = _fold(text) * CODES ** 2 + 1
    return F.aggregate(_codes(text), F.lit(0.0), lambda total, p: total + F.element_at(ratio, first + p))


def _findings(text: Column, rank: int, pattern: str, least: int) -> Column:
    spans = matched_spans(text, F.lit(pattern))
    if least:  # a match that is too short still uses up its characters, so it is dropped afterwards
        spans = F.filter(spans, lambda s: F.char_length(F.regexp_extract(s["text"], pattern, 2)) >= least)
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end")))


def fixed_findings(text: Column) -> Column:
    """array<struct<start, rank, end>> of the fixed patterns' matches; rank is the pattern's place."""
    return F.array_sort(F.concat(*[_findings(text, rank, pattern, least)
                                   for rank, (_, pattern, least) in enumerate(PATTERNS)]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 margin: float = MARGIN) -> DataFrame:
    """One row per row of ``docs``: doc_id and findings (start, rank, end), ordered by start.

    Rank 0 to 2 are the fixed patterns in the order of PATTERNS; rank 3 are strings that
    only the models report, none of which overlaps a fixed finding.  The models learn from
    all of ``docs``: candidates that a fixed pattern touches are the secret samples, all
    others the ordinary ones.  Positions are code points, end exclusive.  Null texts count
    as empty; other columns are ignored.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "secret-candidates")
    text = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("_text"))
    (text.select("doc_id", fixed_findings(F.col("_text")).alias("fixed"),
                 matched_spans(F.col("_text"), F.lit(CANDIDATE)).alias("candidates"))
     .write.parquet(path))
    scanned = spark.read.parquet(path)

    def touched(c: Column) -> Column:
        return F.exists("fixed", lambda f: (f["start"] < c["end"]) & (f["end"] > c["start"]))
    samples_path = scratch_path(spark, "secret-samples")
    (scanned.select(F.explode(F.transform("candidates", lambda c: F.struct(
        c["text"].alias("text"), touched(c).alias("secret")))).alias("s")).select("s.*")
     .groupBy("text", "secret").agg((F.floor(F.log2(F.count("*"))) + 1).alias("weight"))
     .write.parquet(samples_path))
    ratio = train_ratio(spark.read.parquet(samples_path))
    added = F.filter("candidates", lambda c: ~touched(c) & (likelihood_ratio(c["text"], ratio) >= margin))
    return scanned.select("doc_id", F.array_sort(F.concat("fixed", F.transform(added, lambda c: F.struct(
        c["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), c["end"].alias("end"))))).alias("findings"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the fixed kinds, their digest, and all spans."""
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS], F.lit("random"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(
            ":", F.element_at(kinds, f["rank"] + 1), f["start"], f["end"])), ",")

    def count(rank: int) -> Column:
        return F.size(F.filter("findings", lambda f: f["rank"] == rank)).cast("bigint")
    fixed = F.filter("findings", lambda f: f["rank"] < len(PATTERNS))
    return find_secrets(read_documents(spark, folder)).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
