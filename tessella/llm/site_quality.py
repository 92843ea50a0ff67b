"""Judge documents by their text and by the site they come from.

1. A classifier learns from labelled documents which words and word shapes speak for low quality, and
   which for toxic text.  It gives every document a probability of each.
2. Sites are judged by the mean probability of all their documents, in two levels: the host, then the path below it.
   A host's mean is shrunk toward the mean of the corpus, and a path's toward its host's, the more the fewer documents
   it has.  How strongly follows from how much hosts, and paths of a host, differ (empirical Bayes).
3. The odds of the site's other documents shift the document's own odds.  A document stays when neither low quality nor toxicity is likely.

The classifier is fitted on at most ``TRAINING_ROWS`` labelled documents, drawn by a hash of their id, and has at most
``TERMS`` weights for each question.  How far a sum of weights can be trusted is learned from the same documents, each
judged by the weights that the others give.  Everything else covers all documents.

Null and empty texts have no words and are judged by their site alone.  Documents without a host or path share one.
Repeated rows are judged alike.  Conflicting labels of one document are averaged.  Without labels all documents have even
evidence, and all stay.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import land, map_batches, table

TRAINING_ROWS = 20_000
TERMS = 20_000
#: least evidence for a term's weight, in standard deviations, and bounds of a weight
CERTAIN, LEAST_WEIGHT, MOST_WEIGHT = 3.0, 1.0, 4.0
QUESTIONS = ("poor", "toxic")
_WORD = re.compile(r"\w+")
_SHAPES = ((re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0"))


def _shape(word: str) -> str:
    for pattern, sign in _SHAPES:
        word = pattern.sub(sign, word)
    return word[:8]


def terms(text: str | None) -> set[str]:
    """The distinct words of a text, and the shapes of its words with their share in steps of a factor of four."""
    words = (text or "").split()
    if not words:
        return set()
    counts = Counter(words)
    shapes: Counter[str] = Counter()
    for word, n in counts.items():
        shapes[_shape(word)] += n
    shapes["repeated"] = sum(a == b for a, b in zip(words, words[1:], strict=False))
    out = set(_WORD.findall(" ".join(counts).lower()))
    return out | {f" {s} {int(np.log2(len(words) / n) / 2)}" for s, n in shapes.items() if n}


def _count_terms(labelled: DataFrame) -> DataFrame:
    """(term, n, poor, toxic): in how many labelled documents a term occurs, and in how many of each kind."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for text, *kinds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                row = np.array([1.0, *kinds])
                for term in terms(text):
                    counts[term] = counts[term] + row if term in counts else row
            if counts:
                sums = np.stack(list(counts.values()))
                yield pa.RecordBatch.from_pydict({"term": list(counts), "n": sums[:, 0], "poor": sums[:, 1], "toxic": sums[:, 2]})

    partial = map_batches(labelled.select("text", *QUESTIONS), count, "term string, n double, poor double, toxic double")
    return partial.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("n", *QUESTIONS)))


def _weigh(yes: np.ndarray, no: np.ndarray, inside: float | np.ndarray, outside: float | np.ndarray) -> np.ndarray:
    """Weights of terms that ``yes`` and ``no`` documents inside and outside a kind have; 0 for those without enough evidence."""
    weight = np.log((yes + 0.5) / (inside + 1)) - np.log((no + 0.5) / (outside + 1))
    certain = np.abs(weight) / np.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
    return np.where((certain >= CERTAIN) & (np.abs(weight) >= LEAST_WEIGHT), np.clip(weight, -MOST_WEIGHT, MOST_WEIGHT), 0.0)


def _judged_by_others(labelled: DataFrame, counts: dict[str, dict[str, tuple]], totals: dict[str, tuple]) -> DataFrame:
    """Each labelled document's kinds, and its sums of weights if it had not been counted."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, *kinds in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found, sums = terms(text), []
                for question, kind in zip(QUESTIONS, kinds, strict=True):
                    known = counts[question]
                    yes, no = np.array([known[t] for t in known.keys() & found]).reshape(-1, 2).T
                    inside, outside = totals[question]
                    sums.append(_weigh(yes - kind, no - (1 - kind), inside - kind, outside - (1 - kind)).sum())
                rows.append((*kinds, *sums))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.float64()) for c in zip(*rows, strict=True)], names)

    names = [*QUESTIONS, *(f"{q}_sum" for q in QUESTIONS)]
    return map_batches(labelled.select("text", *QUESTIONS), judge, ", ".join(f"{n} double" for n in names))


def fit_classifier(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> dict[str, tuple]:
    """For each question: {term: weight}, and slope and offset that turn a sum of weights into log odds."""
    known = (labels.groupBy("doc_id").agg((1 - F.avg("quality")).alias("poor"), F.avg("toxic").alias("toxic"))
             .where("doc_id is not null").na.fill(0.0).orderBy(F.xxhash64("doc_id")).limit(training_rows))
    labelled = land(documents.join(F.broadcast(known), "doc_id").select("doc_id", "text", *QUESTIONS), "labelled")
    every = labelled.agg(F.count(F.lit(1)).alias("n"), *(F.sum(q).alias(q) for q in QUESTIONS)).first()
    totals = {q: (every[q] or 0.0, every["n"] - (every[q] or 0.0)) for q in QUESTIONS}
    terms_of = land(_count_terms(labelled), "terms")
    counts, weights = {}, {}
    for question in QUESTIONS:
        inside, outside = totals[question]
        yes, no = F.col(question), F.col("n") - F.col(question)
        weight = F.log((yes + 0.5) / (inside + 1)) - F.log((no + 0.5) / (outside + 1))
        certain = F.abs(weight) / F.sqrt(1 / (yes + 0.5) + 1 / (no + 0.5))
        rows = (terms_of.select("term", yes.alias("yes"), no.alias("no"), certain.alias("certain")).where(F.col("certain") >= CERTAIN)
                .orderBy(F.desc("certain"), "term").limit(TERMS).collect())
        counts[question] = {r["term"]: (r["yes"], r["no"]) for r in rows}
        found = _weigh(*np.array(list(counts[question].values())).reshape(-1, 2).T, inside, outside)
        weights[question] = {r["term"]: float(w) for r, w in zip(rows, found, strict=True) if w}
    judged = _judged_by_others(labelled, counts, totals).toPandas()
    return {q: (weights[q], *_calibrate(judged[f"{q}_sum"].to_numpy(), judged[q].to_numpy())) for q in QUESTIONS}


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, lightly held toward slope 1."""
    design, held = np.stack([x, np.ones_like(x)], axis=1), np.array([1.0, 0.0])

    def loss(beta: np.ndarray) -> float:
        z = design @ beta
        return float((np.logaddexp(0, z) - y * z).sum() + ((beta - held) ** 2).sum() / 2)

    beta = held
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        curve = design.T * (p * (1 - p)) @ design + np.eye(2)
        step = np.linalg.solve(curve, design.T @ (y - p) - (beta - held))
        # a full Newton step can overshoot; the loss is convex, so a short enough one lowers it
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0]), float(beta[1])


def _evidence(documents: DataFrame, fitted: dict[str, tuple], keep: tuple[str, ...]) -> DataFrame:
    """Replace ``text`` by poor_odds and toxic_odds, the classifier's log odds."""
    shared: Any = documents.sparkSession.sparkContext.broadcast(fitted)
    at = documents.columns.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = [shared.value[q] for q in QUESTIONS]
        for batch in batches:
            odds = [[slope * sum(map(known.__getitem__, known.keys() & found)) + offset for known, slope, offset in weights]
                    for found in map(terms, batch.column(at).to_pylist())]
            if odds:
                rest = [c for k, c in enumerate(batch.columns) if k != at]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, np.array(odds).T)], names)

    left = [f for f in documents.schema.fields if f.name != "text"]
    names = [f.name for f in left] + [f"{q}_odds" for q in QUESTIONS]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in left] + [f"{q}_odds double" for q in QUESTIONS])
    return map_batches(documents, judge, schema)


def _log_odds(p: Column) -> Column:
    held = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(held / (1 - held))


def _shrunk(total: str, n: str, above: Column, weight: float, own: Column | None = None) -> Column:
    """Mean of a group, without a document's ``own`` value if given, shrunk toward the level above."""
    others, documents = (F.col(total), F.col(n)) if own is None else (F.greatest(F.col(total) - own, F.lit(0.0)), F.col(n) - 1)
    return (others + weight * above) / (documents + weight)


def _strength(groups: DataFrame, mean: Column, question: str) -> float:
    """How many documents the level above counts for: the variance within groups over that between them."""
    own = F.col(question) / F.col("n")
    row = groups.agg(F.count(F.lit(1)).alias("groups"), F.sum("n").alias("n"), F.sum(F.col("n") * (own - mean) ** 2).alias("between"),
                     F.sum(F.col(f"{question}_squares") - F.col("n") * own * own).alias("within")).first()
    if not row["n"] or row["groups"] < 2:
        return 1.0
    within = row["within"] / max(row["n"] - row["groups"], 1)
    between = (row["between"] - row["groups"] * within) / row["n"]
    return float(np.clip(within / max(between, 1e-9), 1.0, 1e6))


def judge_documents(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    host: str = "source", path: str = "lang") -> DataFrame:
    """Per document: doc_id, host, path, poor and toxic (probabilities), site_poor, site_toxic and kept."""
    named = documents.select(*(F.col(c).alias(n) for c, n in ((doc_id, "doc_id"), (text, "text"))),
                             F.coalesce(F.col(host), F.lit("")).alias("host"), F.coalesce(F.col(path), F.lit("")).alias("path"))
    scored = land(_evidence(named, fit_classifier(named, labels), ()), "evidence")
    chance = {q: 1 / (1 + F.exp(-F.col(f"{q}_odds"))) for q in QUESTIONS}
    sums = [F.count(F.lit(1)).alias("n"), *(F.sum(p).alias(q) for q, p in chance.items()),
            *(F.sum(p * p).alias(f"{q}_squares") for q, p in chance.items())]
    paths = land(scored.groupBy("host", "path").agg(*sums), "paths")
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in paths.columns[2:]))
    every = hosts.agg(F.sum("n").alias("n"), *(F.sum(q).alias(q) for q in QUESTIONS)).first()
    overall = {q: (every[q] or 0.0) / (every["n"] or 1) for q in QUESTIONS}
    of_host = hosts.select("host", F.col("n").alias("host_n"), *(F.col(q).alias(f"host_{q}") for q in QUESTIONS))
    sites = paths.join(of_host, "host")
    joined = scored.join(sites.drop(*(f"{q}_squares" for q in QUESTIONS)).withColumnsRenamed({q: f"path_{q}" for q in QUESTIONS}),
                         ["host", "path"])
    for q in QUESTIONS:
        by_host = _strength(hosts, F.lit(overall[q]), q)
        by_path = _strength(sites, _shrunk(f"host_{q}", "host_n", F.lit(overall[q]), by_host), q)
        host = _shrunk(f"host_{q}", "host_n", F.lit(overall[q]), by_host, chance[q])
        joined = joined.withColumn(f"site_{q}", _shrunk(f"path_{q}", "n", host, by_path, chance[q]))
        odds = F.col(f"{q}_odds") + _log_odds(F.col(f"site_{q}")) - _log_odds(F.lit(overall[q]))
        joined = joined.withColumn(q, 1 / (1 + F.exp(-odds)))
    return joined.select("doc_id", "host", "path", *QUESTIONS, *(f"site_{q}" for q in QUESTIONS),
                         ((F.col("poor") <= 0.5) & (F.col("toxic") <= 0.5)).alias("kept"))


def site_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each document, from its text, its source and its language section there."""
    return judge_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
