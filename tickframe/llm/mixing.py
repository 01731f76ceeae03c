"""Document rates that bring a corpus to target shares of its domains.

A document belongs to each domain with a probability, learned from a table of
labelled documents.  Nonnegative rates are then fitted so that the expected
tokens of each domain meet their targets.  Both run as DataFrame operations.
"""

from __future__ import annotations

import math
import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.shared import saved

# Hashed words that the classifier tells apart.
WORD_SLOTS = 4096
_SLOTS = ("transform(filter(split(text, '[ \\t-\\r]+'), w -> w <> ''), "
          f"w -> cast(pmod(xxhash64(w), {WORD_SLOTS}) as int))")


def word_weights(documents: DataFrame, labelled: DataFrame, max_rows: int = 10_000) -> dict[str, tuple[float, list[float]]]:
    """For each domain a log prior and the log probabilities of hashed words, by naive Bayes.

    ``labelled(doc_id, domain)``; NULL domains are left out.  At most
    ``max_rows`` labelled documents are used, those with the smallest hashed ids.
    """
    chosen = labelled.toDF("_labelled", "domain").dropna().groupBy("_labelled").agg(F.min("domain").alias("domain")).orderBy(
        F.xxhash64("_labelled"), "_labelled").limit(max_rows)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled"))
    counts = rows.select("domain", F.explode(F.expr(_SLOTS)).alias("slot")).groupBy("domain", "slot").count().collect()
    sizes = {r["domain"]: r["count"] for r in chosen.groupBy("domain").count().collect()}
    weights = {}
    for domain in sorted(sizes):
        own = {r["slot"]: r["count"] for r in counts if r["domain"] == domain}
        total = sum(own.values()) + WORD_SLOTS
        weights[domain] = (math.log(sizes[domain] / sum(sizes.values())),
                           [math.log((own.get(k, 0) + 1) / total) for k in range(WORD_SLOTS)])
    return weights


def _memberships(documents: DataFrame, weights: dict, evidence: int) -> DataFrame:
    """``(row, n_tokens, p)``: the document's columns as a struct, and the array of its domain probabilities in the order of ``weights``.

    Words are far from independent, so the mean evidence of a text counts as
    that of ``evidence`` words at most.
    """
    (prior, first), *others = weights.values()
    words = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"), F.expr(_SLOTS).alias("slots"))
    words = words.withColumn("n_tokens", F.coalesce(F.array_size("slots"), F.lit(0)).cast("long"))
    scores = [F.lit(0.0)]
    for own_prior, own in others:
        total = _summed("slots", [a - b for a, b in zip(own, first)])
        share = F.least(F.lit(1.0), evidence / F.greatest("n_tokens", F.lit(1)))
        scores.append(total * share + (own_prior - prior))
    scored = words.select("row", "n_tokens", F.array(*scores).alias("s"))
    scored = scored.withColumn("e", F.transform("s", lambda x: F.exp(x - F.array_max("s"))))
    total = F.aggregate("e", F.lit(0.0), lambda a, x: a + x)
    return scored.select("row", "n_tokens", F.transform("e", lambda x: x / total).alias("p"))


def _summed(slots: str, values: list[float]) -> Column:
    """The sum of ``values`` at the places that the array column ``slots`` lists; 0 for NULL."""
    table = F.from_json(F.lit(f"[{','.join(map(repr, values))}]"), "array<double>")
    return F.coalesce(F.aggregate(slots, F.lit(0.0), lambda total, slot: total + F.get(table, slot)), F.lit(0.0))


def _fit(rows: DataFrame, domains: list[str], targets: dict[str, float], tolerance: float, max_steps: int) -> Column:
    """The fitted rate as an expression of a document's probabilities ``p``, from ``rows(n_tokens, p)``."""
    mass = _domain_sums(rows, F.lit(1.0), len(domains))
    corpus, wanted = sum(mass), sum(targets.get(d, 0.0) for d in domains)
    if wanted <= 0:
        raise ValueError("no labelled domain has a target")
    goal = [corpus * targets.get(d, 0.0) / wanted for d in domains]
    rate, sums = F.lit(1.0), mass
    for _ in range(max_steps if corpus else 0):
        if max(abs(a - b) for a, b in zip(sums, goal)) <= tolerance * corpus:
            break
        # In units of each domain's own mass the steepest curvature is 1, so a full step is safe.
        slope = sum((F.col("p")[k] * ((a - b) / m) for k, (a, b, m) in enumerate(zip(sums, goal, mass)) if m), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - slope)
        sums = _domain_sums(rows, rate, len(domains))
    missed = {d: (a - b) / corpus for d, a, b in zip(domains, sums, goal) if corpus and abs(a - b) > tolerance * corpus}
    if missed:
        warnings.warn("domain shares are off their targets: " + ", ".join(f"{d} by {x:+.1%}" for d, x in missed.items()), stacklevel=3)
    return rate


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: dict[str, float], evidence: int = 20,
                 tolerance: float = 1e-3, max_steps: int = 50) -> DataFrame:
    """Every row of ``documents(doc_id, text, ...)`` with ``n_tokens``, ``memberships`` and ``rate``, which replace columns of those names.

    ``rate`` is how often to use the document: expected domain tokens, summed
    over ``rate * n_tokens * membership``, match ``targets`` (shares of all
    tokens by domain, scaled to sum to 1; domains without a target get 0).
    From rate 1 for each document, projected gradient steps on the squared
    differences follow until all are within ``tolerance`` of the corpus or
    ``max_steps`` are done; each step takes one distributed sum for each domain.
    A NULL or blank text has no tokens and the memberships of the priors.

    A warning names targets that were missed, and domains with a target but no
    labelled document, whose share goes to the others.  Without any labelled
    document every rate is 1, and no document has memberships.

    The fit reads a saved table of probabilities; the rows returned compute
    theirs anew, so that no text is shuffled or written for it.
    """
    weights = word_weights(documents, labelled)
    unknown = [d for d, share in targets.items() if share > 0 and d not in weights]
    if unknown:
        warnings.warn(f"no labelled documents for {', '.join(unknown)}", stacklevel=2)
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("n_tokens", "memberships", "rate")]
    if not weights:
        rows = _memberships(documents, {"": (0.0, [])}, evidence)
        return rows.select(*kept, "n_tokens", F.create_map().cast("map<string, double>").alias("memberships"), F.lit(1.0).alias("rate"))
    domains = list(weights)
    rate = _fit(saved(_memberships(documents.select("text"), weights, evidence).drop("row"), "memberships"), domains, targets, tolerance, max_steps)
    members = F.map_from_arrays(F.array(*map(F.lit, domains)), F.col("p"))
    return _memberships(documents, weights, evidence).select(*kept, "n_tokens", members.alias("memberships"), rate.alias("rate"))


def _domain_sums(rows: DataFrame, rate: Column, n: int) -> list[float]:
    found = rows.select("n_tokens", "p", rate.alias("rate")).agg(*[F.sum(F.col("rate") * F.col("n_tokens") * F.col("p")[k]) for k in range(n)]).first()
    return [x or 0.0 for x in found]
