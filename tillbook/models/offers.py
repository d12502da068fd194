"""Next-best-offer product recommendations.

A client's history is their products ordered by first purchase. Products that often co-occur close
together in histories reflect similar preferences, which gives association rules of the form "buyers
of a also buy b". A product's score for a client is the total confidence of the rules from the client's
products to that product, plus a bonus for recent popularity.

Finding the top offers doesn't require a cross join of clients and products: a product with no matching
rule scores only its bonus, so the candidates for a client who owns n products are just the rule
consequents and the n + 10 most popular products.

This scoring evidence has many times more rows than the purchases. It is therefore shuffled by client as
arrays, one row per owned product, then exploded, summed and ranked in one task. Only the evidence for
very long histories is exploded first and distributed across tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.calendar import purchase_date
from tillbook.operators import skew
from tillbook.operators.running import running_totals
from tillbook.operators.skew import Lookup, replicate_rows, estimate_task_count
from tillbook.params import Period
from tillbook.scratch import checkpoint, checkpoint_with_metrics

# Confidence is smoothed by adding this many buyers of the antecedent who didn't buy the consequent.
PRIOR_BUYERS = 10

# Pairs below these thresholds are treated as chance co-occurrences and produce no rule.
MIN_COOCCURRENCES = 2
MIN_CONFIDENCE = 0.05

# Popularity is a product's time-decayed share of all buyers, with this half-life in days.
POPULARITY_HALF_LIFE = 60
POPULARITY_WEIGHT = 3.0

# A client is scored across multiple tasks if their product count plus offer count exceeds this.
LONG_HISTORY = 2000

# An evidence entry holds a product, the confidence of a matching rule (if any) and the product's popularity weight.
# A null weight marks a product that the client already owns.
_EVIDENCE_SQL = "struct({} AS product_id, CAST({} AS DECIMAL(8,7)) AS confidence, BIGINT({}) AS weight)"


def recommend(
    purchases: DataFrame, cutoff: date, offers: int = 10, reach: int = 4
) -> DataFrame:
    """Return each client's top `offers` products not yet purchased, based on purchases up to `cutoff`.

    Two products co-occur if they are at most `reach` positions apart in a history; this limit also
    applies within a checkout. The cost of rule mining is linear in `reach`.
    """
    if offers < 1 or reach < 1:
        raise ValueError(
            "a client must get at least one offer, and the reach must be at least one place"
        )
    grouped_purchases = (
        Period.until(cutoff).filter(purchases).groupBy("client_id", "product_id")
    )
    age = F.datediff(F.lit(cutoff), F.max(purchase_date())).alias("age")
    client_products = checkpoint(
        grouped_purchases.agg(F.min("purchase_datetime").alias("first_bought"), age)
    )
    products, bonus_per_weight = _compute_popularity(client_products)
    evidence_lookup, evidence_count = _build_evidence_lookup(
        _build_association_rules(
            _count_cooccurrences(client_products, reach), products
        ),
        products,
    )
    clients, metrics = checkpoint_with_metrics(
        client_products.groupBy("client_id").agg(
            (F.count("*") + offers).alias("depth")
        ),
        places=F.sum("depth"),
        long=F.count_if(F.col("depth") > LONG_HISTORY),
    )
    task_count = estimate_task_count(
        client_products, evidence_count + (metrics["places"] or 0)
    )
    histories = client_products.selectExpr("client_id", "product_id AS owned_id")
    if not metrics["long"]:
        return _select_top_offers(
            _colocated_evidence(
                histories, clients, evidence_lookup, products, task_count
            ),
            bonus_per_weight,
            offers,
        )

    skewed_clients = Lookup(
        clients.filter(F.col("depth") > LONG_HISTORY), ["client_id"], metrics["long"]
    )
    regular_clients = clients.filter(F.col("depth") <= LONG_HISTORY)
    colocated = _colocated_evidence(
        skewed_clients.join(histories, "left_anti"),
        regular_clients,
        evidence_lookup,
        products,
        task_count,
    )
    distributed = _distributed_evidence(
        skewed_clients.join(histories, "left_semi"),
        skewed_clients.frame,
        evidence_lookup,
        products,
        task_count,
    )
    return _select_top_offers(colocated, bonus_per_weight, offers).union(
        _select_top_offers(distributed, bonus_per_weight, offers)
    )


def evaluate_offers(offers: DataFrame, purchases: DataFrame, cutoff: date) -> DataFrame:
    """Return one row with counts of clients, offers and hits (offers purchased after `cutoff`)."""
    holdout = (
        purchases.filter(purchase_date() > cutoff)
        .selectExpr("client_id", "product_id", "true AS hit")
        .distinct()
    )
    return offers.join(holdout, ["client_id", "product_id"], "left").selectExpr(
        "count_if(offer_rank = 1) AS clients",
        "count(*) AS offers",
        "count(hit) AS hits",
    )


def _compute_popularity(client_products: DataFrame) -> tuple[Lookup, float]:
    """Return each product's `buyers`, `weight` and 1-based rank by weight (`place`), and the bonus per unit weight."""
    # Use integer millionths so that sums are order-independent and ties are deterministic.
    weight = F.expr(f"ceil(1e6 * pow(0.5, age / {POPULARITY_HALF_LIFE}))")
    products = client_products.groupBy("product_id").agg(
        F.count("*").alias("buyers"), F.sum(weight).alias("weight")
    )
    sort_keys = [F.desc("weight"), "product_id"]
    ranked, totals = running_totals(
        products, sort_keys, {"place": F.lit(1), "all_weight": F.col("weight")}
    )
    ranked = checkpoint(ranked.select("product_id", "buyers", "place", "weight"))
    return Lookup(ranked, ["product_id"], totals["rows"]), POPULARITY_WEIGHT / max(
        totals["all_weight"], 1
    )


def _count_cooccurrences(client_products: DataFrame, reach: int) -> DataFrame:
    """Count the histories in which each product pair `a` < `b` co-occurs, as `meetings`.

    Histories are concatenated and split into chunks, so no task holds the whole of a long one. The
    first rows of each chunk are copied into the previous chunk to capture pairs that cross the boundary.
    """
    chunk_size = max(skew.ROWS_PER_TASK, reach)
    indexed, _ = running_totals(
        client_products.drop("age"),
        ["client_id", "first_bought", "product_id"],
        {"place": F.lit(1)},
    )
    indexed = indexed.withColumn(
        "lent",
        F.expr(f"explode(IF(place % {chunk_size} < {reach}, array(0, 1), array(0)))"),
    )
    chunk_window = Window.partitionBy(F.expr(f"place div {chunk_size} - lent")).orderBy(
        "place"
    )
    entry = F.expr("struct(client_id AS owner, product_id AS other)")
    next_entries = F.array(
        *(F.lead("entry", offset + 1).over(chunk_window) for offset in range(reach))
    )
    with_next_entries = (
        indexed.withColumn("entry", entry)
        .withColumn("following", next_entries)
        .filter("lent = 0")
    )
    neighbours = with_next_entries.selectExpr(
        "client_id", "product_id", "inline(following)"
    ).filter("owner = client_id")
    pairs = neighbours.selectExpr(
        "least(product_id, other) AS a", "greatest(product_id, other) AS b"
    )
    return pairs.groupBy("a", "b").agg(F.count("*").alias("meetings"))


def _build_association_rules(cooccurrences: DataFrame, products: Lookup) -> DataFrame:
    """Build `owned_id` -> `product_id` rules with their `confidence` and the consequent's popularity `weight`."""
    frequent_pairs = cooccurrences.filter(F.col("meetings") >= MIN_COOCCURRENCES)
    directed_pairs = frequent_pairs.selectExpr(
        "stack(2, a, b, b, a) AS (owned_id, product_id)", "meetings"
    )
    rules = products.renamed(product_id="owned_id").join(directed_pairs)
    rules = rules.selectExpr(
        "owned_id", "product_id", f"meetings / (buyers + {PRIOR_BUYERS}) AS confidence"
    )
    return products.join(rules.filter(F.col("confidence") >= MIN_CONFIDENCE)).select(
        *rules.columns, "weight"
    )


def _build_evidence_lookup(rules: DataFrame, products: Lookup) -> tuple[Lookup, int]:
    """Return a lookup of `evidence` arrays by `owned_id`, and the total entry count across all buyers.

    Arrays stay small: each buyer adds at most 2 * reach co-occurrences, and a rule needs a minimum share of buyers.
    """
    rule_entries = rules.selectExpr(
        "owned_id",
        f"{_EVIDENCE_SQL.format('product_id', 'confidence', 'weight')} AS entry",
    )
    owned_markers = products.frame.selectExpr(
        "product_id", _EVIDENCE_SQL.format("product_id", "NULL", "NULL")
    )
    evidence_arrays = (
        rule_entries.union(owned_markers)
        .groupBy("owned_id")
        .agg(F.collect_list("entry").alias("evidence"))
    )
    evidence_arrays, metrics = checkpoint_with_metrics(
        products.renamed(product_id="owned_id").join_unskewed(evidence_arrays),
        entries=F.expr("sum(buyers * size(evidence))"),
    )
    return (
        Lookup(
            evidence_arrays.select("owned_id", "evidence"),
            ["owned_id"],
            products.row_count,
        ),
        metrics["entries"] or 0,
    )


def _colocated_evidence(
    histories: DataFrame,
    clients: DataFrame,
    evidence_lookup: Lookup,
    products: Lookup,
    task_count: int,
) -> DataFrame:
    """Return the evidence for `clients` whose `depth` is at most `LONG_HISTORY`, partitioned by client."""
    top_products = products.frame.filter(F.col("place") <= LONG_HISTORY).selectExpr(
        f"struct(place, {_EVIDENCE_SQL.format('product_id', 'NULL', 'weight')} AS entry) AS placed"
    )
    top_products = top_products.selectExpr(
        "sort_array(collect_list(placed)).entry AS popular"
    )
    evidence_arrays = evidence_lookup.join_salted(histories, tasks=task_count).select(
        "client_id", "evidence"
    )
    evidence_arrays = evidence_arrays.unionByName(
        clients, allowMissingColumns=True
    ).repartition(task_count, "client_id")
    return evidence_arrays.crossJoin(F.broadcast(top_products)).selectExpr(
        "client_id", "inline(coalesce(evidence, slice(popular, 1, INT(depth))))"
    )


def _distributed_evidence(
    histories: DataFrame,
    clients: DataFrame,
    evidence_lookup: Lookup,
    products: Lookup,
    task_count: int,
) -> DataFrame:
    """Return the evidence for `clients` of any `depth`, with each client's rows distributed across tasks."""
    rule_evidence = evidence_lookup.join_salted(histories, tasks=task_count).selectExpr(
        "client_id", "inline(evidence)"
    )
    popularity_evidence = Lookup(products.frame, ["place"], products.row_count).join(
        replicate_rows(clients, "depth", "place")
    )
    return rule_evidence.union(
        popularity_evidence.selectExpr("client_id", "product_id", "NULL", "weight")
    )


def _select_top_offers(
    evidence: DataFrame, bonus_per_weight: float, offers: int
) -> DataFrame:
    """Aggregate `evidence` into scores and return each client's top products, excluding those already owned."""
    score = (
        F.expr("DOUBLE(coalesce(sum(confidence), 0))")
        + F.max("weight") * bonus_per_weight
    )
    scored = evidence.groupBy("client_id", "product_id").agg(
        score.alias("score"), F.max(F.isnull("weight")).alias("owned")
    )
    rank = F.row_number().over(
        Window.partitionBy("client_id").orderBy(F.desc("score"), "product_id")
    )
    ranked = scored.filter("NOT owned").select(
        "client_id", rank.alias("offer_rank"), "product_id", "score"
    )
    return ranked.filter(F.col("offer_rank") <= offers)
