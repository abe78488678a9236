"""Customer analytics: households, fuzzy duplicates and RFM segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.graph import connected_components
from tillbook.plans.load import Tables
from tillbook.plans.sales import customer_order_summary


def _norm_email():
    return F.lower(F.trim(F.col("email")))


def _norm_address():
    return F.regexp_replace(F.lower(F.trim(F.col("address1"))), " +", " ")


def household_clusters(t: Tables) -> DataFrame:
    """Customers sharing an email (trimmed, lower-cased) or a street address
    (same zip and address1 lower-cased, trimmed, runs of spaces collapsed),
    grouped transitively; households of two or more customers only."""
    c = t.customer
    by_email = (c.where(F.col("email").isNotNull())
                .select(F.col("id"), F.concat(F.lit("e:"), _norm_email()).alias("link")))
    by_address = (c.where(F.col("address1").isNotNull() & F.col("zip").isNotNull())
                  .select(F.col("id"), F.concat(F.lit("a:"), F.col("zip").cast("string"),
                                                F.lit("|"), _norm_address()).alias("link")))
    links = by_email.unionByName(by_address)
    shared = links.groupBy("link").agg(F.count_distinct("id").alias("n")).where(F.col("n") > 1)
    edges = links.join(shared.select("link"), "link", "left_semi")
    comps = connected_components(edges, "id", "link")
    return (comps.where(F.col("size") > 1)
            .select(F.col("id").alias("customer_id"), F.col("component").alias("household_id"),
                    F.col("size").cast("bigint")))


def _similarity(a, b):
    """1 - edit distance / longer length, in [0, 1]; NULL when a side is NULL."""
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest == 0, F.lit(1.0)).otherwise(
        1 - F.levenshtein(a, b).cast("double") / longest)


def fuzzy_customer_match(t: Tables, min_score: float = 0.6, min_name: float = 0.5) -> DataFrame:
    """Customer records that are likely the same person.

    Records are linked when they agree on a normalized signature that is
    blind to case, spacing and common typos: the sound (Soundex) of the first
    name together with the email without case, spaces or dots in its local
    part; with the sound of the last name and the birthdate; or with the sound
    of the last name, the zip and the normalized street address. A fourth
    signature, of email, last name and birthdate, takes the sound of the first
    name without its first letter. So members of one household with different
    first names are kept apart. Linked records
    are grouped transitively, and each member is then scored by edit
    similarity of name, email and address against the first record of its
    group whose birthdate does not contradict its own (one comparison per
    member, never all pairs). Returns members other than the first with
    ``score`` at least ``min_score`` and names alike by at least ``min_name``: ``customer_id, match_id,
    name_similarity, email_similarity, address_similarity, score``.
    """
    c = t.customer.select(
        "id", "firstName", "lastName", "email", "address1", "zip", "birthdate",
        F.lower(F.regexp_replace(F.concat_ws(" ", "firstName", "lastName"), r"\s+", " "))
        .alias("_name"),
        _norm_email().alias("_email"),
        _norm_address().alias("_addr"))
    local = F.regexp_replace(F.substring_index("_email", "@", 1), r"[.\s]", "")
    domain = F.substring_index("_email", "@", -1)
    first = F.coalesce(F.soundex(F.trim("firstName")), F.lit(""))
    sigs = [
        F.when(F.col("_email").contains("@"),
               F.concat(F.lit("e:"), first, F.lit("|"), local, F.lit("@"), domain)),
        F.when(F.col("birthdate").isNotNull() & F.col("firstName").isNotNull()
               & F.col("lastName").isNotNull(),
               F.concat(F.lit("n:"), first, F.lit("|"), F.soundex("lastName"),
                        F.lit("|"), F.col("birthdate").cast("string"))),
        F.when(F.col("zip").isNotNull() & F.col("lastName").isNotNull()
               & F.col("_addr").isNotNull(),
               F.concat(F.lit("a:"), first, F.lit("|"), F.col("zip").cast("string"), F.lit("|"),
                        F.soundex("lastName"), F.lit("|"), F.col("_addr"))),
    ]
    # For typos in the first letter of the first name.
    sigs.append(F.when(F.col("_email").contains("@") & F.col("birthdate").isNotNull() & F.col("lastName").isNotNull(),
                       F.concat(F.lit("b:"), F.substring(first, 2, 3), F.lit("|"), local, F.lit("@"), domain, F.lit("|"), F.soundex("lastName"),
                                F.lit("|"), F.col("birthdate").cast("string"))))
    links = (c.select("id", F.explode(F.array(*sigs)).alias("link"))
             .where(F.col("link").isNotNull()))
    shared = links.groupBy("link").agg(F.count_distinct("id").alias("n")).where(F.col("n") > 1)
    comps = connected_components(links.join(shared.select("link"), "link", "left_semi"),
                                 "id", "link")
    members = comps.where(F.col("size") > 1).join(c, "id")
    firsts = members.groupBy("component", "birthdate").agg(F.min("id").alias("first"))
    dated = firsts.where(F.col("birthdate").isNotNull())
    undated = firsts.where(F.col("birthdate").isNull()).select("component", F.col("first").alias("undated"))
    members = (members.join(dated, ["component", "birthdate"], "left").join(undated, "component", "left")
               .withColumn("match_id", F.when(F.col("birthdate").isNull(), F.col("component"))
                           .otherwise(F.least("first", "undated"))))
    head = c.select(F.col("id").alias("match_id"), F.col("_name").alias("h_name"),
                    F.col("_email").alias("h_email"), F.col("_addr").alias("h_addr"))
    scored = (members.join(head, "match_id")
              .where(F.col("id") != F.col("match_id"))
              .select(F.col("id").alias("customer_id"), "match_id",
                      _similarity(F.col("_name"), F.col("h_name")).alias("name_similarity"),
                      _similarity(F.col("_email"), F.col("h_email")).alias("email_similarity"),
                      _similarity(F.col("_addr"), F.col("h_addr")).alias("address_similarity")))
    parts = ["name_similarity", "email_similarity", "address_similarity"]
    known = sum(F.when(F.col(p).isNotNull(), 1).otherwise(0) for p in parts)
    total = sum(F.coalesce(F.col(p), F.lit(0.0)) for p in parts)
    return (scored.withColumn("score", F.when(known > 0, total / known))
            .where((F.col("score") >= min_score) & (F.coalesce("name_similarity", F.lit(1.0)) >= min_name)))


# Segment rules on recency (R), frequency (F) and monetary (M) scores of 1-5,
# checked in order; the first that holds names the customer's segment.
SEGMENTS = [
    ("champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("loyal", "f_score >= 4"),
    ("big spenders", "m_score >= 4"),
    ("new", "r_score >= 4 AND f_score <= 2"),
    ("at risk", "r_score <= 2 AND f_score >= 3"),
    ("hibernating", "r_score <= 2"),
    ("needs attention", "TRUE"),
]


def customer_segments(t: Tables) -> DataFrame:
    """RFM segments: each customer with orders is scored 1-5 on recency (days
    since the last order, counted to the day after the latest order in the
    data), frequency (orders) and monetary value (spend at current prices)
    by quintiles over all customers, then named by ``SEGMENTS``. Customers
    without orders form the segment ``no orders``.

    Quintile boundaries come from one approximate-percentile aggregation
    with bounded memory.
    """
    s = customer_order_summary(t)
    ref = F.lit(t.order.agg(F.max("datePlaced")).first()[0]).cast("date")  # null when no order has a date
    buyers = (s.where(F.col("last_order").isNotNull())
              .select("customer_id",
                      (F.datediff(ref, "last_order") + 1).alias("recency_days"),
                      F.col("orders").alias("frequency"),
                      F.coalesce("total", F.lit(0)).cast("double").alias("monetary")))
    probs = [0.2, 0.4, 0.6, 0.8]
    cuts = buyers.agg(
        F.percentile_approx("recency_days", probs, 10000).alias("r"),
        F.percentile_approx("frequency", probs, 10000).alias("f"),
        F.percentile_approx("monetary", probs, 10000).alias("m")).first()

    def score(col, bounds, higher_is_better=True):
        n = sum(F.when(F.col(col) > F.lit(b), 1).otherwise(0) for b in bounds or [])
        n = F.lit(0) + n
        return (F.lit(1) + n) if higher_is_better else (F.lit(5) - n)

    scored = buyers.select(
        "*", score("recency_days", cuts["r"], False).alias("r_score"),
        score("frequency", cuts["f"]).alias("f_score"),
        score("monetary", cuts["m"]).alias("m_score"))
    seg = None
    for name, rule in SEGMENTS:
        cond = F.expr(rule)
        seg = F.when(cond, F.lit(name)) if seg is None else seg.when(cond, F.lit(name))
    active = scored.withColumn("segment", seg)
    idle = (s.where(F.col("last_order").isNull())
            .select("customer_id", F.lit(None).cast("int").alias("recency_days"),
                    F.col("orders").alias("frequency"), F.lit(0.0).alias("monetary"),
                    F.lit(None).cast("int").alias("r_score"),
                    F.lit(None).cast("int").alias("f_score"),
                    F.lit(None).cast("int").alias("m_score"),
                    F.lit("no orders").alias("segment")))
    return active.unionByName(idle)
