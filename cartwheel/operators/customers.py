"""Customer analytics: RFM features, k-means segments, sign-up cohorts, profile checks."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.text import strip, upper_trim
from cartwheel.functions.times import parse_instant, utc_month
from cartwheel.operators.baskets import distinct_rows
from cartwheel.operators.ordering import with_positions
from cartwheel.operators.revenue import booking_totals
from cartwheel.session import materialize

AS_OF = "2025-06-01T00:00:00Z"


def customer_rfm(transactions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Recency (days before ``as_of``), frequency and monetary value per customer.

    Only distinct bookings with a customer and a readable order time count.
    """
    per_booking = booking_totals(
        transactions.withColumn("ordered_at", parse_instant("created_at")),
        ("customer_id", "ordered_at"),
    ).filter(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    as_of_ts = parse_instant(F.lit(as_of))
    per_customer = per_booking.groupBy("customer_id").agg(
        F.max("ordered_at").alias("last_order"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("monetary"),
    )
    recency = (F.unix_micros(as_of_ts) - F.unix_micros("last_order")) / 86_400_000_000.0
    return per_customer.select(
        "customer_id", recency.alias("recency_days"), "frequency", "monetary"
    )


def _standardised(rfm: DataFrame) -> tuple[DataFrame, list[str]]:
    raw = {
        "r": F.log1p(F.col("recency_days")),
        "f": F.log1p(F.col("frequency").cast("double")),
        "m": F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))),
    }
    logged = rfm.select("*", *[c.alias(f"_{k}") for k, c in raw.items()])
    stats = logged.agg(
        *[F.avg(f"_{k}").alias(f"mean_{k}") for k in raw],
        *[F.stddev_pop(f"_{k}").alias(f"sd_{k}") for k in raw],
    ).first()
    cols = []
    for k in raw:
        mean, sd = stats[f"mean_{k}"] or 0.0, stats[f"sd_{k}"] or 0.0
        z = (F.col(f"_{k}") - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)
        cols.append(z.alias(f"z_{k}"))
    return logged.select("*", *cols), ["z_r", "z_f", "z_m"]


def customer_segments(transactions: DataFrame, k: int = 4, seed: int = 7,
                      max_iter: int = 300, as_of: str = AS_OF) -> DataFrame:
    """Four customer segments from k-means on standardised log RFM features.

    Features are ln(1 + recency_days), ln(1 + frequency), ln(1 + max(monetary, 0)),
    each scaled to mean 0 and population deviation 1. Lloyd iterations run in
    Spark ML until the centres stop moving, so the result is a fixed point:
    each centre is the mean of its members and each customer sits with its
    nearest centre. A fit that still moves after ``max_iter`` iterations is
    run again with twice as many. Segments are numbered by ascending monetary
    centre.
    """
    rfm = materialize(customer_rfm(transactions, as_of))
    scaled, feature_cols = _standardised(rfm)
    points = materialize(
        VectorAssembler(inputCols=feature_cols, outputCol="features").transform(scaled))
    while True:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=1e-12, featuresCol="features",
                       predictionCol="cluster", initMode="k-means||").fit(points)
        if model.summary.numIter < max_iter:
            break
        max_iter *= 2
    centres = model.clusterCenters()
    by_monetary = sorted(range(len(centres)), key=lambda i: (float(centres[i][2]), i))
    renumber = F.create_map(*[x for new, old in enumerate(by_monetary)
                              for x in (F.lit(old), F.lit(new))])
    return model.transform(points).select(
        "customer_id",
        F.element_at(renumber, F.col("cluster")).cast("int").alias("segment"),
        "recency_days",
        "frequency",
        "monetary",
    )


def signup_cohort_retention(shoppers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per sign-up month cohort and order month: cohort size and active shoppers.

    Bookings are first reduced to distinct (customer, order month) pairs, map
    side, so a hot customer becomes one row per month before the join.
    """
    cohort_of = (
        distinct_rows(shoppers.select("customer_id", "first_join_date"), "customer_id")
        .select("customer_id", utc_month(parse_instant("first_join_date")).alias("cohort_month"))
        .filter(F.col("cohort_month").isNotNull())
    )
    sizes = cohort_of.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    ordering = (
        distinct_rows(transactions.select("booking_id", "customer_id", "created_at"), "booking_id")
        .select("customer_id", utc_month(parse_instant("created_at")).alias("order_month"))
        .filter(F.col("order_month").isNotNull() & F.col("customer_id").isNotNull())
        .distinct()
    )
    active = (
        ordering.join(cohort_of, "customer_id")
        .groupBy("cohort_month", "order_month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    months = (
        (F.year("order_month") - F.year("cohort_month")) * 12
        + F.month("order_month")
        - F.month("cohort_month")
    )
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", months.cast("int").alias("months_since"),
        "cohort_size", "active",
    )


EMAIL_SHAPE = r"^[^\s@]+@[^\s@]*\.[^\s@]*$"
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"
BIRTHDATE_RANGE = ("1901-01-01", "2025-06-01")
GENDERS = ("F", "M", "X")


def shopper_rule_breaches(shoppers: DataFrame) -> DataFrame:
    """Distinct shoppers with one boolean column per rule broken (email, birthdate, gender)."""
    email = strip("email")
    birth = F.when(F.col("birthdate").rlike(DATE_SHAPE), F.col("birthdate").try_cast("date"))
    low, high = BIRTHDATE_RANGE
    email_ok = email.rlike(EMAIL_SHAPE) & ~email.endswith(".")
    birth_ok = birth.between(F.lit(low).cast("date"), F.lit(high).cast("date"))
    gender_ok = upper_trim("gender").isin(*GENDERS)
    return distinct_rows(shoppers, "customer_id").select(
        "*",
        (~F.coalesce(email_ok, F.lit(False))).alias("bad_email"),
        (~F.coalesce(birth_ok, F.lit(False))).alias("bad_birthdate"),
        (~F.coalesce(gender_ok, F.lit(False))).alias("bad_gender"),
    )


def split_shoppers(shoppers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, breaches): shoppers passing every rule, normalised; and (customer_id, reason)."""
    checked = shopper_rule_breaches(shoppers)
    flags = ["bad_email", "bad_birthdate", "bad_gender"]
    clean = (
        checked.filter(~(F.col("bad_email") | F.col("bad_birthdate") | F.col("bad_gender")))
        .withColumn("email", F.lower(strip("email")))
        .withColumn("gender", upper_trim("gender"))
        .drop(*flags)
    )
    reasons = F.filter(
        F.array(*[F.when(F.col(f), F.lit(f.removeprefix("bad_"))) for f in flags]),
        lambda r: r.isNotNull(),
    )
    breaches = checked.select("customer_id", F.explode(reasons).alias("reason"))
    return clean, breaches


def write_shopper_split(clean: DataFrame, breaches: DataFrame, clean_path: str,
                        quarantine_path: str, mode: str = "overwrite") -> None:
    """Write clean shoppers and their rule breaches as Parquet tables."""
    clean.write.mode(mode).parquet(clean_path)
    breaches.write.mode(mode).parquet(quarantine_path)


def repeat_purchase_intervals(transactions: DataFrame) -> DataFrame:
    """Per customer with two or more timed bookings: gaps between consecutive orders.

    Distinct bookings with a customer and a readable time get a dense global
    position in (customer, time, booking) order; each booking meets its
    successor through an equi-join on (customer, position), so a customer with
    a huge share of bookings is spread over many tasks. Returns customer_id,
    orders, the median gap (approximate, in days) and the mean gap.
    """
    bookings = (
        distinct_rows(transactions.select("booking_id", "customer_id", "created_at"), "booking_id")
        .select("booking_id", "customer_id", parse_instant("created_at").alias("ordered_at"))
        .filter(F.col("customer_id").isNotNull() & F.col("ordered_at").isNotNull())
    )
    placed = with_positions(
        bookings, [F.col("customer_id"), F.col("ordered_at"), F.col("booking_id")]
    ).select("customer_id", "position", "ordered_at")
    following = placed.select(
        "customer_id", (F.col("position") - 1).alias("position"),
        F.col("ordered_at").alias("next_at"),
    )
    gaps = placed.join(following, ["customer_id", "position"]).select(
        "customer_id",
        ((F.unix_micros("next_at") - F.unix_micros("ordered_at")) / 86_400_000_000.0).alias("gap"),
    )
    return gaps.groupBy("customer_id").agg(
        (F.count(F.lit(1)) + 1).alias("orders"),
        F.percentile_approx("gap", 0.5, 10000).alias("median_gap_days"),
        F.avg("gap").alias("mean_gap_days"),
    )
