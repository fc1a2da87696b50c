"""Click-log reports: dedup, hourly counts, sessions, funnels, searches, transitions.

The click log arrives in delivery order with repeated deliveries (rows with
the same ``event_id`` are whole copies), mixed-case names, mixed time layouts
and one crawler session holding a large share of all rows. Every report here
is a grouped aggregate with a map-side partial step, so a hot session is
reduced inside each task before any shuffle. The one order-dependent report
(transitions) pairs each event with its successor by global position instead
of collecting a session into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.clicks import (
    metadata_number,
    metadata_product_id,
    metadata_text,
    metadata_fields,
)
from cartwheel.functions.text import normalise_phrase, upper_trim
from cartwheel.functions.times import parse_instant, utc_date, utc_hour
from cartwheel.operators.baskets import distinct_copies, distinct_rows
from cartwheel.operators.ordering import with_positions

def distinct_click_events(click_stream: DataFrame) -> DataFrame:
    """One row per event_id, columns unchanged."""
    return distinct_rows(click_stream, "event_id")


def click_events(click_stream: DataFrame, metadata: bool = False) -> DataFrame:
    """Distinct events with ``name`` and ``source`` (trimmed, upper-cased) and ``at`` (instant)."""
    cols = [
        "event_id",
        "session_id",
        upper_trim("event_name").alias("name"),
        upper_trim("traffic_source").alias("source"),
        parse_instant("event_time").alias("at"),
    ]
    if metadata:
        cols.append("event_metadata")
    return distinct_copies(click_stream.select(*cols))


def _is(name: str):
    return F.col("name") == F.lit(name)


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def event_counts_hourly(click_stream: DataFrame) -> DataFrame:
    """Distinct events per UTC hour and event name; unreadable times left out."""
    ev = click_events(click_stream).filter(F.col("at").isNotNull())
    return ev.groupBy(utc_hour("at").alias("hour"), F.col("name").alias("event_name")).agg(
        F.count(F.lit(1)).alias("events")
    )


def session_summary(click_stream: DataFrame) -> DataFrame:
    """Per session: events, timed events, first/last time, duration, bookings, source.

    traffic_source is the most frequent non-null source, ties to the smaller text.
    """
    ev = click_events(click_stream)
    per_session = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("at").alias("timed_events"),
        F.min("at").alias("first_event_time"),
        F.max("at").alias("last_event_time"),
        _count_if(_is("BOOKING")).alias("bookings"),
        F.mode("source", True).alias("traffic_source"),
    )
    duration = (F.unix_micros("last_event_time") - F.unix_micros("first_event_time")) / 1e6
    return per_session.select(
        "session_id",
        "events",
        "timed_events",
        "first_event_time",
        "last_event_time",
        duration.alias("duration_seconds"),
        "bookings",
        "traffic_source",
    )


def session_sources(click_stream: DataFrame) -> DataFrame:
    """(session_id, traffic_source): each session's most frequent source."""
    return click_events(click_stream).groupBy("session_id").agg(
        F.mode("source", True).alias("traffic_source")
    )


def conversion_funnel_by_source(click_stream: DataFrame) -> DataFrame:
    """Sessions per traffic source that viewed a product, added to cart and booked."""
    per_session = click_events(click_stream).groupBy("session_id").agg(
        F.mode("source", True).alias("traffic_source"),
        F.max(_is("ITEM_DETAIL").cast("int")).alias("viewed"),
        F.max(_is("ADD_TO_CART").cast("int")).alias("carted"),
        F.max(_is("BOOKING").cast("int")).alias("booked"),
    )
    return per_session.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("viewed").cast("bigint").alias("viewed"),
        F.sum("carted").cast("bigint").alias("carted"),
        F.sum("booked").cast("bigint").alias("booked"),
    )


def cart_abandonment(click_stream: DataFrame) -> DataFrame:
    """Sessions with a cart add and no booking: cart adds, last cart time, distinct products."""
    ev = click_events(click_stream, metadata=True)
    cart = _is("ADD_TO_CART")
    product = metadata_product_id(metadata_fields("event_metadata"))
    per_session = ev.groupBy("session_id").agg(
        _count_if(cart).alias("cart_adds"),
        _count_if(_is("BOOKING")).alias("bookings"),
        F.max(F.when(cart, F.col("at"))).alias("last_cart_time"),
        F.count_distinct(F.when(cart, product)).alias("products"),
    )
    return per_session.filter((F.col("cart_adds") > 0) & (F.col("bookings") == 0)).select(
        "session_id", "cart_adds", "last_cart_time", "products"
    )


def search_keyword_counts(click_stream: DataFrame) -> DataFrame:
    """Normalised search phrases with search and distinct session counts.

    Searches are first counted per (raw phrase, session), map-side; the
    Unicode normalisation then runs once per distinct raw phrase (a small
    table), and the two are joined back before the final count.
    """
    searches = click_events(click_stream, metadata=True).filter(_is("SEARCH"))
    raw = metadata_text(metadata_fields("event_metadata"), "search_keywords")
    pairs = (
        searches.select("session_id", raw.alias("raw"))
        .filter(F.col("raw").isNotNull())
        .groupBy("raw", "session_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    phrases = pairs.select("raw").distinct().withColumn("keyword", normalise_phrase("raw"))
    keyed = pairs.join(phrases, "raw").filter(F.col("keyword") != "")
    return keyed.groupBy("keyword").agg(
        F.sum("n").alias("searches"), F.count_distinct("session_id").alias("sessions")
    )


def event_transition_counts(click_stream: DataFrame) -> DataFrame:
    """How often one event name directly follows another within a session.

    Timed events get a dense global position in (session, time, event_id)
    order; an event's successor is the row at the next position, found with an
    equi-join on (session, position). Range partitioning splits a hot session
    across tasks, so no task holds a whole session.
    """
    timed = click_events(click_stream).filter(F.col("at").isNotNull()).select(
        "session_id", "at", "event_id", "name"
    )
    placed = with_positions(
        timed, [F.col("session_id"), F.col("at"), F.col("event_id")], name="position"
    ).select("session_id", "position", "name")
    current = placed.select(
        "session_id", (F.col("position") + 1).alias("next_position"), F.col("name").alias("from_event")
    )
    following = placed.select(
        "session_id", F.col("position").alias("next_position"), F.col("name").alias("to_event")
    )
    pairs = current.join(following, ["session_id", "next_position"])
    return pairs.groupBy("from_event", "to_event").agg(F.count(F.lit(1)).alias("transitions"))


def approx_distinct_sessions_daily(click_stream: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct sessions per UTC day (HyperLogLog++), unreadable times left out."""
    timed = click_stream.select("session_id", parse_instant("event_time").alias("at")).filter(
        F.col("at").isNotNull()
    )
    return timed.groupBy(utc_date("at").alias("day")).agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions_estimate")
    )


def session_duration_quantiles(click_stream: DataFrame, quantiles=(0.5, 0.9, 0.99),
                               accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of session duration over sessions with two or more timed events."""
    sessions = session_summary(click_stream).filter(F.col("timed_events") >= 2)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = sessions.agg(F.percentile_approx("duration_seconds", qs, accuracy).alias("values"))
    return summary.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("duration_seconds")))
    )


def crawler_sessions(click_stream: DataFrame, limit: int = 100) -> DataFrame:
    """Sessions with more than ``limit`` distinct events: span and active UTC hours."""
    ev = click_events(click_stream)
    per_session = ev.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("at").alias("first_event_time"),
        F.max("at").alias("last_event_time"),
        F.count_distinct(utc_hour("at")).alias("active_hours"),
    )
    return per_session.filter(F.col("events") > limit)


def product_funnel(click_stream: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: detail views, cart adds (clicks) and units sold (order lines).

    ``lines`` are order lines of distinct bookings. Both sides are aggregated
    per product before a full outer join of the two small results.
    """
    ev = click_events(click_stream, metadata=True)
    clicks = (
        ev.select("name", metadata_product_id(metadata_fields("event_metadata")).alias("product_id"))
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            _count_if(_is("ITEM_DETAIL")).alias("views"),
            _count_if(_is("ADD_TO_CART")).alias("cart_adds"),
        )
    )
    sold = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units_sold"))
    )
    return clicks.join(sold, "product_id", "full").select(
        "product_id",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("cart_adds", F.lit(0)).cast("bigint").alias("cart_adds"),
        F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
    )


def traffic_source_revenue(bookings: DataFrame, click_stream: DataFrame) -> DataFrame:
    """Orders and revenue per traffic source of the booking's session.

    ``bookings`` holds one row per distinct booking with session_id and revenue.
    Bookings without a session or without clicks get a null source. They are
    summed per session before the join, so a session id that very many bookings
    share, such as null, enters it as one row.
    """
    per_session = bookings.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    joined = per_session.join(session_sources(click_stream), "session_id", "left")
    return joined.groupBy("traffic_source").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )


def abandoned_cart_value(click_stream: DataFrame) -> DataFrame:
    """Per UTC day: cart adds and their value in sessions that never booked.

    A cart add's value is its metadata quantity times item_price (both JSON
    numbers); adds without a readable time or value are counted but add no
    value. Sessions with a booking are removed with an anti-join on the small
    per-session booking flags.
    """
    ev = click_events(click_stream, metadata=True)
    booked = ev.filter(_is("BOOKING")).select("session_id").distinct()
    meta = metadata_fields("event_metadata")
    adds = ev.filter(_is("ADD_TO_CART")).select(
        "session_id",
        utc_date("at").alias("day"),
        (metadata_number(meta, "quantity") * metadata_number(meta, "item_price")).alias("value"),
    )
    abandoned = adds.join(booked, "session_id", "left_anti")
    return abandoned.groupBy("day").agg(
        F.count(F.lit(1)).alias("cart_adds"),
        F.count_distinct("session_id").alias("sessions"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("value"),
    )


def booking_lag(bookings: DataFrame, click_stream: DataFrame, quantiles=(0.5, 0.9)) -> DataFrame:
    """Time from a session's first click to its booking, per traffic source.

    ``bookings`` has one row per distinct booking with session_id and
    ordered_at. Sessions are reduced to (first click, source) before the join.
    Returns traffic_source, bookings, and approximate lag quantiles in minutes.
    """
    sessions = click_events(click_stream).groupBy("session_id").agg(
        F.min("at").alias("first_click"), F.mode("source", True).alias("traffic_source")
    )
    joined = bookings.join(sessions, "session_id").filter(
        F.col("ordered_at").isNotNull() & F.col("first_click").isNotNull()
    )
    lag = (F.unix_micros("ordered_at") - F.unix_micros("first_click")) / 60e6
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = joined.groupBy("traffic_source").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.percentile_approx(lag, qs, 10000).alias("lags"),
    )
    return summary.select(
        "traffic_source", "bookings",
        *[F.col("lags")[i].alias(f"lag_minutes_p{int(q * 100)}") for i, q in enumerate(quantiles)],
    )


def category_conversion(funnel: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per category label pair: detail views, cart adds and units sold.

    ``funnel`` is the per-product funnel (views, cart_adds, units_sold);
    ``dimension`` maps product ids to labels. Both are one row per product
    (or product row), so the join and the grouping stay small. Products
    missing from the catalogue form the (null, null) group; a product listed
    under several rows counts in each.
    """
    joined = funnel.join(dimension, "product_id", "left")
    return joined.groupBy("cat_level1", "cat_level2").agg(
        F.sum("views").alias("views"),
        F.sum("cart_adds").alias("cart_adds"),
        F.sum("units_sold").alias("units_sold"),
    )


def search_to_purchase(click_stream: DataFrame) -> DataFrame:
    """Per normalised search phrase: sessions that searched it and how many booked.

    Distinct (raw phrase, session) pairs are normalised once per distinct raw
    phrase, as in ``search_keyword_counts``, then joined to one booking flag
    per session (an aggregate with a map-side partial step).
    """
    ev = click_events(click_stream, metadata=True)
    raw = metadata_text(metadata_fields("event_metadata"), "search_keywords")
    pairs = (
        ev.filter(_is("SEARCH"))
        .select("session_id", raw.alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
    )
    phrases = pairs.select("raw").distinct().withColumn("keyword", normalise_phrase("raw"))
    booked = ev.groupBy("session_id").agg(F.max(_is("BOOKING").cast("int")).alias("booked"))
    keyed = (
        pairs.join(phrases, "raw")
        .filter(F.col("keyword") != "")
        .select("keyword", "session_id")
        .distinct()
        .join(booked, "session_id")
    )
    return keyed.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("booked").cast("bigint").alias("booked_sessions"),
    ).withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions"))


def search_product_views(click_stream: DataFrame, block: int = 100_000) -> DataFrame:
    """Per normalised search phrase and product: views that followed the search, and their sessions.

    A view belongs to the latest search before it in its session, in order of
    time and event id. Sessions are cut into blocks of ``block`` positions; the
    last search of each block is carried on to the session's later ones, so no
    task holds a whole session. Views before any search, or after one without a
    phrase, are left out.
    """
    fields = metadata_fields("event_metadata")
    product = F.when(_is("ITEM_DETAIL"), metadata_product_id(fields))
    phrase = F.when(_is("SEARCH"), F.struct(metadata_text(fields, "search_keywords").alias("raw")))
    steps = click_events(click_stream, metadata=True).filter(F.col("at").isNotNull()).select(
        "session_id", "at", "event_id", product.alias("product_id"), phrase.alias("search"))
    steps = steps.filter("product_id is not null or search is not null")
    placed = with_positions(steps, [F.col("session_id"), F.col("at"), F.col("event_id")]).withColumn(
        "block", F.floor(F.col("position") / block))

    inside = Window.partitionBy("session_id", "block").orderBy("position")
    earlier = Window.partitionBy("session_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("session_id", "block").agg(F.max_by("search", F.when(F.col("search").isNotNull(), F.col("position"))).alias("last"))
    carried = carried.withColumn("carried", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    views = placed.withColumn("search", F.last("search", ignorenulls=True).over(inside)).filter("product_id is not null").join(
        carried, ["session_id", "block"]).select("session_id", "product_id", F.coalesce("search", "carried")["raw"].alias("raw"))
    counted = views.filter("raw is not null").groupBy("raw", "product_id", "session_id").agg(F.count(F.lit(1)).alias("n"))
    phrases = counted.select("raw").distinct().withColumn("keyword", normalise_phrase("raw"))
    return counted.join(phrases, "raw").filter(F.col("keyword") != "").groupBy("keyword", "product_id").agg(
        F.sum("n").alias("views"), F.count_distinct("session_id").alias("sessions"))


def conversion_by_hour_and_weekday(click_stream: DataFrame) -> DataFrame:
    """Sessions and booked sessions per ISO weekday (1 = Monday) and UTC hour of first click.

    Sessions without a readable click time are left out. One aggregate per
    session (map-side partial step), then a small grouping of session rows.
    """
    per_session = click_events(click_stream).groupBy("session_id").agg(
        F.min("at").alias("first_click"),
        F.max(_is("BOOKING").cast("int")).alias("booked"),
    ).filter(F.col("first_click").isNotNull())
    seconds = F.unix_seconds("first_click")
    weekday = F.pmod(F.floor(seconds / 86400) + 3, F.lit(7)) + 1
    hour = F.pmod(F.floor(seconds / 3600), F.lit(24))
    return per_session.groupBy(
        weekday.cast("int").alias("weekday"), hour.cast("int").alias("hour")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("booked").cast("bigint").alias("booked_sessions"),
    ).withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions"))
