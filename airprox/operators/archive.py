"""Statistics over the stored encounter archive.

Functions take the archive in its stored layout (feed names, side b prefixed
with ``_``), repeats included unless said otherwise. Every grouping is a
hash aggregate with map-side partial aggregation; distinct counts are
planned by Spark as a two-level aggregate, so a busy key is spread over
tasks by the distinct value before it is reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airprox.config import HIGH_ALT_FT
from airprox.functions.geo import haversine_km
from airprox.functions.text import route_ident
from airprox.functions.timefmt import utc_date, utc_hour
from airprox.operators.graph import chain_roots, connected_components
from airprox.schemas import ARCHIVE_COLUMNS


def _a() -> Column:
    return F.col("Icao")


def _b() -> Column:
    return F.col("_Icao")


def _date() -> Column:
    return utc_date(F.col("PosTime"))


def _low() -> Column:
    return F.least(_a(), _b())


def _high() -> Column:
    return F.greatest(_a(), _b())


def _unordered() -> Column:
    return F.struct(_low(), _high())


def _rows() -> Column:
    return F.count(F.lit(1)).cast("long")


def _high_rows(min_alt_ft: int = HIGH_ALT_FT) -> Column:
    return F.count_if(F.col("Alt") > F.lit(min_alt_ft)).cast("long")


def _participants(archive: DataFrame) -> DataFrame:
    """One row per (archive row, address in it). ``counts_row`` is false on
    side b where it repeats side a's address; ``partner`` is the other side's
    address, null where that is the same."""
    sides = F.array(
        F.struct(F.lit("a").alias("side"), _a().alias("icao"), _b().alias("partner")),
        F.struct(F.lit("b").alias("side"), _b().alias("icao"), _a().alias("partner")),
    )
    exploded = archive.select("PosTime", "Alt", "Distance", F.inline(sides))
    return exploded.withColumn("counts_row", ~((F.col("side") == "b") & (F.col("icao") == F.col("partner")))).withColumn(
        "partner", F.nullif("partner", "icao")
    )


def daily_stats(archive: DataFrame) -> DataFrame:
    """Per UTC day: rows, distinct rows, ordered and unordered pairs,
    aircraft, closest distance and high-altitude rows."""
    # Equal rows are counted first, so only narrow rows reach the distinct counts.
    once = archive.groupBy(*[F.col(f"`{c}`") for c in ARCHIVE_COLUMNS]).agg(_rows().alias("copies"))
    per_day = once.groupBy(_date().alias("event_date")).agg(
        F.sum("copies").alias("rows"),
        _rows().alias("distinct_rows"),
        F.count_distinct(F.struct(_a(), _b())).alias("ordered_pairs"),
        F.count_distinct(_unordered()).alias("unordered_pairs"),
        F.min("Distance").alias("min_distance_km"),
        F.coalesce(F.sum(F.when(F.col("Alt") > HIGH_ALT_FT, F.col("copies"))), F.lit(0)).alias("high_rows"),
    )
    addresses = archive.select(_date().alias("event_date"), F.explode(F.array(_a(), _b())).alias("icao"))
    aircraft = addresses.groupBy("event_date").agg(F.count_distinct("icao").alias("aircraft"))
    return per_day.join(aircraft, "event_date", "left").select(
        "event_date",
        "rows",
        "distinct_rows",
        "ordered_pairs",
        "unordered_pairs",
        F.coalesce("aircraft", F.lit(0)).cast("long").alias("aircraft"),
        "min_distance_km",
        "high_rows",
    )


def density_grid(archive: DataFrame) -> DataFrame:
    """Rows per UTC day and one-degree cell of side a's position."""
    return archive.groupBy(
        _date().alias("event_date"),
        F.floor("Lat").cast("int").alias("cell_lat"),
        F.floor("Long").cast("int").alias("cell_lon"),
    ).agg(
        _rows().alias("rows"),
        F.count_distinct(F.struct(_a(), _b())).alias("pairs"),
        F.min("Distance").alias("min_distance_km"),
        _high_rows().alias("high_rows"),
    )


def busiest_aircraft(archive: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` addresses by distinct partners, then rows, then address."""
    per = _participants(archive).groupBy("icao").agg(
        F.count_distinct("partner").alias("partners"),
        F.count_if("counts_row").cast("long").alias("rows"),
        F.min("PosTime").alias("first_pos_time"),
        F.max("PosTime").alias("last_pos_time"),
    )
    order = [F.col("partners").desc(), F.col("rows").desc(), F.col("icao").asc()]
    best = per.orderBy(*order).limit(top)
    # At most ``top`` rows reach this window.
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", "icao", "partners", "rows", "first_pos_time", "last_pos_time")


def _pair_days(archive: DataFrame) -> DataFrame:
    return archive.select(_low().alias("icao_low"), _high().alias("icao_high"), _date().alias("event_date"), "Distance")


def repeat_pairs(archive: DataFrame, min_days: int = 2) -> DataFrame:
    """Unordered pairs that met on at least ``min_days`` distinct UTC days."""
    agg = _pair_days(archive).groupBy("icao_low", "icao_high").agg(
        F.count_distinct("event_date").alias("days"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        _rows().alias("rows"),
        F.min("Distance").alias("min_distance_km"),
    )
    return agg.where(F.col("days") >= min_days)


def new_pairs_by_day(archive: DataFrame) -> DataFrame:
    """Per UTC day: pairs met, pairs never met before, and pairs met so far."""
    pd = _pair_days(archive).select("icao_low", "icao_high", "event_date").distinct()
    per_day = pd.groupBy("event_date").agg(_rows().alias("pairs"))
    first = pd.groupBy("icao_low", "icao_high").agg(F.min("event_date").alias("event_date"))
    new = first.groupBy("event_date").agg(_rows().alias("new_pairs"))
    joined = per_day.join(new, "event_date", "left").withColumn("new_pairs", F.coalesce("new_pairs", F.lit(0)).cast("long"))
    # One row per day reaches this window.
    running = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select("event_date", "pairs", "new_pairs", F.sum("new_pairs").over(running).cast("long").alias("cumulative_pairs"))


def altitude_bands(archive: DataFrame, band_ft: int = 5000) -> DataFrame:
    """Rows by altitude band of side a, with each band's share of all rows."""
    band = (F.floor(F.col("Alt") / F.lit(band_ft)) * band_ft).cast("long")
    agg = archive.groupBy(band.alias("band_ft")).agg(
        _rows().alias("rows"),
        F.count_distinct(_unordered()).alias("pairs"),
        F.min("Distance").alias("min_distance_km"),
        F.avg("Alt_Diff").alias("mean_alt_diff_ft"),
    )
    # One row per band reaches this window.
    total = F.sum("rows").over(Window.partitionBy())
    return agg.withColumn("share", F.col("rows") / total)


def validate_archive(archive: DataFrame, radius_km: float | None = None, tolerance_km: float = 1e-6) -> DataFrame:
    """Rows breaking a detection rule, with the rule names in fixed order and
    the recomputed haversine distance. A rule whose inputs include a null is
    not reported, except as ``missing``."""
    kwargs = {} if radius_km is None else {"radius_km": radius_km}
    km = haversine_km(F.col("Lat"), F.col("Long"), F.col("_Lat"), F.col("_Long"), **kwargs)
    alt_gap = F.abs(F.col("Alt") - F.col("_Alt"))

    def rule(name: str, cond: Column, *inputs: str) -> Column:
        present = F.lit(True)
        for c in inputs:
            present = present & F.col(f"`{c}`").isNotNull()
        return F.when(present & F.coalesce(cond, F.lit(False)), F.lit(name))

    required = ["Icao", "Reg", "Alt", "Lat", "Long", "PosTime"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull() | F.col(f"_{c}").isNull()
    rules = [
        F.when(missing, F.lit("missing")),
        rule("time", F.col("PosTime") != F.col("_PosTime"), "PosTime", "_PosTime"),
        rule("same_aircraft", _a() == _b(), "Icao", "_Icao"),
        rule("order", ~(F.col("Lat") < F.col("_Lat")), "Lat", "_Lat"),
        rule(
            "box",
            (F.abs(F.col("Lat") - F.col("_Lat")) > 0.01) | (F.abs(F.col("Long") - F.col("_Long")) > 0.01),
            "Lat", "_Lat", "Long", "_Long",
        ),
        rule("vertical", (alt_gap >= 1000) | (F.col("Alt_Diff") != alt_gap), "Alt", "_Alt", "Alt_Diff"),
        rule("floor", (F.col("Alt") <= 500) | (F.col("_Alt") <= 500), "Alt", "_Alt"),
        rule("far", F.col("Distance") >= 1, "Distance"),
        rule("distance", F.abs(F.col("Distance") - km) > F.lit(tolerance_km), "Distance", "Lat", "Long", "_Lat", "_Long"),
    ]
    problems = F.filter(F.array(*rules), lambda x: x.isNotNull())
    checked = archive.select("Icao", "_Icao", "PosTime", "Distance", km.alias("recomputed_km"), problems.alias("problems"))
    return checked.where(F.size("problems") > 0)


def track_difference_histogram(archive: DataFrame, bin_deg: int = 10) -> DataFrame:
    """Rows by the smaller angle between the two headings, in ``bin_deg`` bins
    (180 falls in the last bin; a null heading gives a null bin)."""
    d = F.abs(F.col("Trak") - F.col("_Trak")) % 360
    diff = F.least(d, F.lit(360) - d)
    top = 180 - bin_deg
    # least() skips nulls, so a null heading is kept null explicitly.
    b = F.when(diff.isNotNull(), F.least(F.floor(diff / bin_deg) * bin_deg, F.lit(top))).cast("int")
    return archive.groupBy(b.alias("bin_deg")).agg(
        _rows().alias("rows"),
        F.count_distinct(_unordered()).alias("pairs"),
        F.min("Distance").alias("min_distance_km"),
    )


def route_encounters(archive: DataFrame) -> DataFrame:
    """Encounter participation by (origin, destination) airport code of each
    involved aircraft; contributions with neither code are left out."""
    sides = F.array(
        F.struct(route_ident(F.col("From")).alias("o"), route_ident(F.col("To")).alias("d"), _a().alias("icao")),
        F.struct(route_ident(F.col("_From")).alias("o"), route_ident(F.col("_To")).alias("d"), _b().alias("icao")),
    )
    flat = archive.select(F.inline(sides)).where(F.col("o").isNotNull() | F.col("d").isNotNull())
    return flat.groupBy(F.col("o").alias("origin_ident"), F.col("d").alias("destination_ident")).agg(
        _rows().alias("contributions"), F.count_distinct("icao").alias("aircraft")
    )


def type_pairs(archive: DataFrame) -> DataFrame:
    """Rows by the unordered pair of aircraft types (null counts as '')."""
    ta = F.coalesce(F.col("Type"), F.lit(""))
    tb = F.coalesce(F.col("_Type"), F.lit(""))
    return archive.groupBy(F.least(ta, tb).alias("type_low"), F.greatest(ta, tb).alias("type_high")).agg(
        _rows().alias("rows"),
        F.count_distinct(_unordered()).alias("pairs"),
        F.min("Distance").alias("min_distance_km"),
    )


def aircraft_profiles(archive: DataFrame) -> DataFrame:
    """Per address: rows on each side, partners, days, closest distance and
    high-altitude rows."""
    p = _participants(archive)
    return p.groupBy("icao").agg(
        F.count_if(F.col("side") == "a").cast("long").alias("rows_a"),
        F.count_if(F.col("side") == "b").cast("long").alias("rows_b"),
        F.count_distinct("partner").alias("partners"),
        F.count_distinct(_date()).alias("days"),
        F.min("Distance").alias("min_distance_km"),
        F.count_if(F.col("counts_row") & (F.col("Alt") > F.lit(HIGH_ALT_FT))).cast("long").alias("high_rows"),
    )


def daily_pair_summary(archive: DataFrame) -> DataFrame:
    """Per UTC day and ordered pair: rows and the closest approach, the least
    (distance rounded to 6 decimals, PosTime, Lat, Long) row."""
    order = F.struct(F.round("Distance", 6), "PosTime", "Lat", "Long")
    closest = F.min_by(F.struct("PosTime", "Distance", "Alt_Diff", "Lat", "Long"), order)
    agg = archive.groupBy(_date().alias("event_date"), _a().alias("icao_a"), _b().alias("icao_b")).agg(
        _rows().alias("rows"), closest.alias("_c")
    )
    return agg.select(
        "event_date",
        "icao_a",
        "icao_b",
        "rows",
        F.col("_c.PosTime").alias("closest_pos_time"),
        F.col("_c.Distance").alias("min_distance_km"),
        F.col("_c.Alt_Diff").alias("alt_diff_ft"),
        F.col("_c.Lat").alias("lat_a"),
        F.col("_c.Long").alias("lon_a"),
    )


def hourly_profile(archive: DataFrame) -> DataFrame:
    """Rows, distinct unordered pairs and active days per UTC hour of day."""
    return archive.groupBy(utc_hour(F.col("PosTime")).alias("hour")).agg(
        _rows().alias("rows"),
        F.count_distinct(_unordered()).alias("pairs"),
        F.count_distinct(_date()).alias("days"),
    )


def _pair_summary(archive: DataFrame, keys: list[Column], extra: list[Column]) -> DataFrame:
    closest = F.min_by(F.col("PosTime"), F.struct(F.round("Distance", 6), "PosTime"))
    return archive.groupBy(*keys).agg(
        _rows().alias("num_points"),
        F.count_distinct("PosTime").alias("seconds"),
        F.count_distinct(_date()).alias("days"),
        F.min("PosTime").alias("first_pos_time"),
        F.max("PosTime").alias("last_pos_time"),
        F.min("Distance").alias("min_distance_km"),
        closest.alias("closest_pos_time"),
        F.max("Alt_Diff").alias("max_alt_diff_ft"),
        *extra,
    )


def pair_summary(archive: DataFrame) -> DataFrame:
    """Every ordered pair: rows, distinct seconds and days, first and last
    time, closest approach and largest vertical separation."""
    return _pair_summary(archive, [_a().alias("icao_a"), _b().alias("icao_b")], [])


def pair_summary_unordered(archive: DataFrame) -> DataFrame:
    """As :func:`pair_summary`, merging rows stored in either order; adds
    ``rows_swapped``, the rows whose side a is the higher address."""
    swapped = F.count_if(_a() == _high()).cast("long").alias("rows_swapped")
    return _pair_summary(archive, [_low().alias("icao_low"), _high().alias("icao_high")], [swapped])


def episode_roots(rows: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """For each (keys, ``bucket``) the first bucket of its episode, ``root``.

    ``rows`` has ``PosTime`` and ``bucket``, its time divided by ``gap_s``. Two
    seconds of one bucket are always in the same episode, and a bucket links
    to the one before it when the gap between them is at most ``gap_s``. The
    episode is the root of that chain, found by pointer jumping, so a busy
    pair is never ordered inside one task.
    """
    buckets = rows.groupBy(*keys, "bucket").agg(F.min("PosTime").alias("tmin"), F.max("PosTime").alias("tmax"))
    prev = buckets.select(
        *keys, (F.col("bucket") + 1).alias("bucket"), F.col("tmax").alias("prev_tmax"), F.col("bucket").alias("prev_bucket")
    )
    linked = buckets.join(prev, [*keys, "bucket"], "left").select(
        *keys,
        "bucket",
        F.when(F.col("tmin") - F.col("prev_tmax") <= gap_s, F.col("prev_bucket")).otherwise(F.col("bucket")).alias("parent"),
    )
    return chain_roots(linked, keys, "bucket", "parent")


def episodes(archive: DataFrame, gap_s: int = 60) -> DataFrame:
    """Split each unordered pair's encounter seconds into episodes separated
    by gaps over ``gap_s`` seconds, with the closest approach of each."""
    rows = archive.select(
        _low().alias("icao_low"), _high().alias("icao_high"), "PosTime", "Distance", "Alt_Diff",
        F.floor(F.col("PosTime") / gap_s).alias("bucket"),
    )
    pair = ["icao_low", "icao_high"]
    roots = episode_roots(rows, pair, gap_s)
    # Partitioned by every join key, so a busy pair is never gathered on its
    # addresses alone.
    tagged = rows.join(roots.repartition(*pair, "bucket"), [*pair, "bucket"], "inner")
    closest = F.min_by(F.col("PosTime"), F.struct(F.round("Distance", 6), "PosTime"))
    agg = tagged.groupBy(*pair, "root").agg(
        F.min("PosTime").alias("start_time"),
        F.max("PosTime").alias("end_time"),
        F.count_distinct("PosTime").alias("seconds"),
        _rows().alias("rows"),
        F.min("Distance").alias("min_distance_km"),
        closest.alias("closest_pos_time"),
        F.min("Alt_Diff").alias("min_alt_diff_ft"),
    )
    return agg.select(
        *pair,
        "start_time",
        "end_time",
        "seconds",
        "rows",
        "min_distance_km",
        "closest_pos_time",
        "min_alt_diff_ft",
        utc_date(F.col("start_time")).alias("event_date"),
    )


def closure_rates(archive: DataFrame, gap_s: int = 60) -> DataFrame:
    """Closing speeds of each unordered pair between consecutive stored
    seconds at most ``gap_s`` apart.

    Per pair and second the separation is the least stored distance and
    vertical gap of that second. ``closing_kmh`` is positive while the pair
    converges; ``vertical_closing_fpm`` likewise for the altitude gap.
    Seconds are grouped into ``gap_s`` buckets, each holding at most
    ``gap_s`` distinct seconds as a sorted array; a second's predecessor is
    the element before it, or the last second of the bucket before. So the
    work is linear and no pair is ever ordered inside one task.
    """
    pair = ["icao_low", "icao_high"]
    secs = archive.groupBy(_low().alias("icao_low"), _high().alias("icao_high"), F.col("PosTime").alias("t")).agg(
        F.min("Distance").alias("d"), F.min("Alt_Diff").alias("v")
    )
    buckets = secs.groupBy(*pair, F.floor(F.col("t") / gap_s).alias("bucket")).agg(
        F.array_sort(F.collect_list(F.struct("t", "d", "v"))).alias("secs")
    )
    last_before = buckets.select(
        *pair, (F.col("bucket") + 1).alias("bucket"), F.element_at("secs", -1).alias("carry")
    )
    joined = buckets.join(last_before, [*pair, "bucket"], "left")
    rows = joined.select(*pair, F.posexplode("secs").alias("i", "cur"), "secs", "carry").select(
        *pair,
        "cur",
        F.when(F.col("i") > 0, F.element_at("secs", F.col("i"))).otherwise(F.col("carry")).alias("prev"),
    )
    linked = rows.where(F.col("prev").isNotNull() & (F.col("cur.t") - F.col("prev.t") <= gap_s))
    dt = (F.col("cur.t") - F.col("prev.t")).cast("double")
    return linked.select(
        *pair,
        F.col("cur.t").alias("pos_time"),
        F.col("prev.t").alias("prev_pos_time"),
        F.col("cur.d").alias("distance_km"),
        F.col("prev.d").alias("prev_distance_km"),
        ((F.col("prev.d") - F.col("cur.d")) / dt * 3600).alias("closing_kmh"),
        ((F.col("prev.v") - F.col("cur.v")) / dt * 60).alias("vertical_closing_fpm"),
    )


def contact_components(archive: DataFrame) -> DataFrame:
    """Label each address with the least address linked to it through any
    chain of stored rows, with its component size and its direct partners:
    the addresses that share a row with it, itself included where both sides
    of a row carry it."""
    edges = archive.select(_a().alias("src"), _b().alias("dst")).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(_rows().alias("size"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    partners = both.groupBy(F.col("src").alias("icao")).agg(F.count_distinct("dst").alias("direct_partners"))
    return comp.join(sizes, "component").join(partners, comp["node"] == partners["icao"], "left").select(
        comp["node"].alias("icao"),
        "component",
        "size",
        F.coalesce("direct_partners", F.lit(0)).cast("long").alias("direct_partners"),
    )


def approx_distinct_aircraft_daily(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per UTC day."""
    flat = archive.select(_date().alias("event_date"), F.explode(F.array(_a(), _b())).alias("icao"))
    return flat.groupBy("event_date").agg(F.approx_count_distinct("icao", rsd).alias("approx_aircraft"))


def approx_distance_quantiles(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distance per UTC day,
    from a mergeable quantile sketch."""
    q = F.percentile_approx("Distance", [0.5, 0.9, 0.99], accuracy)
    agg = archive.groupBy(_date().alias("event_date")).agg(_rows().alias("rows"), q.alias("q"))
    return agg.select("event_date", "rows", F.col("q")[0].alias("p50_km"), F.col("q")[1].alias("p90_km"), F.col("q")[2].alias("p99_km"))


def approx_partner_counts(archive: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct partners per address."""
    return _participants(archive).groupBy("icao").agg(F.approx_count_distinct("partner", rsd).alias("approx_partners"))


def dedup_archive(archive: DataFrame) -> DataFrame:
    """The archive with each distinct row once (nulls equal to nulls)."""
    return archive.select(*[F.col(f"`{c}`") for c in ARCHIVE_COLUMNS]).distinct()
