"""Reference SQL (DuckDB dialect) for the table-level jobs.

Each constant states, over views named ``aircraft_reports``, ``airports`` and
``encounter_archive``, what the job of the same name in
:mod:`airprox.plans.table_queries` returns with its default parameters. The
detection is written as a plain join on the time keys, without the grid, so
it checks the grid join independently. Jobs whose answer is approximate or
iterative (sketches, connected components) have no constant here.
"""

from __future__ import annotations

from airprox.functions.timefmt import day_bounds, parse_day
from airprox.plans.table_queries import DEFAULT_DAY, DEFAULT_LAT, DEFAULT_LON, DEFAULT_PREFIX, DEFAULT_TERM

_DAY_START, _DAY_END = day_bounds(parse_day(DEFAULT_DAY))

_HAVERSINE = (
    "(12745.6::DOUBLE * asin(sqrt(least(1.0::DOUBLE, "
    "pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2})) * "
    "pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"
)


def _haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return _HAVERSINE.format(lat1=lat1, lon1=lon1, lat2=lat2, lon2=lon2)


def _utc_date(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor({col} / 86400.0) AS INTEGER))"


_SNAPSHOT_TS = (
    "CASE WHEN regexp_full_match(source_file, '\\d{4}-\\d{2}-\\d{2}/\\d{4}-\\d{2}-\\d{2}-\\d{4}Z\\.json') "
    "AND substr(source_file, 1, 10) = substr(source_file, 12, 10) "
    "THEN CAST(epoch(try_strptime(substr(source_file, 12, 15), '%Y-%m-%d-%H%M')) AS BIGINT) END"
)

_SIDE = ["icao", "reg", "callsign", "alt", "lat", "lon", "track", "speed", "origin", "destination", "aircraft_type"]
_POSITION = "snapshot_ts, report_idx, point_idx, icao, reg, callsign, alt, lat, lon, pos_time, track, speed, origin, destination, aircraft_type"


def _reports_cte(latest_delivery: bool = False) -> str:
    """Reports: the earliest row per (file, report), or, with
    ``latest_delivery``, the rows of each file's latest delivery."""
    if latest_delivery:
        source = """(SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY source_file, report_idx ORDER BY received_at) AS rn
            FROM aircraft_reports
            WHERE (source_file, received_at) IN (
              SELECT source_file, max(received_at) FROM aircraft_reports GROUP BY source_file)) WHERE rn = 1)"""
    else:
        source = """(SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY source_file, report_idx ORDER BY received_at) AS rn
            FROM aircraft_reports) WHERE rn = 1)"""
    return f"""
reports AS (
  SELECT source_file, received_at, report_idx, {_SNAPSHOT_TS} AS snapshot_ts,
         Icao AS icao, Reg AS reg, Call AS callsign, Cos AS trail, Alt AS alt, Lat AS lat, "Long" AS lon,
         PosTime AS pos_time, Trak AS track, Spd AS speed, "From" AS origin, "To" AS destination, Type AS aircraft_type
  FROM {source})"""


def _points_cte(zero_is_null: bool = True) -> str:
    def el(j: int) -> str:
        e = f"trail[CASE WHEN 4 * g + {j} < len(trail) THEN 4 * g + {j} ELSE 4 * g + {j} - 4 END + 1]"
        return f"nullif({e}, 0)" if zero_is_null else e

    return f"""
complete AS (
  SELECT * FROM reports WHERE icao IS NOT NULL AND reg IS NOT NULL AND alt IS NOT NULL AND lat IS NOT NULL
    AND lon IS NOT NULL AND pos_time IS NOT NULL AND trail IS NOT NULL),
expanded AS (
  SELECT c.*, unnest(CASE WHEN len(trail) >= 4 THEN range(0, (len(trail) + 3) // 4) ELSE []::BIGINT[] END) AS g
  FROM complete c),
trail_points AS (
  SELECT snapshot_ts, report_idx, CAST(g AS INTEGER) AS point_idx, icao, reg, callsign,
         TRY_CAST(trunc({el(3)}) AS BIGINT) AS alt, {el(0)} AS lat, {el(1)} AS lon,
         TRY_CAST(trunc({el(2)} / 1000) AS BIGINT) AS pos_time,
         track, speed, origin, destination, aircraft_type
  FROM expanded)"""


def _dedup_cte(per_file: bool = True) -> str:
    keys = "snapshot_ts, icao, pos_time" if per_file else "icao, pos_time"
    order = "report_idx, point_idx" if per_file else "snapshot_ts, report_idx, point_idx"
    return f"""
point_dedup AS (
  SELECT {_POSITION} FROM (
    SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order}) AS rn FROM trail_points) WHERE rn = 1),
clean_positions AS (
  SELECT * FROM point_dedup WHERE icao IS NOT NULL AND reg IS NOT NULL AND alt IS NOT NULL AND lat IS NOT NULL
    AND lon IS NOT NULL AND pos_time IS NOT NULL AND alt > 500)"""


def _pairs_cte(per_file: bool = True) -> str:
    def side(s: str) -> str:
        return ", ".join(f"{s}.{c} AS {c}_{s}" for c in _SIDE)

    keys = "a.snapshot_ts, a.pos_time" if per_file else "a.pos_time"
    on = "a.snapshot_ts = b.snapshot_ts AND a.pos_time = b.pos_time" if per_file else "a.pos_time = b.pos_time"
    dist = _haversine("lat_a", "lon_a", "lat_b", "lon_b")
    return f"""
candidate_pairs AS (
  SELECT {keys}, {side('a')}, {side('b')}
  FROM clean_positions a JOIN clean_positions b ON {on}
   AND abs(a.lat - b.lat) <= 0.01::DOUBLE AND abs(a.lon - b.lon) <= 0.01::DOUBLE
   AND abs(a.alt - b.alt) < 1000 AND a.lat < b.lat AND a.icao <> b.icao),
measured AS (
  SELECT *, abs(alt_a - alt_b) AS alt_diff_ft, {dist} AS distance_km FROM candidate_pairs),
close_pairs AS (SELECT * FROM measured WHERE distance_km < 1.0::DOUBLE),
usable_airports AS (
  SELECT airport_id, ident, lat AS airport_lat, lon AS airport_lon, CAST(elevation AS DOUBLE) AS airport_elevation
  FROM airports WHERE lat IS NOT NULL AND lon IS NOT NULL AND elevation IS NOT NULL)"""


def _near(p: str = "p", ap: str = "ap") -> str:
    return (
        f"abs({p}.lat_a - {ap}.airport_lat) <= 0.1::DOUBLE AND abs({p}.lon_a - {ap}.airport_lon) <= 0.1::DOUBLE "
        f"AND {p}.alt_a - {ap}.airport_elevation <= 2000.0::DOUBLE"
    )


def _detection(zero_is_null: bool = True, per_file: bool = True, latest_delivery: bool = False) -> str:
    return ",".join(
        [_reports_cte(latest_delivery), _points_cte(zero_is_null), _dedup_cte(per_file), _pairs_cte(per_file)]
    )


_PAIR_COLS = ", ".join(["snapshot_ts", "pos_time"] + [f"{c}_a" for c in _SIDE] + [f"{c}_b" for c in _SIDE])


def _encounters_select(per_file: bool = True) -> str:
    cols = _PAIR_COLS if per_file else _PAIR_COLS.replace("snapshot_ts, ", "")
    return (
        f"SELECT {cols}, alt_diff_ft, distance_km, {_utc_date('pos_time')} AS event_date FROM close_pairs p "
        f"WHERE NOT EXISTS (SELECT 1 FROM usable_airports ap WHERE {_near()})"
    )


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


REPORT_VALIDATION_SQL = _with(_reports_cte()) + """
SELECT source_file, report_idx, snapshot_ts, icao,
       len(missing) = 0 AS complete, missing
FROM (SELECT *, list_filter([
        CASE WHEN icao IS NULL THEN 'Icao' END, CASE WHEN reg IS NULL THEN 'Reg' END,
        CASE WHEN alt IS NULL THEN 'Alt' END, CASE WHEN lat IS NULL THEN 'Lat' END,
        CASE WHEN lon IS NULL THEN 'Long' END, CASE WHEN pos_time IS NULL THEN 'PosTime' END,
        CASE WHEN trail IS NULL THEN 'Cos' END], lambda x: x IS NOT NULL) AS missing FROM reports)"""

TRAIL_POINTS_SQL = _with(_reports_cte(), _points_cte()) + f"SELECT {_POSITION} FROM trail_points"

POINT_DEDUP_SQL = _with(_reports_cte(), _points_cte(), _dedup_cte()) + f"SELECT {_POSITION} FROM point_dedup"

CLEAN_POSITIONS_SQL = _with(_reports_cte(), _points_cte(), _dedup_cte()) + f"SELECT {_POSITION} FROM clean_positions"

CANDIDATE_PAIRS_SQL = "WITH " + _detection() + "\nSELECT * FROM candidate_pairs"

CLOSE_PAIRS_SQL = "WITH " + _detection() + "\nSELECT * FROM close_pairs"

AIRPORT_MATCHES_SQL = "WITH " + _detection() + f"""
SELECT p.snapshot_ts, p.pos_time, p.icao_a, p.icao_b, ap.airport_id, ap.ident, ap.airport_lat, ap.airport_lon,
       ap.airport_elevation
FROM close_pairs p JOIN usable_airports ap ON {_near()}"""

ENCOUNTERS_SQL = "WITH " + _detection() + "\n" + _encounters_select()

ENCOUNTERS_GLOBAL_SCOPE_SQL = "WITH " + _detection(per_file=False) + "\n" + _encounters_select(per_file=False)

# Encounters from each file's latest delivery, as an incremental job that
# replaces a minute on redelivery ends up with.
ENCOUNTERS_LATEST_DELIVERY_SQL = "WITH " + _detection(latest_delivery=True) + "\n" + _encounters_select()

ENCOUNTERS_KEEP_ZERO_SQL = "WITH " + _detection(zero_is_null=False) + "\n" + _encounters_select()

AIRPORT_EXCLUDED_ENCOUNTERS_SQL = "WITH " + _detection() + f""",
matched AS (
  SELECT p.snapshot_ts, p.pos_time, p.icao_a, p.icao_b, p.alt_a, p.distance_km, ap.airport_id, ap.ident,
         ap.airport_elevation, {_haversine('p.lat_a', 'p.lon_a', 'ap.airport_lat', 'ap.airport_lon')} AS km
  FROM close_pairs p JOIN usable_airports ap ON {_near()})
SELECT snapshot_ts, pos_time, icao_a, icao_b, alt_a, distance_km, count(*) AS matches,
       arg_min(airport_id, (km, airport_id)) AS nearest_airport_id,
       arg_min(ident, (km, airport_id)) AS nearest_ident,
       min(km) AS nearest_km,
       alt_a - arg_min(airport_elevation, (km, airport_id)) AS height_ft
FROM matched GROUP BY snapshot_ts, pos_time, icao_a, icao_b, alt_a, distance_km"""

AIRPORT_EXCLUSION_COUNTS_SQL = "WITH " + _detection() + f"""
SELECT ap.airport_id, ap.ident, count(*) AS pairs, count(DISTINCT p.icao_a) AS aircraft,
       min(p.distance_km) AS min_distance_km, min(p.alt_a - ap.airport_elevation) AS min_height_ft,
       max(p.alt_a - ap.airport_elevation) AS max_height_ft
FROM close_pairs p JOIN usable_airports ap ON {_near()}
GROUP BY ap.airport_id, ap.ident"""

MINUTE_TRAFFIC_SQL = "WITH " + _detection() + f""",
enc AS ({_encounters_select()}),
per_file AS (
  SELECT source_file, snapshot_ts, count(*) AS reports,
         count(*) FILTER (WHERE icao IS NOT NULL AND reg IS NOT NULL AND alt IS NOT NULL AND lat IS NOT NULL
                          AND lon IS NOT NULL AND pos_time IS NOT NULL AND trail IS NOT NULL) AS complete_reports,
         count(DISTINCT icao) AS aircraft
  FROM reports GROUP BY source_file, snapshot_ts)
SELECT f.source_file, f.snapshot_ts, f.reports, f.complete_reports, f.aircraft,
       coalesce((SELECT count(*) FROM trail_points t WHERE t.snapshot_ts = f.snapshot_ts), 0) AS points,
       coalesce((SELECT count(*) FROM clean_positions c WHERE c.snapshot_ts = f.snapshot_ts), 0) AS positions,
       coalesce((SELECT count(*) FROM enc e WHERE e.snapshot_ts = f.snapshot_ts), 0) AS encounters
FROM per_file f"""

AIRCRAFT_TRACKS_SQL = _with(_reports_cte(), _points_cte()) + f"""
SELECT icao, pos_time, CAST(row_number() OVER (PARTITION BY icao ORDER BY pos_time) AS INTEGER) AS seq,
       lat, lon, alt, track, speed, callsign, snapshot_ts
FROM (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY icao, pos_time ORDER BY snapshot_ts, report_idx, point_idx) AS rn
        FROM trail_points WHERE icao IS NOT NULL AND pos_time IS NOT NULL) WHERE rn = 1)
WHERE reg IS NOT NULL AND alt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND alt > 500"""

PAIR_FULL_TRACK_SQL = "WITH " + _detection() + f""",
enc AS ({_encounters_select()}),
pair AS (
  SELECT icao_a AS i1, icao_b AS i2 FROM enc GROUP BY icao_a, icao_b ORDER BY count(*) DESC, icao_a, icao_b LIMIT 1),
secs AS (SELECT DISTINCT e.pos_time AS t FROM enc e, pair
         WHERE (e.icao_a = i1 AND e.icao_b = i2) OR (e.icao_a = i2 AND e.icao_b = i1)),
tracks AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY icao, pos_time ORDER BY snapshot_ts, report_idx, point_idx) AS rn
    FROM trail_points WHERE icao IS NOT NULL AND pos_time IS NOT NULL) WHERE rn = 1
   AND reg IS NOT NULL AND alt IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND alt > 500)
SELECT k.icao, k.pos_time, k.lat, k.lon, k.alt, k.track,
       EXISTS (SELECT 1 FROM secs s WHERE s.t = k.pos_time) AS in_encounter
FROM tracks k, pair
WHERE k.icao IN (i1, i2) AND EXISTS (SELECT 1 FROM secs s WHERE abs(k.pos_time - s.t) <= 120)"""

ENCOUNTER_RATE_BY_CELL_SQL = "WITH " + _detection() + f""",
enc AS ({_encounters_select()}),
traffic AS (
  SELECT {_utc_date('pos_time')} AS event_date, CAST(floor(lat) AS INTEGER) AS cell_lat,
         CAST(floor(lon) AS INTEGER) AS cell_lon, count(DISTINCT (icao, floor(pos_time / 60))) AS aircraft_minutes
  FROM clean_positions WHERE snapshot_ts IS NOT NULL GROUP BY 1, 2, 3),
hits AS (
  SELECT event_date, CAST(floor(lat_a) AS INTEGER) AS cell_lat, CAST(floor(lon_a) AS INTEGER) AS cell_lon,
         count(*) AS encounters
  FROM enc GROUP BY 1, 2, 3)
SELECT t.event_date, t.cell_lat, t.cell_lon, t.aircraft_minutes, coalesce(h.encounters, 0) AS encounters,
       coalesce(h.encounters, 0) * 1000.0 / t.aircraft_minutes AS rate_per_1000
FROM traffic t LEFT JOIN hits h USING (event_date, cell_lat, cell_lon)"""

AIRSPACE_DENSITY_SQL = _with(_reports_cte(), _points_cte(), _dedup_cte()) + """
SELECT snapshot_ts, CAST(rank AS INTEGER) AS rank, cell_lat, cell_lon, aircraft, positions FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_ts
                               ORDER BY aircraft DESC, positions DESC, cell_lat, cell_lon) AS rank
  FROM (SELECT snapshot_ts, CAST(floor(lat * 10.0) AS INTEGER) AS cell_lat, CAST(floor(lon * 10.0) AS INTEGER) AS cell_lon,
               count(DISTINCT icao) AS aircraft, count(*) AS positions
        FROM clean_positions GROUP BY ALL))
WHERE rank <= 10"""

FILE_MINUTES_SQL = f"""
SELECT source_file, snapshot_ts, {_utc_date('snapshot_ts')} AS snapshot_date, deliveries,
       first_received_at, last_received_at,
       CAST(floor((epoch_us(first_received_at) - snapshot_ts * 1000000) / 1000000.0) AS BIGINT) AS lateness_s,
       reports
FROM (SELECT source_file, {_SNAPSHOT_TS} AS snapshot_ts, count(DISTINCT received_at) AS deliveries,
             min(received_at) AS first_received_at, max(received_at) AS last_received_at,
             count(DISTINCT report_idx) AS reports
      FROM aircraft_reports GROUP BY source_file)"""

TRAIL_QUALITY_SQL = _with(_reports_cte()) + """
SELECT source_file, count(*) AS reports,
       count(*) FILTER (WHERE trail IS NULL) AS null_trails,
       count(*) FILTER (WHERE len(trail) <= 3) AS short_trails,
       count(*) FILTER (WHERE len(trail) >= 4 AND len(trail) % 4 <> 0) AS ragged_trails,
       coalesce(sum(len(list_filter(trail, lambda x: x IS NULL))), 0) AS null_elements,
       coalesce(sum(len(list_filter(trail, lambda x: x = 0))), 0) AS zero_elements,
       count(*) FILTER (WHERE len(trail) > 28) AS long_trails
FROM reports GROUP BY source_file"""

REDELIVERY_CHECK_SQL = """
WITH d AS (SELECT source_file, received_at, count(*) AS n FROM aircraft_reports GROUP BY ALL),
files AS (SELECT source_file, count(*) AS deliveries, min(n) AS min_rows, max(n) AS max_rows
          FROM d GROUP BY source_file HAVING count(*) >= 2),
c AS (SELECT source_file, received_at, report_idx, Icao, Reg, Call, Cos, Alt, Lat, "Long", PosTime, Trak, Spd,
             "From", "To", Type, count(*) AS k
      FROM aircraft_reports WHERE source_file IN (SELECT source_file FROM files) GROUP BY ALL),
pc AS (SELECT source_file, report_idx, Icao, Reg, Call, Cos, Alt, Lat, "Long", PosTime, Trak, Spd, "From", "To", Type,
              count(*) AS held_by, min(k) AS kmin, max(k) AS kmax FROM c GROUP BY ALL)
SELECT f.source_file, f.deliveries,
       (SELECT bool_and(pc.held_by = f.deliveries AND pc.kmin = pc.kmax) FROM pc WHERE pc.source_file = f.source_file)
         AS identical,
       f.min_rows, f.max_rows
FROM files f"""

DUPLICATE_ADDRESSES_SQL = _with(_reports_cte()) + """
SELECT source_file, icao, count(*) AS reports, count(DISTINCT reg) AS distinct_regs, min(report_idx) AS first_idx
FROM reports WHERE icao IS NOT NULL GROUP BY source_file, icao HAVING count(*) >= 2"""

AIRCRAFT_IDENTITY_CHANGES_SQL = _with(_reports_cte()) + """
SELECT icao, callsigns, regs, reports FROM (
  SELECT icao,
         coalesce(list_sort(list_distinct(list(upper(trim(callsign))) FILTER (WHERE trim(callsign) <> ''))), [])
           AS callsigns,
         coalesce(list_sort(list_distinct(list(upper(trim(reg))) FILTER (WHERE trim(reg) <> ''))), []) AS regs,
         count(*) AS reports
  FROM reports WHERE icao IS NOT NULL GROUP BY icao)
WHERE len(callsigns) > 1 OR len(regs) > 1"""

_TERM = DEFAULT_TERM.strip(" ").upper()

REPORT_LOOKUP_SQL = _with(_reports_cte()) + f"""
SELECT snapshot_ts, report_idx, icao, callsign, reg, alt, lat, lon, pos_time AS pos_time_ms
FROM reports
WHERE upper(trim(icao)) = '{_TERM}' OR upper(trim(callsign)) = '{_TERM}' OR upper(trim(reg)) = '{_TERM}'"""

# -- archive ---------------------------------------------------------------

_ARCHIVE_CTE = f"""
enc AS (
  SELECT PosTime AS pos_time, {_utc_date('PosTime')} AS event_date,
         Icao AS icao_a, Reg AS reg_a, Call AS callsign_a, Alt AS alt_a, Lat AS lat_a, "Long" AS lon_a,
         Trak AS track_a, Spd AS speed_a, "From" AS origin_a, "To" AS destination_a, Type AS aircraft_type_a,
         _Icao AS icao_b, _Reg AS reg_b, _Call AS callsign_b, _Alt AS alt_b, _Lat AS lat_b, _Long AS lon_b,
         _Trak AS track_b, _Spd AS speed_b, _From AS origin_b, _To AS destination_b, _Type AS aircraft_type_b,
         Alt_Diff AS alt_diff_ft, Distance AS distance_km
  FROM encounter_archive)"""

_ENC_COLS = (
    "pos_time, event_date, " + ", ".join(f"{c}_a" for c in _SIDE) + ", " + ", ".join(f"{c}_b" for c in _SIDE)
    + ", alt_diff_ft, distance_km"
)


def _summary(where: str, limit: str) -> str:
    return f"WITH {_ARCHIVE_CTE}" + f""",
kept AS (SELECT * FROM enc WHERE {where}),
summary AS (
  SELECT s.*, n.num_points FROM (
    SELECT *, row_number() OVER (PARTITION BY icao_a, icao_b
                                 ORDER BY round(distance_km, 6), pos_time, lat_a, lon_a, lat_b, lon_b) AS rn
    FROM kept) s
  JOIN (SELECT icao_a, icao_b, count(*) AS num_points FROM kept GROUP BY ALL) n USING (icao_a, icao_b)
  WHERE rn = 1)
SELECT {_ENC_COLS}, num_points, rank FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY round(distance_km, 6), icao_a, icao_b) AS INTEGER) AS rank FROM summary)
{limit}"""


_AREA = (
    f"lat_a BETWEEN {DEFAULT_LAT} - 1 AND {DEFAULT_LAT} + 1 AND lon_a BETWEEN {DEFAULT_LON} - 1 AND {DEFAULT_LON} + 1"
)

AREA_PAIRS_DAY_SQL = _summary(f"{_AREA} AND pos_time BETWEEN {_DAY_START} AND {_DAY_END}", "WHERE rank <= 10000")

AREA_PAIRS_ALL_SQL = _summary(f"{_AREA} AND pos_time BETWEEN 0 AND CAST(epoch(now()) AS BIGINT)", "WHERE rank <= 10000")

NEAREST_PAIRS_SQL = _summary("TRUE", "WHERE rank <= 10000")

HIGH_ALTITUDE_PAIRS_SQL = _summary("alt_a > 18000", "")

RESULT_COUNT_SQL = f"SELECT count(*) AS pairs, coalesce(sum(num_points), 0) AS points FROM ({AREA_PAIRS_DAY_SQL})"

REPORT_ROWS_SQL = f"""
SELECT rank, callsign_a AS call_a, reg_a, alt_a, aircraft_type_a AS type_a,
       callsign_b AS call_b, reg_b, alt_b, aircraft_type_b AS type_b,
       printf('%.4f, %.4f', round(lat_a, 4), round(lon_a, 4)) AS position_text,
       CAST(round(distance_km * 1000) AS BIGINT) AS distance_m, alt_diff_ft,
       strftime(make_timestamp(pos_time * 1000000), '%-m/%-d/%y %H:%M:%S') AS time_text,
       num_points, '{DEFAULT_PREFIX}' || icao_a AS link_a, '{DEFAULT_PREFIX}' || icao_b AS link_b
FROM ({AREA_PAIRS_DAY_SQL})"""

_BUSIEST_PAIR = """
pair AS (SELECT Icao AS i1, _Icao AS i2 FROM encounter_archive GROUP BY Icao, _Icao
         ORDER BY count(*) DESC, Icao, _Icao LIMIT 1)"""

PAIR_HISTORY_SQL = f"WITH {_ARCHIVE_CTE}, {_BUSIEST_PAIR}" + f"""
SELECT {_ENC_COLS}, CAST(row_number() OVER (ORDER BY pos_time) AS INTEGER) AS seq
FROM enc, pair WHERE lower(icao_a) = lower(i1) AND lower(icao_b) = lower(i2)"""

PAIR_HISTORY_UNORDERED_SQL = f"WITH {_ARCHIVE_CTE}, {_BUSIEST_PAIR}" + f"""
SELECT {_ENC_COLS}, CAST(row_number() OVER (ORDER BY pos_time) AS INTEGER) AS seq
FROM enc, pair
WHERE (lower(icao_a) = lower(i1) AND lower(icao_b) = lower(i2)) OR (lower(icao_a) = lower(i2) AND lower(icao_b) = lower(i1))"""

AIRCRAFT_LOOKUP_SQL = f"WITH {_ARCHIVE_CTE}, {_BUSIEST_PAIR}" + f"""
SELECT {_ENC_COLS} FROM enc, pair
WHERE lower(icao_a) = lower(i1) OR lower(icao_b) = lower(i1) OR lower(callsign_a) = lower(i1)
   OR lower(callsign_b) = lower(i1) OR lower(reg_a) = lower(i1) OR lower(reg_b) = lower(i1)"""

MAP_MARKERS_SQL = """
SELECT PosTime AS pos_time, 'a' AS side, 'blue' AS color, Lat AS lat, "Long" AS lon, Trak AS rotation,
       coalesce(nullif(Call, ''), Reg) AS title, Icao AS icao, _Icao AS other_icao, Call AS callsign, Reg AS reg,
       _Reg AS other_reg, false AS is_other_plane, Icao AS history_icao1, _Icao AS history_icao2
FROM encounter_archive
UNION ALL
SELECT PosTime, 'b', 'red', _Lat, _Long, _Trak, coalesce(nullif(_Call, ''), _Reg), _Icao, Icao, _Call, _Reg, Reg,
       true, Icao, _Icao
FROM encounter_archive"""

_DATE = _utc_date("PosTime")

PAIR_SUMMARY_SQL = f"""
SELECT Icao AS icao_a, _Icao AS icao_b, count(*) AS num_points, count(DISTINCT PosTime) AS seconds,
       count(DISTINCT {_DATE}) AS days, min(PosTime) AS first_pos_time, max(PosTime) AS last_pos_time,
       min(Distance) AS min_distance_km, arg_min(PosTime, (round(Distance, 6), PosTime)) AS closest_pos_time,
       max(Alt_Diff) AS max_alt_diff_ft
FROM encounter_archive GROUP BY Icao, _Icao"""

PAIR_SUMMARY_UNORDERED_SQL = f"""
SELECT least(Icao, _Icao) AS icao_low, greatest(Icao, _Icao) AS icao_high, count(*) AS num_points,
       count(DISTINCT PosTime) AS seconds, count(DISTINCT {_DATE}) AS days, min(PosTime) AS first_pos_time,
       max(PosTime) AS last_pos_time, min(Distance) AS min_distance_km,
       arg_min(PosTime, (round(Distance, 6), PosTime)) AS closest_pos_time, max(Alt_Diff) AS max_alt_diff_ft,
       count(*) FILTER (WHERE Icao = greatest(Icao, _Icao)) AS rows_swapped
FROM encounter_archive GROUP BY 1, 2"""

ENCOUNTER_EPISODES_SQL = f"""
WITH r AS (SELECT least(Icao, _Icao) AS icao_low, greatest(Icao, _Icao) AS icao_high, PosTime, Distance, Alt_Diff
           FROM encounter_archive),
s AS (SELECT DISTINCT icao_low, icao_high, PosTime FROM r),
flagged AS (SELECT *, CASE WHEN PosTime - lag(PosTime) OVER w <= 60 THEN 0 ELSE 1 END AS starts
            FROM s WINDOW w AS (PARTITION BY icao_low, icao_high ORDER BY PosTime)),
ep AS (SELECT *, sum(starts) OVER (PARTITION BY icao_low, icao_high ORDER BY PosTime) AS episode FROM flagged)
SELECT r.icao_low, r.icao_high, min(r.PosTime) AS start_time, max(r.PosTime) AS end_time,
       count(DISTINCT r.PosTime) AS seconds, count(*) AS rows, min(r.Distance) AS min_distance_km,
       arg_min(r.PosTime, (round(r.Distance, 6), r.PosTime)) AS closest_pos_time, min(r.Alt_Diff) AS min_alt_diff_ft,
       {_utc_date('min(r.PosTime)')} AS event_date
FROM r JOIN ep USING (icao_low, icao_high, PosTime)
GROUP BY r.icao_low, r.icao_high, ep.episode"""

ENCOUNTER_CLOSURE_RATES_SQL = """
WITH s AS (SELECT least(Icao, _Icao) AS icao_low, greatest(Icao, _Icao) AS icao_high, PosTime AS t,
                  min(Distance) AS d, min(Alt_Diff) AS v
           FROM encounter_archive GROUP BY 1, 2, 3),
l AS (SELECT *, lag(t) OVER w AS tp, lag(d) OVER w AS dp, lag(v) OVER w AS vp
      FROM s WINDOW w AS (PARTITION BY icao_low, icao_high ORDER BY t))
SELECT icao_low, icao_high, t AS pos_time, tp AS prev_pos_time, d AS distance_km, dp AS prev_distance_km,
       (dp - d) / (t - tp) * 3600 AS closing_kmh, (vp - v) / CAST(t - tp AS DOUBLE) * 60 AS vertical_closing_fpm
FROM l WHERE tp IS NOT NULL AND t - tp <= 60"""

DAILY_ENCOUNTER_STATS_SQL = f"""
WITH a AS (SELECT *, {_DATE} AS event_date FROM encounter_archive),
ac AS (SELECT event_date, count(DISTINCT icao) AS aircraft FROM (
         SELECT event_date, Icao AS icao FROM a UNION ALL SELECT event_date, _Icao FROM a) GROUP BY event_date),
dr AS (SELECT event_date, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM a) GROUP BY event_date)
SELECT a.event_date, count(*) AS rows, any_value(dr.distinct_rows) AS distinct_rows,
       count(DISTINCT (Icao, _Icao)) AS ordered_pairs,
       count(DISTINCT (least(Icao, _Icao), greatest(Icao, _Icao))) AS unordered_pairs,
       any_value(ac.aircraft) AS aircraft, min(Distance) AS min_distance_km,
       count(*) FILTER (WHERE Alt > 18000) AS high_rows
FROM a JOIN ac USING (event_date) JOIN dr USING (event_date) GROUP BY a.event_date"""

ENCOUNTER_DENSITY_GRID_SQL = f"""
SELECT {_DATE} AS event_date, CAST(floor(Lat) AS INTEGER) AS cell_lat, CAST(floor("Long") AS INTEGER) AS cell_lon,
       count(*) AS rows, count(DISTINCT (Icao, _Icao)) AS pairs, min(Distance) AS min_distance_km,
       count(*) FILTER (WHERE Alt > 18000) AS high_rows
FROM encounter_archive GROUP BY 1, 2, 3"""

_PARTICIPANTS = """
p AS (SELECT 'a' AS side, Icao AS icao, nullif(_Icao, Icao) AS partner, PosTime, Alt, Distance, true AS counts_row
      FROM encounter_archive
      UNION ALL
      SELECT 'b', _Icao, nullif(Icao, _Icao), PosTime, Alt, Distance, NOT (_Icao = Icao) FROM encounter_archive)"""

BUSIEST_AIRCRAFT_SQL = f"WITH {_PARTICIPANTS}" + """
SELECT CAST(row_number() OVER (ORDER BY partners DESC, rows DESC, icao) AS INTEGER) AS rank, * FROM (
  SELECT icao, count(DISTINCT partner) AS partners, count(*) FILTER (WHERE counts_row) AS rows,
         min(PosTime) AS first_pos_time, max(PosTime) AS last_pos_time
  FROM p GROUP BY icao)
ORDER BY rank LIMIT 100"""

REPEAT_PAIRS_SQL = f"""
SELECT least(Icao, _Icao) AS icao_low, greatest(Icao, _Icao) AS icao_high, count(DISTINCT {_DATE}) AS days,
       min({_DATE}) AS first_date, max({_DATE}) AS last_date, count(*) AS rows, min(Distance) AS min_distance_km
FROM encounter_archive GROUP BY 1, 2 HAVING count(DISTINCT {_DATE}) >= 2"""

NEW_PAIRS_BY_DAY_SQL = f"""
WITH pd AS (SELECT DISTINCT least(Icao, _Icao) AS lo, greatest(Icao, _Icao) AS hi, {_DATE} AS event_date
            FROM encounter_archive),
firsts AS (SELECT lo, hi, min(event_date) AS first_date FROM pd GROUP BY lo, hi)
SELECT d.event_date, count(*) AS pairs, count(*) FILTER (WHERE f.first_date = d.event_date) AS new_pairs,
       (SELECT count(*) FROM firsts f2 WHERE f2.first_date <= d.event_date) AS cumulative_pairs
FROM pd d JOIN firsts f USING (lo, hi) GROUP BY d.event_date"""

ALTITUDE_BAND_STATS_SQL = """
SELECT CAST(floor(Alt / 5000.0) * 5000 AS BIGINT) AS band_ft, count(*) AS rows,
       count(DISTINCT (least(Icao, _Icao), greatest(Icao, _Icao))) AS pairs, min(Distance) AS min_distance_km,
       avg(Alt_Diff) AS mean_alt_diff_ft, count(*) / (SELECT count(*) FROM encounter_archive) AS share
FROM encounter_archive GROUP BY 1"""

ARCHIVE_VALIDATION_SQL = f"""
SELECT Icao, _Icao, PosTime, Distance, km AS recomputed_km, problems FROM (
  SELECT *, list_filter([
    CASE WHEN Icao IS NULL OR Reg IS NULL OR Alt IS NULL OR Lat IS NULL OR "Long" IS NULL OR PosTime IS NULL
           OR _Icao IS NULL OR _Reg IS NULL OR _Alt IS NULL OR _Lat IS NULL OR _Long IS NULL OR _PosTime IS NULL
         THEN 'missing' END,
    CASE WHEN PosTime <> _PosTime THEN 'time' END,
    CASE WHEN Icao = _Icao THEN 'same_aircraft' END,
    CASE WHEN NOT (Lat < _Lat) THEN 'order' END,
    CASE WHEN Lat IS NOT NULL AND _Lat IS NOT NULL AND "Long" IS NOT NULL AND _Long IS NOT NULL
          AND (abs(Lat - _Lat) > 0.01::DOUBLE OR abs("Long" - _Long) > 0.01::DOUBLE) THEN 'box' END,
    CASE WHEN Alt IS NOT NULL AND _Alt IS NOT NULL AND Alt_Diff IS NOT NULL
          AND (abs(Alt - _Alt) >= 1000 OR Alt_Diff <> abs(Alt - _Alt)) THEN 'vertical' END,
    CASE WHEN Alt IS NOT NULL AND _Alt IS NOT NULL AND (Alt <= 500 OR _Alt <= 500) THEN 'floor' END,
    CASE WHEN Distance >= 1 THEN 'far' END,
    CASE WHEN abs(Distance - km) > 1e-6 THEN 'distance' END], lambda x: x IS NOT NULL) AS problems
  FROM (SELECT *, {_haversine('Lat', '"Long"', '_Lat', '_Long')} AS km FROM encounter_archive))
WHERE len(problems) > 0"""

TRACK_DIFFERENCE_HISTOGRAM_SQL = """
SELECT CASE WHEN d IS NOT NULL THEN CAST(least(floor(least(d, 360 - d) / 10) * 10, 170) AS INTEGER) END AS bin_deg,
       count(*) AS rows,
       count(DISTINCT (least(Icao, _Icao), greatest(Icao, _Icao))) AS pairs, min(Distance) AS min_distance_km
FROM (SELECT *, fmod(abs(Trak - _Trak), 360) AS d FROM encounter_archive) GROUP BY 1"""


def _ident(col: str) -> str:
    return f"CASE WHEN trim({col}) <> '' THEN nullif(upper(trim(split_part({col}, ' ', 1))), '') END"


ROUTE_ENCOUNTERS_SQL = f"""
WITH c AS (SELECT {_ident('"From"')} AS o, {_ident('"To"')} AS d, Icao AS icao FROM encounter_archive
           UNION ALL
           SELECT {_ident('_From')}, {_ident('_To')}, _Icao FROM encounter_archive)
SELECT o AS origin_ident, d AS destination_ident, count(*) AS contributions, count(DISTINCT icao) AS aircraft
FROM c WHERE o IS NOT NULL OR d IS NOT NULL GROUP BY 1, 2"""

TYPE_PAIR_ENCOUNTERS_SQL = """
SELECT least(coalesce(Type, ''), coalesce(_Type, '')) AS type_low,
       greatest(coalesce(Type, ''), coalesce(_Type, '')) AS type_high, count(*) AS rows,
       count(DISTINCT (least(Icao, _Icao), greatest(Icao, _Icao))) AS pairs, min(Distance) AS min_distance_km
FROM encounter_archive GROUP BY 1, 2"""

AIRCRAFT_ENCOUNTER_PROFILE_SQL = f"WITH {_PARTICIPANTS}" + f"""
SELECT icao, count(*) FILTER (WHERE side = 'a') AS rows_a, count(*) FILTER (WHERE side = 'b') AS rows_b,
       count(DISTINCT partner) AS partners, count(DISTINCT {_DATE}) AS days, min(Distance) AS min_distance_km,
       count(*) FILTER (WHERE counts_row AND Alt > 18000) AS high_rows
FROM p GROUP BY icao"""

DAILY_PAIR_SUMMARY_SQL = f"""
SELECT {_DATE} AS event_date, Icao AS icao_a, _Icao AS icao_b, count(*) AS rows,
       arg_min(PosTime, (round(Distance, 6), PosTime, Lat, "Long")) AS closest_pos_time,
       arg_min(Distance, (round(Distance, 6), PosTime, Lat, "Long")) AS min_distance_km,
       arg_min(Alt_Diff, (round(Distance, 6), PosTime, Lat, "Long")) AS alt_diff_ft,
       arg_min(Lat, (round(Distance, 6), PosTime, Lat, "Long")) AS lat_a,
       arg_min("Long", (round(Distance, 6), PosTime, Lat, "Long")) AS lon_a
FROM encounter_archive GROUP BY 1, 2, 3"""

HOURLY_ENCOUNTER_PROFILE_SQL = f"""
SELECT CAST((PosTime % 86400) // 3600 AS INTEGER) AS hour, count(*) AS rows,
       count(DISTINCT (least(Icao, _Icao), greatest(Icao, _Icao))) AS pairs, count(DISTINCT {_DATE}) AS days
FROM encounter_archive GROUP BY 1"""

ARCHIVE_DEDUP_SQL = "SELECT DISTINCT * FROM encounter_archive"

ENCOUNTER_SEVERITY_SQL = f"""
WITH c AS (SELECT {_DATE} AS event_date, least(Icao, _Icao) AS lo, greatest(Icao, _Icao) AS hi,
                  CASE WHEN Distance < 0.25 AND Alt_Diff < 250 THEN 'high'
                       WHEN Distance < 0.5 AND Alt_Diff < 500 THEN 'medium' ELSE 'low' END AS severity
           FROM encounter_archive)
SELECT d.event_date, s.severity, count(c.severity) AS rows, count(DISTINCT (c.lo, c.hi)) FILTER (WHERE c.severity IS NOT NULL) AS pairs
FROM (SELECT DISTINCT event_date FROM c) d CROSS JOIN (VALUES ('high'), ('medium'), ('low')) s(severity)
LEFT JOIN c ON c.event_date = d.event_date AND c.severity = s.severity GROUP BY 1, 2"""

ARCHIVE_REBUILD_SQL = f"""
WITH r AS (SELECT DISTINCT * REPLACE (abs(Alt - _Alt) AS Alt_Diff, {_haversine('Lat', '"Long"', '_Lat', '_Long')} AS Distance)
           FROM encounter_archive)
SELECT *, {_DATE} AS event_date FROM r
WHERE PosTime = _PosTime AND Icao <> _Icao AND Lat < _Lat AND abs(Lat - _Lat) <= 0.01::DOUBLE
  AND abs("Long" - _Long) <= 0.01::DOUBLE AND Alt_Diff < 1000 AND Alt > 500 AND _Alt > 500 AND Distance < 1
  AND NOT EXISTS (SELECT 1 FROM airports ap WHERE abs(r.Lat - ap.lat) <= 0.1::DOUBLE
                  AND abs(r."Long" - ap.lon) <= 0.1::DOUBLE AND r.Alt - ap.elevation <= 2000)"""

ENCOUNTER_HOTSPOTS_SQL = f"""
WITH RECURSIVE a AS (
  SELECT *, {_DATE} AS event_date, CAST(floor(Lat * 10) AS INTEGER) AS y, CAST(floor("Long" * 10) AS INTEGER) AS x,
         (least(Icao, _Icao), greatest(Icao, _Icao)) AS pair
  FROM encounter_archive WHERE isfinite(Lat) AND isfinite("Long")),
busy AS (SELECT y, x FROM a GROUP BY y, x HAVING count(DISTINCT pair) >= 2),
reach(y, x, ry, rx) AS (
  SELECT y, x, y, x FROM busy
  UNION
  SELECT r.y, r.x, b.y, b.x FROM reach r JOIN busy b ON abs(b.y - r.ry) <= 1 AND abs(b.x - r.rx) <= 1),
spot AS (SELECT y, x, min((ry, rx)) AS s FROM reach GROUP BY y, x)
SELECT any_value(s[1]) AS cell_lat, any_value(s[2]) AS cell_lon, count(DISTINCT (y, x)) AS cells, count(*) AS rows,
       count(DISTINCT pair) AS pairs, count(DISTINCT event_date) AS days, min(Distance) AS min_distance_km,
       min(Lat) AS south, max(Lat) AS north, min("Long") AS west, max("Long") AS east
FROM a JOIN spot USING (y, x) GROUP BY s"""

ENCOUNTER_TRIAGE_SQL = "WITH " + _detection() + f""",
enc AS ({_encounters_select()}),
shared AS (SELECT snapshot_ts, icao FROM reports WHERE icao IS NOT NULL
           GROUP BY source_file, snapshot_ts, icao HAVING count(*) >= 2),
steps AS (
  SELECT snapshot_ts, icao, pos_time, lead(pos_time) OVER w AS next_time,
         {_haversine('lat', 'lon', 'lead(lat) OVER w', 'lead(lon) OVER w')} / (lead(pos_time) OVER w - pos_time) AS speed
  FROM clean_positions WINDOW w AS (PARTITION BY snapshot_ts, icao ORDER BY pos_time)),
jump AS (SELECT snapshot_ts, icao, pos_time FROM steps WHERE speed > 0.5
         UNION SELECT snapshot_ts, icao, next_time FROM steps WHERE speed > 0.5),
times AS (SELECT DISTINCT least(icao_a, icao_b) AS lo, greatest(icao_a, icao_b) AS hi, pos_time AS t FROM enc),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY lo, hi ORDER BY t) AS run FROM (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY lo, hi ORDER BY t) <= 60 THEN 0 ELSE 1 END AS fresh FROM times)),
lasting AS (SELECT lo, hi, min(t) AS a, max(t) AS b FROM numbered GROUP BY lo, hi, run HAVING max(t) - min(t) >= 300)
SELECT snapshot_ts, pos_time, icao_a, icao_b, distance_km, alt_diff_ft, event_date, list_filter([
  CASE WHEN EXISTS (SELECT 1 FROM shared s WHERE s.snapshot_ts = e.snapshot_ts AND s.icao IN (icao_a, icao_b))
       THEN 'shared_address' END,
  CASE WHEN EXISTS (SELECT 1 FROM jump j WHERE j.snapshot_ts = e.snapshot_ts AND j.pos_time = e.pos_time
                    AND j.icao IN (icao_a, icao_b)) THEN 'jump' END,
  CASE WHEN (trim(icao_a) <> '' AND upper(trim(icao_a)) = upper(trim(icao_b)))
         OR (trim(reg_a) <> '' AND upper(trim(reg_a)) = upper(trim(reg_b)))
         OR (trim(callsign_a) <> '' AND upper(trim(callsign_a)) = upper(trim(callsign_b))) THEN 'same_aircraft' END,
  CASE WHEN EXISTS (SELECT 1 FROM lasting r WHERE r.lo = least(icao_a, icao_b) AND r.hi = greatest(icao_a, icao_b)
                    AND e.pos_time BETWEEN r.a AND r.b) THEN 'together' END], lambda x: x IS NOT NULL) AS reasons
FROM enc e"""

INTERPOLATED_APPROACHES_SQL = "WITH " + _detection(per_file=False) + f""",
enc AS ({_encounters_select(per_file=False)}),
track AS (SELECT * FROM (
    SELECT upper(icao) AS icao, pos_time, reg, lat, lon, alt,
           row_number() OVER (PARTITION BY upper(icao), pos_time ORDER BY snapshot_ts, report_idx, point_idx) AS rn
    FROM trail_points WHERE icao IS NOT NULL AND pos_time IS NOT NULL)
  WHERE rn = 1 AND reg IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND alt > 500),
leg AS (SELECT icao, pos_time AS t, lat, lon, alt::DOUBLE AS alt, lead(pos_time) OVER w - pos_time AS n,
               lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, (lead(alt) OVER w)::DOUBLE AS alt2
        FROM track WINDOW w AS (PARTITION BY icao ORDER BY pos_time)),
pos AS (
  SELECT icao, t, lat, lon, alt FROM leg
  UNION ALL
  SELECT icao, t + k, lat + (lat2 - lat) * k / n, lon + (lon2 - lon) * k / n, alt + (alt2 - alt) * k / n
  FROM (SELECT *, unnest(range(1, n)) AS k FROM leg
        WHERE n <= 60 AND abs(lon2 - lon) <= 180 AND {_haversine('lat', 'lon', 'lat2', 'lon2')} / n <= 0.5)),
p AS (
  SELECT a.t AS pos_time, a.icao AS icao_a, b.icao AS icao_b, a.lat AS lat_a, a.lon AS lon_a, a.alt AS alt_a,
         abs(a.alt - b.alt) AS gap, {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM pos a JOIN pos b ON a.t = b.t AND a.lat < b.lat AND a.icao <> b.icao
   AND abs(a.lat - b.lat) <= 0.01::DOUBLE AND abs(a.lon - b.lon) <= 0.01::DOUBLE AND abs(a.alt - b.alt) < 1000),
s AS (SELECT least(icao_a, icao_b) AS lo, greatest(icao_a, icao_b) AS hi, * FROM p
      WHERE km < 1 AND NOT EXISTS (SELECT 1 FROM usable_airports ap WHERE {_near()})),
known AS (SELECT DISTINCT least(upper(icao_a), upper(icao_b)) AS lo, greatest(upper(icao_a), upper(icao_b)) AS hi, pos_time
          FROM enc)
SELECT lo AS icao_low, hi AS icao_high, count(*) AS seconds, min(s.pos_time) AS first_time, max(s.pos_time) AS last_time,
       arg_min(s.pos_time, (round(km, 6), s.pos_time)) AS closest_time, arg_min(km, (round(km, 6), s.pos_time)) AS closest_km,
       arg_min(gap, (round(km, 6), s.pos_time)) AS alt_diff_ft, count(known.pos_time) AS reported_seconds
FROM s LEFT JOIN known USING (lo, hi, pos_time) GROUP BY lo, hi"""

PREDICTED_CONFLICTS_SQL = "WITH " + _detection() + f""",
enc AS (WITH {_detection(per_file=False)} {_encounters_select(per_file=False)}),
states AS (
  SELECT * FROM (
    SELECT *, upper(icao) AS address,
           row_number() OVER (PARTITION BY snapshot_ts, upper(icao) ORDER BY pos_time DESC, report_idx, point_idx) AS rn
    FROM clean_positions WHERE pos_time <= snapshot_ts)
  WHERE rn = 1 AND snapshot_ts - pos_time <= 60 AND isfinite(track) AND isfinite(speed)),
seconds AS (SELECT *, snapshot_ts + unnest(range(1, 121)) AS t FROM states),
moved AS (
  SELECT snapshot_ts, t, address, alt, lat + speed * cos(radians(track)) * (t - pos_time) / 216000 AS lat,
         lon + speed * sin(radians(track)) * (t - pos_time) / (216000 * cos(radians(lat))) AS lon FROM seconds),
ahead AS (
  SELECT a.snapshot_ts, a.t, least(a.address, b.address) AS icao_low, greatest(a.address, b.address) AS icao_high,
         a.lat AS lat_a, a.lon AS lon_a, a.alt AS alt_a, {_haversine('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM moved a JOIN moved b ON a.snapshot_ts = b.snapshot_ts AND a.t = b.t
   AND abs(a.lat - b.lat) <= 0.01::DOUBLE AND abs(a.lon - b.lon) <= 0.01::DOUBLE
   AND abs(a.alt - b.alt) < 1000 AND a.lat < b.lat AND a.address <> b.address)
SELECT snapshot_ts, icao_low, icao_high, count(*) AS seconds, min(t) AS first_time,
       arg_min(t, (round(km, 6), t)) AS closest_time, arg_min(km, (round(km, 6), t)) AS closest_km,
       EXISTS (SELECT 1 FROM enc e WHERE least(upper(e.icao_a), upper(e.icao_b)) = icao_low
               AND greatest(upper(e.icao_a), upper(e.icao_b)) = icao_high
               AND e.pos_time BETWEEN snapshot_ts + 1 AND snapshot_ts + 120) AS happened
FROM ahead p WHERE km < 1.0::DOUBLE AND NOT EXISTS (SELECT 1 FROM usable_airports ap WHERE {_near()})
GROUP BY snapshot_ts, icao_low, icao_high"""

INCIDENT_REPORT_SQL = f"""
WITH triage AS ({ENCOUNTER_TRIAGE_SQL}), enc AS ({ENCOUNTERS_SQL}),
genuine AS (
  SELECT least(upper(icao_a), upper(icao_b)) AS lo, greatest(upper(icao_a), upper(icao_b)) AS hi, upper(icao_a) = lo AS a_low,
         coalesce(nullif(callsign_a, ''), reg_a) AS name_a, coalesce(nullif(callsign_b, ''), reg_b) AS name_b,
         pos_time AS t, (round(distance_km, 6), pos_time, snapshot_ts, lat_a, lon_a) AS nearness,
         CASE WHEN distance_km < 0.25 AND alt_diff_ft < 250 THEN 1 WHEN distance_km < 0.5 AND alt_diff_ft < 500 THEN 2 ELSE 3 END AS grade,
         distance_km, alt_diff_ft, lat_a, lon_a
  FROM enc SEMI JOIN (SELECT * FROM triage WHERE len(reasons) = 0) USING (snapshot_ts, pos_time, icao_a, icao_b)),
numbered AS (SELECT *, sum(fresh) OVER (PARTITION BY lo, hi ORDER BY t) AS run FROM (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY lo, hi ORDER BY t) <= 60 THEN 0 ELSE 1 END AS fresh FROM genuine)),
incident AS (
  SELECT lo, hi, min(t) AS start_time, max(t) AS end_time, count(DISTINCT t) AS seconds, min(grade) AS grade,
         arg_min({{'low': CASE WHEN a_low THEN name_a ELSE name_b END, 'high': CASE WHEN a_low THEN name_b ELSE name_a END,
                   't': t, 'km': distance_km, 'gap': alt_diff_ft, 'lat': lat_a, 'lon': lon_a}}, nearness) AS c
  FROM numbered GROUP BY lo, hi, run)
SELECT row_number() OVER (ORDER BY grade, round(c.km, 6), start_time, lo, hi) AS rank, lo AS icao_low, hi AS icao_high,
       c.low AS label_low, c.high AS label_high, start_time, end_time, seconds,
       ['high', 'medium', 'low'][grade] AS severity, c.t AS closest_time, c.km AS closest_km, c.gap AS alt_diff_ft,
       c.lat AS lat, c.lon AS lon,
       (SELECT arg_min(ident, (round({_haversine('c.lat', 'c.lon', 'ap.lat', 'ap.lon')}, 6), airport_id))
        FROM airports ap WHERE isfinite(ap.lat) AND isfinite(ap.lon)) AS nearest_ident
FROM incident"""

def _field_at(t: str) -> str:
    """The nearest airport around a flight's position at time ``t``."""
    km = _haversine("p.lat_a", "p.lon_a", "ap.airport_lat", "ap.airport_lon")
    return (
        f"(SELECT arg_min(ap.ident, ({km}, ap.airport_id)) FROM usable_airports ap, place p "
        f"WHERE p.icao = f.icao AND p.t = f.{t} AND {_near()})"
    )


FLIGHTS_SQL = "WITH " + _detection() + f""",
enc AS (WITH {_detection(per_file=False)} {_encounters_select(per_file=False)}),
close AS (SELECT DISTINCT upper(unnest([icao_a, icao_b])) AS icao, pos_time AS t FROM enc),
shared AS (SELECT snapshot_ts, icao FROM reports WHERE icao IS NOT NULL
           GROUP BY source_file, snapshot_ts, icao HAVING count(*) >= 2),
place AS (
  SELECT upper(icao) AS icao, pos_time AS t, lat AS lat_a, lon AS lon_a, alt AS alt_a
  FROM clean_positions c WHERE NOT EXISTS (SELECT 1 FROM shared s WHERE s.snapshot_ts = c.snapshot_ts AND s.icao = c.icao)
  QUALIFY row_number() OVER (PARTITION BY upper(icao), pos_time ORDER BY snapshot_ts, report_idx, point_idx) = 1),
step AS (
  SELECT *, coalesce(t - lag(t) OVER w <= 600, FALSE) AS same,
         {_haversine('lag(lat_a) OVER w', 'lag(lon_a) OVER w', 'lat_a', 'lon_a')} AS km
  FROM place WINDOW w AS (PARTITION BY icao ORDER BY t)),
numbered AS (SELECT *, count(*) FILTER (NOT same) OVER (PARTITION BY icao ORDER BY t) AS flight FROM step),
f AS (
  SELECT icao, min(t) AS start_time, max(t) AS end_time, count(*) AS positions,
         coalesce(sum(km) FILTER (same), 0) AS distance_km, max(alt_a) AS max_alt
  FROM numbered GROUP BY icao, flight)
SELECT *, {_field_at('start_time')} AS departed, {_field_at('end_time')} AS arrived,
       (SELECT count(*) FROM close c WHERE c.icao = f.icao AND c.t BETWEEN f.start_time AND f.end_time) AS encounter_seconds
FROM f"""

NEAREST_AIRPORTS_SQL = f"""
WITH points AS (SELECT DISTINCT Icao AS icao_a, _Icao AS icao_b, PosTime AS pos_time, Lat AS lat_a, "Long" AS lon_a
                FROM encounter_archive WHERE isfinite(Lat) AND isfinite("Long")),
places AS (SELECT lat, lon, min(airport_id) AS airport_id, arg_min(ident, airport_id) AS ident
           FROM airports WHERE isfinite(lat) AND isfinite(lon) GROUP BY lat, lon),
measured AS (SELECT *, {_haversine('lat_a', 'lon_a', 'lat', 'lon')} AS distance_km FROM points, places)
SELECT icao_a, icao_b, pos_time, lat_a, lon_a,
       row_number() OVER (PARTITION BY icao_a, icao_b, pos_time, lat_a, lon_a ORDER BY round(distance_km, 6), airport_id) AS rank,
       airport_id, ident, distance_km
FROM measured QUALIFY rank <= 3"""

CONTACT_TRIANGLES_SQL = "WITH " + _detection() + f""",
every AS (SELECT Icao AS a, _Icao AS b, PosTime AS t, Distance AS km FROM encounter_archive
         UNION ALL SELECT icao_a, icao_b, pos_time, distance_km FROM ({_encounters_select()})),
met AS (SELECT least(upper(a), upper(b)) AS lo, greatest(upper(a), upper(b)) AS hi, t, km FROM every WHERE upper(a) <> upper(b)),
pair AS (SELECT lo, hi, min(t) AS first_time, min(km) AS km, list(DISTINCT t) AS times FROM met GROUP BY lo, hi)
SELECT x.lo AS icao_1, x.hi AS icao_2, y.hi AS icao_3,
       greatest(x.first_time, y.first_time, z.first_time) AS complete_time,
       len(list_intersect(list_intersect(x.times, y.times), z.times)) AS common_seconds,
       least(x.km, y.km, z.km) AS min_distance_km
FROM pair x JOIN pair y ON x.lo = y.lo AND x.hi < y.hi JOIN pair z ON z.lo = x.hi AND z.hi = y.hi"""

ADAPTIVE_DENSITY_MAP_SQL = "WITH " + ",".join([_reports_cte(), _points_cte()]) + """,
track AS (SELECT * FROM (
    SELECT upper(icao) AS icao, reg, lat, lon, alt,
           row_number() OVER (PARTITION BY upper(icao), pos_time ORDER BY snapshot_ts, report_idx, point_idx) AS rn
    FROM trail_points WHERE icao IS NOT NULL AND pos_time IS NOT NULL)
  WHERE rn = 1 AND reg IS NOT NULL AND isfinite(lat) AND isfinite(lon) AND alt > 500),
sizes AS (SELECT CAST(k AS INTEGER) AS level, 16.0::DOUBLE / pow(2, k) AS size_deg FROM range(0, 11) r(k)),
cells AS (
  SELECT level, size_deg, CAST(floor(lat / size_deg) AS INTEGER) AS cell_lat, CAST(floor(lon / size_deg) AS INTEGER) AS cell_lon,
         count(*) AS positions, count(DISTINCT icao) AS aircraft
  FROM track, sizes GROUP BY ALL)
SELECT level, cell_lat, cell_lon, size_deg, cell_lat * size_deg AS south, cell_lon * size_deg AS west, positions, aircraft
FROM cells c
WHERE (positions <= 1000 OR level = 10)
  AND (level = 0 OR EXISTS (SELECT 1 FROM cells p WHERE p.level = c.level - 1 AND p.positions > 1000
       AND p.cell_lat = floor(c.cell_lat / 2.0) AND p.cell_lon = floor(c.cell_lon / 2.0)))"""

# Job name -> reference SQL.
REFERENCE_SQL = {
    "report_validation": REPORT_VALIDATION_SQL,
    "trail_points": TRAIL_POINTS_SQL,
    "point_dedup": POINT_DEDUP_SQL,
    "clean_positions": CLEAN_POSITIONS_SQL,
    "candidate_pairs": CANDIDATE_PAIRS_SQL,
    "close_pairs": CLOSE_PAIRS_SQL,
    "airport_matches": AIRPORT_MATCHES_SQL,
    "encounters": ENCOUNTERS_SQL,
    "encounters_global_scope": ENCOUNTERS_GLOBAL_SCOPE_SQL,
    "encounters_keep_zero": ENCOUNTERS_KEEP_ZERO_SQL,
    "airport_excluded_encounters": AIRPORT_EXCLUDED_ENCOUNTERS_SQL,
    "airport_exclusion_counts": AIRPORT_EXCLUSION_COUNTS_SQL,
    "minute_traffic": MINUTE_TRAFFIC_SQL,
    "aircraft_tracks": AIRCRAFT_TRACKS_SQL,
    "pair_full_track": PAIR_FULL_TRACK_SQL,
    "encounter_rate_by_cell": ENCOUNTER_RATE_BY_CELL_SQL,
    "airspace_density": AIRSPACE_DENSITY_SQL,
    "adaptive_density_map": ADAPTIVE_DENSITY_MAP_SQL,
    "contact_triangles": CONTACT_TRIANGLES_SQL,
    "flights": FLIGHTS_SQL,
    "incident_report": INCIDENT_REPORT_SQL,
    "nearest_airports": NEAREST_AIRPORTS_SQL,
    "predicted_conflicts": PREDICTED_CONFLICTS_SQL,
    "file_minutes": FILE_MINUTES_SQL,
    "trail_quality": TRAIL_QUALITY_SQL,
    "redelivery_check": REDELIVERY_CHECK_SQL,
    "duplicate_addresses": DUPLICATE_ADDRESSES_SQL,
    "aircraft_identity_changes": AIRCRAFT_IDENTITY_CHANGES_SQL,
    "report_lookup": REPORT_LOOKUP_SQL,
    "area_pairs_day": AREA_PAIRS_DAY_SQL,
    "area_pairs_all": AREA_PAIRS_ALL_SQL,
    "archive_by_area": AREA_PAIRS_ALL_SQL,
    "nearest_pairs": NEAREST_PAIRS_SQL,
    "high_altitude_pairs": HIGH_ALTITUDE_PAIRS_SQL,
    "result_count": RESULT_COUNT_SQL,
    "report_rows": REPORT_ROWS_SQL,
    "pair_history": PAIR_HISTORY_SQL,
    "pair_history_unordered": PAIR_HISTORY_UNORDERED_SQL,
    "aircraft_lookup": AIRCRAFT_LOOKUP_SQL,
    "map_markers": MAP_MARKERS_SQL,
    "pair_summary": PAIR_SUMMARY_SQL,
    "pair_summary_unordered": PAIR_SUMMARY_UNORDERED_SQL,
    "encounter_episodes": ENCOUNTER_EPISODES_SQL,
    "encounter_closure_rates": ENCOUNTER_CLOSURE_RATES_SQL,
    "daily_encounter_stats": DAILY_ENCOUNTER_STATS_SQL,
    "encounter_density_grid": ENCOUNTER_DENSITY_GRID_SQL,
    "busiest_aircraft": BUSIEST_AIRCRAFT_SQL,
    "repeat_pairs": REPEAT_PAIRS_SQL,
    "new_pairs_by_day": NEW_PAIRS_BY_DAY_SQL,
    "altitude_band_stats": ALTITUDE_BAND_STATS_SQL,
    "archive_validation": ARCHIVE_VALIDATION_SQL,
    "track_difference_histogram": TRACK_DIFFERENCE_HISTOGRAM_SQL,
    "route_encounters": ROUTE_ENCOUNTERS_SQL,
    "type_pair_encounters": TYPE_PAIR_ENCOUNTERS_SQL,
    "aircraft_encounter_profile": AIRCRAFT_ENCOUNTER_PROFILE_SQL,
    "daily_pair_summary": DAILY_PAIR_SUMMARY_SQL,
    "hourly_encounter_profile": HOURLY_ENCOUNTER_PROFILE_SQL,
    "archive_dedup": ARCHIVE_DEDUP_SQL,
    "encounter_severity": ENCOUNTER_SEVERITY_SQL,
    "archive_rebuild": ARCHIVE_REBUILD_SQL,
    "encounter_hotspots": ENCOUNTER_HOTSPOTS_SQL,
    "encounter_triage": ENCOUNTER_TRIAGE_SQL,
    "interpolated_approaches": INTERPOLATED_APPROACHES_SQL,
}
