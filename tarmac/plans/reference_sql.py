"""Reference SQL (DuckDB dialect) stating what core queries return.

Each constant is a self-contained query over the input tables registered as
views under their own names (raw_bookings, raw_passengers, raw_flights,
raw_airports, landing_files, grant_log, table_reads, events). Tests run them in
DuckDB and compare with the Spark jobs, so the two implementations check each
other; the SQL is written for clarity, not speed.
"""

from __future__ import annotations


def _tidy(c: str) -> str:
    """Trim U+0020 spaces, lower-case, upper-case the first letter of each word."""
    return (
        f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"string_split(lower(trim({c}, ' ')), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END"
    )


def _double(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?$') THEN CAST({t} AS DOUBLE) END"


def _date(c: str) -> str:
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T.+)?$') "
        f"THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE) END"
    )


BOOKINGS_CLEAN_VIEW_SQL = f"""
SELECT booking_id, passenger_id, flight_id, amount, booking_date, status, last_updated, source_file,
       CASE WHEN coalesce(amount >= 0, false) THEN []::VARCHAR[] ELSE ['valid_price'] END AS failed_rules
FROM (SELECT booking_id, passenger_id, flight_id, {_double('amount')} AS amount,
             {_date('booking_date')} AS booking_date, status, last_updated, source_file
      FROM raw_bookings) AS t
WHERE booking_id IS NOT NULL
"""

PASSENGERS_CLEAN_VIEW_SQL = f"""
SELECT passenger_id, name, gender, nationality, loyalty_tier, last_updated, source_file,
       CASE WHEN coalesce(gender IN ('Male', 'Female', 'Other'), false) THEN []::VARCHAR[]
            ELSE ['valid_gender'] END AS failed_rules
FROM (SELECT passenger_id, {_tidy('name')} AS name, {_tidy('gender')} AS gender,
             {_tidy('nationality')} AS nationality, loyalty_tier, last_updated, source_file
      FROM raw_passengers) AS t
WHERE passenger_id IS NOT NULL AND name IS NOT NULL
"""

FLIGHTS_CLEAN_VIEW_SQL = f"""
SELECT flight_id, airline, origin, destination, flight_date, last_updated, source_file,
       CASE WHEN coalesce(origin != destination, false) THEN []::VARCHAR[] ELSE ['valid_route'] END AS failed_rules
FROM (SELECT flight_id, {_tidy('airline')} AS airline, {_tidy('origin')} AS origin,
             {_tidy('destination')} AS destination, {_date('flight_date')} AS flight_date,
             last_updated, source_file
      FROM raw_flights) AS t
WHERE flight_id IS NOT NULL AND flight_date IS NOT NULL
"""

AIRPORTS_CLEAN_VIEW_SQL = f"""
SELECT * FROM (SELECT airport_id, {_tidy('airport_name')} AS airport_name, {_tidy('city')} AS city,
                      {_tidy('country')} AS country, last_updated, source_file
               FROM raw_airports) AS t
WHERE airport_id IS NOT NULL AND airport_name IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL
"""


def _latest(clean_sql: str, key: str, others: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in others)
    columns = ", ".join([key, *others, "last_updated", "source_file"])
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key}
                               ORDER BY last_updated DESC, source_file DESC NULLS LAST, {order}) AS rn
  FROM ({clean_sql}) AS c) AS r
WHERE rn = 1
"""


SILVER_PASSENGERS_SQL = _latest(PASSENGERS_CLEAN_VIEW_SQL, "passenger_id",
                                ["name", "gender", "nationality", "loyalty_tier"])
SILVER_FLIGHTS_SQL = _latest(FLIGHTS_CLEAN_VIEW_SQL, "flight_id", ["airline", "origin", "destination", "flight_date"])
SILVER_AIRPORTS_SQL = _latest(AIRPORTS_CLEAN_VIEW_SQL, "airport_id", ["airport_name", "city", "country"])

_TRACKED = ["passenger_id", "flight_id", "amount", "booking_date", "status"]


def _history(clean_sql: str, key: str, tracked: list[str]) -> str:
    return f"""
WITH c AS ({clean_sql}),
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {key}, last_updated
                                 ORDER BY source_file DESC NULLS LAST,
                                          {", ".join(f"{t} DESC NULLS LAST" for t in tracked)}) AS rn
    FROM c) AS x
  WHERE rn = 1),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1
                  AND {" AND ".join(f"(lag({t}) OVER w IS NOT DISTINCT FROM {t})" for t in tracked)}
             THEN 0 ELSE 1 END AS is_new
  FROM d WINDOW w AS (PARTITION BY {key} ORDER BY last_updated)),
g AS (
  SELECT *, sum(is_new) OVER (PARTITION BY {key} ORDER BY last_updated
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
  FROM f),
v AS (
  SELECT {key}, ver, min(last_updated) AS start_at,
         {", ".join(f"first({t} ORDER BY last_updated) AS {t}" for t in tracked)},
         max(last_updated) AS last_updated, last(source_file ORDER BY last_updated) AS source_file
  FROM g GROUP BY {key}, ver)
SELECT {key}, {", ".join(tracked)}, last_updated, source_file, start_at AS __START_AT,
       lead(start_at) OVER (PARTITION BY {key} ORDER BY start_at) AS __END_AT
FROM v
"""


SILVER_BOOKINGS_SQL = _history(BOOKINGS_CLEAN_VIEW_SQL, "booking_id", _TRACKED)
PASSENGER_HISTORY_SQL = _history(PASSENGERS_CLEAN_VIEW_SQL, "passenger_id",
                                 ["name", "gender", "nationality", "loyalty_tier"])

FACT_BOOKINGS_SQL = f"""
SELECT booking_id, flight_id, passenger_id, booking_date, amount
FROM ({SILVER_BOOKINGS_SQL}) AS s WHERE __END_AT IS NULL
"""

DIM_FLIGHTS_SQL = f"SELECT flight_id, airline, origin, destination, flight_date FROM ({SILVER_FLIGHTS_SQL}) AS s"

_REVENUE = "sum(round(CAST(amount AS DECIMAL(38, 6)), 2))::DOUBLE"

REVENUE_BY_AIRLINE_SQL = f"""
SELECT d.airline, count(*) AS n_bookings, {_REVENUE.replace('amount', 'f.amount')} AS revenue
FROM ({FACT_BOOKINGS_SQL}) AS f LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
GROUP BY d.airline
"""

DAILY_REVENUE_SQL = f"""
SELECT booking_date, count(*) AS n_bookings, {_REVENUE} AS revenue
FROM ({FACT_BOOKINGS_SQL}) AS f GROUP BY booking_date
"""

REVENUE_BY_ROUTE_SQL = f"""
SELECT d.origin, d.destination, count(*) AS n_bookings, {_REVENUE.replace('amount', 'f.amount')} AS revenue
FROM ({FACT_BOOKINGS_SQL}) AS f LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
GROUP BY d.origin, d.destination
"""


def _metric(dataset: str, rule: str, action: str, table: str, predicate: str, cleaned: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, '{rule}' AS rule, '{action}' AS action, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT coalesce({predicate}, false)) AS n_failed,
       count(*) FILTER (WHERE ({predicate}) IS NULL) AS n_null
FROM (SELECT {cleaned} FROM {table}) AS t"""


_BOOKINGS_CLEANED = f"booking_id, {_double('amount')} AS amount"
_PASSENGERS_CLEANED = f"passenger_id, {_tidy('name')} AS name, {_tidy('gender')} AS gender"
_FLIGHTS_CLEANED = f"flight_id, {_date('flight_date')} AS flight_date, {_tidy('origin')} AS origin, " \
                   f"{_tidy('destination')} AS destination"
_AIRPORTS_CLEANED = f"airport_id, {_tidy('airport_name')} AS airport_name, {_tidy('city')} AS city, " \
                    f"{_tidy('country')} AS country"

QUALITY_RULE_METRICS_SQL = " UNION ALL ".join([
    _metric("bookings", "valid_booking_id", "drop", "raw_bookings", "booking_id IS NOT NULL", _BOOKINGS_CLEANED),
    _metric("bookings", "valid_price", "warn", "raw_bookings", "amount >= 0", _BOOKINGS_CLEANED),
    _metric("passengers", "valid_passenger_id", "drop", "raw_passengers", "passenger_id IS NOT NULL",
            _PASSENGERS_CLEANED),
    _metric("passengers", "valid_name", "drop", "raw_passengers", "name IS NOT NULL", _PASSENGERS_CLEANED),
    _metric("passengers", "valid_gender", "warn", "raw_passengers", "gender IN ('Male', 'Female', 'Other')",
            _PASSENGERS_CLEANED),
    _metric("flights", "valid_flight_id", "drop", "raw_flights", "flight_id IS NOT NULL", _FLIGHTS_CLEANED),
    _metric("flights", "valid_flight_date", "drop", "raw_flights", "flight_date IS NOT NULL", _FLIGHTS_CLEANED),
    _metric("flights", "valid_route", "warn", "raw_flights", "origin != destination", _FLIGHTS_CLEANED),
    _metric("airports", "valid_airport_id", "drop", "raw_airports", "airport_id IS NOT NULL", _AIRPORTS_CLEANED),
    _metric("airports", "valid_airport_name", "drop", "raw_airports", "airport_name IS NOT NULL",
            _AIRPORTS_CLEANED),
    _metric("airports", "valid_airport_city", "drop", "raw_airports", "city IS NOT NULL", _AIRPORTS_CLEANED),
    _metric("airports", "valid_airport_country", "drop", "raw_airports", "country IS NOT NULL", _AIRPORTS_CLEANED),
])

EVENTS_TYPE_HISTORY_SQL = """
WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, ts
                                 ORDER BY event_id DESC NULLS LAST, event_type DESC NULLS LAST,
                                          value DESC NULLS LAST, props DESC NULLS LAST) AS rn
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) AS x
  WHERE rn = 1),
f AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(event_type) OVER w IS NOT DISTINCT FROM event_type
                 THEN 0 ELSE 1 END AS is_new
  FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
g AS (SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS ver FROM f),
v AS (SELECT user_id, ver, min(ts) AS start_at, first(event_type ORDER BY ts) AS event_type
      FROM g GROUP BY user_id, ver)
SELECT user_id, event_type, start_at AS __START_AT,
       lead(start_at) OVER (PARTITION BY user_id ORDER BY start_at) AS __END_AT
FROM v
"""

EVENTS_LATEST_STATE_SQL = """
SELECT event_id, ts, user_id, event_type, value, props FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY ts DESC, event_id DESC NULLS LAST, event_type DESC NULLS LAST,
                                        value DESC NULLS LAST, props DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) AS x
WHERE rn = 1
"""

STALE_LANDING_FILES_SQL = """
SELECT file_path, dataset, landed_at, modified_at, newest_seen FROM (
  SELECT *, max(modified_at) OVER (PARTITION BY dataset ORDER BY landed_at, file_path
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
  FROM landing_files) AS x
WHERE modified_at < newest_seen
"""

EFFECTIVE_PRIVILEGES_SQL = """
WITH x AS (
  SELECT seq, action, securable_type, lower(securable) AS securable, principal,
         unnest(CASE WHEN privilege = 'ALL PRIVILEGES'
                     THEN ['USE CATALOG', 'USE SCHEMA', 'SELECT', 'MODIFY'] ELSE [privilege] END) AS privilege
  FROM grant_log),
l AS (
  SELECT *, row_number() OVER (PARTITION BY principal, securable, privilege ORDER BY seq DESC) AS rn FROM x)
SELECT principal, securable_type, securable, privilege, seq AS granted_seq
FROM l WHERE rn = 1 AND action = 'GRANT'
"""

ACCESS_AUDIT_SQL = """
WITH x AS (
  SELECT seq, issued_at, action, lower(securable) AS securable, principal,
         unnest(CASE WHEN privilege = 'ALL PRIVILEGES'
                     THEN ['USE CATALOG', 'USE SCHEMA', 'SELECT', 'MODIFY'] ELSE [privilege] END) AS privilege
  FROM grant_log),
r AS (
  SELECT *, lower(catalog_name) AS c, lower(catalog_name) || '.' || lower(schema_name) AS s,
         lower(catalog_name) || '.' || lower(schema_name) || '.' || lower(table_name) AS t
  FROM table_reads),
held AS (
  SELECT r.read_id, x.privilege, x.securable,
         arg_max(x.action, x.seq) AS last_action
  FROM r JOIN x ON x.principal = r.principal AND x.issued_at <= r.read_at
                AND x.securable IN (r.c, r.s, r.t)
  GROUP BY r.read_id, x.privilege, x.securable),
ok AS (
  SELECT h.read_id,
         bool_or(h.privilege = 'USE CATALOG' AND h.securable = r.c AND h.last_action = 'GRANT') AS uc,
         bool_or(h.privilege = 'USE SCHEMA' AND h.securable IN (r.c, r.s) AND h.last_action = 'GRANT') AS us,
         bool_or(h.privilege = 'SELECT' AND h.securable IN (r.c, r.s, r.t) AND h.last_action = 'GRANT') AS sel
  FROM held h JOIN r ON r.read_id = h.read_id GROUP BY h.read_id)
SELECT r.read_id, r.read_at, r.principal, r.catalog_name, r.schema_name, r.table_name,
       coalesce(ok.uc AND ok.us AND ok.sel, false) AS allowed
FROM r LEFT JOIN ok ON ok.read_id = r.read_id
"""

DIM_PASSENGERS_SQL = f"SELECT passenger_id, name, gender, nationality FROM ({SILVER_PASSENGERS_SQL}) AS s"
DIM_AIRPORTS_SQL = f"SELECT airport_id, airport_name, city, country FROM ({SILVER_AIRPORTS_SQL}) AS s"

REVENUE_BY_NATIONALITY_SQL = f"""
SELECT p.nationality, count(*) AS n_bookings, count(DISTINCT f.passenger_id) AS n_passengers,
       {_REVENUE.replace('amount', 'f.amount')} AS revenue
FROM ({FACT_BOOKINGS_SQL}) AS f LEFT JOIN ({DIM_PASSENGERS_SQL}) AS p ON f.passenger_id = p.passenger_id
GROUP BY p.nationality
"""

REVENUE_BY_AIRLINE_MONTH_SQL = f"""
SELECT d.airline, CAST(date_trunc('month', f.booking_date) AS DATE) AS month, count(*) AS n_bookings,
       {_REVENUE.replace('amount', 'f.amount')} AS revenue
FROM ({FACT_BOOKINGS_SQL}) AS f LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
GROUP BY 1, 2
"""

TOP_PASSENGERS_BY_REVENUE_SQL = f"""
WITH g AS (
  SELECT passenger_id, count(*) AS n_bookings, {_REVENUE} AS revenue
  FROM ({FACT_BOOKINGS_SQL}) AS f WHERE passenger_id IS NOT NULL GROUP BY passenger_id),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, passenger_id) AS rank FROM g WHERE revenue IS NOT NULL)
SELECT CAST(r.rank AS INTEGER) AS rank, r.passenger_id, p.name, r.n_bookings, r.revenue
FROM r LEFT JOIN ({DIM_PASSENGERS_SQL}) AS p ON p.passenger_id = r.passenger_id
WHERE r.rank <= 100
"""

ORPHAN_BOOKINGS_SQL = f"""
SELECT * FROM (
  SELECT f.booking_id, f.flight_id, f.passenger_id,
         NOT EXISTS (SELECT 1 FROM ({DIM_FLIGHTS_SQL}) d WHERE d.flight_id = f.flight_id) AS missing_flight,
         NOT EXISTS (SELECT 1 FROM ({DIM_PASSENGERS_SQL}) p WHERE p.passenger_id = f.passenger_id) AS missing_passenger
  FROM ({FACT_BOOKINGS_SQL}) AS f) AS x
WHERE missing_flight OR missing_passenger
"""

INVALID_ROUTE_FLIGHTS_SQL = f"""
SELECT *, CASE WHEN origin IS NULL OR destination IS NULL THEN 'missing_city' ELSE 'same_city' END AS reason
FROM ({DIM_FLIGHTS_SQL}) AS d WHERE NOT coalesce(origin != destination, false)
"""

NEGATIVE_AMOUNT_BOOKINGS_SQL = f"SELECT * FROM ({FACT_BOOKINGS_SQL}) AS f WHERE NOT coalesce(amount >= 0, false)"

FLIGHT_BOOKING_LOAD_SQL = f"""
WITH g AS (SELECT flight_id, count(*) AS n, {_REVENUE} AS revenue
           FROM ({FACT_BOOKINGS_SQL}) AS f WHERE flight_id IS NOT NULL GROUP BY flight_id)
SELECT coalesce(d.flight_id, g.flight_id) AS flight_id, d.flight_id IS NOT NULL AS in_dim,
       coalesce(g.n, 0) AS n_bookings, g.revenue
FROM ({DIM_FLIGHTS_SQL}) AS d FULL OUTER JOIN g ON d.flight_id = g.flight_id
"""

AIRLINE_ROUTE_NETWORK_SQL = f"""
WITH d AS ({DIM_FLIGHTS_SQL}),
c AS (SELECT airline, origin AS city FROM d UNION ALL SELECT airline, destination FROM d)
SELECT n.airline, n.n_flights, n.n_routes, coalesce(k.n_cities, 0) AS n_cities
FROM (SELECT airline, count(*) AS n_flights,
             count(DISTINCT CASE WHEN origin IS NOT NULL AND destination IS NOT NULL AND origin != destination
                                 THEN origin || chr(0) || destination END) AS n_routes
      FROM d GROUP BY airline) AS n
LEFT JOIN (SELECT airline, count(DISTINCT city) AS n_cities FROM c GROUP BY airline) AS k
  ON n.airline IS NOT DISTINCT FROM k.airline
"""

BOOKINGS_STAR_SQL = f"""
SELECT f.booking_id, f.booking_date, f.amount, f.flight_id, d.airline, d.origin, d.destination, d.flight_date,
       f.passenger_id, p.name, p.gender, p.nationality
FROM ({FACT_BOOKINGS_SQL}) AS f
LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
LEFT JOIN ({DIM_PASSENGERS_SQL}) AS p ON f.passenger_id = p.passenger_id
"""

BOOKING_HISTORY_AS_OF_SQL = f"""
SELECT booking_id, passenger_id, flight_id, amount, booking_date, status, __START_AT
FROM ({SILVER_BOOKINGS_SQL}) AS s
WHERE __START_AT <= TIMESTAMPTZ '2025-02-15 00:00:00+00'
  AND (__END_AT IS NULL OR TIMESTAMPTZ '2025-02-15 00:00:00+00' < __END_AT)
"""

BOOKING_CHANGE_SUMMARY_SQL = f"""
WITH h AS (SELECT *, lag(amount) OVER w AS prev_amount, row_number() OVER w AS pos
           FROM ({SILVER_BOOKINGS_SQL}) AS s WINDOW w AS (PARTITION BY booking_id ORDER BY __START_AT))
SELECT booking_id, count(*) AS n_versions, min(__START_AT) AS first_start,
       max(CASE WHEN __END_AT IS NULL THEN __START_AT END) AS current_start,
       first(amount ORDER BY __START_AT) AS first_amount, last(amount ORDER BY __START_AT) AS current_amount,
       count(*) FILTER (WHERE pos > 1 AND prev_amount IS DISTINCT FROM amount) AS amount_changes
FROM h GROUP BY booking_id
"""

BOOKING_STATUS_TRANSITIONS_SQL = f"""
SELECT from_status, to_status, count(*) AS n_transitions FROM (
  SELECT lag(status) OVER w AS from_status, status AS to_status, row_number() OVER w AS pos
  FROM ({SILVER_BOOKINGS_SQL}) AS s WINDOW w AS (PARTITION BY booking_id ORDER BY __START_AT)) AS t
WHERE pos > 1 GROUP BY 1, 2
"""

AIRPORT_CITY_COLLISIONS_SQL = f"""
SELECT city, count(*) AS n_airports, list_sort(list(airport_id)) AS airport_ids
FROM ({DIM_AIRPORTS_SQL}) AS a GROUP BY city HAVING count(*) >= 2
"""

EVENTS_DEDUP_CHANGES_SQL = """
SELECT event_id, ts, user_id, event_type, value, props, seq_day FROM (
  SELECT *, date_trunc('day', ts) AS seq_day,
         row_number() OVER (PARTITION BY user_id, date_trunc('day', ts)
                            ORDER BY event_id DESC NULLS LAST, event_type DESC NULLS LAST,
                                     value DESC NULLS LAST, props DESC NULLS LAST, ts DESC) AS rn
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) AS x
WHERE rn = 1
"""

EVENTS_HISTORY_DAY_TIES_SQL = EVENTS_TYPE_HISTORY_SQL.replace(
    "FROM events WHERE", "FROM (SELECT * EXCLUDE (ts), date_trunc('day', ts)::TIMESTAMP AS ts FROM events) AS e WHERE"
).replace("ORDER BY event_id DESC NULLS LAST,", "ORDER BY event_id DESC NULLS LAST,", 1)

FILE_INGEST_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{d}' AS dataset, source_file, min(last_updated) AS last_updated, count(*) AS n_rows,
       count(*) FILTER (WHERE {k} IS NULL) AS n_null_key, count(_rescued_data) AS n_rescued,
       count(*) - count(DISTINCT to_json(r)) AS n_duplicates
FROM (SELECT *, struct_pack(*COLUMNS(*)) AS r FROM raw_{d}) AS t GROUP BY source_file"""
    for d, k in (("bookings", "booking_id"), ("passengers", "passenger_id"), ("flights", "flight_id"),
                 ("airports", "airport_id"))
)

RESCUED_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{d}' AS dataset, source_file, count(_rescued_data) AS n_rescued, count(*) AS n_rows,
       min(_rescued_data) AS sample_line
FROM raw_{d} GROUP BY source_file HAVING count(_rescued_data) > 0"""
    for d in ("bookings", "passengers", "flights", "airports")
)

DENIED_READS_BY_PRINCIPAL_SQL = f"""
SELECT principal, lower(schema_name) AS schema_name, count(*) AS n_reads,
       count(*) FILTER (WHERE NOT allowed) AS n_denied, max(CASE WHEN NOT allowed THEN read_at END) AS last_denied_at
FROM ({ACCESS_AUDIT_SQL}) AS a GROUP BY 1, 2
"""


REVENUE_BY_AIRLINE_AS_OF_SQL = f"""
SELECT d.airline, count(*) AS n_bookings, {_REVENUE.replace('amount', 'f.amount')} AS revenue
FROM ({BOOKING_HISTORY_AS_OF_SQL}) AS f LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d ON f.flight_id = d.flight_id
GROUP BY d.airline
"""

HOT_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT * FROM (
  SELECT '{table}' AS table_name, '{column}' AS column_name,
         CAST(row_number() OVER (ORDER BY count(*) DESC, {column}) AS INTEGER) AS rank,
         {column} AS value, count(*) AS n_rows,
         count(*) / (SELECT count(*) FROM {table}) AS share
  FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}) AS x
WHERE rank <= 5"""
    for table, column in (("raw_bookings", "booking_id"), ("raw_bookings", "passenger_id"),
                          ("raw_bookings", "flight_id"), ("raw_passengers", "passenger_id"),
                          ("raw_flights", "flight_id"))
)

DUPLICATE_ROWS_REPORT_SQL = " UNION ALL ".join(
    f"""
SELECT '{d}' AS dataset, count(*) AS n_rows, count(DISTINCT to_json(r)) AS n_distinct,
       count(*) - count(DISTINCT to_json(r)) AS n_duplicate,
       (SELECT count(DISTINCT {k}) FROM (SELECT source_file, {k} FROM raw_{d} WHERE {k} IS NOT NULL
                                         GROUP BY ALL HAVING count(*) >= 2) AS k) AS n_keys_repeated_in_file
FROM (SELECT struct_pack(*COLUMNS(*)) AS r FROM raw_{d}) AS t"""
    for d, k in (("bookings", "booking_id"), ("passengers", "passenger_id"), ("flights", "flight_id"),
                 ("airports", "airport_id"))
)


def _quarantine(dataset: str, key: str, table: str, cleaned: str, rules: list[tuple[str, str, bool]]) -> str:
    failed = ", ".join(f"CASE WHEN NOT coalesce({p}, false) THEN '{n}' END" for n, p, _ in rules)
    dropped = " OR ".join(f"NOT coalesce({p}, false)" for _, p, drop in rules if drop)
    return f"""
SELECT '{dataset}' AS dataset, {key} AS record_key, source_file, last_updated, _rescued_data AS raw_line,
       list_filter([{failed}], lambda x: x IS NOT NULL) AS failed_rules
FROM (SELECT {cleaned}, source_file, last_updated, _rescued_data FROM {table}) AS t
WHERE {dropped}"""


QUALITY_QUARANTINE_SQL = " UNION ALL ".join([
    _quarantine("bookings", "booking_id", "raw_bookings", _BOOKINGS_CLEANED,
                [("valid_booking_id", "booking_id IS NOT NULL", True), ("valid_price", "amount >= 0", False)]),
    _quarantine("passengers", "passenger_id", "raw_passengers", _PASSENGERS_CLEANED,
                [("valid_passenger_id", "passenger_id IS NOT NULL", True), ("valid_name", "name IS NOT NULL", True),
                 ("valid_gender", "gender IN ('Male', 'Female', 'Other')", False)]),
    _quarantine("flights", "flight_id", "raw_flights", _FLIGHTS_CLEANED,
                [("valid_flight_id", "flight_id IS NOT NULL", True),
                 ("valid_flight_date", "flight_date IS NOT NULL", True),
                 ("valid_route", "origin != destination", False)]),
    _quarantine("airports", "airport_id", "raw_airports", _AIRPORTS_CLEANED,
                [("valid_airport_id", "airport_id IS NOT NULL", True),
                 ("valid_airport_name", "airport_name IS NOT NULL", True),
                 ("valid_airport_city", "city IS NOT NULL", True),
                 ("valid_airport_country", "country IS NOT NULL", True)]),
])

APPEND_ONLY_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT booking_id, last_updated, source_file FROM raw_bookings WHERE booking_id IS NOT NULL),
f AS (SELECT *, min((last_updated, source_file)) OVER (PARTITION BY booking_id) AS first_commit FROM c),
changing AS (SELECT DISTINCT source_file FROM f WHERE (last_updated, source_file) > first_commit)
SELECT * FROM raw_bookings WHERE source_file NOT IN (SELECT source_file FROM changing)
"""

FLIGHT_RESCHEDULES_SQL = f"""
WITH c AS ({FLIGHTS_CLEAN_VIEW_SQL}),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY flight_id, last_updated
                                                  ORDER BY source_file DESC NULLS LAST, airline DESC NULLS LAST,
                                                           origin DESC NULLS LAST, destination DESC NULLS LAST,
                                                           flight_date DESC NULLS LAST) AS rn FROM c) AS x
      WHERE rn = 1),
f AS (SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(flight_date) OVER w IS NOT DISTINCT FROM flight_date
                     THEN 0 ELSE 1 END AS is_new
      FROM d WINDOW w AS (PARTITION BY flight_id ORDER BY last_updated))
SELECT flight_id, sum(is_new) AS n_versions, first(flight_date ORDER BY last_updated) AS first_date,
       last(flight_date ORDER BY last_updated) AS current_date
FROM f GROUP BY flight_id HAVING sum(is_new) >= 2
"""

RESENT_FILES_SQL = """
WITH r AS (SELECT DISTINCT source_file, last_updated,
                  to_json(struct_pack(booking_id, passenger_id, flight_id, amount, booking_date, status,
                                      _rescued_data)) AS line
           FROM raw_bookings),
f AS (SELECT source_file, min(last_updated) AS last_updated, count(*) AS n_distinct_rows,
             list(line ORDER BY line) AS content FROM r GROUP BY source_file),
o AS (SELECT *, first(source_file) OVER (PARTITION BY content ORDER BY last_updated, source_file) AS original_file,
             row_number() OVER (PARTITION BY content ORDER BY last_updated, source_file) AS pos FROM f)
SELECT source_file, last_updated, original_file, n_distinct_rows FROM o WHERE pos > 1
"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH h AS (
  SELECT file_path, dataset, landed_at,
         regexp_replace(regexp_replace(split_part(regexp_replace(body, '^\ufeff', ''), chr(10), 1), chr(13) || '$', ''),
                        '"', '', 'g') AS header
  FROM landing_files),
n AS (SELECT file_path, dataset, landed_at, unnest(string_split(lower(header), ',')) AS column_name
      FROM h WHERE header != ''),
headed AS (SELECT dataset, count(*) AS n FROM h WHERE header != '' GROUP BY dataset)
SELECT n.dataset, column_name, arg_min(file_path, (landed_at, file_path)) AS first_file, min(landed_at) AS first_landed_at,
       count(*) AS n_files, headed.n - count(*) AS n_files_without
FROM n JOIN headed ON headed.dataset = n.dataset GROUP BY n.dataset, column_name, headed.n
"""

DAILY_FACT_SNAPSHOT_SQL = f"""
WITH h AS ({SILVER_BOOKINGS_SQL}),
b AS (SELECT date_trunc('day', min(__START_AT)) AS lo, date_trunc('day', max(__START_AT)) AS hi FROM h),
days AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS day FROM b)
SELECT CAST(days.day AS DATE) AS snapshot_date, count(h.booking_id) AS n_bookings,
       sum(round(CAST(h.amount AS DECIMAL(38, 6)), 2))::DOUBLE AS revenue
FROM days LEFT JOIN h ON h.__START_AT < days.day + INTERVAL 1 DAY
                     AND (h.__END_AT IS NULL OR days.day + INTERVAL 1 DAY <= h.__END_AT)
GROUP BY days.day
"""

BOOKING_CURVE_BY_AIRLINE_SQL = f"""
WITH j AS (SELECT airline, date_diff('day', booking_date, flight_date) AS days_before, amount
           FROM ({FACT_BOOKINGS_SQL}) AS f JOIN ({DIM_FLIGHTS_SQL}) AS d USING (flight_id)
           WHERE booking_date IS NOT NULL),
k AS (SELECT airline, days_before, count(*) AS n FROM j GROUP BY ALL)
SELECT k.airline, k.days_before::INTEGER AS days_before, any_value(k.n) AS n_bookings, count(*) AS cum_bookings,
       {_REVENUE} AS cum_revenue
FROM k JOIN j ON j.airline IS NOT DISTINCT FROM k.airline AND j.days_before >= k.days_before
GROUP BY k.airline, k.days_before
"""

REVENUE_BRIDGE_BY_AIRLINE_SQL = f"""
WITH h AS (SELECT booking_id, airline, __START_AT AS s, __END_AT AS e,
                  coalesce(round(CAST(amount AS DECIMAL(38, 6)), 2), 0) AS amount
           FROM ({SILVER_BOOKINGS_SQL}) AS b LEFT JOIN ({DIM_FLIGHTS_SQL}) AS d USING (flight_id)),
o AS (SELECT * FROM h WHERE s <= TIMESTAMPTZ '2025-02-15 00:00:00Z' AND coalesce(e > TIMESTAMPTZ '2025-02-15 00:00:00Z', true)),
c AS (SELECT * FROM h WHERE s <= TIMESTAMPTZ '2025-03-15 00:00:00Z' AND coalesce(e > TIMESTAMPTZ '2025-03-15 00:00:00Z', true)),
m AS (
  SELECT o.airline, o.amount AS opening, 0 AS new_bookings, 0 AS repriced, 0 AS moved_in,
         CASE WHEN c.airline IS DISTINCT FROM o.airline THEN -o.amount ELSE 0 END AS moved_out, 0 AS closing
  FROM o JOIN c USING (booking_id)
  UNION ALL
  SELECT c.airline, 0, CASE WHEN o.booking_id IS NULL THEN c.amount ELSE 0 END,
         CASE WHEN o.booking_id IS NOT NULL AND o.airline IS NOT DISTINCT FROM c.airline THEN c.amount - o.amount ELSE 0 END,
         CASE WHEN o.booking_id IS NOT NULL AND o.airline IS DISTINCT FROM c.airline THEN c.amount ELSE 0 END, 0, c.amount
  FROM c LEFT JOIN o USING (booking_id))
SELECT airline, sum(opening)::DOUBLE AS opening, sum(new_bookings)::DOUBLE AS new_bookings,
       sum(repriced)::DOUBLE AS repriced, sum(moved_in)::DOUBLE AS moved_in, sum(moved_out)::DOUBLE AS moved_out,
       sum(closing)::DOUBLE AS closing
FROM m GROUP BY airline
"""

REVENUE_BY_TIER_AT_BOOKING_SQL = f"""
WITH h AS ({SILVER_BOOKINGS_SQL}),
t AS (SELECT booking_id, min(__START_AT) AS seen FROM h GROUP BY booking_id)
SELECT p.loyalty_tier, count(*) AS n_bookings, {_REVENUE} AS revenue
FROM h JOIN t USING (booking_id)
LEFT JOIN ({PASSENGER_HISTORY_SQL}) AS p
  ON p.passenger_id = h.passenger_id AND p.__START_AT <= seen AND coalesce(seen < p.__END_AT, true)
WHERE h.__END_AT IS NULL GROUP BY p.loyalty_tier
"""

PRIVILEGE_USAGE_SQL = f"""
SELECT e.principal, e.securable_type, e.securable, g.issued_at AS granted_at,
       count(r.read_id) AS n_reads, max(r.read_at) AS last_read_at
FROM ({EFFECTIVE_PRIVILEGES_SQL}) AS e JOIN grant_log AS g ON g.seq = e.granted_seq
LEFT JOIN table_reads AS r ON r.principal = e.principal AND r.read_at >= g.issued_at
  AND e.securable = lower(CASE e.securable_type WHEN 'CATALOG' THEN r.catalog_name
                               WHEN 'SCHEMA' THEN r.catalog_name || '.' || r.schema_name
                               ELSE r.catalog_name || '.' || r.schema_name || '.' || r.table_name END)
WHERE e.privilege = 'SELECT' GROUP BY ALL
"""

BOOKING_LINE_FATES_SQL = f"""
WITH r AS (
  SELECT source_file, booking_id, last_updated, {_double('amount')} AS amount, passenger_id, flight_id,
         {_date('booking_date')} AS booking_date, status
  FROM raw_bookings),
k AS (
  SELECT *, booking_id IS NOT NULL AND row_number() OVER (
              PARTITION BY booking_id, last_updated
              ORDER BY source_file DESC NULLS LAST, {", ".join(f"{t} DESC NULLS LAST" for t in _TRACKED)}) = 1 AS kept
  FROM r),
c AS (
  SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"lag({t}) OVER w IS DISTINCT FROM {t}" for t in _TRACKED)} AS starts
  FROM k WHERE kept WINDOW w AS (PARTITION BY booking_id ORDER BY last_updated)),
f AS (
  SELECT source_file, amount, CASE WHEN NOT starts THEN 'unchanged'
           WHEN last_updated = max(last_updated) FILTER (starts) OVER (PARTITION BY booking_id) THEN 'current'
           ELSE 'superseded' END AS fate
  FROM c
  UNION ALL
  SELECT source_file, amount, CASE WHEN booking_id IS NULL THEN 'dropped' ELSE 'replaced' END FROM k WHERE NOT kept)
SELECT source_file, count(*), count(*) FILTER (fate = 'dropped'), count(*) FILTER (fate = 'replaced'),
       count(*) FILTER (fate = 'unchanged'), count(*) FILTER (fate = 'superseded'), count(*) FILTER (fate = 'current'),
       CAST(sum(CAST(round(amount, 2) AS DECIMAL(38, 2))) FILTER (fate = 'current') AS DOUBLE)
FROM f GROUP BY source_file
"""

REFERENCE_SQL = {
    "bookings_clean_view": BOOKINGS_CLEAN_VIEW_SQL,
    "passengers_clean_view": PASSENGERS_CLEAN_VIEW_SQL,
    "flights_clean_view": FLIGHTS_CLEAN_VIEW_SQL,
    "airports_clean_view": AIRPORTS_CLEAN_VIEW_SQL,
    "silver_bookings": SILVER_BOOKINGS_SQL,
    "silver_passengers": SILVER_PASSENGERS_SQL,
    "silver_flights": SILVER_FLIGHTS_SQL,
    "silver_airports": SILVER_AIRPORTS_SQL,
    "fact_bookings": FACT_BOOKINGS_SQL,
    "dim_flights": DIM_FLIGHTS_SQL,
    "revenue_by_airline": REVENUE_BY_AIRLINE_SQL,
    "daily_revenue": DAILY_REVENUE_SQL,
    "revenue_by_route": REVENUE_BY_ROUTE_SQL,
    "quality_rule_metrics": QUALITY_RULE_METRICS_SQL,
    "events_type_history": EVENTS_TYPE_HISTORY_SQL,
    "events_latest_state": EVENTS_LATEST_STATE_SQL,
    "stale_landing_files": STALE_LANDING_FILES_SQL,
    "effective_privileges": EFFECTIVE_PRIVILEGES_SQL,
    "access_audit": ACCESS_AUDIT_SQL,
    "dim_passengers": DIM_PASSENGERS_SQL,
    "dim_airports": DIM_AIRPORTS_SQL,
    "revenue_by_nationality": REVENUE_BY_NATIONALITY_SQL,
    "revenue_by_airline_month": REVENUE_BY_AIRLINE_MONTH_SQL,
    "top_passengers_by_revenue": TOP_PASSENGERS_BY_REVENUE_SQL,
    "orphan_bookings": ORPHAN_BOOKINGS_SQL,
    "invalid_route_flights": INVALID_ROUTE_FLIGHTS_SQL,
    "negative_amount_bookings": NEGATIVE_AMOUNT_BOOKINGS_SQL,
    "flight_booking_load": FLIGHT_BOOKING_LOAD_SQL,
    "airline_route_network": AIRLINE_ROUTE_NETWORK_SQL,
    "bookings_star": BOOKINGS_STAR_SQL,
    "booking_history_as_of": BOOKING_HISTORY_AS_OF_SQL,
    "booking_change_summary": BOOKING_CHANGE_SUMMARY_SQL,
    "booking_status_transitions": BOOKING_STATUS_TRANSITIONS_SQL,
    "airport_city_collisions": AIRPORT_CITY_COLLISIONS_SQL,
    "events_dedup_changes": EVENTS_DEDUP_CHANGES_SQL,
    "events_history_day_ties": EVENTS_HISTORY_DAY_TIES_SQL,
    "file_ingest_report": FILE_INGEST_REPORT_SQL,
    "rescued_rows_report": RESCUED_ROWS_REPORT_SQL,
    "denied_reads_by_principal": DENIED_READS_BY_PRINCIPAL_SQL,
    "revenue_by_airline_as_of": REVENUE_BY_AIRLINE_AS_OF_SQL,
    "hot_key_report": HOT_KEY_REPORT_SQL,
    "duplicate_rows_report": DUPLICATE_ROWS_REPORT_SQL,
    "quality_quarantine": QUALITY_QUARANTINE_SQL,
    "append_only_commits": APPEND_ONLY_COMMITS_SQL,
    "flight_reschedules": FLIGHT_RESCHEDULES_SQL,
    "resent_files": RESENT_FILES_SQL,
    "schema_drift_report": SCHEMA_DRIFT_REPORT_SQL,
    "daily_fact_snapshot": DAILY_FACT_SNAPSHOT_SQL,
    "passenger_history": PASSENGER_HISTORY_SQL,
    "booking_curve_by_airline": BOOKING_CURVE_BY_AIRLINE_SQL,
    "revenue_bridge_by_airline": REVENUE_BRIDGE_BY_AIRLINE_SQL,
    "revenue_by_tier_at_booking": REVENUE_BY_TIER_AT_BOOKING_SQL,
    "privilege_usage": PRIVILEGE_USAGE_SQL,
    "booking_line_fates": BOOKING_LINE_FATES_SQL,
}
