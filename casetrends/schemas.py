"""Declared schemas of every dataset the jobs read or write."""

from pyspark.sql import types as T

L, S, D, TS, I, DB = (T.LongType(), T.StringType(), T.DateType(), T.TimestampType(),
                      T.IntegerType(), T.DoubleType())


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Landed county records, one row per record as it arrived.
COUNTY_REPORTS = struct(
    ("uid", L), ("country_code", L), ("fips", L), ("county", S), ("state", S),
    ("combined_name", S), ("population", L), ("date", S), ("confirmed", L), ("deaths", L),
    ("confirmed_daily", L), ("deaths_daily", L), ("ingested_at", TS))

# Delivered feed messages: one page of one report date per message.
FEED_MESSAGES = struct(("msg_id", L), ("published_at", TS), ("req_date", D),
                       ("page_no", I), ("data", S))

# The publisher's request log.
FETCH_ATTEMPTS = struct(("attempt_id", L), ("req_date", D), ("page_no", I),
                        ("attempted_at", TS), ("http_status", I), ("n_records", I),
                        ("msg_id", L))

# Daily state files as dropped, with their whole text.
STATE_CSV_DROPS = struct(("file_id", L), ("dropped_at", TS), ("content", S))

# State area lookup.
STATE_GEO = struct(("state", S), ("area", L))

# One current row per county and report date.
COUNTY_CURRENT = struct(
    ("uid", L), ("report_date", D), ("country_code", L), ("fips", L), ("county", S),
    ("state", S), ("combined_name", S), ("population", L), ("confirmed", L), ("deaths", L),
    ("confirmed_daily", L), ("deaths_daily", L), ("ingested_at", TS))

# State history: one row per report date and state.
STATE_HISTORY = struct(("date", D), ("state", S), ("population", L), ("confirmed", L),
                       ("deaths", L), ("confirmed_daily", L), ("deaths_daily", L))

# Trailing-window snapshot: one row per snapshot date and state.
STATE_SNAPSHOT = struct(("state", S), ("confirmed_daily", L), ("deaths_daily", L),
                        ("date", D), ("population", L), ("area", L),
                        ("active_idx", DB), ("density_idx", DB))

MEASURES = ["confirmed", "deaths", "confirmed_daily", "deaths_daily"]
HISTORY_SUMS = ["population"] + MEASURES

# Integer fields of a feed record, in the order bad fields are reported.
RECORD_INT_FIELDS = ["uid", "country_code", "fips", "population", "confirmed", "deaths",
                     "confirmed_daily", "deaths_daily"]
RECORD_TEXT_FIELDS = ["county", "state", "combined_name"]

# A feed record after typing; report_date comes from the record's own date.
TYPED_RECORD = struct(
    ("uid", L), ("country_code", L), ("fips", L), ("county", S), ("state", S),
    ("combined_name", S), ("population", L), ("report_date", D), ("confirmed", L),
    ("deaths", L), ("confirmed_daily", L), ("deaths_daily", L),
    ("bad_fields", T.ArrayType(S)))

# Result of checking one message payload.
DECODED_MESSAGE = T.StructType([
    T.StructField("status", S, True),
    T.StructField("record_count", L, True),
    T.StructField("records", T.ArrayType(TYPED_RECORD), True),
])

# How many records of a message carry a field with a JSON type.
FIELD_TYPES = T.ArrayType(struct(("field", S), ("json_type", S), ("records", L)))

# A stretch of steady growth in a state's weekly curve.
GROWTH_PHASE = struct(("state", S), ("phase", I), ("start_week", D), ("end_week", D), ("weeks", I), ("growth", DB))
