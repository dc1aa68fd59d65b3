"""Fixed schemas of the input and curated tables.

Reading with a declared schema avoids an inference pass over the data and
keeps types stable when a file is empty or a column is entirely NULL.
"""

from pyspark.sql import types as T

MEASURES = ("confirmed", "deaths", "recovered")

OBSERVATIONS = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("observation_date", T.StringType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.StringType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
    ]
)

TIMELINE_RESPONSES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("Country", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

CONTINENT_MAP = T.StructType(
    [
        T.StructField("country_region", T.StringType()),
        T.StructField("continent", T.StringType()),
    ]
)

REQUEST_COUNTRIES = T.StructType([T.StructField("Country", T.StringType())])

# Typed, cleaned observations as the ingest job writes them.
INGESTED_OBSERVATIONS = T.StructType(
    [
        T.StructField("sno", T.LongType()),
        T.StructField("observation_date", T.DateType()),
        T.StructField("province_state", T.StringType()),
        T.StructField("country_region", T.StringType()),
        T.StructField("last_update", T.TimestampType()),
        T.StructField("confirmed", T.DoubleType()),
        T.StructField("deaths", T.DoubleType()),
        T.StructField("recovered", T.DoubleType()),
    ]
)

# Body of a timeline reply: only the three series are read; other fields
# of the JSON object are ignored by the parser.
TIMELINE_BODY = T.StructType(
    [
        T.StructField(
            "timeline",
            T.StructType(
                [
                    T.StructField("cases", T.MapType(T.StringType(), T.LongType())),
                    T.StructField("deaths", T.MapType(T.StringType(), T.LongType())),
                    T.StructField("recovered", T.MapType(T.StringType(), T.LongType())),
                ]
            ),
        )
    ]
)

TABLE_SCHEMAS = {
    "observations": OBSERVATIONS,
    "timeline_responses": TIMELINE_RESPONSES,
    "continent_map": CONTINENT_MAP,
    "request_countries": REQUEST_COUNTRIES,
}
