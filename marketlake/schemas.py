"""Declared schemas of the feeds and warehouse tables.

Every reader uses a declared schema: inference would turn ``cik`` and ``sic`` into
numbers and lose their leading zeros, and would cost an extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

TICKER_SENTIMENT = T.ArrayType(
    T.StructType(
        [
            T.StructField("ticker", T.StringType()),
            T.StructField("relevance_score", T.StringType()),
            T.StructField("ticker_sentiment_score", T.StringType()),
            T.StructField("ticker_sentiment_label", T.StringType()),
        ]
    )
)

TOPICS = T.ArrayType(
    T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("relevance_score", T.StringType()),
        ]
    )
)

# Fields of one listing record, in feed order.
LISTING_FIELDS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("cik", T.StringType()),
        T.StructField("cusip", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("isDelisted", T.BooleanType()),
        T.StructField("category", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("sic", T.StringType()),
        T.StructField("sicSector", T.StringType()),
        T.StructField("sicIndustry", T.StringType()),
        T.StructField("famaIndustry", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)
LISTING_DATA_COLUMNS = [f.name for f in LISTING_FIELDS.fields]

LISTING_FEED = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
    + LISTING_FIELDS.fields
)

MARKET_FIELDS = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("market_type", T.StringType()),
        T.StructField("primary_exchanges", T.StringType()),
        T.StructField("local_open", T.StringType()),
        T.StructField("local_close", T.StringType()),
        T.StructField("current_status", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

MARKET_FEED = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
    + MARKET_FIELDS.fields
)

BAR_FIELDS = T.StructType(
    [
        T.StructField("T", T.StringType()),
        T.StructField("v", T.DoubleType()),
        T.StructField("vw", T.DoubleType()),
        T.StructField("o", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
        T.StructField("h", T.DoubleType()),
        T.StructField("l", T.DoubleType()),
        T.StructField("t_time", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)
BAR_VALUE_COLUMNS = ["v", "vw", "o", "c", "h", "l", "n"]

BAR_FEED = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("seq", T.LongType()),
    ]
    + BAR_FIELDS.fields
)

ARTICLE_FIELDS = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("time_published", T.StringType()),
        T.StructField("authors", T.ArrayType(T.StringType())),
        T.StructField("summary", T.StringType()),
        T.StructField("banner_image", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("category_within_source", T.StringType()),
        T.StructField("source_domain", T.StringType()),
        T.StructField("topics", TOPICS),
        T.StructField("overall_sentiment_score", T.DoubleType()),
        T.StructField("overall_sentiment_label", T.StringType()),
        T.StructField("ticker_sentiment", TICKER_SENTIMENT),
    ]
)
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS.fields]

NEWS_FEED = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
    + ARTICLE_FIELDS.fields
)

FEED_PAYLOADS = T.StructType(
    [
        T.StructField("load_date", T.DateType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# Warehouse price table: the bar feed's columns plus the first-seen time.
OHLC = T.StructType(BAR_FIELDS.fields + [T.StructField("inserted_at", T.TimestampNTZType())])
# The price table as merges return it: its key (T, t_time) first.
PRICE_COLUMNS = ["T", "t_time", "v", "vw", "o", "c", "h", "l", "n", "inserted_at"]

# Warehouse news table: the article columns plus the first-seen time.
NEWS = T.StructType(ARTICLE_FIELDS.fields + [T.StructField("inserted_at", T.TimestampNTZType())])

FEED_SCHEMAS = {
    "listing_feed": LISTING_FEED,
    "market_feed": MARKET_FEED,
    "bar_feed": BAR_FEED,
    "news_feed": NEWS_FEED,
    "feed_payloads": FEED_PAYLOADS,
}

# Declared text widths of the warehouse tables, in characters. Values longer than
# these would be rejected by the load, so the quality check counts them.
MAX_LENGTHS = [
    ("news", "title", 1000),
    ("news", "url", 1000),
    ("news", "time_published", 1000),
    ("news", "summary", 1000),
    ("news", "banner_image", 1000),
    ("news", "source", 1000),
    ("news", "category_within_source", 1000),
    ("news", "source_domain", 1000),
    ("news", "overall_sentiment_label", 1000),
    ("ohlc", "T", 20),
    ("company", "company_name", 200),
    ("company", "ticker", 200),
    ("company", "cik", 200),
    ("company", "cusip", 200),
    ("company", "category", 200),
    ("company", "sic_code", 200),
    ("company", "location", 100),
    ("company", "currency", 10),
    ("exchange", "exchange_name", 50),
    ("industry", "industry_name", 100),
]

# Columns the warehouse declares NOT NULL, and key columns declared UNIQUE.
NOT_NULL_COLUMNS = [
    ("company", "company_id"),
    ("company", "company_name"),
    ("exchange", "exchange_id"),
    ("exchange", "exchange_name"),
    ("fama_classification", "fama_id"),
    ("sic_classification", "sic_code"),
    ("industry", "industry_id"),
    ("industry", "industry_name"),
    ("region", "region_id"),
    ("region", "region_name"),
]
UNIQUE_COLUMNS = [
    ("company", "company_id"),
    ("exchange", "exchange_id"),
    ("fama_classification", "fama_id"),
    ("sic_classification", "sic_code"),
    ("industry", "industry_id"),
    ("region", "region_id"),
    ("company", "ticker"),
]
