"""Schemas of the feed, the clean table and the published marts."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

# Header of a delivered feed CSV, in column order, and the clean name of each field.
FEED_HEADER = (
    "Title",
    "Available Globally?",
    "Release Date",
    "Hours Viewed",
    "Number of Ratings",
    "Rating",
    "Genre",
    "Key Words",
    "Description",
)

# Header names that a delivered file may lack.
OPTIONAL_HEADER = ("Title", "Available Globally?", "Key Words", "Description")

# Raw feed field names as stored in the daily feed table, in header order.
FEED_FIELDS = (
    "title",
    "available_globally",
    "release_date",
    "hours_viewed",
    "number_of_ratings",
    "rating",
    "genre",
    "key_words",
    "description",
)

# Clean column name for each raw field (header text or stored field name).
CLEAN_NAMES = {
    "Title": "title",
    "Available Globally?": "availability",
    "Release Date": "release_date",
    "Hours Viewed": "hours_viewed",
    "Number of Ratings": "number_of_ratings",
    "Rating": "rating",
    "Genre": "genre",
    "Key Words": "keywords",
    "Description": "description",
    "available_globally": "availability",
    "key_words": "keywords",
}

CLEAN_COLUMNS = (
    "title",
    "availability",
    "release_date",
    "hours_viewed",
    "number_of_ratings",
    "rating",
    "genre",
    "keywords",
    "description",
    "rs",
    "month",
    "year",
)

CLEAN_TYPES = {
    "title": "string",
    "availability": "string",
    "release_date": "string",
    "hours_viewed": "bigint",
    "number_of_ratings": "bigint",
    "rating": "double",
    "genre": "string",
    "keywords": "string",
    "description": "string",
    "rs": "date",
    "month": "int",
    "year": "int",
}

REQUIRED_CLEAN_COLUMNS = ("rs", "number_of_ratings", "rating", "year", "month")

RANKED_COLUMNS = (
    "title",
    "availability",
    "release_date",
    "hours_viewed",
    "number_of_ratings",
    "rating",
    "year",
    "month",
    "yearandmonth",
    "rank",
)

GENRE_COLUMNS = (
    "genre_type",
    "title",
    "availability",
    "release_date",
    "hours_viewed",
    "number_of_ratings",
    "rating",
    "year",
    "month",
    "yearandmonth",
)



def feed_csv_schema() -> StructType:
    """All-text schema of a delivered feed CSV, bound to the header names."""
    return StructType([StructField(h, StringType(), True) for h in FEED_HEADER])
