"""Declared table layouts. Column order matters: warehouse loads bind by position."""

from __future__ import annotations

import re

from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampNTZType)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "int": IntegerType(), "bigint": LongType(), "double": DoubleType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}


def flat_schema(ddl: str) -> StructType:
    """A flat ``StructType`` from ``"name type, name type, ..."`` (usable before a session exists)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, typ = part.split()
        m = re.fullmatch(r"decimal\((\d+),(\d+)\)", typ)
        fields.append(StructField(name, DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE[typ]))
    return StructType(fields)


# Staging table of the listening log: lower-case column names in load order.
STAGING_EVENTS = flat_schema(
    "artist string, auth string, firstname string, gender string, iteminsession int, lastname string, "
    "length decimal(18,0), level string, location string, method string, page string, "
    "registration decimal(18,0), sessionid int, song string, status int, ts bigint, useragent string, "
    "userid int"
)

# Staging table of the song files.
STAGING_SONGS = flat_schema(
    "num_songs int, artist_id string, artist_name string, artist_latitude decimal(18,0), "
    "artist_longitude decimal(18,0), artist_location string, song_id string, title string, "
    "duration decimal(18,0), year int"
)

# Star schema: one fact and four dimensions.
SONGPLAYS = flat_schema(
    "playid string, start_time timestamp_ntz, userid int, level string, songid string, artistid string, "
    "sessionid int, location string, user_agent string"
)
USERS = flat_schema("userid int, first_name string, last_name string, gender string, level string")
SONGS = flat_schema("songid string, title string, artistid string, year int, duration decimal(18,0)")
ARTISTS = flat_schema(
    "artistid string, name string, location string, lattitude decimal(18,0), longitude decimal(18,0)"
)
TIME = flat_schema(
    "start_time timestamp_ntz, hour int, day int, week int, month string, year int, weekday string"
)

# Required (NOT NULL) columns and text limits of the warehouse tables, in characters.
WAREHOUSE_TABLES = {
    "songplays": SONGPLAYS,
    "users": USERS,
    "songs": SONGS,
    "artists": ARTISTS,
    "time": TIME,
}
REQUIRED_COLUMNS = {
    "songplays": ["playid", "start_time", "userid"],
    "users": ["userid"],
    "songs": ["songid"],
    "artists": ["artistid"],
    "time": ["start_time"],
}
TEXT_LIMITS = {("songplays", "playid"): 32}
DEFAULT_TEXT_LIMIT = 256

# Lake: customer records and sensor readings, in the camel-case spelling of the jobs.
CUSTOMER = flat_schema(
    "customerName string, email string, phone string, birthDay string, serialNumber string, "
    "registrationDate bigint, lastUpdateDate bigint, shareWithResearchAsOfDate bigint, "
    "shareWithPublicAsOfDate bigint"
)
ACCELEROMETER = flat_schema("user string, timeStamp bigint, x double, y double, z double")
STEP_TRAINER = flat_schema("sensorReadingTime bigint, serialNumber string, reading double")

# Typed views over raw landing JSON: fixed lower-case names, keys matched in any case.
CUSTOMER_LANDING_VIEW = flat_schema(
    "customername string, email string, phone string, birthday string, serialnumber string, "
    "registrationdate bigint, lastupdatedate bigint, sharewithresearchasofdate bigint, "
    "sharewithpublicasofdate bigint"
)
ACCELEROMETER_LANDING_VIEW = flat_schema("user string, timestamp bigint, x double, y double, z double")
STEP_TRAINER_LANDING_VIEW = STEP_TRAINER

# Event CSV: the raw log fields in file order (no user agent), and the eleven kept by the extract.
EVENT_CSV_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EXTRACT_POSITIONS = [0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16]
EXTRACT_FIELDS = [EVENT_CSV_FIELDS[i] for i in EXTRACT_POSITIONS]

# Keyed tables, each laid out for one lookup.
MUSIC_LIBRARY = flat_schema(
    "artist string, item_number_in_session int, length_of_the_song double, session_id int, song_title string"
)
MUSIC_ARTIST = flat_schema(
    "artist string, first_name_of_user string, item_number_in_session int, last_name_of_user string, "
    "session_id int, song_title string, user_id int"
)
MUSIC_ARTIST_DETAIL = flat_schema(
    "first_name_of_user string, last_name_of_user string, song_title string, user_id int"
)
