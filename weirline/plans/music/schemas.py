"""Input schemas for the music service. Every column listed here is required in an input file's header."""

LISTENS_SCHEMA = "user_id bigint, track_id string, listen_time string"
LISTENERS_SCHEMA = "user_id bigint, user_name string, user_age int, user_country string, created_at timestamp_ntz"
SONGS_SCHEMA = """
    id bigint, track_id string, artists string, album_name string, track_name string, popularity int,
    duration_ms int, explicit boolean, danceability double, energy double, key int, loudness double,
    mode int, speechiness double, acousticness double, instrumentalness double, liveness double,
    valence double, tempo double, time_signature int, track_genre string
"""
