"""Declared shape of every catalogue table: types, keys, limits and references.

A ``TableSpec`` is plain data; loaders and checks read it instead of hard-coding
column names, so the same operators serve any table described this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_lengths: dict = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    duration_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def first_column(self) -> str:
        return self.schema.fields[0].name


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG, INT, STR, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()

# Limits on text columns, in characters after trailing spaces are dropped.
NAME_LIMIT = 100
CLIENT_LIMITS = {"first_name": 50, "last_name": 50, "email": 100, "phone": 20}

# The eight catalogue tables in their parent-first declaration order.  Each arriving row
# carries the load batch it belongs to.
CATALOGUE: dict[str, TableSpec] = {
    "genres": TableSpec(
        "genres", _schema(("id", LONG), ("name", STR), ("batch", LONG)),
        primary_key=("id",), required=("id", "name"), max_lengths={"name": NAME_LIMIT}),
    "artists": TableSpec(
        "artists", _schema(("id", LONG), ("name", STR), ("batch", LONG)),
        primary_key=("id",), required=("id", "name"), max_lengths={"name": NAME_LIMIT}),
    "artist_genres": TableSpec(
        "artist_genres", _schema(("artist_id", LONG), ("genre_id", LONG), ("batch", LONG)),
        primary_key=("artist_id", "genre_id"), required=("artist_id", "genre_id"),
        foreign_keys=(ForeignKey("artist_id", "artists"), ForeignKey("genre_id", "genres"))),
    "albums": TableSpec(
        "albums", _schema(("id", LONG), ("title", STR), ("release_year", INT), ("batch", LONG)),
        primary_key=("id",), required=("id", "title"), max_lengths={"title": NAME_LIMIT},
        unique=("title", "release_year")),
    "artist_albums": TableSpec(
        "artist_albums", _schema(("artist_id", LONG), ("album_id", LONG), ("batch", LONG)),
        primary_key=("artist_id", "album_id"), required=("artist_id", "album_id"),
        foreign_keys=(ForeignKey("artist_id", "artists"), ForeignKey("album_id", "albums"))),
    "tracks": TableSpec(
        "tracks", _schema(("id", LONG), ("title", STR), ("duration", STR), ("album_id", LONG),
                          ("batch", LONG)),
        primary_key=("id",), required=("id", "title", "duration"),
        max_lengths={"title": NAME_LIMIT}, unique=("title", "album_id"),
        foreign_keys=(ForeignKey("album_id", "albums"),), duration_column="duration"),
    "compilations": TableSpec(
        "compilations", _schema(("id", LONG), ("title", STR), ("release_year", INT), ("batch", LONG)),
        primary_key=("id",), required=("id", "title"), max_lengths={"title": NAME_LIMIT},
        unique=("title", "release_year")),
    "compilation_tracks": TableSpec(
        "compilation_tracks", _schema(("compilation_id", LONG), ("track_id", LONG), ("batch", LONG)),
        primary_key=("compilation_id", "track_id"), required=("compilation_id", "track_id"),
        foreign_keys=(ForeignKey("compilation_id", "compilations"), ForeignKey("track_id", "tracks"))),
}

LINK_TABLES = ("artist_genres", "artist_albums", "compilation_tracks")
ENTITY_TABLES = ("genres", "artists", "albums", "tracks", "compilations")

# Contact sign-ups as they arrive, and the clients table they are loaded into.
CONTACTS = TableSpec(
    "contacts", _schema(("seq", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
                        ("phone", STR), ("submitted_at", TS)),
    primary_key=("seq",), required=("first_name", "last_name"), max_lengths=dict(CLIENT_LIMITS),
    unique=("email",))

CLIENTS = TableSpec(
    "clients", _schema(("id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR),
                       ("phone", STR), ("created_at", TS), ("updated_at", TS)),
    primary_key=("id",), required=("id", "first_name", "last_name"),
    max_lengths=dict(CLIENT_LIMITS), unique=("email",))

NAMED_LINKS = TableSpec(
    "named_links", _schema(("request_id", LONG), ("link", STR), ("from_name", STR), ("to_name", STR)),
    primary_key=("request_id",))

# Edits of a loaded catalogue, applied in the order of ``edit_id``.
CATALOGUE_EDITS = TableSpec(
    "catalogue_edits", _schema(("edit_id", LONG), ("table_name", STR), ("action", STR), ("genre_id", LONG), ("artist_id", LONG),
                               ("album_id", LONG), ("track_id", LONG), ("compilation_id", LONG), ("title", STR),
                               ("release_year", INT), ("duration_seconds", LONG)),
    primary_key=("edit_id",))

ALL_TABLES: dict[str, TableSpec] = {**CATALOGUE, "contacts": CONTACTS, "named_links": NAMED_LINKS,
                                    "catalogue_edits": CATALOGUE_EDITS}
