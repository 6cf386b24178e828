"""A small invented catalogue whose report answers are easy to work out, as load batches."""

from cadenza.specs import CATALOGUE

# One insert statement each, in load order.  Three refer to rows that are not there yet or never come.
STATEMENTS = [
    ("genres", [(1, "Folk"), (2, "Synth"), (3, "Choral"), (4, "Unused")]),
    ("artists", [(1, "Marrow"), (2, "Tin Harbour"), (3, "Ольха"), (4, "Quill-Bright"), (5, "O'Dane")]),
    ("artist_genres", [(1, 1), (2, 1), (2, 2), (3, 3), (4, 2)]),
    ("albums", [(1, "Low Tide", 2019), (2, "Paper Lamps", 2020), (3, "Зимний сад", None)]),
    ("artist_albums", [(1, 1), (2, 2), (3, 3)]),
    ("artist_albums", [(5, 4)]),
    ("tracks", [(1, "My Window", "00:03:30", 1), (2, "Ferry", "00:05:00", 1), (3, "Enemy Lines", "0:07:10", 2),
                (4, "Мой дом", " 00:07:10", 3), (5, "Salt", "00:02:00", None)]),
    ("tracks", [(6, "Lost", "00:03:00", 9)]),
    ("compilations", [(1, "Harbour Songs", 2018), (2, "Night Bus", 2021)]),
    ("compilation_tracks", [(1, 1), (1, 3), (2, 4)]),
    ("compilation_tracks", [(2, 7)]),
    ("albums", [(4, "Second Shore", 2020)]),
    ("artist_albums", [(1, 4)]),
    ("compilation_tracks", [(2, 2)]),
]


def seed_tables(spark):
    """All statements as batches 1, 2, 3, ..., one DataFrame per table."""
    rows = {name: [] for name in CATALOGUE}
    for batch, (name, statement) in enumerate(STATEMENTS, start=1):
        rows[name].extend(tuple(r) + (batch,) for r in statement)
    return {name: spark.createDataFrame(rows[name], CATALOGUE[name].schema) for name in CATALOGUE}
