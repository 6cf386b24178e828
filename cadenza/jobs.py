"""Every catalogue job bound to a folder of tables: each takes ``(spark, root)``.

``root`` holds one Parquet table per name (``<root>/tracks.parquet`` and so on).  Jobs
that write take their output folder from :func:`cadenza.session.output_location`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import audits, catalogue_stats as stats, reports
from cadenza.sources.catalogue import Catalogue
from cadenza.specs import CATALOGUE


def _tables(cat: Catalogue) -> dict[str, DataFrame]:
    return {name: cat.table(name) for name in CATALOGUE}


# ---------------------------------------------------------------- the ten reports

def longest_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks whose parsed length equals the longest in the catalogue, all ties kept."""
    return reports.longest_tracks(Catalogue(spark, root).tracks)


def tracks_min_duration(spark: SparkSession, root: str) -> DataFrame:
    """Tracks lasting at least three and a half minutes."""
    return reports.tracks_min_duration(Catalogue(spark, root).tracks)


def compilations_2018_2020(spark: SparkSession, root: str) -> DataFrame:
    """Compilations released from 2018 to 2020 inclusive."""
    return reports.compilations_between(Catalogue(spark, root).compilations, 2018, 2020)


def single_word_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists whose name has no space, hyphen or apostrophe."""
    return reports.single_word_artists(Catalogue(spark, root).artists)


def titles_with_my(spark: SparkSession, root: str) -> DataFrame:
    """Track titles containing 'мой' or 'my' in any letter case."""
    return reports.titles_with_terms(Catalogue(spark, root).tracks, ("мой", "my"))


def artists_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Artist links per genre name, most first, genres without links at zero."""
    cat = Catalogue(spark, root)
    return reports.artists_per_genre(cat.genres, cat.artist_genres)


def tracks_on_2019_2020_albums(spark: SparkSession, root: str) -> DataFrame:
    """Number of tracks on albums released in 2019 or 2020."""
    cat = Catalogue(spark, root)
    return reports.tracks_on_albums_between(cat.tracks, cat.albums, 2019, 2020)


def avg_duration_per_album(spark: SparkSession, root: str) -> DataFrame:
    """Mean track length per album title in seconds and minutes, longest first."""
    cat = Catalogue(spark, root)
    return reports.avg_duration_per_album(cat.tracks, cat.albums)


def artists_without_2020_album(spark: SparkSession, root: str) -> DataFrame:
    """Artists not among those with a 2020 album (SQL NOT IN rules)."""
    cat = Catalogue(spark, root)
    return reports.artists_without_album_in(cat.artists, cat.artist_albums, cat.albums, 2020)


def compilations_with_artist(spark: SparkSession, root: str) -> DataFrame:
    """Titles of compilations holding a track from an album of the hot artist name."""
    cat = Catalogue(spark, root)
    return reports.compilations_with_artist(cat.compilations, cat.compilation_tracks, cat.tracks, cat.albums,
                                            cat.artist_albums, cat.artists, reports.HOT_ARTIST)


# ---------------------------------------------------------------- aggregate views

def album_duration_totals(spark, root):
    """Per album id: stored and parsed track rows, total, shortest and longest seconds."""
    return stats.album_duration_totals(Catalogue(spark, root).tracks)


def albums_without_tracks(spark, root):
    """Albums that no track refers to."""
    cat = Catalogue(spark, root)
    return stats.albums_without_tracks(cat.albums, cat.tracks)


def longest_track_per_album(spark, root):
    """Per album, its tracks of greatest parsed length, ties kept."""
    return stats.longest_track_per_album(Catalogue(spark, root).tracks)


def top_albums_by_tracks(spark, root):
    """The ten albums with most track rows, every album tied with the tenth kept."""
    cat = Catalogue(spark, root)
    return stats.top_albums_by_tracks(cat.tracks, cat.albums, 10)


def tracks_longer_than_album_average(spark, root):
    """Tracks strictly longer than their album's mean length."""
    return stats.tracks_longer_than_album_average(Catalogue(spark, root).tracks)


def track_duration_values(spark, root):
    """Every track's duration as seconds and minutes, with a flag for unreadable text."""
    return stats.track_duration_values(Catalogue(spark, root).tracks)


def track_duration_histogram(spark, root):
    """Parsed track rows per whole minute of length."""
    return stats.track_duration_histogram(Catalogue(spark, root).tracks)


def repeated_track_titles(spark, root):
    """Track titles used on two or more distinct albums."""
    return stats.repeated_track_titles(Catalogue(spark, root).tracks)


def title_keyword_search(spark, root):
    """Tracks whose title holds any search term ignoring case, with the terms matched."""
    return stats.title_keyword_search(Catalogue(spark, root).tracks)


def tracks_not_on_compilations(spark, root):
    """Tracks on no compilation."""
    cat = Catalogue(spark, root)
    return stats.tracks_not_on_compilations(cat.tracks, cat.compilation_tracks)


def tracks_per_release_year(spark, root):
    """Track rows and distinct albums per album release year."""
    cat = Catalogue(spark, root)
    return stats.tracks_per_release_year(cat.tracks, cat.albums)


def artists_without_genre(spark, root):
    """Artists with no genre link."""
    cat = Catalogue(spark, root)
    return stats.artists_without_genre(cat.artists, cat.artist_genres)


def multi_genre_artists(spark, root):
    """Artists linked to two or more genres, with the genre ids."""
    return stats.multi_genre_artists(Catalogue(spark, root).artist_genres)


def artist_debut_years(spark, root):
    """Number of artists per year of their earliest album."""
    cat = Catalogue(spark, root)
    return stats.artist_debut_years(cat.artist_albums, cat.albums)


def artist_catalogue_summary(spark, root):
    """Per artist: albums, track rows on them and total parsed playing time."""
    cat = Catalogue(spark, root)
    return stats.artist_catalogue_summary(cat.artists, cat.artist_albums, cat.tracks)


def distinct_artists_per_genre(spark, root):
    """Distinct artists per genre name, most first, empty genres at zero."""
    cat = Catalogue(spark, root)
    return stats.distinct_artists_per_genre(cat.genres, cat.artist_genres)


def genre_duration_stats(spark, root):
    """Per genre: distinct timed tracks reaching it and their mean, shortest and longest length."""
    cat = Catalogue(spark, root)
    return stats.genre_duration_stats(cat.genres, cat.tracks, cat.artist_albums, cat.artist_genres)


def longest_track_per_genre(spark, root):
    """Per genre, the reaching tracks of greatest length, ties kept."""
    cat = Catalogue(spark, root)
    return stats.longest_track_per_genre(cat.tracks, cat.artist_albums, cat.artist_genres)


def genre_year_track_counts(spark, root):
    """Distinct tracks per genre and album release year."""
    cat = Catalogue(spark, root)
    return stats.genre_year_track_counts(cat.tracks, cat.albums, cat.artist_albums, cat.artist_genres)


def empty_compilations(spark, root):
    """Compilations without track links."""
    cat = Catalogue(spark, root)
    return stats.empty_compilations(cat.compilations, cat.compilation_tracks)


def compilation_duration_totals(spark, root):
    """Per compilation: distinct tracks, those with a length and their total seconds."""
    cat = Catalogue(spark, root)
    return stats.compilation_duration_totals(cat.compilation_tracks, cat.tracks)


def compilation_artist_counts(spark, root):
    """Per compilation: distinct tracks and distinct artists it holds."""
    cat = Catalogue(spark, root)
    return stats.compilation_artist_counts(cat.compilations, cat.compilation_tracks, cat.tracks, cat.artist_albums)


def compilations_per_artist(spark, root):
    """Every (artist, compilation) joined by a track path, with the tracks on such paths."""
    cat = Catalogue(spark, root)
    return stats.compilations_per_artist(cat.artist_albums, cat.tracks, cat.compilation_tracks)


def genre_mix_of_compilations(spark, root):
    """Per compilation and genre: distinct tracks whose album artists carry the genre."""
    cat = Catalogue(spark, root)
    return stats.genre_mix_of_compilations(cat.compilation_tracks, cat.tracks, cat.artist_albums,
                                           cat.artist_genres)


# ---------------------------------------------------------------- audits

def audit_required_values(spark, root):
    """Stored rows lacking a required value, per table and column."""
    return audits.audit_required_values(_tables(Catalogue(spark, root)))


def audit_text_lengths(spark, root):
    """Stored text values over their column limit (trailing spaces forgiven)."""
    cat = Catalogue(spark, root)
    return audits.audit_text_lengths(_tables(cat), cat.contacts)


def audit_primary_keys(spark, root):
    """Primary-key groups with a NULL part or more than one stored row."""
    return audits.audit_primary_keys(_tables(Catalogue(spark, root)))


def audit_unique_keys(spark, root):
    """Natural keys held by two or more stored rows (keys with a NULL part ignored)."""
    cat = Catalogue(spark, root)
    return audits.audit_unique_keys(_tables(cat), cat.contacts)


def audit_foreign_keys(spark, root):
    """Link and track rows referring to ids no parent row has."""
    return audits.audit_foreign_keys(_tables(Catalogue(spark, root)))


def audit_late_references(spark, root):
    """References whose parent arrives only in the child's batch or later."""
    return audits.audit_late_references(_tables(Catalogue(spark, root)))


def audit_durations(spark, root):
    """Tracks whose duration is missing or not readable as H:MM:SS."""
    return audits.audit_durations(Catalogue(spark, root).tracks)


def ambiguous_names(spark, root):
    """Names and titles carried by more than one id."""
    return audits.ambiguous_names(_tables(Catalogue(spark, root)))


def contacts_email_case_conflicts(spark, root):
    """Contact e-mails that differ only in case or surrounding white space."""
    return audits.contacts_email_case_conflicts(Catalogue(spark, root).contacts)


# ---------------------------------------------------------------- ordered catalogue load

def load_catalogue(spark, root, target: str | None = None, batches_per_commit: int | None = None):
    """Load every batch in order into typed tables under ``target``; returns batch outcomes."""
    from cadenza.plans.loading import CatalogueLoader
    from cadenza.session import output_location
    loader = CatalogueLoader(spark, target or output_location(spark, "catalogue"))
    return loader.run(_tables(Catalogue(spark, root)), batches_per_commit)


def salvage_refused_rows(spark, root, target: str | None = None):
    """The catalogue loaded into ``target``, then the good rows of refused batches added; per refused batch."""
    from cadenza.plans.loading import CatalogueLoader
    from cadenza.plans.salvage import salvage
    from cadenza.session import output_location
    loader = CatalogueLoader(spark, target or output_location(spark, "salvaged-catalogue"))
    loader.run(_tables(Catalogue(spark, root)))
    return salvage(loader)


def catalogue_diff(spark, root, target: str | None = None):
    """Rows that differ between the catalogue as loaded and after its edits; both stay under ``target``."""
    from cadenza.plans import editing
    from cadenza.session import output_location
    from cadenza.sources.versions import VersionedTables
    cat, versions = Catalogue(spark, root), VersionedTables(spark, target or output_location(spark, "catalogue-versions"))
    loaded = versions.commit(editing.loaded_catalogue(_tables(cat)))
    edited = editing.apply_edits(versions, cat.catalogue_edits)
    return editing.compare(versions.tables(loaded), versions.tables(edited))


def running_catalogue_totals(spark, root, target: str | None = None):
    """Every value that artist counts per genre and track totals per album had through loads and edits.

    Versions of the catalogue and its totals stay under ``target``; a run that was stopped goes on from there.
    """
    from cadenza.operators.integrity import union_all
    from cadenza.plans import editing, totals
    from cadenza.session import output_location
    from cadenza.sources.versions import VersionedTables
    cat, target = Catalogue(spark, root), target or output_location(spark, "catalogue-totals")
    tables = _tables(cat)
    versions, stored = VersionedTables(spark, f"{target}/catalogue"), VersionedTables(spark, f"{target}/totals")
    if stored.latest() == 0:
        accepted = editing.accepted_catalogue(tables)
        if versions.latest() == 0:
            versions.commit({n: df.drop("batch") for n, df in accepted.items()})
        totals.advance(stored, totals.summed(accepted, F.col("batch")))
    if versions.latest() == 1:
        editing.apply_edits(versions, cat.catalogue_edits)
    if stored.latest() == 1:
        last = union_all([df.select("batch") for df in tables.values()]).agg(F.max("batch")).first()[0] or 0
        totals.advance(stored, totals.edit_changes(versions.tables(1), versions.tables(2), cat.catalogue_edits, F.lit(last + 1)))
    return totals.history(stored)


def refresh_track_copy(spark, root, url: str | None = None, properties: dict | None = None):
    """Bring a database copy of the loaded tracks up to date with the catalogue's edits; defaults to an in-process Derby database."""
    import uuid

    from cadenza.plans import editing
    from cadenza.session import output_location
    from cadenza.sources import jdbc, refresh
    from cadenza.sources.versions import VersionedTables
    cat, versions = Catalogue(spark, root), VersionedTables(spark, output_location(spark, "catalogue-versions"))
    loaded = versions.commit(editing.loaded_catalogue(_tables(cat)))
    edited = editing.apply_edits(versions, cat.catalogue_edits)
    props = properties or {"driver": jdbc.DERBY_DRIVER}
    db, table = url or jdbc.in_process_derby_url(f"cadenza_{uuid.uuid4().hex[:12]}"), f"TRACKS_{uuid.uuid4().hex[:8].upper()}"
    jdbc.write_jdbc(versions.tables(loaded)["tracks"], db, table, props, 4)
    return refresh.refresh(versions.tables(edited)["tracks"], db, table, props, "id")


def clustered_track_export(spark, root, target: str | None = None):
    """Export the loaded tracks in 64 files, of which a filter on release year or length reads only a few."""
    from cadenza.plans.editing import loaded_catalogue
    from cadenza.session import materialized, output_location
    from cadenza.sources.clustered import write_clustered
    loaded = loaded_catalogue(_tables(Catalogue(spark, root)))
    years = loaded["albums"].select(F.col("id").alias("album_id"), "release_year")
    tracks = materialized(loaded["tracks"].join(years, "album_id", "left").select(
        F.col("id").alias("track_id"), "release_year", "duration_seconds"), "track-years")
    return write_clustered(tracks, target or output_location(spark, "track-files"), "release_year", "duration_seconds", "track_id")


def loaded_tracks(spark, root):
    """The tracks table as the ordered load leaves it, lengths in seconds."""
    from cadenza.plans.loading import accepted_rows, decide_batches
    tables = _tables(Catalogue(spark, root))
    return accepted_rows("tracks", tables["tracks"], decide_batches(tables))


def loaded_links(spark, root):
    """The three link tables as the ordered load leaves them."""
    from cadenza.plans.loading import decide_batches, loaded_links as links
    tables = _tables(Catalogue(spark, root))
    return links(tables, decide_batches(tables))


def load_summary(spark, root):
    """Per table: batches and rows offered and accepted by the ordered load."""
    from cadenza.plans.loading import decide_batches, load_summary as summary
    return summary(decide_batches(_tables(Catalogue(spark, root))))


# ---------------------------------------------------------------- contact ingest

def ingest_contacts(spark, root, target: str | None = None):
    """Ingest every sign-up into an empty clients table under ``target``; per-row outcomes."""
    from cadenza.plans.contacts import OUTCOME_COLUMNS, ClientIngest
    from cadenza.session import output_location
    ingest = ClientIngest(spark, target or output_location(spark, "clients"))
    return ingest.run(Catalogue(spark, root).contacts).select(*OUTCOME_COLUMNS)


def clients_after_ingest(spark, root, target: str | None = None):
    """The clients table the ingest leaves behind."""
    from cadenza.plans.contacts import ClientIngest
    from cadenza.session import output_location
    ingest = ClientIngest(spark, target or output_location(spark, "clients"))
    ingest.run(Catalogue(spark, root).contacts)
    return ingest.clients()


def clients_with_added_phones(spark, root, target: str | None = None):
    """Clients with the phones of all their sign-ups; rejected sign-ups written aside with their reason."""
    from cadenza.plans.contacts import clients_with_phones
    from cadenza.session import output_location
    out = target or output_location(spark, "clients-with-phones")
    clients, rejected = clients_with_phones(Catalogue(spark, root).contacts)
    clients.write.mode("errorifexists").parquet(f"{out}/clients")
    rejected.write.mode("errorifexists").parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/clients")


# ---------------------------------------------------------------- maintenance

def cascade_delete_albums(spark, root, target: str | None = None):
    """Delete albums released before 1960 with their dependants; survivors written to ``target``."""
    from cadenza.plans import maintenance
    from cadenza.session import output_location
    return maintenance.cascade_delete_albums(spark, _tables(Catalogue(spark, root)),
                                             target or output_location(spark, "without-early-albums"))


def cascade_delete_artists(spark, root, target: str | None = None):
    """Delete the artists with the hot artist name and their links; survivors written to ``target``."""
    from cadenza.plans import maintenance
    from cadenza.session import output_location
    return maintenance.cascade_delete_artists(spark, _tables(Catalogue(spark, root)),
                                              target or output_location(spark, "without-artist"))


def export_track_paths(spark, root, target: str | None = None):
    """Tracks flattened with album and artists, written partitioned by release year."""
    from cadenza.plans import maintenance
    from cadenza.session import output_location
    return maintenance.export_track_paths(spark, _tables(Catalogue(spark, root)),
                                          target or output_location(spark, "track-paths"))


def resolve_named_links(spark, root, target: str | None = None):
    """Link requests by name turned into id pairs; resolved pairs appended, the rest reported."""
    from cadenza.plans import maintenance
    from cadenza.session import materialized, output_location
    cat = Catalogue(spark, root)
    resolved = materialized(maintenance.resolve_named_links(cat.named_links, cat.artists, cat.albums,
                                                            cat.compilations, cat.tracks), "resolved-links")
    maintenance.append_resolved_links(resolved, target or output_location(spark, "resolved-links"))
    return resolved.select("request_id", "from_id", "to_id", "status")


def _with_added(cat: Catalogue, names, target: str) -> dict[str, DataFrame]:
    """Catalogue tables together with the rows that earlier runs added under ``target``."""
    from cadenza.session import path_exists
    from cadenza.sources.catalogue import table_scan
    tables = {}
    for name in names:
        tables[name] = cat.table(name)
        if path_exists(cat.spark, f"{target}/{name}"):
            tables[name] = tables[name].unionByName(table_scan(cat.spark, f"{target}/{name}", CATALOGUE[name]))
    return tables


def append_named_links(spark, root, target: str | None = None):
    """Links asked for by name appended once each; pairs already linked and unclear names refused."""
    from cadenza.plans import maintenance
    from cadenza.session import materialized, output_location
    cat, out = Catalogue(spark, root), target or output_location(spark, "named-links")
    resolved = materialized(maintenance.resolve_named_links(cat.named_links, cat.artists, cat.albums,
                                                            cat.compilations, cat.tracks), "resolved-links")
    stored = _with_added(cat, ["artist_albums", "compilation_tracks"], out)
    return maintenance.append_named_links(resolved, stored, out)


def register_missing_names(spark, root, target: str | None = None):
    """Artists, albums and compilations that link requests name but the catalogue lacks, inserted by name."""
    from cadenza.plans import maintenance
    from cadenza.session import materialized, output_location
    cat, out = Catalogue(spark, root), target or output_location(spark, "registered-names")
    stored = _with_added(cat, maintenance.NAMED_TABLES, out)
    names = materialized(maintenance.missing_names(cat.named_links, stored), "missing-names")
    maintenance.register_names(names, out)
    return names


def suggest_link_names(spark, root):
    """The closest stored names for names in link requests that match nothing."""
    from cadenza.plans import suggestions
    cat = Catalogue(spark, root)
    return suggestions.suggest_link_names(cat.named_links, _tables(cat))


def jdbc_roundtrip_tracks(spark, root, url: str | None = None, properties: dict | None = None,
                          partitions: int = 4):
    """Copy tracks to a database table and back; defaults to an in-process Derby database."""
    import uuid

    from cadenza.sources import jdbc
    props = properties or {"driver": jdbc.DERBY_DRIVER}
    db = url or jdbc.in_process_derby_url(f"cadenza_{uuid.uuid4().hex[:12]}")
    table = f"TRACKS_{uuid.uuid4().hex[:8].upper()}"
    return jdbc.jdbc_roundtrip(Catalogue(spark, root).tracks, db, table, props, "id", partitions)


def run_catalogue_reports(spark, root, target: str | None = None):
    """The ten reports written to their own folders, with the row count of each."""
    from cadenza.plans import maintenance
    from cadenza.session import output_location
    names = ["longest_tracks", "tracks_min_duration", "compilations_2018_2020", "single_word_artists",
             "titles_with_my", "artists_per_genre", "tracks_on_2019_2020_albums", "avg_duration_per_album",
             "artists_without_2020_album", "compilations_with_artist"]
    builders = {n: (lambda fn=globals()[n]: fn(spark, root)) for n in names}
    return maintenance.run_reports(spark, builders, target or output_location(spark, "reports"))


# ---------------------------------------------------------------- artist networks

def artist_collaboration_clusters(spark, root):
    """Artists grouped into clusters connected through shared albums."""
    from cadenza.plans import network
    return network.artist_collaboration_clusters(Catalogue(spark, root).artist_albums)


def artist_hops_from_hot_artist(spark, root):
    """Fewest shared-album steps from artist 2 to every reachable artist."""
    from cadenza.plans import network
    return network.artist_hops(Catalogue(spark, root).artist_albums, network.HOT_ARTIST_ID)


def artist_pairs_on_compilations(spark, root):
    """Pairs of artists sharing compilations, with how many they share."""
    from cadenza.plans import network
    cat = Catalogue(spark, root)
    return network.artist_pairs_on_compilations(cat.artist_albums, cat.tracks, cat.compilation_tracks)


def artist_similarity(spark, root):
    """Artists on common compilations, ranked by shared genres, then by shared compilations."""
    from cadenza.plans import network
    cat = Catalogue(spark, root)
    return network.artist_similarity(cat.artist_genres, cat.artist_albums, cat.tracks, cat.compilation_tracks)


def predict_missing_artist_genres(spark, root):
    """Top genre suggestions for artists without genre links, from album and compilation co-artists."""
    from cadenza.plans import network
    cat = Catalogue(spark, root)
    return network.suggest_genres(cat.artists, cat.artist_genres, cat.artist_albums, cat.tracks,
                                  cat.compilation_tracks)


# ---------------------------------------------------------------- estimates

def approx_distinct_artists_per_genre(spark, root):
    """Distinct artists per genre id within 5% (exact below 100)."""
    from cadenza.plans import estimates
    return estimates.approx_distinct_artists_per_genre(Catalogue(spark, root).artist_genres)


def approx_distinct_emails(spark, root):
    """Distinct contact e-mails ignoring case and surrounding white space, within 2%."""
    from cadenza.plans import estimates
    return estimates.approx_distinct_emails(Catalogue(spark, root).contacts)


def approx_duration_quantiles_per_genre(spark, root):
    """Median and 90th percentile track length per genre, within a stated rank error."""
    from cadenza.plans import estimates
    cat = Catalogue(spark, root)
    return estimates.approx_duration_quantiles_per_genre(cat.tracks, cat.artist_albums, cat.artist_genres)


def approx_frequent_titles(spark, root):
    """Most frequent track titles with counts within a stated error, from merged summaries."""
    from cadenza.plans import estimates
    return estimates.approx_frequent_titles(Catalogue(spark, root).tracks)


# ---------------------------------------------------------------- streams

def _stream_target(spark, label, target):
    from cadenza.session import output_location
    return target or output_location(spark, label)


def stream_track_validation(spark, root, target: str | None = None):
    """Tracks validated as a stream into a clean sink and a quarantine sink."""
    from cadenza.sources.catalogue import stream_scan
    from cadenza.specs import CATALOGUE
    from cadenza.streaming.tracks import TrackValidationStream
    job = TrackValidationStream(spark, _stream_target(spark, "track-validation", target))
    job.run(stream_scan(spark, Catalogue(spark, root).path("tracks"), CATALOGUE["tracks"]))
    return job.result()


def stream_longest_track(spark, root, target: str | None = None):
    """The longest tracks seen so far in a stream of track rows."""
    from cadenza.sources.catalogue import stream_scan
    from cadenza.specs import CATALOGUE
    from cadenza.streaming.tracks import LongestTrackStream
    job = LongestTrackStream(spark, _stream_target(spark, "longest-track", target))
    job.run(stream_scan(spark, Catalogue(spark, root).path("tracks"), CATALOGUE["tracks"]))
    return job.result()


def stream_artists_per_genre(spark, root, target: str | None = None):
    """Running artist-link count per genre name over a stream of links."""
    from cadenza.sources.catalogue import stream_scan
    from cadenza.specs import CATALOGUE
    from cadenza.streaming.genres import GenreCountStream
    cat = Catalogue(spark, root)
    job = GenreCountStream(spark, _stream_target(spark, "genre-counts", target))
    job.run(stream_scan(spark, cat.path("artist_genres"), CATALOGUE["artist_genres"]), cat.genres)
    return job.result(cat.genres)


def stream_contacts_per_hour(spark, root, target: str | None = None):
    """Sign-ups per UTC hour over a stream, late rows written aside."""
    from cadenza.sources.catalogue import stream_scan
    from cadenza.specs import CONTACTS
    from cadenza.streaming.contacts import HourlyContactStream
    job = HourlyContactStream(spark, _stream_target(spark, "contacts-per-hour", target))
    job.run(stream_scan(spark, Catalogue(spark, root).path("contacts"), CONTACTS))
    return job.result()


def stream_ingest_contacts(spark, root, target: str | None = None):
    """The contact ingest run continuously over a stream of sign-ups."""
    from cadenza.sources.catalogue import stream_scan
    from cadenza.specs import CONTACTS
    from cadenza.streaming.contacts import ContactIngestStream
    job = ContactIngestStream(spark, _stream_target(spark, "clients-stream", target))
    job.run(stream_scan(spark, Catalogue(spark, root).path("contacts"), CONTACTS))
    return job.result()


def stream_load_catalogue(spark, root, target: str | None = None):
    """The ordered catalogue load run over a stream of rows ordered by batch."""
    from cadenza.streaming.catalogue import CatalogueStream, catalogue_stream
    job = CatalogueStream(spark, _stream_target(spark, "catalogue-stream", target))
    job.run(catalogue_stream(spark, root))
    return job.result()


# ---------------------------------------------------------------- further views

def genre_decade_profile(spark, root):
    """Distinct tracks and artists per genre and release decade."""
    cat = Catalogue(spark, root)
    return stats.genre_decade_profile(cat.tracks, cat.albums, cat.artist_albums, cat.artist_genres)


def artist_release_span(spark, root):
    """Per artist: first and last release year and distinct years released in."""
    cat = Catalogue(spark, root)
    return stats.artist_release_span(cat.artist_albums, cat.albums)


def refused_batch_rows(spark, root):
    """Rows of refused load batches with the rules each row breaks by itself."""
    from cadenza.plans.loading import decide_batches, refused_rows
    tables = _tables(Catalogue(spark, root))
    return refused_rows(tables, decide_batches(tables))
