"""Quality rules over words and lines, with line frequencies counted across documents.

A line that many different documents of one host carry is boilerplate.  Such lines are cut
from every document but the first that holds them, and a document that loses most of its
characters this way is rejected.  Word-level rules reject very short and repetitive texts.

Everything runs on DataFrame functions.  Texts are read once into a narrow profile table
(counts, plus one hash and length per line); line frequencies come from that table, so texts
are never shuffled to judge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import WHITE_SPACE, free_name, whole_text, words
from cadenza.session import materialized

WINDOW = 8
KEYS = ["id", "host", "text_hash"]


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and to white space around it."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WHITE_SPACE))))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")


def _doubled(hashes: Column, width: int) -> Column:
    """Hashes of windows twice as long, from those of windows of ``width`` words."""
    return F.zip_with(hashes, F.slice(hashes, width + 1, F.greatest(F.size(hashes) - width, F.lit(0))),
                      lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs at least twice in ``windows``.

    Sorting (hash, position) puts equal windows side by side.  The positions of those are
    sorted again, and each covers the words up to the next one, eight at most.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twins(items: Column) -> Column:
        hashes = F.transform(items, lambda x: x["h"])
        before = F.concat(F.array(F.lit(None).cast("long")), hashes)
        after = F.concat(F.slice(hashes, 2, F.size(hashes)), F.array(F.lit(None).cast("long")))
        marked = F.arrays_zip(items.alias("item"), before.alias("before"), after.alias("after"))
        same = F.filter(marked, lambda x: F.coalesce((x["item"]["h"] == x["before"]) | (x["item"]["h"] == x["after"]),
                                                     x["item"]["h"] == x["before"],
                                                     x["item"]["h"] == x["after"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda x: x["item"]["i"]))

    def covered(starts: Column) -> Column:
        following = F.concat(F.slice(starts, 2, F.size(starts)), F.array(F.lit(2 ** 31 - 1)))
        return F.aggregate(F.zip_with(starts, following, lambda a, b: F.least(b - a, F.lit(WINDOW))),
                           F.lit(0), lambda total, n: total + n)

    # one-element transforms bind an intermediate array to a name, so it is built only once
    bound = F.transform(F.array(ordered), twins)
    return F.transform(bound, covered)[0]


def profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One narrow row per document: word counts, repetition counts and its hashed lines.

    A null text has no words and no lines; a null host is one host of its own.
    """
    split = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        whole_text(text_col).alias("text"), words(whole_text(text_col)).alias("words"))
    hashed = split.select("id", "host", "text", "words", _lines(F.col("text")).alias("lines"),
                          F.transform("words", lambda word: F.xxhash64(word)).alias("windows"))
    for width in (1, 2, 4):
        hashed = hashed.withColumn("windows", _doubled(F.col("windows"), width))
    # the last places have no whole window
    whole = F.slice("windows", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    hashed = hashed.withColumn("windows", whole)
    return hashed.select(
        "id", "host", F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(_repeated_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(_line_hash(line).alias("line"),
                                                   F.length(line).alias("chars"))).alias("lines"))


def frequent_lines(profiles: DataFrame, max_docs: int) -> DataFrame:
    """``(host, line, first_id)`` of lines in more than ``max_docs`` different texts of a host.

    Exact copies of a text count once, so a copied document does not turn into boilerplate.
    """
    return (profiles.select("id", "host", "text_hash", F.explode("lines.line").alias("line"))
            .groupBy("host", "line").agg(F.countDistinct("text_hash").alias("n_docs"), F.min("id").alias("first_id"))
            .where(F.col("n_docs") > max_docs).drop("n_docs"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          min_words: int = 20, max_repeated: int = 30, max_docs: int = 20, min_left: float = 0.3) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``cut_chars``, ``cut_lines`` and ``kept``.

    ``base_failed`` holds for fewer than ``min_words`` words, or more than ``max_repeated``
    percent of words in windows of eight that occur again.  ``cut_lines`` has the hashes of the
    frequent lines that the document loses.  ``kept`` is false if ``base_failed`` holds or less
    than ``min_left`` of the characters in its lines would stay.  Repeated rows get a row each;
    other columns of ``docs`` are not read.
    """
    profiles = materialized(
        profile(docs, id_col, text_col, host_col).withColumn("row", F.monotonically_increasing_id()), "line-profile")
    frequent = materialized(frequent_lines(profiles, max_docs), "frequent-lines")
    cuts = (profiles.select("row", "id", "host", F.inline("lines")).join(frequent, ["host", "line"])
            .where(~F.col("id").eqNullSafe(F.col("first_id")))
            .groupBy("row").agg(F.sum("chars").alias("cut_chars"), F.collect_set("line").alias("cut_lines")))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = profiles.withColumn("line_chars", total).drop("lines").join(cuts, "row", "left")
    cut = F.coalesce("cut_chars", F.lit(0))
    return judged.select(
        *KEYS, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        cut.alias("cut_chars"), "cut_lines",
        (~failed & (F.col("line_chars") - cut >= min_left * F.col("line_chars"))).alias("kept"))


def clean(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
          **limits) -> DataFrame:
    """``docs`` without rejected documents, and without the frequent lines of the others.

    All columns of ``docs`` stay as they are but for the text.  ``limits`` are those of ``judge``.
    """
    own_id, own_host, own_hash, cut = (free_name(docs, k) for k in (*KEYS, "cut_lines"))
    verdicts = (judge(docs, id_col, text_col, host_col, **limits).where("kept").select(*KEYS, "cut_lines")
                .toDF(own_id, own_host, own_hash, cut).dropDuplicates([own_id, own_host, own_hash]))
    match = (F.col(id_col).eqNullSafe(F.col(own_id))
             & (F.coalesce(F.col(host_col).cast("string"), F.lit("")) == F.col(own_host))
             & (F.xxhash64(whole_text(text_col)) == F.col(own_hash)))
    left = F.array_join(F.filter(F.split(text_col, "\n"), lambda line: ~F.array_contains(cut, _line_hash(line))), "\n")
    text = F.when(F.col(cut).isNull(), F.col(text_col)).otherwise(left)
    return docs.join(verdicts, match).withColumn(text_col, text).select(*docs.columns)
