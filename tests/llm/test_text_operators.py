"""The text operators against plain versions, on small invented rows with odd cases."""

import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import (byte_sharding, decontamination, jobs, lattice_likelihood, line_quality, pairwise_quality,
                         sentencepiece_codec, simhash_groups, template_extraction, token_counts, url_templates, word_lattices)
from cadenza.llm.texts import crc32_remainder
from cadenza.llm.vocabulary import read_model
from tests.llm import brute

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept int, id string, word string"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards brew tea near a quiet river bank at dawn today"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, null, repeated, tied, very long, and with odd characters."""
    rng = random.Random(7)
    words = "ba co du fe gi ho ju ka lé mñ Ox № #tag a|b 7up".split()
    some = [" ".join(rng.choice(words) for _ in range(n)) for n in (1, 2, 9, 10, 11, 40, 300)]
    return [None, "", " \n\t ", PROSE, PROSE, PROSE + " x", PROSE.upper(), "\n".join([PROSE] * 4), *some,
            " ".join(rng.choice(words) + str(rng.randrange(999)) for _ in range(30000)), "a b c <s> ▁ 漢字 \U0001f600",
            "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 3 else "h", 0, 1, "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[4], (None, PROSE, None, None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def pairs(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def test_quality_rules(docs):
    got = line_quality.judge(docs).select("id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert Counter(map(tuple, got.collect())) == Counter((i, *brute.line_counts(t)) for i, t in pairs(docs))


def test_frequent_lines_are_cut_but_never_vanish(spark):
    own = [" ".join(f"w{i}n{k}" for k in range(30)) for i in range(8)]
    rows = [(i, f"{own[i]}\nAccept all cookies", "h") for i in range(8)] + [(8, PROSE + "\nnews", "h")]
    got = {r["doc_id"]: r["text"] for r in line_quality.clean(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_docs=3, min_words=5).collect()}
    assert got[0].endswith("cookies") and got[5] == own[5] and len(got) == 9


def test_decontamination(spark, docs):
    items = [(1, PROSE), (2, "co du"), (3, None), (4, ""), (10, "Seven WIZARDS brew tea near a quiet river bank at dawn"), (1, PROSE)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.inspect(docs, benchmark, broadcast_windows=3)
    got = Counter((r["id"], r["n_words"], r["n_hit"], len(r["items"])) for r in found.collect())
    assert got == Counter((i, *brute.contamination(t, items)[:3]) for i, t in pairs(docs))
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_simhash_groups_equal_all_pairs(docs):
    rows = {(i, brute.simhash(t)) for i, t in pairs(docs) if i is not None}
    want = brute.groups(sorted(rows))
    got = {r["id"]: (r["fp"] % 2 ** 64, r["component"]) for r in simhash_groups.group(docs).collect() if r["id"] is not None}
    assert got == {i: (f, want[i]) for i, f in rows}


def test_one_document_of_each_group_stays(spark):
    other, third, fourth = (" ".join(f"{w}{i}" for i in range(40)) for w in ("red", "green", "blue"))
    rows = [(1, PROSE), (1, PROSE), (2, PROSE), (None, PROSE), (1, other), (3, other), (None, third), (None, third), (None, fourth), (4, None)]
    docs = spark.createDataFrame([(*row, "k", "d") for row in rows], "doc_id long, text string, key string, doc string")
    kept = simhash_groups.keep_one(docs)
    assert kept.schema == docs.schema
    assert Counter(map(tuple, kept.select("doc_id", "text").collect())) == Counter(
        [(1, PROSE), (1, other), (None, third), (None, fourth), (4, None)])


def test_masks_cover_all_differences():
    masks = simhash_groups.covering_masks(list(range(64)))
    assert all(any(not m & d for m in masks) for d in (
        sum(1 << b for b in bits) for bits in itertools.combinations(range(64), 3)))


def test_crowded_buckets_lose_no_link(spark):
    rng = random.Random(1)
    values = {rng.getrandbits(64) for _ in range(2)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(30), 2)) for v in values for _ in range(300)}
    prints = spark.createDataFrame([(simhash_groups._signed(v),) for v in values], "fp long")
    links = [(r["src"] % 2 ** 64, r["dst"] % 2 ** 64) for r in simhash_groups.near_links(prints, crowded=10).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)
    root = {v: v for v in values}
    before = None
    while before != root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    want = brute.groups([(v, v) for v in sorted(values)])
    assert root == want


def test_token_counts_equal_the_library(docs, model):
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    got = token_counts.with_token_counts(docs, model).select("doc_id", "n_tokens")
    assert Counter(map(tuple, got.collect())) == Counter((i, len(library.encode(t or ""))) for i, t in pairs(docs))


def test_encoding_round_trip(docs, model):
    got = sentencepiece_codec.decode(sentencepiece_codec.encode(docs, model), model)
    assert got.where(~F.col("decoded").eqNullSafe(F.translate(F.coalesce("text", F.lit("")), "▁", " "))).count() == 0


def test_encoding_tells_what_it_restored(spark, model, monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "BATCH", 8)
    texts = [None, "", " two  spaces\n", "plain words", "plain words", "x\u2581y", "\U0001f984" * 3000]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id int, text string, token_ids string")
    got = {r["doc_id"]: r for r in sentencepiece_codec.encode(rows.coalesce(1), model, restored_col="same").collect()}
    assert [got[i]["same"] for i in range(len(texts))] == [True, True, True, True, True, False, True]
    assert got[0]["token_ids"] == got[1]["token_ids"] == []
    assert got[3]["token_ids"] == got[4]["token_ids"] != []
    assert got[0]["text"] is None
    assert sentencepiece_codec.encode(rows.limit(0), model).collect() == []


def test_best_segmentation_equals_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "ba": -4.0, "aba": -5.5, "bab": -4.5}
    segmenter = sentencepiece_codec.Segmenter({p: i for i, p in enumerate(scores)}, scores, {}, 99)

    def ways(text):
        return [[]] if not text else [[p, *rest] for p in scores if text.startswith(p) for rest in ways(text[len(p):])]

    pieces = list(scores)
    for text in map("".join, itertools.product("ab", repeat=7)):
        every = [sum(map(scores.get, way)) for way in ways(text)]
        assert math.isclose(sum(scores[pieces[i]] for i in segmenter.encode(text)), max(every))
        assert math.isclose(word_lattices.forward(text, scores, 3, -9.0), math.log(sum(map(math.exp, every))))


def test_likelihood(docs, model):
    rows = pairs(docs)
    tokens = {k: [*(t or "").encode().lower().split(), None] for k, (_, t) in enumerate(rows)}
    seen = Counter(w for k, (i, _) in enumerate(rows) if i is not None and i % 2 for w in tokens[k])
    total, kinds = sum(seen.values()), len(seen)
    got = lattice_likelihood.score(docs, model, F.col("doc_id") % 2 == 1, common_words=5).collect()
    want = Counter((i, len(tokens[k]), sum(seen[w] > 0 for w in tokens[k]), total,
                    round(sum(math.log10((seen[w] + 1) / (total + kinds + 1)) for w in tokens[k]), 4)) for k, (i, _) in enumerate(rows))
    assert Counter((r["id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in got) == want
    assert all(r["score"] < 0 for r in got)


def test_quality_ranking_on_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    got = jobs.document_quality_scores(spark, root).where("held_out").join(labels, "doc_id").collect()
    assert sum(r["predicted"] == r["quality"] for r in got) >= 0.95 * len(got) > 0


def labelled_texts(spark, n):
    """Made-up texts of digits and letters, two good ones for each bad one."""
    text = F.concat_ws(" ", F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20),
                       F.repeat(F.lit("a"), (F.col("id") * 7919 % 5003 + 200).cast("int")))
    return spark.range(n).select(F.col("id").alias("doc_id"), text.alias("text"), F.when(F.col("id") % 3 > 0, 1).otherwise(0).alias("quality"))


def test_quality_cut_counts_all_labels(spark):
    rows = labelled_texts(spark, 18000).withColumn("doc_id", F.col("doc_id").cast("string"))
    ranking = pairwise_quality.fit(rows.select("doc_id", "text"), rows.select("doc_id", "quality"))
    scored = pairwise_quality.score(rows, ranking)
    assert scored.where("score < 0.5 - 1e-9").count() <= 6000 <= scored.where("score < 0.5 + 1e-9").count()  # equal scores at the cut


def test_pipeline_classifier_learns_from_all_labels(spark, tmp_path):
    rows = labelled_texts(spark, 27500).where(crc32_remainder("doc_id", 3) != 1)  # none is held out
    rows.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    good, kept = rows.where("quality = 1").count(), corpus_pipeline.quality_classifier(spark, rows.select("doc_id", "text"), str(tmp_path)).count()
    assert good > 10000 and abs(kept - good) <= 9  # a few texts have equal scores at the cut


def test_pipeline_classifier_holds_no_label_back(spark, tmp_path):
    rows = labelled_texts(spark, 3000).where(crc32_remainder("doc_id", 3) == 1)  # the ids that a held-out test leaves out
    rows.select("doc_id", "quality").write.parquet(f"{tmp_path}/labels.parquet")
    good, kept = rows.where("quality = 1").count(), corpus_pipeline.quality_classifier(spark, rows.select("doc_id", "text"), str(tmp_path)).count()
    assert rows.count() > good and abs(kept - good) <= 9


def test_quality_groups_hold_every_document(spark, monkeypatch):
    monkeypatch.setattr(pairwise_quality, "GROUP", 50)
    monkeypatch.setattr(pairwise_quality, "LEAST", 20)
    rows = spark.range(1000).select("id", F.when(F.col("id") < 30, 0).otherwise(1).alias("label"), F.array(F.col("id").cast("double")).alias("x"))
    groups = [[np.frombuffer(r[k]).tolist() for k in ("good", "bad")] for r in pairwise_quality.comparison_groups(rows, {0: 30, 1: 970}).collect()]
    assert len(groups) == 20 and all(len(set(bad)) == len(bad) >= 8 for _, bad in groups)
    assert sorted(x for good, _ in groups for x in good) == list(range(30, 1000)) and {x for _, bad in groups for x in bad} == set(range(30))


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    ranking = pairwise_quality.fit(docs, none)
    assert {r["score"] for r in pairwise_quality.score(docs, ranking).collect()} == {0.5}


def test_shards(docs, spark):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") * 37 % 501).cast("int")).alias("text"))
    rows = byte_sharding.assign_shards(many.unionByName(docs.select("doc_id", "text")), 7, fan_in=40).collect()
    slots, groups, sizes = {}, {}, Counter()
    for r in rows:
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault((r["text_crc32"], r["size"]), set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(g) == 1 for g in groups.values())
    assert len(rows) == 3000 + docs.count() and max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 7


def test_differencing_puts_entries_of_a_row_apart():
    loads = np.random.default_rng(3).integers(0, 99, (50, 4))
    assert all(sorted(row) == [0, 1, 2, 3] for row in byte_sharding.difference(loads).tolist())


def test_url_verdicts(spark):
    urls = ["https://A.Example.org/es/1?x", "http://b.example.org/en/12", "ftp://example.com/de/#a", "//no", None, "http://x.net", "http://org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_templates.judge(pages, jobs.URL_RULES).collect()}
    assert got == {0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("b.example.org", "/en/12", "example.org/en/1", "block"),
                   2: ("example.com", "/de/", "com/de/", "block"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                   5: ("x.net", "", None, "allow"), 6: ("org", "/a", "org/", "allow")}


def test_urls_without_a_rule_follow_their_template(spark):
    rules = [("shop.net", "/offers/1", "block"), ("shop.net", "/news/1", "allow")]
    urls = [f"http://shop.net/{part}/{k}{i:02}" for part in ("offers", "news") for k, n in ((1, 60), (2, 5)) for i in range(n)]
    urls += [f"http://shop.net/about/{i}" for i in range(5)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_templates.judge(pages, rules).where("rule is null").collect()
    assert Counter((r["template"], r["verdict"]) for r in got) == {
        ("/offers/*", "block"): 5, ("/news/*", "allow"): 5, ("/about/*", "allow"): 5}


def test_branches_merge_unless_their_shares_differ(spark):
    """Labelled urls of each branch, blocked ones among them, and what a url without a rule gets."""
    branches = {"sold": (100, 74, "block"), "read": (100, 30, "allow"), "new": (4, 2, "allow"), "none": (0, 0, "allow"), "bad": (80, 76, "block")}
    rules = [("shop.net", f"/{name}/{k}", verdict) for name in branches for k, verdict in ((1, "block"), (2, "allow"))]
    urls = [f"http://shop.net/{name}/{1 if i < bad else 2}{i:03}" for name, (n, bad, _) in branches.items() for i in range(n)]
    urls += [f"http://shop.net/{name}/9{i}" for name in branches for i in range(12)]
    got = url_templates.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    found = {(r["template"], r["verdict"], round(r["blocked_share"], 9)) for r in got.where("rule is null").collect()}

    all_n, all_bad = sum(n for n, _, _ in branches.values()), sum(bad for _, bad, _ in branches.values())
    prior = (all_bad + 10 * (all_bad + 1) / (all_n + 2)) / (all_n + 10)

    def differs(n, bad):
        share = all_bad / all_n
        chance = (share * (1 - share) * (1 / n + 1 / (all_n - n))) ** 0.5 if n else 0
        return n > 0 and abs(bad / n - (all_bad - bad) / (all_n - n)) > 1.96 * chance

    pool = [(n, bad) for n, bad, _ in branches.values() if not differs(n, bad)]
    want = set()
    for name, (n, bad, verdict) in branches.items():
        n, bad = (n, bad) if differs(n, bad) else map(sum, zip(*pool))
        want.add((f"/{name}/*", verdict, round((bad + 10 * prior) / (n + 10), 9)))
    assert found == want


def test_main_text(spark):
    page = ("<html><head><title>T</title><script>x='<p>'</script></head><body><nav><a>Home</a></nav><article><h1>A &amp; B</h1>"
            "<p>One <b>t</b>wo\n three<p>{}</p><p>Rate this page</p><div class='comments'>hi</div></article><footer>c</footer>")
    rows = [(i, f"http://h.org/{i}", page.format(f"own{i}")) for i in range(9)] + [(9, None, None), (10, "http://h.org/", "")]
    got = {r["id"]: r["text"] for r in template_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == "A & B One two three own3 Rate this page" and got[9] == got[10] == ""
    assert template_extraction.main_text(rows[2][2]) == "A & B One two three own2 Rate this page"


def test_copied_pages_are_no_template(spark):
    def page(i, own, tag):
        return f"<body><div class='ad'>Offer {i}</div><{tag}><h1>Title {own}</h1><p>Story {own}</p></{tag}><div>Rate this page</div>"

    owns = ["same"] * 12 + [f"own{i}" for i in range(8)]
    rows = [(i, f"http://{tag}.org/?page={i}", page(i, own, tag)) for tag in ("article", "section") for i, own in enumerate(owns)]
    rows += [(i, "http://edited.org/", page(i, "same", "main").replace("</main>", f"<p>Read {i} times</main>")) for i in range(9)]
    got = template_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = [f"Title {own} Story {own}" for own in owns * 2] + [f"Title same Story same Read {i} times" for i in range(9)]
    assert Counter((r["id"], r["url"], r["text"]) for r in got) == Counter((i, url, text) for (i, url, _), text in zip(rows, want))


def test_the_template_finds_the_story_and_the_labels(spark):
    """Made-up pages: those of one host have no article element, those of the other have labelled boxes in it."""
    plain = ("<body><div class='top'>Daily {0} news</div><div class='wrap'><div class='story'><h2>Title {0}</h2><p>{1}</p></div>"
             "<div class='more'>Read {0} too</div></div>")
    boxed = ("<article><h1>Title {0}</h1><p>Read more</p><p>{1}</p><div class='rating'><h3>Your vote</h3><p>Mean {0}</p></div>"
             "<div class='comment-list'><p>I like {0}</p></div><section id=comments_area>So do I</section></article>")
    rows = [(i, f"http://{host}.org/{i}", page.format(i, f"{PROSE} {i}")) for host, page in (("plain", plain), ("boxed", boxed)) for i in range(8)]
    got = {(r["url"], r["text"]) for r in template_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == ({(f"http://plain.org/{i}", f"Title {i} {PROSE} {i}") for i in range(8)}
                   | {(f"http://boxed.org/{i}", f"Title {i} Read more {PROSE} {i} Mean {i}") for i in range(8)})
    assert template_extraction.main_text(rows[0][2]).startswith("Daily") and "Your vote" in template_extraction.main_text(rows[8][2])


def test_templates_equal_plain_classes(spark):
    """Classes found by comparing whole lists of pages."""
    rng = random.Random(4)
    boxes = ["<nav>Home</nav>", "<div class=a>A {0}</div>", "<div class=b><p>B</p></div>", "<ul><li>{0}<li>x</ul>", "<p>C</p><p>C</p>"]
    pages = [(f"http://{h}.org/", "".join(b.format(i) for b in boxes if rng.random() < .8) + f"<p>{PROSE} {i % 9}") for i in range(40) for h in "pq"]
    found = {}
    for host in "pq":
        contents = {}
        for url, page in pages:
            if url[7] == host:
                content, tokens = template_extraction.template_tokens(page)
                contents[content] = min(contents.get(content, tokens), tokens)
        holders = {}
        for content, tokens in contents.items():
            for token, _, _ in tokens:
                holders.setdefault(token, set()).add(content)
        classes = {}
        for token, held in holders.items():
            if len(held) >= 5 and 2 * len(held) >= len(contents):
                classes.setdefault(frozenset(held), set()).add(token)
        found[f"{host}.org"] = set().union(*(c for c in classes.values() if len(c) > 1))
    got = template_extraction.deduce_templates(spark.createDataFrame(pages, "url string, html string"), "url", "html")
    assert {r["host"]: set(r["template"]) for r in got.collect()} == found and all(found.values())


@pytest.mark.parametrize("page", [
    "<html id=menu><body class='has-sidebar no-ad'><div class=\"share-price\">{}</div>", "<body class='sidebar'><main id='share'>{}</main>",
    "<article class='post comments-open comment'>{}</article>", "<div data-role='widget'>{}</div>"])
def test_names_mark_whole_and_never_the_page_or_article(page):
    aside = "<div class='wide Sidebar'>x</div><p id=related>y</p>"
    assert template_extraction.main_text(page.format(f"<p>Story</p>{aside}")) == "Story"


def test_deeply_nested_pages_keep_their_article():
    page = "<div><article><p>One</p>" + "<ul>" + "<li><div>x</div>" * 150 + "<div>" * 150 + "</div>" * 150 + "</ul><p>Two</p></article></div>"
    assert template_extraction.main_text(page) == " ".join(["One", *"x" * 150, "Two"])


@pytest.mark.parametrize("name", ["svg-icon", "template-card", "select-menu", "script-note"])
def test_custom_elements_hide_no_text(name):
    page = f"<article><p>One</p><{name} size=2>Two</{name}><p>Three</p><svg><text>x</text></svg><script>y</script\n><p>Four</p></article>"
    assert template_extraction.main_text(page) == "One Two Three Four"


def test_ids_can_be_text(docs, model):
    named = docs.withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    got, want = ({(r["id"], r["n_tokens"], round(r["score"], 6)) for r in lattice_likelihood.score(d, model, F.lit(True)).collect()} for d in (named, docs))
    assert got == {(i if i is None else f"d{i}", *rest) for i, *rest in want}


def test_empty_tables(spark, docs, model):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([(1, PROSE)], "item_id long, text string")
    assert line_quality.judge(none).count() == line_quality.clean(none).count() == 0
    assert simhash_groups.group(none).count() == decontamination.inspect(none, items).count() == 0
    assert byte_sharding.assign_shards(none, 4).count() == 0
    assert lattice_likelihood.score(none, model, F.lit(True)).count() == 0
    assert pairwise_quality.score(none, pairwise_quality.fit(none, labels)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert template_extraction.extract(pages).count() == url_templates.judge(pages, jobs.URL_RULES).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    docs = docs.withColumns({c: F.lit("own") for c in ("_id", "id", "_host", "_cut", "cut_lines", "text_hash", "_text_hash", "key", "doc")})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns
        docs = after
    assert 600 < docs.count() < 1000
