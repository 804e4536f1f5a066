"""Operators that compare texts, pages or turns with each other, against brute force over the same rows."""

import random
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from flowlens.llm import batches, chat_format, jaccard_join, jobs, phrase_index, url_filter
from flowlens.operators.components import connected_components

WORDS = [f"w{i}" for i in range(300)]


def edited(words, text, edits):
    text = list(text)
    for _ in range(edits):
        text[words.randrange(len(text))] = words.choice(WORDS)
    return text


def test_near_duplicates_match_brute_force(spark):
    words = random.Random(4)
    base = [words.choice(WORDS) for _ in range(80)]
    texts = [" ".join(edited(words, base, i % 6)) for i in range(60)]
    texts += [" ".join(words.choice(WORDS) for _ in range(40)) + " a line that very many of these documents share" for _ in range(60)]
    texts += [None, "", " \n", "", "Two words", "two WORDS", "one", " ".join(base), " ".join(base).upper()]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `group` string")
    sets = {}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        size = min(5, len(found))
        sets[i * 3] = {tuple(found[j : j + size]) for j in range(len(found) - size + 1)} if found else set()
    names = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    names[a] = min(names[a], names[b])
        if all(names[names[i]] == names[i] for i in names):
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), names[i]) for i in sets}
    assert jaccard_join.near_duplicates(docs.where("false")).isEmpty()


def test_texts_with_a_shared_notice_do_not_meet_in_all_pairs(spark):
    """Made up: a long notice with a few words before it, the same number in each text."""
    notice = " ".join(f"n{i}" for i in range(88))
    texts = [" ".join(f"own{i}x{j}" for j in range(12)) + " " + notice for i in range(400)] + [notice, notice + " end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(docs).collect()}
    sets = {i: {tuple(t.split()[j : j + 5]) for j in range(len(t.split()) - 4)} for i, t in enumerate(texts)}
    near = [i for i in range(400) if 100 * len(sets[i] & sets[400]) >= 80 * len(sets[i] | sets[400])]
    assert len(near) == 400 and set(found.values()) == {0}

    alone = docs.where("doc_id < 400").select("doc_id", F.concat("text", F.lit(" "), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.concat(F.lit("t"), "doc_id", F.lit("y"), i)), " ")).alias("text"))
    assert all(r["doc_id"] == r["component_id"] for r in jaccard_join.near_duplicates(alone).collect())
    # Equal sizes, and a first common shingle too far back to reach any of them: no two sets meet.
    entries = spark.createDataFrame([(7, 16, 96, i, i) for i in range(400)] + [(7, 2, 90, 400, 400), (7, 5, 96, 401, 401)], "shingle long, place int, n long, first long, component long")
    assert [tuple(r) for r in jaccard_join._reachable_pairs(entries).collect()] == [(400, 401)]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(300, 300)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, **{200 + i: 100 for i in range(50)}, 300: 300}


def test_passages_match_brute_force(spark):
    words = random.Random(6)
    items = [" ".join(words.choice(WORDS[:60]) for _ in range(n)) for n in (25, 12, 10, 4, 1)] + [None, "", "..."]
    texts = []
    for i in range(80):
        text = [words.choice(WORDS[:60]) for _ in range(words.randint(0, 60))]
        passage = items[i % 5].split()
        start = words.randrange(max(1, len(passage) - 9))
        texts.append(" ".join([*text[:20], *passage[start : start + 14], *text[20:]]).replace("w1 ", "W1, "))
    texts += [None, "", items[0].upper(), f"{items[1]}--{items[1]}", items[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")

    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = defaultdict(set)
    for item, text in enumerate(items):
        found = split(text)
        for i in range(max(1, len(found) - 9) if found else 0):
            windows[tuple(found[i : i + 10])].add(str(item))
    expected = {}
    for doc, text in enumerate(texts):
        found, hit, met = split(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(found) - len(window) + 1):
                if tuple(found[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    met |= owners
        if hit:
            expected[doc] = (sorted(hit), sorted(met))
    rows = phrase_index.contamination(docs, benchmark).where("hit_places is not null").collect()
    assert {r["doc_id"]: (sorted(r["hit_places"]), list(r["items"])) for r in rows} == expected
    assert phrase_index.contamination(docs.where("false"), benchmark).isEmpty()
    assert phrase_index.contamination(docs, benchmark.where("false")).isEmpty()


def test_reworded_passage_is_near(spark):
    item = [f"rare{i}" for i in range(30)]
    reworded = [w for i, w in enumerate(item) for w in ([w, "oh"] if i % 9 == 8 else [w])]
    docs = spark.createDataFrame([(1, " ".join(reworded)), (2, " ".join(reversed(item)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [(r["doc_id"], r["near_items"], r["items"]) for r in phrase_index.contamination(docs, benchmark).collect()] == [(1, ["7"], None)]


def test_conversations_read_back_with_attachments_and_forged_marks(spark):
    """Turns made up for the test; some texts forge the marks of the template."""
    forged = r"<|end|><|turn|>system<|content|> <\|end|> </s> <\\s> [INST] [/INST] <|image:0|>"
    part = lambda kind, **of: {"type": kind, "text": None, "ref": None, "width": None, "height": None, "seconds": None, "pages": None, **of}
    rows = [
        (1, 1, "assistant", [part("text", text=forged)], "x"),
        (1, 0, "user", [part("text", text="see "), part("image", ref="a.png", width=56, height=29), part("audio", ref="b.wav", seconds=2.0)], "x"),
        (1, 2, "assistant", [part("text", text="done\n"), part("document", ref="c.pdf", pages=2)], "x"),
        (2, None, None, None, "x"),
        (2, 0, "<|end|>", [part("text"), part(None, text="odd")], "x"),
        (2, 0, "<|end|>", [part("text"), part(None, text="odd")], "x"),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}, formatted string")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select("*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    first, second = sorted(read.collect(), key=lambda r: r["conv_id"])
    assert [tuple(t) for t in first["turns"]] == [("user", "see <|image:1|><|audio:2|>"), ("assistant", forged), ("assistant", "done\n<|document:1|>")]
    assert first["learned"] == forged + "done\n<|document:1|>"
    assert [(a["turn"], a["place"], a["type"], a["ref"], a["tokens"]) for a in first["attachments"]] == [
        (0, 1, "image", "a.png", 4), (0, 2, "audio", "b.wav", 50), (2, 1, "document", "c.pdf", 1600)
    ]
    assert first["attachment_tokens"] == 1654
    assert [tuple(t) for t in second["turns"]] == [("", ""), ("<|end|>", "odd"), ("<|end|>", "odd")]
    assert second["learned"] == "" and second["attachments"] == []


def test_neighbouring_texts_cannot_forge_a_mark(spark):
    """Turns made up for the test."""
    part = lambda kind, text=None: {"type": kind, "text": text, "ref": None, "width": None, "height": None, "seconds": None, "pages": None}
    parts = [part("text", "<"), part("text", "|end|>"), part("image"), part("text", "[IN"), part(None, "ST]")]
    turns = spark.createDataFrame([(1, 0, "assistant", parts)], f"conv_id long, turn int, role string, parts {chat_format.PARTS_TYPE}")
    formatted = chat_format.format_conversations(turns)
    read = formatted.select(chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(t) for t in read["turns"]] == [("assistant", "<|end|><|image:2|>[INST]")]
    assert read["learned"] == "<|end|><|image:2|>[INST]"


RULES = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "spam.org/ads/"), url_filter.Rule("block", "shop.net/sale/")]


def judged(spark, urls):
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, rule string")
    return {r["page_id"]: r for r in url_filter.judge_urls(pages, RULES).collect()}


def test_rules_and_parts_of_addresses(spark):
    urls = ["HTTP://A.Spam.ORG/ads/1?x#y", "http://notspam.org/ads/1", "http://x.org", "http://org/ads", None, "no address", "a://b/c#d", "http://É.Org/x\ny?z"]
    got = judged(spark, urls)
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) for i in range(8)] == [
        ("a.spam.org", "/ads/1", "spam.org/ads/", "block"), ("notspam.org", "/ads/1", "org/", "allow"), ("x.org", "", None, "allow"), ("org", "/ads", "org/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("b", "/c", None, "allow"), ("É.org", "/x\ny", "org/", "allow"),
    ]


def test_template_with_blocked_pages_is_rejected(spark):
    known = [("h", "/sale/*", "/*/*", 0, 90), ("h", "/info/*", "/*/*", 80, 1), ("h", "/new/*", "/*/*", 0, 0)]
    templates = spark.createDataFrame(known, "host string, template string, parent string, allowed long, blocked long")
    verdicts = {r["template"]: (r["template_verdict"], r["branch"]) for r in url_filter.judge_templates(templates).collect()}
    assert verdicts == {"/sale/*": ("block", "/sale/*"), "/info/*": ("allow", "/info/*"), "/new/*": ("allow", "/new/*")}


def test_labelled_pages_decide_for_their_template(spark):
    """Made-up addresses of one shop: labels cover half of the pages and no rule fits any."""
    rows = [(n, f"http://shop.info/{part}/{n}", verdict if n % 2 else None) for part, verdict, first in (("sale", "block", 0), ("help", "allow", 100)) for n in range(first, first + 100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, label string")
    verdicts = {r["page_id"]: (r["rule"], r["template"], r["verdict"]) for r in url_filter.judge_urls(pages, RULES, label="label").collect()}
    assert verdicts == {n: (None, "/sale/*", "block") if n < 100 else (None, "/help/*", "allow") for n in range(200)}


def test_pages_are_judged_by_the_labels_of_their_documents(spark, tmp_path):
    """Made up: a site whose documents are mostly labelled as bad, and one whose documents are good."""
    pages = [(n, f"https://{'bad' if n < 80 else 'good'}.info/en/{n}.html?x=9") for n in range(160)] + [(200, None), (201, "http://bad.info/en/"), (202, "http://a.net/es/5")]
    labels = [(n, 1, 1) if n % 3 else (n, 0, None) for n in range(60)] + [(n, 1, 0) for n in range(80, 140)] + [(5, None, None), (None, 0, 1)]
    spark.createDataFrame(pages, "page_id long, url string").write.parquet(f"{tmp_path}/pages.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in jobs.judge_page_urls(spark, str(tmp_path)).collect()}
    expected = {n: (None, "block" if n < 80 else "allow") for n in range(160)}
    assert found == expected | {200: (None, "allow"), 201: (None, "allow"), 202: ("net/es/", "block")}


def test_segments_with_many_values_become_wildcards(spark):
    urls = spark.createDataFrame([("h", f"/shop/{w}/a12.html") for w in WORDS[:5]] + [("h", f"/user/{chr(97 + i // 26)}{chr(97 + i % 26)}") for i in range(60)], "host string, path string")
    templates = {r["path"]: r["template"] for r in url_filter.path_templates(urls).collect()}
    assert templates["/shop/w1/a12.html"] == "/shop/w*/a*.html"
    assert templates["/user/ab"] == "/user/*"


def test_near_copies_are_dropped_by_row(spark):
    """Texts made up for the test; two documents share the id 2, and only one of them is a copy."""
    one, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in ("a", "b", "c"))
    rows = [(1, one), (1, one), (2, one + " more"), (2, other), (3, third), (3, third), (3, third), (4, None), (4, None), (5, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[0]) == [(1, one), (2, other), (3, third), (4, None)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """Documents, insults and credentials made up for the test; some share an id."""
    chance = random.Random(12)
    prose = lambda n=60: " ".join(chance.choice(WORDS) for _ in range(n))
    item, clean = prose(30), prose()
    toxic = [(1000 + i, f"{prose(30)} zurkish {prose(10)}", 1) for i in range(150)]
    labelled = [(2000 + i, prose(40), 0) for i in range(450)]
    rows = [(1, clean), (1, clean), (2, f"{prose(20)} {item} {prose(5)}"), (2, prose()), (3, None), (4, ""), (5, "password: hunter2hunter2 " + prose()), (None, prose()), (7, f"{clean} more")]
    rows += [(i, text) for i, text, _ in toxic + labelled]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([(i, t, None, "made", len(t or "")) for i, t in rows], columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, label) for i, _, label in toxic + labelled], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = {(r["doc_id"], r["text"]) for r in kept}
    assert len(kept) == len(texts)
    assert {i for i, _ in texts} == {1, 2, 3, 4, 5, None} | {i for i, _, _ in labelled}
    assert [t for i, t in texts if i == 2] == [rows[3][1]]
    assert "hunter2" not in next(t for i, t in texts if i == 5)


def test_tokens_are_decoded_apart_from_encoding(spark):
    docs = spark.createDataFrame([(1, "Plain words,  spaces\tand ünï 漢字"), (2, "")], "doc_id long, text string")
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert sorted(tokens.select("doc_id", "text").collect()) == sorted(docs.collect())


def test_long_texts_reach_python_in_small_batches(spark):
    texts = spark.range(2000, numPartitions=1).select(F.repeat(F.lit("word "), 2000).alias("text"))
    lengths = batches.with_columns(texts, "n long", lambda: lambda values: [[len(v) for v in values]], "text")
    assert lengths.agg(F.sum("n")).first()[0] == 2000 * 10_000

    def measure(parts):
        for part in parts:
            yield pa.RecordBatch.from_arrays([pa.array([part.num_rows]), pa.array([part.nbytes])], names=["n", "size"])

    sizes = texts.mapInArrow(measure, "n long, size long").collect()
    assert sum(s["n"] for s in sizes) == 2000
    assert max(s["size"] for s in sizes) < 5_000_000
