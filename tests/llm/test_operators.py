"""Document operators on small rows, against direct computations. All texts and credentials are made up."""

import hashlib
import io
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickfunnel.llm import (
    archives, fingerprints, language, main_text, mixing, near_duplicates, packing, repeated_passages, secrets, top_k,
)
from clickfunnel.plans.storage import stage_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, lang string, position string, start string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, a shared passage, one very long, odd and empty ones."""
    base, passage = prose(1, 300), prose(2, 70)
    rows = [base, base, base.replace(" ", "\n", 3), "x " + base, base + " y z", None, "", " \t\n", "one", "one", "éß 漢字   word"]
    rows += [prose(10 + i, 40) + " " + passage + " " + prose(30 + i, 40) for i in range(4)]
    return [*rows, prose(3, 30_000), " ".join(["same"] * 200), " ".join(["same"] * 120)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns have names that operators use themselves."""
    rows = [(i, text, None if i % 5 == 0 else f"s{i % 3}", None, "extra", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs, no_docs, texts):
    found = {row["doc_id"]: row for row in near_duplicates.near_duplicates(docs).collect()}
    first, links, parent = {}, Counter(), list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, text in enumerate(texts):
        j = first.setdefault(text or "", i)
        parent[root(i)] = root(j)
    sets = {i: shingles(text) for text, i in first.items()}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links.update((i, j))
                parent[max(root(i), root(j))] = min(root(i), root(j))
    for i, text in enumerate(texts):
        copy = first[text or ""]
        assert (found[i]["class_id"], found[i]["copy_of"], found[i]["n_links"]) == (root(i), copy, links[copy])
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_many_near_copies_are_linked_across_blocks(spark):
    """300 texts that differ in one word each: every pair is linked, though they fill several blocks."""
    words = prose(5, 120).split()
    rows = [(i, " ".join([*words[:i % 120], f"edit{i}", *words[i % 120 :]])) for i in range(300)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["class_id"] for row in found} == {0}
    sets = [shingles(text) for _, text in rows]
    expected = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert [row["n_links"] for row in sorted(found, key=lambda row: row["doc_id"])] == expected


def test_repeated_passages_equal_brute_force(docs, no_docs, texts):
    found = {row["doc_id"]: row for row in repeated_passages.remove_repeats(docs).collect()}
    owner = {}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - 49):
            if owner.setdefault(tuple(words[at : at + 50]), i) < i:
                gone.update(range(at, at + 50))
        kept = " ".join(word for at, word in enumerate(words) if at not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["text"]) == (len(words), len(gone), kept)
    assert repeated_passages.remove_repeats(no_docs).count() == 0


def test_packing_keeps_every_token_once(spark, docs, no_docs, texts, tokenizer_path):
    pieces = packing.pack(stage_table(packing.tokenize(docs, tokenizer_path, capacity=256), "pieces"), capacity=256, group_size=50).collect()
    tokenizer = packing.WordIds(tokenizer_path).tokenizer
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    for i, text in enumerate(texts):
        ids = [x for piece in sorted(by_doc[i], key=lambda piece: piece["start"]) for x in piece["ids"]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
    for sequence in by_sequence.values():
        end = 0
        for piece in sorted(sequence, key=lambda piece: piece["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 256
    assert packing.pack(stage_table(packing.tokenize(no_docs, tokenizer_path), "pieces")).count() == 0


def test_word_ids_equal_those_of_the_whole_text(tokenizer_path):
    ids = packing.WordIds(tokenizer_path, most=7)  # so few that words are forgotten and met again
    text = "It's DON'T stop... (Now) now, NOW! a1b2, 3.14% x² <|endoftext|> <|ENDOFTEXT|>. é! É, e\u0301? İstanbul, ΟΔΟΣ. 漢字。 a\tb; -- '' 's. l'été, \U0001f600!\u0338 =\u0338 a_b_ "
    for whole in (text, text * 3, text.replace(" ", ""), text.replace(" ", "\n")):
        assert ids.of(whole).tolist() == [*ids.tokenizer.encode(whole, add_special_tokens=False).ids, packing.END_OF_DOCUMENT]


def test_first_fit_decreasing_uses_the_first_sequence_with_room():
    lengths = np.array([5, 7, 3, 2, 6])
    places, offsets = packing.first_fit_decreasing(lengths, 10)
    assert places.tolist() == [2, 0, 0, 1, 1] and offsets.tolist() == [0, 0, 7, 6, 0]


def test_word_ids_of_random_text(tokenizer_path):
    """Words of letters that change when lower-cased or composed, next to symbols and marks, give the whole text's ids."""
    ids, rng = packing.WordIds(tokenizer_path), random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choices("abZİIıßŉǅÉéñþ٣½²ΣΩ\u0301\u0307\u212a漢'’s=*:.,-_ \n\t\xa0\x85", k=rng.randint(1, 9)))
        assert ids.of(text).tolist() == [*ids.tokenizer.encode(text, add_special_tokens=False).ids, packing.END_OF_DOCUMENT], repr(text)


def test_languages_are_told_apart(spark):
    """Made-up languages with letters of their own; held-out texts are told apart, odd ones are undetermined."""
    letters = {"aa": "abcdefgh ", "bb": "hijklmno ", "cc": "qrstuvwx "}
    rng = random.Random(4)
    rows = [(i, "".join(rng.choices(letters[lang], k=80)), lang) for i in range(60) for lang in letters]
    rows += [(100, None, "aa"), (101, "12 !?", "bb"), (102, "", None), (103, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit("old"))
    found = language.identify(docs, language.train(docs, F.col("doc_id") < 40)).collect()
    for row in found:
        unclear = row["doc_id"] in (100, 101, 102)
        assert 0 <= row["score"] <= 1 and (row["lang_pred"] == "und") == unclear
        assert unclear or row["lang_pred"] == (row["lang"] or "aa")
    model = language.train(docs, F.col("doc_id") < 40)
    odd = language.identify(spark.createDataFrame([("½ ²",), ("4 ٣ _",)], "text string"), model)
    assert {tuple(row)[1:] for row in odd.collect()} == {("und", 0.0)}
    plan = language.identify(docs, model).where("lang_pred <> 'und'").select("text", "lang_pred")
    assert plan._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    none = language.train(docs.limit(0), F.lit(True))
    assert {row["lang_pred"] for row in language.identify(docs, none).collect()} == {"und"}


def test_every_language_is_learned_from_few_different_texts(spark, monkeypatch):
    """Copies count once, and neither a language with few different texts nor a rare one is left out."""
    rows = [(f"copied text {i % 2}", "hot") for i in range(2000)] + [(f"text {i}", "many") for i in range(50)]
    rows += [(f"rare {i}", f"r{i:03}") for i in range(220)]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    monkeypatch.setattr(language, "fit", lambda texts, languages: list(zip(languages, texts, strict=True)))
    sample = language.train(docs, F.lit(True), per_language=5)
    assert len(sample) == len(set(sample)) and set(sample) <= {(lang, text) for text, lang in rows}
    assert Counter(lang for lang, _ in sample) == {"hot": 2, "many": 5, **{f"r{i:03}": 1 for i in range(220)}}
    assert len(language.train(docs, F.lit(True), most=10)) == 222


def test_languages_beyond_the_landmarks_are_predicted():
    """Made-up languages of one letter each; every one gets a landmark."""
    names = [chr(0x4E00 + 7 * i) for i in range(12)]
    model = language.fit([name * 5 for name in names for _ in range(3)], [name for name in names for _ in range(3)], landmarks=4)
    for name in names:
        present = np.zeros(language.BUCKETS, np.float32)
        present[language.gram_buckets(name * 7)] = 1
        sums = present @ model.weights[:-1]
        assert model.languages[(sums[:-1] / np.sqrt(sums[-1]) + model.weights[-1, :-1]).argmax()] == name


def test_secret_positions_and_masks(spark):
    """The credentials are made up for the test."""
    rng = random.Random(6)
    key = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=64))
    rows = [
        (0, 'é漢 API_KEY = "abcdefghijkl" end'), (1, "password: short"), (2, "AKIA" + "Z" * 14 + " deadbeefdeadbeef"), (3, None), (4, ""),
        (5, f"see {key} here"), (6, "a " + "thequickbrownfoxjumpsoverthelazydogandrunsawayfromallthepeople" + " b"), (7, "token=secret=aaaabbbbccccdddd"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit("kept"))
    cutoffs = secrets.calibrate(docs)
    found = {row["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in row["spans"]] for row in secrets.find_secrets(docs, cutoffs).collect()}
    assert found[0] == [("assign", 3, 26)]
    assert found[2] == [("access", 0, 18), ("hex", 19, 35)]
    assert found[5] == [("random", 4, 68)]
    assert found[7] == [("assign", 0, 29), ("hex", 13, 29)]
    assert not any(found[i] for i in (1, 3, 4, 6))
    masked = {row["doc_id"]: row["text"] for row in secrets.redact(docs, cutoffs).where("spans = 'kept'").collect()}
    assert masked[0] == 'é漢 [secret]" end' and masked[2] == "[secret] [secret]" and masked[7] == "[secret]" and masked[3] is None
    assert secrets.find_secrets(docs.limit(0), secrets.calibrate(docs.limit(0))).count() == 0


def test_thousands_of_secrets_in_one_text(spark):
    """The made-up text mixes hashes, assignments and random keys, some of which touch each other."""
    rng = random.Random(5)
    hashes = ["".join(rng.choices("0123456789abcdef", k=32)) for _ in range(3000)]
    keys = ["".join(rng.choices(secrets.ENCODINGS[-1][1][:62], k=40)) for _ in range(3000)]
    parts = [rng.choice((f"é {h} {k}", f"token={k} 漢", f"{k}token={h}", f"{k} {h}{k}")) for h, k in zip(hashes, keys)]
    text = "\n".join(parts)
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    cutoffs = secrets.calibrate(docs)
    row = secrets.find_secrets(docs, cutoffs).first()
    base = [(s["start"], s["end"]) for s in row["base_spans"]]
    runs = docs.select(F.explode(secrets.random_runs("text")).alias("run")).select("run.*").collect()
    enough = [(r["start"], r["end"]) for r in runs if r["group"] in cutoffs.by_group and r["chance"] >= cutoffs.by_group[r["group"]]]
    clear = [(start, end) for start, end in enough if not any(s < end and start < e for s, e in base)]
    assert [(m.start(), m.end()) for m in re.finditer("[0-9a-f]{16,}", text)] == [(s["start"], s["end"]) for s in row["base_spans"] if s["kind"] == "hex"]
    assert [(s["start"], s["end"]) for s in row["spans"]] == sorted(base + clear) and len(clear) > 500
    kept, at = [], 0
    for start, end in sorted(base + clear):
        kept += [text[at:start], "[secret]"] if start >= at else []
        at = max(at, end)
    assert secrets.redact(docs, cutoffs).first()["text"] == "".join(kept) + text[at:]


def test_rulers_are_no_secrets_and_padding_is_no_part_of_the_test(spark):
    """The keys are made up for the test."""
    key = "q7Zt0KfXw2LbVn8RjY4mPc"
    texts = ["Title\n" + "=" * 25, "a" + "=" * 20, "=" * 30 + "b", "-" * 40, f"session={key}== end", f"{key[:18]}=="]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.calibrate(docs, false_share=1.0)).orderBy("doc_id").collect()
    assert [[(s["start"], s["end"]) for s in row["spans"]] for row in found] == [[], [], [], [], [(8, 32)], [(0, 20)]]


def test_short_keys_are_found_among_many_ordinary_runs(spark):
    """The keys are made up for the test; addresses, copies and rulers far outnumber them."""
    rng = random.Random(12)
    keys = ["".join(rng.choices(alphabet, k=size)) for alphabet, size in (("0123456789ABCDEF", 32), ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32), (secrets.ENCODINGS[-1][1][:62], 20))]
    slugs = [prose(100 + i, 9).replace(" ", "-")[: 20 + i % 25] for i in range(400)]
    texts = [f"see {key} here" for key in keys] + [f"at {slug} now" for slug in slugs] + ["-" * (20 + i % 30) for i in range(100)] + [f"at {slugs[0]} now"] * 1000
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: [(s["start"], s["end"]) for s in row["spans"]] for row in secrets.find_secrets(docs, secrets.calibrate(docs)).collect()}
    assert [found[i] for i in range(3)] == [[(4, 4 + len(key))] for key in keys]
    assert sum(map(bool, found.values())) == 3


def test_fingerprints_estimate_likeness(spark, texts):
    longest = prose(3, 8000)
    pairs = [(longest, longest[: len(longest) // 2]), (texts[0], texts[0]), (None, ""), ("one", "two"), (texts[0], prose(9, 300))]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumn("a", fingerprints.words(F.col("a"))).withColumn("b", fingerprints.words(F.col("b")))
    rows = rows.withColumn("x", fingerprints.sketch("a")).withColumn("y", fingerprints.sketch("b"))
    both = fingerprints.merge(F.col("x"), F.col("y"))
    found = rows.select(fingerprints.likeness(F.col("x"), F.col("y")), fingerprints.containment(F.col("y"), F.col("x")), (both == F.col("x"))).collect()
    assert abs(found[0][0] - 0.5) < 0.05 and found[0][1] > 0.99 and found[0][2]
    assert [row[0] for row in found[1:]] == [1.0, 1.0, 0.0, 0.0]


def test_mix_meets_targets(spark):
    rng = random.Random(8)
    sizes = {"a": 50, "b": 400, None: 300}
    rows = [(i, prose(i, rng.randint(1, 9)), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(5000, None, "b"), (5001, " ", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("threshold", F.lit("extra"))
    words, taken = Counter(), Counter()
    for _, text, source in rows:
        words[source] += len(WORD.findall(text or ""))
    for row in mixing.mix(docs).collect():
        taken[row["source"]] += len(WORD.findall(row["text"] or ""))
    total, most = sum(words.values()), 3 * words["a"]
    targets = {"a": most, "b": (total - most) * 2 / 7, "c": 0, None: (total - most) * 5 / 7}
    assert all(abs(taken[source] - target) <= 9 for source, target in targets.items())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, [float(x) for x in rng.integers(-8, 8, 12) / 8]) for i in range(300)]
    odd = [(300, None), (301, [1.0, None] * 6), (302, [float("nan")] * 12), (303, [float("inf")] * 12)]
    codes = top_k.quantise(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), "vec_id", "embedding")
    found = top_k.top_k(codes.where("id % 50 = 0"), codes, k=5, query_block=4, vector_block=64).collect()
    exact = np.floor(256 * np.array([v for _, v in vectors])).astype(int)
    for query in range(0, 300, 50):
        scores = exact @ exact[query]
        best = sorted((-int(score), i) for i, score in enumerate(scores) if i != query)[:5]
        assert sorted((row["rank"], -row["score"], row["vec_id"]) for row in found if row["query_id"] == query) == [(n + 1, *x) for n, x in enumerate(best)]
    assert top_k.top_k(codes.limit(0), codes).count() == 0
    few = codes.where("id < 3")
    assert top_k.top_k(few.where("id = 0"), few).count() == 2


def test_archives_round_trip(spark, tmp_path):
    pages = [(0, "http://a.example/", "<p>é漢</p>" * 900), (1, None, None), (2, "http://b.example/", ""), (3, "http://a.example/x", "<p>é漢</p>" * 900), (4, None, "WARC/1.1\r\n\r\n")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives.write_archives(frame, str(tmp_path / "a"), segment_bytes=1000, chunk_bytes=77)
    found = {row["record_id"]: row for row in archives.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(found) == 5 and all(row["complete"] for row in found.values())
    for key, url, html in pages:
        row = found[f"<urn:record:{key}>"]
        assert row["url"] == url and row["record_type"] == ("revisit" if key in (2, 3) else "response")
        assert row["payload"] == (b"" if key in (2, 3) else (html or "").encode())
    archives.write_archives(frame.limit(0), str(tmp_path / "none"))
    assert archives.read_archives(spark, str(tmp_path / "none")).count() == 0


def test_records_that_lack_a_segment_are_incomplete(spark, tmp_path):
    archives.write_archives(spark.createDataFrame([(7, None, "x" * 5000)], "page_id long, url string, html string"), str(tmp_path / "a"), segment_bytes=1000)
    records = list(archives.parse_records(io.BytesIO(b"".join(row["value"] for row in spark.read.format("text").option("wholetext", True).load(str(tmp_path / "a")).selectExpr("cast(value as binary) value").collect()))))
    assert len(records) == 6
    blocks = [b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n" for fields, block, _ in records]
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "part.warc").write_bytes(b"".join(blocks[:2] + blocks[3:]))
    row = archives.read_archives(spark, str(tmp_path / "b")).first()
    assert not row["complete"] and row["payload"] is None


def test_main_text(spark):
    """Pages without article elements share a notice that only repetition gives away."""
    page = "<html><body><nav>Menu</nav><div>Read our rules</div><div><p>Story {0} &amp; more<p>part <b>tw</b>o {0}</div><div class='ad-box'>Buy</div></body></html>"
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(30)]
    rows += [
        (100, "http://b.example", "<main><h1>Head</h1><p>text &lt;b&gt;<div class=comments>no</div></main>after<footer>x"), (101, None, None), (102, None, ""),
        (103, None, "plain  text"), (104, None, "<article>unclosed <script>var t='</p>'</script><p>end"), (105, None, "<nav>only menu</nav>"),
    ]
    found = {row["page_id"]: row["text"] for row in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[100] == "Head text <b>" and found[101] == found[102] == found[105] == ""
    assert found[103] == "plain text" and found[104] == "unclosed end"
    assert found[3] == "Story 3 & more part two 3"


def test_names_drop_no_article_text():
    kept = {
        "<article class='post has-sidebar comments-open'>text</article>": "text", "<main class='with-sidebar'>text</main>": "text",
        "<article><section id='related-work'>a</section><h2 id='search-algorithms'>b</h2><h2 id=search>c</h2></article>": "a b c",
        "<article><section id='search'><h2>Search</h2>a</section><div id='search'>no</div></article>": "Search a",
        "<p>a<svg/>b</p><svg-icon>c</svg-icon><svg class=x><path d='' />no</svg>d": "ab c d",
        "<div class='site-footer'>no</div><div data-id='ad'>a</div><div class='comments-area'><article class='comment'>no</article></div>": "a",
    }
    assert {html: main_text.main_text(html, set()) for html in kept} == kept


def test_repeated_blocks_are_cut_inside_articles_and_copies_count_once(spark):
    page = "<article id='post-{0}' class='post-{0}'><p>Read our rules</p><p>Story {0}</p></article>"
    rows = [(i, "http://a.example/1", page.format(i)) for i in range(20)] + [(100 + i, "http://a.example/2", page.format(0)) for i in range(200)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in found} == {i: f"Story {i if i < 100 else 0}" for i, *_ in rows}


@pytest.mark.parametrize("pages", [20, 400])
def test_headings_stay_with_their_text(spark, pages):
    """Headings that all recipes share stay, a repeated notice goes with its own heading, whatever the number of pages."""
    page = "<article><h1>Cake {0}</h1><h2>Ingredients</h2><ul><li>{0} eggs</ul><h2>Method</h2><h3>Baking</h3><p>Stir {0} times</p><h2>Rules</h2><p>Be kind</p></article>"
    docs = spark.createDataFrame([(i, "http://a.example/1", page.format(i)) for i in range(pages)], "page_id long, url string, html string")
    found = {row["page_id"]: row["text"] for row in main_text.extract_main_text(docs).collect()}
    assert found == {i: f"Cake {i} Ingredients {i} eggs Method Baking Stir {i} times" for i in range(pages)}


def test_digest_of_remaining_text(docs, texts):
    found = {row["doc_id"]: row["kept_sha256"] for row in repeated_passages.remove_repeats(docs, digest=True).collect()}
    assert found[0] == hashlib.sha256(" ".join(WORD.findall(texts[0])).encode()).hexdigest()
