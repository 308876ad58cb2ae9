"""Corpus jobs on small texts made up for the tests, odd rows included, against brute force or known answers."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wakeline.llm import decontaminate, language, packing, repeats, secrets, shingles, sitetree, suffixes, toxicity, vectors

WORDS = "stone river light under garden window silver morning paper yellow travel winter".split()


def text(seed, count):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(count))


def near_copy(seed, count, changed):
    words = text(seed, count).split()
    for i in changed:
        words[i] = f"new{i}"
    return " ".join(words)


TEXTS = [None, "", "  \n", "one two", "one two", text(1, 90), text(1, 90), near_copy(1, 90, [3]), near_copy(1, 90, [3, 80]), near_copy(1, 90, range(0, 90, 9)),
         text(2, 300) + " " + text(3, 60), text(4, 20) + " " + text(3, 60), "ab" * 500, text(5, 20_000), "a b c d e f", "a b c d e f g", "A  B c d e f"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)] + [(5, TEXTS[5], "en", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long").repartition(3).cache()


def brute_components(rows):
    sets = {}
    for i, t in rows:
        words = (t or "").lower().split()
        sets.setdefault(i, {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_jaccard_join_matches_brute_force(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingles.similar_components(docs).collect()}
    assert got == brute_components(enumerate(TEXTS))


def test_short_texts_with_a_word_appended_link(spark):
    pairs = [(text(100 + n, n), text(100 + n, n + 1)) for n in range(9, 17)]
    for one, two in (map(shingles.shingle_set, pair) for pair in pairs):
        common = np.union1d(one, two)
        for light in range(1, 13):
            assert np.intersect1d(shingles.join_keys(one, common, light), shingles.join_keys(two, common, light)).size, (len(one), light)
    rows = [*enumerate(t for pair in pairs for t in pair)]
    got = shingles.similar_components(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(rows)


def test_components_of_a_large_group_near_the_threshold(spark, monkeypatch):
    monkeypatch.setattr(shingles, "BLOCK", 20)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        words = list(base)
        for at in rng.choice(60, rng.integers(1, 4), replace=False):
            words[at] = f"x{rng.integers(4)}"
        rows.append((i, " ".join(words)))
    got = shingles.similar_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(rows)


def test_near_duplicates_keep_one_each(docs):
    kept = shingles.near_duplicates_dropped(docs)
    want = {group for _, group in brute_components(enumerate(TEXTS)).values()}
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(want) and kept.columns == docs.columns


def test_repeated_passages_match_brute_force(docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    starts = Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    want = []
    for i, t in rows:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if starts[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        want.append((i, np.frombuffer(t, np.uint8)[~gone].tobytes()))
    assert sorted((r["doc_id"], bytes(r["kept"])) for r in repeats.without_repeats(docs).collect()) == sorted(want)


def test_a_phrase_in_very_many_texts_is_not_cut_into_windows(spark):
    """Every text is made up: a phrase of 190 bytes between words that few or no other texts have there."""
    phrase = text(6, 30)[:190]
    rows = [(i, f"{text(i, 20)} {'abcd'[i % 4] * (i % 7)} {phrase} {i % 5 * 'xy'} {text(1000 + i, 20)}") for i in range(500)]
    starts = Counter(t[k:k + 200] for _, t in rows for k in range(len(t) - 199))
    want = {i: len({b for k in range(len(t) - 199) if starts[t[k:k + 200]] > 1 for b in range(k, k + 200)}) for i, t in rows}
    found = repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert "sequence(" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert {r["doc_id"]: sum(s["end"] - s["start"] for s in r["removed"]) for r in found.collect()} == want
    assert len(set(want.values())) > 3


def test_suffix_array():
    for data in (b"a", b"aaaa", b"banana", b"mississippi" * 9, bytes(random.Random(1).choices(range(3), k=500))):
        order = suffixes.suffix_array(np.frombuffer(data, np.uint8), len(data)).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])


def test_vectors_match_brute_force(spark):
    pick = np.random.default_rng(1)
    base = pick.normal(size=(40, 16))
    rows = [(i, (base[i % 40] + 0.02 * pick.normal(size=16)).tolist(), i % 40 % 3) for i in range(160)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, rows[0][1], None), (203, [float("nan")] * 16, 1), (204, rows[0][1], 0), (205, [1.0], 0)]
    got = vectors.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    usable = [(i, np.float32(v).astype(float), c) for i, v, c in [*rows, odd[4]]]
    links = defaultdict(int)
    for (i, v, c), (j, w, d) in combinations(usable, 2):
        if c == d and v @ w >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w):
            links[i] += 1
            links[j] += 1
    assert len(got) == len(rows) + len(odd) and all(r["n_links"] <= links[r["vec_id"]] for r in got)
    assert sum(r["n_links"] for r in got) >= 0.9 * sum(links.values())
    assert next(r["component_id"] for r in got if r["vec_id"] == 204) == 0


def test_vectors_of_every_length_link(spark):
    pick = np.random.default_rng(2)
    rows = []
    for size, count in ((16, 160), (24, 120)):
        base = pick.normal(size=(40, size))
        rows += [(len(rows) + i, (base[i % 40] + 0.02 * pick.normal(size=size)).tolist(), 1) for i in range(count)]
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    assert sum(got[i] for i in range(160)) >= 0.9 * 160 * 3 and sum(got[i] for i in range(160, 280)) >= 0.9 * 120 * 2


@pytest.mark.parametrize("size, common", [(2, 0), (16, 0), (16, 0.8), (32, 0.8), (64, 0.8), (768, 0)])
def test_vectors_just_similar_enough_meet(size, common):
    pick = np.random.default_rng(4)

    def unit(rows):
        return rows / np.linalg.norm(rows, axis=1, keepdims=True)

    one = unit(unit(pick.normal(size=(4000, size))) + common * np.eye(size)[0])
    aside = pick.normal(size=one.shape)
    aside = unit(aside - (aside * one).sum(1, keepdims=True) * one)
    cosine = pick.uniform(0.93, 0.96, (len(one), 1))
    tables = vectors.learn_tables(one, 20_000, 0.93)
    met = (tables.buckets(one) == tables.buckets(cosine * one + np.sqrt(1 - cosine ** 2) * aside)).any(1)
    assert met.mean() >= 0.95


def test_equal_vectors_get_tables():
    tables = vectors.learn_tables(np.ones((3, 1)), 3, 0.93)
    assert len(set(map(tuple, tables.buckets(np.ones((3, 1)))))) == 1


def test_language_of_few_different_texts_is_learned(spark):
    texts = {"en": ["the river runs under the old bridge"], "de": [f"das haus steht {i} jahre am alten fluss" for i in range(30)]}
    rows = spark.createDataFrame([(t, lang) for lang, some in texts.items() for t in some * (3000 // len(some))], "text string, lang string")
    model = language.fit(rows, sample=20)
    tried = spark.createDataFrame([("the old river",), ("am alten haus",)], "text string")
    assert [r["lang_pred"] for r in language.identify(tried, model).collect()] == ["en", "de"]


def test_secrets_are_found_in_every_layer(spark):
    """The credentials are made up."""
    import base64
    from urllib.parse import quote

    inner = base64.b64encode(b'token = "abcdef123"').decode()
    body = f"Password: hunter22 x {quote(inner + ' ')} AKIA{'B' * 16} {'0a' * 12} key"
    assert [(body[a:b], k) for a, b, k in secrets.plain_secrets(body)][:1] == [("Password: hunter22", "assign")]
    assert [k for *_, k in secrets.hidden_secrets(body)] == ["assign"]
    assert secrets.plain_secrets("token: abc paſsword=abcdefgh") == []
    rows = spark.createDataFrame([(1, body), (2, None), (3, "")], "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(rows).collect()}
    assert clean[2] is None and clean[3] == "" and "hunter22" not in clean[1] and inner[:10] not in clean[1]


def test_long_unbroken_text_is_searched_for_escapes_in_linear_time():
    """The credential is made up; at quadratic cost this text would take hours."""
    word = "x." * 500_000
    body = f"{word} &#116;oken=abcdef123 %74oken=abcdef123"
    assert secrets.hidden_secrets(body) == [(len(word) + 1, len(word) + 21, "assign"), (len(word) + 22, len(body), "assign")]


def test_every_copy_of_an_encoded_secret_is_found():
    """The credential is made up."""
    import base64

    inner = base64.b64encode(b'token = "abcdef123"').decode()
    body = f"first {inner} then\n{inner} end"
    places = [i for i in range(len(body)) if body.startswith(inner, i)]
    assert secrets.hidden_secrets(body) == [(i, i + len(inner), "assign") for i in places] and len(places) == 2
    assert secrets.redacted(body, "*") == "first * then\n* end"
    escaped = f"{inner}%20%{ord(inner[0]):x}{inner[1:]}"
    assert secrets.redacted(escaped, "*") == "*"


def test_base64_is_read_across_lines_after_names_and_to_its_end(monkeypatch):
    """The credentials are made up."""
    import base64
    import gzip
    import zlib

    secret = b'token = "abcdef123"'
    noise = random.Random(3).randbytes(300).hex(" ").encode()
    for data in (noise[:50] + secret + noise[:90], zlib.compress(noise + secret), gzip.compress(noise + secret)):
        for width in (64, 76):
            coded = base64.b64encode(data).decode()
            wrapped = "\n".join(coded[i:i + width] for i in range(0, len(coded), width))
            assert secrets.redacted(f"see:\n{wrapped}\n\nend", "*") == "see:\n*\n\nend"
    for data in (secret, zlib.compress(secret)):
        coded = base64.urlsafe_b64encode(data).decode()
        for before in ("/cb/", "key_", "a-", "/some/path/"):
            assert secrets.redacted(f"x {before}{coded} y", "*") == f"x {before}* y"
    monkeypatch.setattr(secrets, "PIECE", 1000)
    monkeypatch.setattr(secrets, "OVERLAP", 100)
    inner = base64.b64encode(zlib.compress(noise * 2 + random.Random(4).randbytes(3000).hex().encode("utf-16") + secret))
    for data in (b". " * 490 + secret + b" ." * 2000, b". " * 3000 + secret, b". " * 300 + inner + b" ."):
        coded = base64.b64encode(zlib.compress(data)).decode()
        assert secrets.redacted(f"x {coded} y", "*") == "x * y"


def test_packing_places_every_id_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = packing.pack(docs, packing.byte_tokenizer()).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
    sizes = sorted(len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert sum(r["length"] for r in rows) == sum(sizes) and sorted(r["doc_tokens"] for r in rows if r["start"] == 0) == sizes


def test_word_tokens_equal_the_tokenizer():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tried = ["x <|endoftext|>", "<|endoftext|><|endoftext|> a b", "<|endoftext| >", "\0", "\0a b", "a \0b \0", "", " ", "a  b", "a   b", "\n \n x", "it's 12 <|endoftext|>", "é\n\nß ", " a ", "x\t y"]
    ids, ends = packing.WordTokens(packing.byte_tokenizer()).encode(tried)
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:], strict=False)] == [tokenizer.encode(t, add_special_tokens=False).ids for t in tried]


def test_languages(spark):
    known = {"en": "the cat is under the table and the dog is with it", "de": "der hund ist unter dem tisch und die katze ist nicht da"}
    rows = spark.createDataFrame([(t, lang) for lang, t in known.items()] * 5 + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.fit(rows)
    tried = spark.createDataFrame([("the dog is under it", "a"), ("die katze ist unter dem hund", "b"), (None, "c"), ("12 !", "d")], "text string, lang_pred string")
    assert [r["lang_pred"] for r in language.identify(tried, model).collect()] == ["en", "de", "und", "und"]
    assert language.fit(rows.limit(0)) is None
    assert {r["lang_pred"] for r in language.identify(tried, None).collect()} == {"und"}


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(1, "the cat", None), (2, "ж", None), (3, "12 !", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_toxic_texts_score_higher(spark):
    rows = [(text(i, 30) + (" vile, nasty" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(200)] + [(None, 1), ("x", None)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(model.evidence("so vile and NASTY!")[0]) >= 0.3 > model.score(model.evidence(text(999, 500))[0])
    assert model.score(model.evidence(None)[0]) < 0.3


def test_passages_within_the_edit_budget():
    item = text(50, 20)
    finder = decontaminate.PassageFinder([(1, item), (2, None), (3, " ")], 0.1)
    spoilt = item[:40] + "zz" + item[42:90] + item[93:]
    assert finder.find("x " * 50 + item.upper() + " y") == [(1, 0)]
    assert finder.find("x " * 50 + spoilt + " y" * 9) == [(1, 5)]
    assert finder.find(text(51, 500)) == finder.find(None) == finder.find("") == []


def test_page_text(spark):
    page = ('<html><body><nav><a>Menu</a></nav><article><h1>Title &amp; more</h1><p>First <b>part</b><br>of it<p>Second</article>'
            '<div class="comments"><p>nice</p></div><script>"</p>"</script><footer>End</footer>')
    rows = spark.createDataFrame([("http://a.example/1", page, 1), (None, None, 2), ("x", "", 3), ("http://a.example/2", "plain", 4)], "url string, html string, host int")
    got = {r["host"]: r["text"] for r in sitetree.extract_text(rows).collect()}
    assert got == {1: "Title & more\n\nFirst part of it\n\nSecond", 2: "", 3: "", 4: "plain"}


def test_slogans_of_a_site_go(spark):
    rows = [(f"http://s.example/{i}", f"<div><p>{text(i, 9)}</p></div><center>Our slogan</center>") for i in range(20)]
    got = sitetree.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted(text(i, 9) for i in range(20))


@pytest.mark.parametrize("tag", ["article", "main"])
def test_notices_inside_the_main_part_go(spark, tag):
    rows = [(f"http://n.example/{i}", f"<{tag}><div><p>{text(i, 9)}</p></div><section>Read our notice</section></{tag}>") for i in range(20)]
    got = sitetree.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted(text(i, 9) for i in range(20))


def test_copies_of_an_article_stay(spark):
    texts = [text(1, 30)] * 200 + [text(i, 30) for i in range(2, 12)]
    rows = [(f"http://c.example/{i}", f"<body><div><p>{t}</p></div><center>Our slogan</center></body>") for i, t in enumerate(texts)]
    got = sitetree.extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert sorted(r["text"] for r in got) == sorted(texts)


def test_articles_keep_shared_headings_and_parts_named_like_furniture(spark):
    """The pages are made up, and so are their columns ``host``, ``dull`` and ``site_host``."""
    page = ('<article><div class="article-header"><h1>Title {0}</h1></div><h2>Summary</h2><p>Body {0}</p>'
            '<p class="widget-description">More {0}</p><div class="notice">Site notice</div><div>Read our paper daily</div></article>')
    rows = [(i, f"http://a.example/{i}", page.format(i), "x", "y", "z") for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, host string, dull string, site_host string")
    found = sitetree.extract_text(pages)
    assert found.columns == [*pages.columns, "text"]
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: f"Title {i}\n\nSummary\n\nBody {i}\n\nMore {i}" for i in range(12)}
