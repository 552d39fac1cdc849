"""The corpus operators against brute force, on small tables with odd rows."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from logweave.llm import (
    exact_dedup,
    hidden_markov,
    html_text,
    near_dedup,
    quality_classifier,
    quality_rules,
    sequence_packing,
    source_mix,
    tables,
    token_counts,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, SIZE int, _quality_note string"
SPACE = r"[\x20\x09-\x0D]+"


def sentence(start, words=40):
    return " ".join(f"w{start * 1000 + i}" for i in range(words))


@pytest.fixture(scope="module")
def texts():
    long = " ".join(f"long{i % 700}" for i in range(6000))
    near = sentence(1, 60)
    return [
        None, "", " \t\n ", "one", "Two words", sentence(0), sentence(0).replace(" ", " \n "), sentence(0), near, near + " tail", near.replace("w1030", "other"),
        long, "The cat sat on the mat and the dog of the house slept in peace with that cat. " * 2, "漢字 ñandú É x", "a\nb\na\n\nb", "x" * 5000,
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, 1, "n") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r[0]: r for r in df.collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_exact_groups(docs, empty, texts):
    rows = exact_dedup.exact_groups(docs, fan_in=2).collect()
    assert len(rows) == docs.count()
    normal = {i: re.sub(SPACE, " ", t or "") for i, t in enumerate(texts)}
    for r in rows:
        same = [i for i in normal if normal[i] == normal[r.id]]
        assert r.keep_id == min(same)
        assert r.group_size == len(same) + (5 in same)
        assert bytes(r.digest) == hashlib.sha256(normal[r.id].encode()).digest()
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({min(i for i in normal if normal[i] == t) for t in normal.values()})
    assert exact_dedup.exact_groups(empty).count() == 0


def test_near_duplicates(docs, empty, texts):
    lower = {i: words((t or "").lower()) for i, t in enumerate(texts)}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in lower.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    got = by_id(near_dedup.near_duplicates(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_duplicates_among_texts_of_one_template(spark):
    """Any two texts are 70% alike, and each of the last ten is 76% alike to one other."""
    passage = sentence(1, 240)
    made = [f"{passage} {sentence(i, 50)}" for i in range(2, 502)]
    made += [f"{passage} {sentence(i, 12)} {sentence(i + 1000, 38)}" for i in range(2, 502, 50)]
    got = by_id(near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")))
    assert {i: r.component_id for i, r in got.items()} == {i: i if i < 500 else (i - 500) * 50 for i in range(510)}


def test_pairs_left_hold_every_similar_pair(spark):
    """The rarest shingles lead to all similar pairs, and to none of the texts that one template makes 70% alike."""
    rng = np.random.default_rng(1)
    sets = [set(range(70)) | set(range(1000 * i, 1000 * i + 15)) for i in range(1, 401)]
    for i in range(120):
        base = sorted(sets[int(rng.integers(0, len(sets)))])
        sets.append(set(rng.permutation(base)[: int(rng.integers(60, len(base) + 1))].tolist()) | {10**6 + 100 * i + k for k in range(int(rng.integers(0, 25)))})
    similar = lambda a, b: 100 * len(a & b) >= 75 * len(a | b)
    want = {(i, j) for i in range(len(sets)) for j in range(i + 1, len(sets)) if similar(sets[i], sets[j])}
    table = spark.createDataFrame([(i, sorted(map(int, s))) for i, s in enumerate(sets)], "doc_id long, shingles array<long>")
    grouped = table.select(table["doc_id"].alias("doc"), table["doc_id"].alias("component"))
    got = {(r.a, r.b) for r in near_dedup.pairs_left(grouped, table).collect()}
    assert len(want) > 60 and want <= got
    assert not {(a, b) for a, b in got if b < 400}
    one_group = near_dedup.pairs_left(grouped.selectExpr("doc", "0L component"), table)
    assert one_group.count() == 0


def test_language_model_is_exact(spark, docs, empty):
    """Forward and expected counts against sums over all paths of states."""
    rng = np.random.default_rng(0)
    make = lambda *shape: (lambda x: x / x.sum(-1, keepdims=True))(rng.random(shape))
    model = hidden_markov.Model(make(8), make(8, 8), make(8, hidden_markov.SYMBOLS).T.copy())
    symbols = np.array([4, 9, 2])
    paths = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1)
    chance = model.start[paths[0]] * model.emit[4, paths[0]] * model.move[paths[0], paths[1]] * model.emit[9, paths[1]] * model.move[paths[1], paths[2]] * model.emit[2, paths[2]]
    assert np.isclose(hidden_markov.log_likelihood(symbols, np.array([0, 3]), model)[0], np.log10(chance.sum()))
    starts, moves, emits = hidden_markov.expected_counts(symbols, np.array([0, 3]), model)
    assert np.allclose(starts, np.bincount(paths[0], chance, 8) / chance.sum(), atol=1e-4)
    assert np.allclose(emits[9], np.bincount(paths[1], chance, 8) / chance.sum(), atol=1e-4)
    assert np.isclose(moves.sum(), 2, atol=1e-3)
    scored = hidden_markov.score_texts(docs).collect()
    assert len(scored) == docs.count() and all(r.score < 0 and r.base_score < 0 for r in scored)
    assert {r.n_tokens for r in scored if r.doc_id < 3} == {1}
    assert hidden_markov.score_texts(empty).count() == 0


def test_language_model_ignores_partitions(spark):
    rng = np.random.default_rng(5)
    made = [(i, " ".join(f"{'abc'[i % 3]}{w}" for w in rng.zipf(1.5, int(rng.integers(1, 1500))) % 300)) for i in range(120)]
    table = spark.createDataFrame(made, "doc_id long, text string")
    one, seven = (by_id(hidden_markov.score_texts(table.repartition(n, "doc_id"))) for n in (1, 7))
    assert all(abs(one[i].score - seven[i].score) < 1e-3 * abs(one[i].score) for i in one)
    # The base columns by plain counting.
    known = Counter(w for i, t in made if zlib.crc32(str(i).encode()) % 10 for w in [*words(t), None])
    total, distinct = sum(known.values()), len(known)
    for i, text in made:
        tokens = [*words(text), None]
        want = sum(np.log10((known[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens)
        r = one[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (zlib.crc32(str(i).encode()) % 10 == 0, len(tokens), sum(w in known for w in tokens), total)
        assert np.isclose(r.base_score, want)


def test_language_model_learns_from_a_few_texts(spark):
    """Texts that share no words tell the states apart, however few they are."""
    made = [(i, " ".join(f"{'abcd'[i % 4]}{k * k % 97}" for k in range(3000))) for i in (1, 2, 3, 4)]
    scored = hidden_markov.score_texts(spark.createDataFrame(made, "doc_id long, text string")).filter("not held_out").collect()
    assert len(scored) > 2 and all(r.score > r.base_score + 0.1 * r.n_tokens for r in scored)


def test_quality_rules(docs, empty, texts):
    got = by_id(quality_rules.judge_quality(docs))
    for i, text in enumerate(texts):
        w = words(text)
        lines = [line for line in (text or "").split("\n") if words(line)]
        places = {}
        for k in range(len(w) - 7):
            places.setdefault(tuple(w[k : k + 8]), []).append(k)
        repeated = {p for at in places.values() if len(at) > 1 for k in at for p in range(k, k + 8)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))
    assert quality_rules.judge_quality(empty).count() == 0


def test_rules_judge_function_words_in_listed_languages_only(spark):
    # Made-up prose; no language but the listed ones has its function words known.
    russian = "Старый дом стоял у реки, где каждое утро собирались рыбаки. Они говорили о погоде, чинили сети и пили чай. "
    russian += "Дети бегали по берегу, искали камни и смеялись. Вечером над водой поднимался туман, и всё вокруг становилось тихим."
    titled = "The Cat Of The House Sat In Peace. Then The Dog Of That Farm Came With Joy, And All Went To Sleep In The Old Barn."
    rows = [(1, russian, "ru"), (2, russian, "en"), (3, titled, "en"), (4, russian, None)]
    got = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    assert got[1].kept and got[4].kept and not got[2].kept and got[3].kept


def test_accuracies_separate_good_rules_from_guesses():
    # Made-up votes: the first two rules agree, the third one votes at random.
    patterns = [((-1, -1, 1), 50), ((-1, -1, -1), 50), ((1, 1, 1), 450), ((1, 1, -1), 450)]
    first, second, third = quality_rules.estimate_accuracies(patterns)
    assert first > 0.95 and second > 0.95 and third < 0.6


def test_url_rules_and_cascade(spark):
    urls = [None, "no scheme", "http://Example.COM", "https://a.example.com/en/x?q#f", "http://www.example.com/en/", "http://x.net/es/1", "http://spam-farm.example.org/a", "http://ok.example.org/?x", "http://notcom/"]
    pages = spark.createDataFrame([(i, u, "x", None) for i, u in enumerate(urls)], "page_id long, url string, host string, html string")
    got = {i: tuple(r)[1:] for i, r in by_id(url_filter.judge_urls(pages)).items()}
    assert got[0] == got[1] == ("", "", None, "allow")
    assert got[2] == ("example.com", "", None, "allow")
    assert got[3] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[4][2:] == ("www.example.com/en/", "allow") and got[5][2:] == ("net/es/", "block")
    assert got[6][2:] == (None, "block") and got[7][2:] == (None, "allow") and got[8][2:] == (None, "allow")
    keys = spark.range(3000).selectExpr("cast(id as string) key", "id % 7 = 0 listed")
    levels = url_filter.build_cascade(keys, bits_per_key=3)
    assert len(levels) > 1
    assert keys.filter(url_filter.is_listed(keys["key"], levels) != keys["listed"]).count() == 0
    split = url_filter.on_block_list(keys.withColumnRenamed("listed", "truth"), "key", keys, max_keys=100)
    assert split.count() == 3000 and split.filter("_listed <> truth").count() == 0
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_hosts_of_copied_pages_are_blocked(spark):
    page = lambda i, extra: f"<nav>{extra}</nav><article><p>{sentence(i)}</article>"
    own = [(i, f"http://paper.example.org/{i}", page(i, "Paper")) for i in range(5)]
    copied = [(10 + i, f"http://mirror.example.org/{i}", page(i, "Mirror").replace("<p>", "<p class=x> ")) for i in range(2)]
    short = [(20 + i, f"http://{i}.example.org/", "<p>Not found") for i in range(2)]
    pages = spark.createDataFrame([*own, *copied, *short, (30, "http://mirror.example.org/en/", None)], "page_id long, url string, html string")
    blocked = {i for i, row in by_id(url_filter.judge_urls(pages)).items() if row.verdict == "block"}
    assert blocked == {10, 11, 30}


def test_token_counts_match_greedy_cutting(spark, docs, empty):
    pieces = [b" a", b"ab", b"abc", b"bcd", b"cde", b" abcx", b"dd"]
    automaton = token_counts.build_automaton(pieces, b" ")
    known = {*pieces, *(bytes([b]) for b in range(256))}
    rng = np.random.default_rng(1)
    made = ["".join(rng.choice(list("abcdex"), rng.integers(1, 12))) for _ in range(400)]
    import pyarrow as pa

    got, _ = token_counts.pieces_per_word(pa.array([" ".join(made)]), automaton)
    for word, n in zip(made, got):
        text, count = f" {word}".encode(), 0
        while text:
            text, count = text[next(k for k in range(len(text), 0, -1) if text[:k] in known) :], count + 1
        assert count == n
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    counted = by_id(token_counts.count_tokens(docs, path))
    assert counted[0].n_tokens == counted[2].n_tokens == 0 and counted[3].n_tokens == 1
    assert token_counts.count_tokens(empty, path).count() == 0


def test_packing_round_trip(docs, empty, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = sequence_packing.pack_documents(docs, os.path.join(folder, sequence_packing.RANKS), with_ids=True).collect()
    ends, pieces = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
        assert r.ids_crc32 == zlib.crc32(r.ids)
        pieces.setdefault(r.doc_id, {})[r.piece] = (r.start, bytes(r.ids))
    assert max(ends.values()) <= 2048
    assert len(ends) == -(-sum(ends.values()) // 2048)
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert b"".join(p for _, p in sorted(pieces[i].values())) == struct.pack(f"<{len(ids)}I", *ids)
    assert sequence_packing.pack_documents(empty, os.path.join(folder, sequence_packing.RANKS)).count() == 0


def test_source_mix(spark, docs, empty):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 1000)], "source string, source_size long")
    got = {r.source: r.target for r in source_mix.source_targets(sizes).collect()}
    # Source a stops at twice its size; b and the null source share the rest one to two, up to 2000.
    assert got["a"] == 200 and abs(got["b"] - 2950 / 3) < 1e-6 and abs(got[None] - 2 * 2950 / 3) < 1e-6
    many = spark.range(6000).selectExpr("id doc_id", "repeat('w ', cast(1 + id % 90 as int)) text", "concat('s', cast(id % 4 as string)) source")
    sized = tables.saved(source_mix.document_sizes(many))
    rows = source_mix.with_copies(sized, source_mix.mix_plan(sized)).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r._copies for r in own) - own[0]._target) <= 90
        assert max(r._copies for r in own) <= 2
    assert source_mix.mixed_documents(docs).columns == docs.columns
    assert source_mix.mixed_documents(empty).count() == 0


def test_main_text():
    page = """<html><head><title>t</title><script>"<p>no</p>"</script></head><body><nav><a>menu</a></nav>
    <article><h1>A &amp; b</h1><p>First  <b>bold</b>,<br>text<p>Second &eacute;.<div class="comments"><p>I agree.</p></div></article><footer>end</footer>"""
    assert html_text.main_text(page) == "A & b\nFirst bold, text\nSecond é."
    layout = '<div id="menu"><a>x</a></div><ul><li>Home<li>Top</ul><div><p>A long, telling sentence of the story, with commas.</p><p>Another long sentence, to end it.</p></div>'
    assert "A long, telling sentence" in html_text.main_text(layout) and html_text.main_text(None) == html_text.main_text("") == ""


def test_main_text_inside_telling_names():
    story = "<p>A long, telling sentence of the story, with commas.</p><p>Another long sentence, to end it.</p>"
    text = "A long, telling sentence of the story, with commas.\nAnother long sentence, to end it."
    for page in (
        f'<div class="content has-sidebar">{story}<div class="sidebar">See also.</div></div>',
        f'<div id="page no-widgets">{story}</div>',
        f"<form><nav>Home</nav>{story}</form>",
    ):
        assert html_text.main_text(page) == text
    assert text in html_text.main_text(f"<div>{story}</div><article>Read this, too.</article><article>And this.</article>")


# News text and reader comments made up for the tests.
BRIDGE = [
    "The council met on Monday to decide about the bridge, which has been closed since May.",
    "Work will start soon.",
    "It will cost four million, said the mayor, and take two years; the old bridge stays open for walkers.",
]


def test_main_text_without_telling_markup():
    """Only the ratios of the paths tell the story from what surrounds it."""
    story = "".join(f"<p>{text}</p>" for text in BRIDGE)
    menu = "<div><div>Home</div><div>News</div><div>Sport</div></div>"
    around = "<div><h3>Comments</h3><p>Nice plan!</p><p>Too late, sadly.</p></div><div>We use cookies.</div><div>© 2024 The Paper</div>"
    assert html_text.main_text(f"<div title=it's>{menu}<div><h2>A new bridge</h2>{story}</div>{around}</div>") == "\n".join(["A new bridge", *BRIDGE])


def test_main_text_reads_names_by_their_last_word():
    page = f'<article><p class="lead share-price">The share price fell.</p><p>{BRIDGE[0]}</p><div class="comment-list"><p>I agree, of course.</p></div></article>'
    assert html_text.main_text(page) == f"The share price fell.\n{BRIDGE[0]}"


def test_main_text_of_pages_without_telling_markup(data_root):
    """On most real pages the ratios alone find what the marked article holds."""
    pages = [html for html in pq.read_table(f"{data_root}/sf0.01/pages.parquet")["html"].to_pylist() if html]
    plain = lambda html: re.sub(r"<(/?)(article|nav|footer)\b", r"<\1div", html).replace(' class="ad"', "")
    assert sum(html_text.main_text(plain(html)) == html_text.main_text(html) for html in pages) > 0.8 * len(pages)


def test_extract_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, None, None, 1), (2, "u", "<p>é x", 1), (2, "u", "<p>é x", 1)], "page_id long, url string, html string, text int")
    assert sorted(tuple(r)[2:] for r in html_text.extract_text(pages).collect()) == [("", 0), ("é x", 3), ("é x", 3)]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_classifier_on_held_out_documents(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.1"
    labels = quality_classifier.training_labels(spark, folder)
    unseen = labels.filter("doc_id % 4 = 0")
    table = tables.read(spark, folder, "documents")
    models = quality_classifier.train(table, labels.filter("doc_id % 4 <> 0"))
    scored = quality_classifier.score_quality(table.join(unseen, "doc_id", "left_semi"), models).join(unseen, "doc_id").collect()
    good, bad = ([r.accepted for r in scored if r.label == kind] for kind in (True, False))
    assert sum(good) / len(good) > 0.95 and sum(bad) / len(bad) < 0.4
    none = spark.createDataFrame([], "doc_id long, label boolean")
    assert quality_classifier.accepted_documents(docs, none).columns == docs.columns
    assert quality_classifier.accepted_documents(docs, none).count() == docs.count()
    assert quality_classifier.accepted_documents(empty, labels).count() == 0


def test_pipeline_stages(spark, data_root):
    """Every stage keeps all columns, also those named like its own, and passes on a very long text."""
    folder = f"{data_root}/sf0.01"
    docs = tables.read(spark, folder, "documents")
    good = tables.read(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    longest = " ".join(docs.filter("lang = 'en' and text is not null").join(good, "doc_id").orderBy("doc_id").toPandas()["text"]).split(" ")[:20_000]
    added = spark.createDataFrame([(10**6, " ".join(longest), "en", "src0", 0)], docs.schema)
    names = ["_kept_id", "_target", "_source", "_quality", "_accepted", "_Digest", "_row", "_copies"]
    docs = docs.unionByName(added).selectExpr("*", *[f"doc_id as {n}" for n in names])
    columns, texts = docs.columns, {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = tables.saved(stage(spark, docs, folder))
        ids = [r.doc_id for r in docs.select("doc_id").collect()]
        kept[name] = set(ids)
        if name != "sequence packing":
            assert docs.columns == columns
            assert docs.filter(" or ".join(f"{n} <> doc_id" for n in names)).count() == 0
            assert name == "source mix" or len(ids) == len(kept[name])
    classified, exact, near, mixed, packed = kept.values()
    assert set(texts) > classified > exact > near >= mixed == packed
    assert 10**6 in near
    plain = lambda i: re.sub(SPACE, " ", texts[i] or "")
    assert {plain(i) for i in classified} == {plain(i) for i in exact} and len({plain(i) for i in exact}) == len(exact)
