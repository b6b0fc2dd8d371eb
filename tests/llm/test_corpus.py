"""Corpus steps against brute-force versions, on small rows with odd ones among them."""

import os
import random
import re
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates, drop_repeated_passages
from tagtally.llm import repeated_passages
from tagtally.llm.embedding_duplicates import near_duplicate_vectors
from tagtally.llm.fingerprints import GRAM, WINDOW, code, fingerprint, winnow, with_next
from tagtally.llm.mixing import mix_sources
from tagtally.llm.near_duplicates import near_duplicates, signatures
from tagtally.llm.packing import Limits, pack_block, pack_sequences
from tagtally.llm.page_text import host_groups, main_texts, page_texts
from tagtally.llm.quality import fit_quality, score_quality
from tagtally.llm.repeated_passages import merge_runs, remove_repeats
from tagtally.llm.sharding import shard_rows
from tagtally.llm.tokens import Encoder, token_counts

DOCS = "doc_id long, text string, source string, id string, part int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty and null ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    out = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(60)]
    passage = " ".join(rng.choices(words, k=40))
    out += [f"{t} {passage} {t[:50]}" for t in out[:10]]
    near = " ".join(rng.choices(words, k=200)).split()
    for _ in range(8):
        near[rng.randrange(200)] = rng.choice(words)
        out.append(" ".join(near))
    return [*out, out[3], out[3], "a" * 500, None, "", " \n ", "one two"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns with names that the steps use themselves.
    rows = [(i * 7 % 101, t, f"s{i % 4}" if i % 9 else None, "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def encoder_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_all_pairs(docs):
    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    want = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    want[a] = want[b] = min(want[a], want[b])
    got = near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_one_row_of_each_group_is_kept(spark, texts):
    a, b, c, d, e = [t for t in texts[:60] if len(t) > 300][:5]
    # A row twice, one text with and without ids, and an id with two texts.
    rows = [(1, a), (1, a), (None, b), (None, b), (None, f"{b} end"), (3, c), (2, c), (None, c), (4, d), (4, e), (5, e)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, table, "")
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(got) == 5 and {(1, a), (2, c), (4, d), (4, e)} < set(got)
    assert [t.removesuffix(" end") for i, t in got if i is None] == [b]
    whole = drop_repeated_passages(spark, kept.withColumn("n_chars", F.length("text").cast("long")), "")
    assert {(r.doc_id, r.text) for r in whole.collect()} == set(got)


def test_signatures_estimate_similarity():
    values = np.random.default_rng(1).integers(0, 2**63, 1500).astype(np.uint64)
    a, b = signatures([values[:1000], values[500:]])
    assert abs((a == b).mean() - 1 / 3) < 0.1


@pytest.mark.parametrize("most", [0, repeated_passages.MOST_ANCHORS])
def test_repeats_match_brute_force(docs, monkeypatch, most):
    # With 0, all anchors count as common and their strings are compared one by one.
    for name, value in {"MOST_ANCHORS": most, "COUNTED": 1 if most == 0 else repeated_passages.COUNTED}.items():
        monkeypatch.setitem(remove_repeats.__globals__, name, value)
    seen = set()
    want = {}
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - repeated_passages.LENGTH + 1):
            piece = data[i : i + repeated_passages.LENGTH]
            if piece in seen:
                cut[i : i + len(piece)] = True
            seen.add(piece)
        want[r.doc_id] = np.frombuffer(data, np.uint8)[~cut].tobytes()
    got = {r.doc_id: bytes(r.kept_bytes) for r in remove_repeats(docs).collect()}
    assert got == want
    assert sum(map(len, want.values())) < sum(len((r.text or "").encode()) for r in docs.collect())
    assert all(bytes(r.kept_bytes).decode() is not None for r in remove_repeats(docs, whole_characters=True).collect())


@pytest.mark.parametrize("size", [1, repeated_passages.SLICE_BYTES])
def test_rows_of_one_document_are_no_repeats(spark, texts, size, monkeypatch):
    # Of size 1, each row is a run of its own.
    for name in ("RUN_BYTES", "SLICE_BYTES"):
        monkeypatch.setitem(remove_repeats.__globals__, name, size)
    a, b, c = [t for t in texts[:60] if len(t) > 300][:3]
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept_bytes).decode()) for r in got) == [(0, b), (0, b), (1, a), (1, a), (2, c), (3, "")]


def test_common_line_is_dealt_to_many_parts(texts):
    line = "a line that stands in very many documents, between texts that differ from one document to the next one. " * 2
    data = [f"{t[:200]}{line}{t[200:400]}" for t in texts[:60] if len(t) > 400]
    batch = pa.RecordBatch.from_pydict({"id": list(range(len(data))), "tie": pa.array([0] * len(data), pa.int32()), "text": data})
    grams = np.concatenate([b.column("gram").to_numpy() for b in repeated_passages._grams([batch])]).view(np.uint64)
    values, counts = np.unique(grams, return_counts=True)
    common = values[counts > len(data) // 2]

    def most_rows(common):
        rows = [r for b in repeated_passages._sorter(100_000, common)([batch]) for r in b.to_pylist() if r["part"] >= 0]
        return max(r["n"] for r in rows)

    assert most_rows(common[:0]) >= len(data) // 2 > 5 > most_rows(common)


def test_loser_tree_merges_runs():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(n)) for n in (0, 5, 40, 1, 17)]
    common = lambda a, b: len(os.path.commonprefix([a, b]))
    coded = [(r, [0, *map(common, r, r[1:])][: len(r)]) for r in runs]
    merged = list(merge_runs(coded))
    out = [runs[run][i] for run, i, _ in merged]
    assert out == sorted(s for r in runs for s in r)
    assert [n for *_, n in merged][1:] == list(map(common, out, out[1:]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_long_texts_keep_their_tokens_when_cut(texts, name, monkeypatch):
    encoder = Encoder(encoder_path(name))
    given = [t or "" for t in texts] + ["It's 12 <|endoftext|>x!!  é b"]
    want = encoder.encode(given)
    monkeypatch.setitem(Encoder._pieces.__globals__, "LONG_TEXT", 50)
    assert [x.tolist() for x in encoder.ids(given)] == want
    assert encoder.lengths(given) == [len(x) for x in want]


def test_words_cut_after_their_letters_keep_their_tokens():
    encoder = Encoder(encoder_path())
    # Made-up texts of letters, marks, signs and special strings in any order.
    parts = ["a", "The", "é", "É", "ñ", "\u0301", "\u0307", "İ", "Σ", "²", "5", "'s", "’", ",", ".", "-", "<|endoftext|>", "中", "\x1c", "\u0338", " ", "\n"]
    rng = random.Random(7)
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(3000)]
    assert [ids.tolist() for ids in encoder.ids(odd)] == encoder.encode(odd)


def test_plain_words_go_straight_to_the_model(monkeypatch):
    encoder, asked = Encoder(encoder_path()), []
    encode = encoder.encode
    monkeypatch.setattr(encoder, "encode", lambda found: asked.extend(found) or encode(found))
    encoder.ids(["Thin, thin. (thin) thing!"])
    assert asked and not {"Thin", "thin", "thing", "thin.", "thing!"} & set(asked)


def test_known_words_stay_known_whatever_follows_them(monkeypatch):
    encoder, asked = Encoder(encoder_path()), []
    encoder.ids(["thin café x"])
    codes = encoder._codes
    monkeypatch.setattr(encoder, "_codes", lambda words: asked.extend(words) or codes(words))
    texts = ["thin, café. x1 thin", "café, thin."]
    assert [ids.tolist() for ids in encoder.ids(texts)] == encoder.encode(texts)
    assert sorted(asked) == [",", ".", "1"]


def test_token_counts_of_null_and_empty_texts(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, encoder_path()).collect()}
    blank = [r.doc_id for r in docs.where("text is null or text = ''").collect()]
    assert len(blank) == 2 and all(got[i] == (0, 0) for i in blank)


def test_packing_holds_every_token_once(docs):
    pieces = pack_sequences(docs, encoder_path(), limits=Limits(64, 8, 64)).collect()
    encoder = Encoder(encoder_path())
    want = {r.doc_id: [*encoder.ids([r.text])[0].tolist(), 1] for r in docs.collect()}
    got, filled = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got.setdefault(p.doc_id, []))
        got[p.doc_id] += np.frombuffer(bytes(p.ids), "<u4").tolist()
    assert got == want
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert all(n.bit_count() == 1 for n in filled.values())


def test_packing_keeps_all_limits():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 90, 300)
    prompts = (sizes * rng.random(300)).astype(int)
    limits = Limits(100, 4, 40)
    taken = np.zeros(300, int)
    for pieces in pack_block(sizes, prompts, limits):
        loss = sum(n - min(n, max(0, prompts[i] - start)) for i, start, n in pieces)
        assert len(pieces) <= 4 and sum(n for *_, n in pieces) <= 100 and loss <= 40
        for i, _, n in pieces:
            taken[i] += n
    assert (taken == sizes).all()


def test_equal_texts_and_shared_runs_share_fingerprints(docs, texts):
    base = texts[60]
    ours, theirs = (set(winnow(t)[0].tolist()) for t in (f"xyz {base}", f"{base[: GRAM + WINDOW - 1]} other"))
    assert ours & theirs
    codes = docs.select("text", code(fingerprint("text")["hashes"]).alias("code")).where("text is not null").distinct()
    assert codes.count() == codes.select("text").distinct().count()
    hashes, positions = winnow(base)
    assert len(hashes) == len(positions) and max(positions) <= len(base) - GRAM


def test_next_row_goes_round(docs, monkeypatch):
    monkeypatch.setitem(with_next.__globals__, "RUN_ROWS", 10)
    rows, in_order = with_next(docs, "doc_id", "text")
    got = rows.withColumn("next", F.lead("doc_id").over(in_order)).where("not follows").collect()
    ids = sorted((r.doc_id for r in docs.collect()), reverse=True)
    assert {r.doc_id: r.next for r in got} == dict(zip(ids, ids[1:] + ids[:1]))


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    rows = np.concatenate([base, base[:15] + rng.normal(size=(15, 16)) * 0.05, base[:5], base[:5]])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.95
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(rows), len(rows) + len(odd)))
    assert all(got[i].component_id == np.flatnonzero(links[i]).min() for i in range(40))


def test_vector_links_do_not_depend_on_batches(spark):
    rng = np.random.default_rng(7)
    rows = (rng.normal(size=16) + rng.normal(size=(60, 16)) * 0.01).tolist()
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>").repartition(4)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        got = near_duplicate_vectors(table).collect()
    finally:
        spark.conf.set(size, before)
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", None, "c"][min(i % 9, 3)]) for i in range(3000)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).groupBy("source").agg(
        F.first("mix_target").alias("target"), F.sum(F.col("mix_copies") * F.col("mix_size")).alias("taken"), F.max("mix_copies").alias("most"), F.sum("mix_size").alias("size")
    ).collect()
    total = sum(r["size"] for r in got)
    assert sum(r.target for r in got) == pytest.approx(total)
    assert all(abs(r.taken - r.target) <= 6 and r.most <= 3 and r.target <= 3 * r["size"] + 1e-6 for r in got)


def test_shards_are_even_and_keep_groups(docs):
    rows = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 1)
    got = shard_rows(rows, F.col("size"), F.coalesce("text", F.lit("")), ["doc_id"], shards=3).collect()
    assert len(got) == docs.count()
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    sizes = [sum(r["size"] for r in got if r.shard == s) for s in range(3)]
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in got) * 3
    assert len({(r.text or "", r.shard) for r in got}) == len({r.text or "" for r in got})


def test_page_text_leaves_out_templates_and_named_slots(spark):
    # Made-up pages with unclosed tags, constant lines in the article and reader comments.
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>Home {0}</a></nav><!-- x --><div class='cookie-notice'>Accept {0}</div>"
        "<article><h1>Title {0}</h1><p>Read on our site<p>A &amp;  B\n{0}<br>more<ul><li>x{0}<li>y</ul></article><section class=comments><p>Nice {0}</section><footer>f</footer>"
    )
    pages = [page.format(i) for i in range(8)]
    assert main_texts(pages)[3] == "Title 3\nRead on our site\nA & B 3 more\nx3\ny"
    assert main_texts(pages[:1]) == ["Title 0\nRead on our site\nA & B 0 more\nx0\ny"]
    table = spark.createDataFrame([(1, None, None), (2, "http://a/b", ""), (3, "http://a/c", "<div>" * 5000 + "deep")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_texts(table).collect()} == {1: "", 2: "", 3: "deep"}


@pytest.mark.parametrize(
    "page",
    [
        "<body class='no-sidebar'><p>text</p></body>",
        "<body class='search'><p>text</p></body>",
        "<article class='post share-enabled'>text</article>",
        "<article class='post share'>text</article>",
        "<div class='widget'><span id='search'><main><p>text</p></main></span></div>",
        "<article>text</article><section class='comments'><article>Nice</article></section>",
        "<div>text</div><div class='cookie-notice'>Accept</div><div id='comment-12'>Nice</div>",
    ],
)
def test_names_never_hide_the_article(page):
    assert main_texts([page]) == ["text"]


def test_near_copies_are_no_template():
    menu, article = "<div>Home News Contact</div>", "<p>A long report that stands on many pages of a host.</p><p>Its second part is just as long as the first one.</p>"
    copies = [f"{menu}{article}<p>{i} views</p>" for i in range(20)]
    assert all("long report" in t and "second part" in t for t in main_texts(copies))
    others = [f"{menu}<p>{' '.join([f'other{i}'] * 9)}</p>" for i in range(8)]
    texts = main_texts(copies + others)
    assert all("long report" in t for t in texts[:20]) and not any("Contact" in t for t in texts)


def test_each_layout_has_a_template():
    news = "<div class='top'>Sport Culture</div><div class='story'><p>{0}</p></div>"
    reviews = "<div class='bar'>Books Films</div><div class='review'><p>{0}</p></div><div>Rate this</div>"
    texts = [" ".join([f"text{i}"] * 9) for i in range(24)]
    assert main_texts([(news, reviews)[i % 2].format(t) for i, t in enumerate(texts)]) == texts


@pytest.mark.parametrize("large_host", [0, 1])
def test_every_page_of_a_host_has_a_template(spark, monkeypatch, large_host):
    monkeypatch.setitem(page_texts.__globals__, "LARGE_HOST", large_host)
    rows = [(i, f"http://a/{i}", f"<div>Home News</div><p>{' '.join([f'text{i}'] * 5)}</p>") for i in range(131)]
    got = page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 131 and not any("Home" in r.text for r in got)


def test_groups_of_a_host_do_not_depend_on_the_table(spark, monkeypatch):
    rows = [(f"host{i % 3}" if i % 2 else "hot", i, f"u{i}", None) for i in range(600)]
    found = []
    for large_host in (0, 1):
        monkeypatch.setitem(host_groups.__globals__, "LARGE_HOST", large_host)
        groups = {}
        for r in host_groups(spark.createDataFrame(rows, "host string, id long, url string, html string")).collect():
            groups.setdefault((r.peers, r.group), []).append(r.id)
        found.append(sorted(map(sorted, groups.values())))
    assert found[0] == found[1] and len(found[0]) == 300 // 32 + 3 * (100 // 32)


def without_names(page):
    """A page whose sections are plain, so that only its template tells them apart."""
    page = re.sub(r"<(/?)(article|main|nav|header|footer|aside|form)\b", r"<\1div", page)
    return re.sub(r"\s(class|id|role)=(\"[^\"]*\"|\S+?(?=[\s>]))", "", page)


def test_templates_find_articles_without_names(spark, data_root, monkeypatch):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).where("html is not null").orderBy("page_id")
    hosts = {}
    for r in pages.collect():
        hosts.setdefault(urlsplit(r.url or "").netloc, []).append(r.html)
    hosts = [found for found in hosts.values() if len(found) >= 8]

    def share_found():
        same = [a == b for found in hosts for a, b in zip(main_texts(found), main_texts([without_names(p) for p in found]))]
        return sum(same) / len(same)

    assert share_found() >= 0.9
    monkeypatch.setitem(main_texts.__globals__, "TEMPLATE_PAGES", len(pages.collect()))
    assert share_found() == 0


def test_a_page_without_the_usual_slot_keeps_its_text():
    pages = [f"<div>{i} Home</div><div><h1>Standing title</h1><p>{' '.join([f'text{i}'] * 30)}</p></div><div>visit {i}</div>" for i in range(12)]
    other = f"<div>{' '.join(['long'] * 30)}</div><div>short</div><div>end</div>"
    *texts, last = main_texts([*pages, other])
    assert texts == [" ".join([f"text{i}"] * 30) for i in range(12)]
    assert last == f"{' '.join(['long'] * 30)}\nshort\nend"


def test_quality_is_learnt(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcd", k=2))
    rows = [(" ".join(word() + ("!!" if i % 3 == 0 else "") for _ in range(30)), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "text string, label int")
    weights = fit_quality(table.limit(400))
    scored = score_quality(table.union(spark.createDataFrame([(None, None), ("", None)], table.schema)), weights).collect()
    assert np.mean([(r.score >= 0.5) == (r.label == 1) for r in scored[400:600]]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored)


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    assert near_duplicates(none).count() == 0
    assert remove_repeats(none).count() == 0
    assert token_counts(none, encoder_path()).count() == 0
    assert pack_sequences(none, encoder_path()).count() == 0
    assert mix_sources(none).count() == 0
    assert shard_rows(none, F.lit(1), F.col("text"), ["doc_id"]).count() == 0
    assert with_next(none, "doc_id", "text")[0].count() == 0
    assert not fit_quality(none.select("text", F.lit(1).alias("label"))).any()
    assert page_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
