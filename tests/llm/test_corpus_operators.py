"""Each operator against brute force, on small rows that the tests make up.

Every table holds NULLs, empty and repeated rows and columns of other names.
"""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tidemark.llm import (
    decontamination,
    near_duplicates,
    packs,
    page_text,
    quality,
    repeated_passages,
    sampled_pieces,
    suffix_merge,
    token_files,
    topk,
    warc,
)
from tidemark.llm.queries import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Random words with shared passages, near copies, exact copies and one very long text."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(60), text(120).split()
    texts: list[str | None] = [text(rng.randint(1, 150)) for _ in range(40)]
    texts += [f"{text(20)}\n{passage}\t{text(15)}" for _ in range(4)]
    texts += [" ".join(w if rng.random() > 0.02 else "x" for w in base) for _ in range(6)]
    texts += [" ".join(base)] * 3 + ["word " * 80, None, "", "  \n", "one", "One", passage + " " + passage, text(4_000)]
    rows: list[tuple[int | None, str | None]] = [(i * 7 % 1000, t) for i, t in enumerate(texts)]
    return [*rows, rows[0], (None, text(50)), (None, passage)]


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    made = [(i, t, "en", None if k % 5 == 0 else "site", len(t or ""), "clash") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(made, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_contamination(spark, docs, rows, nothing):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(t))
    items = [(1, " ".join(words(rows[41][1])[25:60]).upper().replace("É", "é")), (2, "ONE!"), (2, "one"), (3, None), (4, "..."), (None, rows[2][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    grams: dict[tuple, set] = {}
    for i, t in items:
        w = cut(t)
        for k in range(max(1, len(w) - 12) if w else 0):
            grams.setdefault(tuple(w[k : k + 13]), set()).update([i] if i else [])
    expected = Counter()
    for i, t in rows:
        w, hit, ids = cut(t), set(), set()
        for n in {len(g) for g in grams}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in grams:
                    hit.update(range(k, k + n))
                    ids |= grams[tuple(w[k : k + n])]
        expected[i, len(w), len(hit), tuple(sorted(ids)), bool(hit) and 20 * len(hit) >= len(w)] += 1
    found = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found) == expected
    bad = sum(n for key, n in expected.items() if key[-1])
    assert bad and decontamination.remove_documents(docs, benchmark).count() == len(rows) - bad
    assert decontamination.contamination(decontamination.remove_spans(docs, benchmark), benchmark).filter("n_hit > 0 and n_words > 100").count() == 0
    assert decontamination.contamination(nothing, benchmark).count() == 0
    assert decontamination.contamination(docs, benchmark.limit(0)).filter("n_hit > 0").count() == 0


def test_repeated_passages(docs, rows, nothing, tmp_path):
    windows = Counter(tuple(words(t)[k : k + 35]) for _, t in rows for k in range(len(words(t)) - 34))
    expected = Counter()
    for i, t in rows:
        w = words(t)
        gone = {p for k in range(len(w) - 34) if windows[tuple(w[k : k + 35])] > 1 for p in range(k, k + 35)}
        expected[i, len(w), len(gone), " ".join(x for p, x in enumerate(w) if p not in gone)] += 1
    found = repeated_passages.remove_repeated_passages(docs, str(tmp_path / "a"))
    assert Counter(map(tuple, found.collect())) == expected
    assert repeated_passages.remove_repeated_passages(nothing, str(tmp_path / "b")).count() == 0
    found = repeated_passages.remove_repeated_passages(docs, str(tmp_path / "c"), crowd=4)
    assert Counter(map(tuple, found.collect())) == expected


def test_earlier_text(docs, rows, nothing, tmp_path):
    order = lambda i: float("inf") if i is None else i
    first: dict[bytes, float] = {}
    for i, t in rows:
        b = (t or "").encode()
        for k in range(len(b) - 49):
            first[b[k : k + 50]] = min(order(i), first.get(b[k : k + 50], float("inf")))
    expected = Counter()
    for i, t in rows:
        b = (t or "").encode()
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k : k + 50]] < order(i):
                gone[k : k + 50] = b"\1" * 50
        rest = bytes(x for x, g in zip(b, gone, strict=True) if not g).decode("utf-8", "ignore")
        expected[i, len(b), sum(gone), len(re.findall(b"\1+", bytes(gone))), rest] += 1
    found = suffix_merge.remove_earlier_text(docs, str(tmp_path / "a")).drop("others")
    assert Counter(map(tuple, found.collect())) == expected
    found = suffix_merge.remove_earlier_text(docs, str(tmp_path / "d"), crowd=4).drop("others")
    assert Counter(map(tuple, found.collect())) == expected
    whole = suffix_merge.without_earlier_text(docs, str(tmp_path / "b"))
    assert whole.columns == docs.columns and whole.filter("row = 'clash'").count() == len(rows)
    assert suffix_merge.without_earlier_text(nothing, str(tmp_path / "c")).count() == 0


def pack_of(texts: list[str]) -> packs.Pack:
    data = [t.encode() + b"\n" for t in texts]
    return packs.Pack(0, np.arange(len(data)), np.cumsum([len(d) for d in data]), np.frombuffer(b"".join(data), np.uint8), [])


def test_pieces_around_a_frequent_phrase_spread_over_buckets():
    rng = random.Random(9)
    phrases = [f"phrase{i:05} stands in very many texts" for i in range(3000)]
    some = lambda: " ".join(f"{rng.getrandbits(40):x}" for _ in range(34))
    passages = lambda pack, places: repeated_passages.super_kmers(pack, 1000, 35, places)[0]
    suffixes = lambda pack, places: suffix_merge.sorted_runs(pack, 1000, 50, places)[0]
    minimisers = lambda pack: repeated_passages.minimiser_keys(pack, 1000, 35)[0]
    anchors = lambda pack: suffix_merge.anchor_keys(pack, 1000, 50)[0]
    smallest = {
        minimisers: lambda p: repeated_passages.find_minimisers(repeated_passages.split_words(p.data, p.ends), 6).grams.min(),
        anchors: lambda p: suffix_merge.find_anchors(p, 24).key.min(),
    }
    for keys, pieces, parts in ((minimisers, passages, 4), (anchors, suffixes, 7)):
        # The phrase whose hash is smallest is chosen in almost every window.
        phrase = phrases[int(np.argmin([smallest[keys](pack_of([p])) for p in phrases]))]
        pack = pack_of([f"{some()} {phrase} {some()}" for _ in range(420)])
        most = []
        for crowd in (1000, 10):
            answers = [ranges for b, data in keys(pack) for _, ranges in packs.shared_keys([(0, data)], crowd)]
            most.append(max(len(packs.unsqueeze(data, parts)[0]) // 4 for _, data in pieces(pack, np.concatenate(answers))))
        assert most[0] >= 400 and most[1] < 40


def test_what_a_pack_tells_of_its_keys_does_not_depend_on_other_packs():
    pack = pack_of([t or "" for _, t in made_up_texts()])
    for keys, length in ((repeated_passages.minimiser_keys, 35), (suffix_merge.anchor_keys, 50)):
        told = [sum(len(packs.unsqueeze(data, 3)[2]) // 4 for _, data in keys(pack, buckets, length)[0]) for buckets in (1, 50, 100_000)]
        # About two keys for each stretch of windows, however many buckets there are.
        assert told[0] == told[1] == told[2] < len(pack.data) / 8


def test_anchors_are_found_in_little_memory():
    data = np.random.default_rng(1).integers(97, 101, 1_500_000).astype(np.uint8)
    ends = np.append(np.arange(1, 1500) * 1000, len(data))
    pack = packs.Pack(0, np.arange(len(ends)), ends, data, [])
    suffix_merge.find_anchors(pack, 50)
    tracemalloc.start()
    found = suffix_merge.find_anchors(pack, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.n.sum() == len(ends) * (1000 - 50)
    assert peak < 40 * len(data)


def test_loser_tree_merges_in_order():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(n)) for n in (0, 5, 40, 1, 17)]
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=True)) if x != y), 6)
    order, prefixes = suffix_merge.merge_runs(
        [[int.from_bytes(s) for s in r] for r in runs], [[0, *map(shared, r, r[1:])][: len(r)] for r in runs], 6
    )
    sources = [iter(r) for r in runs]
    merged = [next(sources[i]) for i in order]
    assert merged == sorted(sum(runs, [])) and prefixes[1:] == list(map(shared, merged, merged[1:]))


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(docs, rows, nothing, tmp_path, size):
    sets = []
    for _, t in rows:
        w = words(lowered(t))
        sets.append({tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    group = [i for i, _ in rows]
    for _ in rows:  # smallest ids spread until nothing changes
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if None not in (group[a], group[b]) and (rows[a][0] == rows[b][0] or x and y and 100 * len(x & y) >= 80 * len(x | y)):
                    group[a] = group[b] = min(group[a], group[b])
    expected = Counter((i, len(s), g, i == g) for (i, _), s, g in zip(rows, sets, group, strict=True))
    found = near_duplicates.near_duplicates(docs, str(tmp_path / "a"), size=size)
    assert Counter(map(tuple, found.collect())) == expected
    assert near_duplicates.near_duplicates(nothing, str(tmp_path / "b"), size=size).count() == 0


def test_near_duplicates_among_many_loosely_similar_documents(spark, tmp_path):
    """Documents that share a long passage meet in large nodes; only the pairs among them are linked."""
    rng = random.Random(5)
    passage = " ".join(f"shared{i}" for i in range(100))
    texts = []
    for pair in range(500):
        own = [f"own{pair}x{i}" for i in range(45)]
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join([*own[:-2], 'changed', str(rng.random())])}"]
    order = rng.sample(range(len(texts)), len(texts))
    made = spark.createDataFrame([(order[i], t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicates(made, str(tmp_path / "loose"))
    expected = {order[i]: min(order[i], order[i ^ 1]) for i in range(len(texts))}
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == expected


def test_near_duplicates_in_nodes_of_many_blocks(spark, tmp_path):
    """Some pairs have no minwise token of their own, and their ids keep them apart in every order of a large node."""
    passage, pairs = " ".join(f"shared5x{i}" for i in range(92)), 500
    own = [" ".join(f"own{pair}x{i}" for i in range(11)) for pair in range(pairs)]
    texts = [f"{passage} {o} {end}" for end in ("end", "changed") for o in own]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(made, str(tmp_path / "hidden"), block=300)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % pairs for i in range(2 * pairs)}


def test_near_duplicates_in_nodes_that_branch_further(spark, tmp_path):
    passage, pairs = " ".join(f"shared{i}" for i in range(45)), 500
    own = [" ".join(f"own{pair}x{i}" for i in range(14)) for pair in range(pairs)]
    texts = [f"{passage} {o} {end}" for end in ("end", "changed") for o in own]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicates(made, str(tmp_path / "branched"), block=100, whole=260)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i % pairs for i in range(2 * pairs)}


def test_archives(spark, tmp_path):
    pages = [(3, "u3", "<p>é\r\n\r\nx"), (1, "u1", "<p>é\r\n\r\nx"), (5, None, None), (4, "u\n4", ""), (None, "n", "<p>é\r\n\r\nx"), (9, "u", "alone")]
    folder = str(tmp_path / "w")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    found = {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archives(spark, folder).collect()}
    assert found == {(1, 10, "response", None), (3, 10, "revisit", 1), (None, 10, "revisit", 1), (4, 0, "response", None), (5, 0, "revisit", 4), (9, 5, "response", None)}


def test_wavelet_matrix():
    ids = np.random.default_rng(2).integers(0, 50, 3000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.from_bytes(token_files.WaveletMatrix.build(ids).to_bytes())
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in (0, 511, 512, 2999)] == ids[[0, 511, 512, 2999]].tolist()
    places = np.flatnonzero(ids == 7)
    assert matrix.count(7) == len(places) and matrix.rank(7, 1000) == (places < 1000).sum()
    assert [matrix.select(7, k) for k in range(5)] == places[:5].tolist() and matrix.count(10**6) == 0


def test_token_files(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json").decode()
    token_files.write_token_files(docs, definition, str(tmp_path / "t"))
    found = token_files.read_token_files(spark, str(tmp_path / "t")).orderBy("start").collect()
    plain = Tokenizer.from_str(definition)
    lengths = Counter((i, len(plain.encode(t or "", add_special_tokens=False).ids) + 1) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in found) == lengths
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found[:-1]]]).tolist()
    ids = [r.doc_id for r in found if r.doc_id is not None]
    assert ids == sorted(ids)


def test_new_words_of_many_texts_are_encoded_together(monkeypatch):
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json").decode()
    encoder, plain = token_files.TextEncoder(definition), Tokenizer.from_str(definition)
    # Texts made up for the test.
    texts = ["It's l'eau,x2\u00b23 _a_b. \n\n  c\td", "", " ", "\n", "a\u0301! \u4f60\u597d\u3002e\u0301e", "x\x1cy z", "no\u00a0break  'll 'sabc\r\n(q)", "na\u00efve\u00d7two <|endoftext|>?"]
    texts += [f" word{i} w{chr(97 + i % 26) * (i % 7)}, q" for i in range(200)]
    calls, whole = [], encoder._whole
    monkeypatch.setattr(encoder, "_whole", lambda given: calls.append(given) or whole(given))
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(calls) < 10


def test_texts_are_cut_only_where_no_token_reaches_across():
    from tokenizers import Tokenizer

    definition = tokenizer_file("byte_bpe_50k.json").decode()
    # Random texts made up for the test, of letters, signs, and characters that may pass for white space.
    parts = [*"ab'sltre  \n\n\t.,(\"1-2", "\u00a0", "\u2003", "\u3000", "\u0301", "\u00e9", "\u180e", "\x1c", "\x85", "\u201c", "\u4f60", "\r", "\U0001f600", "'ll"]
    rng = np.random.default_rng(1)
    texts = ["".join(parts[i] for i in rng.integers(0, len(parts), n)) for n in rng.integers(0, 30, 5000)]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in token_files.TextEncoder(definition).encode(texts)]
    assert found == [e.ids for e in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]


def test_token_files_read_special_tokens_in_texts(spark, tmp_path):
    from tokenizers import Tokenizer

    definition, text = tokenizer_file("byte_bpe_50k.json").decode(), "one<|endoftext|> two <|endoftext|>\n<|endoftext|>three"
    token_files.write_token_files(spark.createDataFrame([(1, text)], "doc_id long, text string"), definition, str(tmp_path / "t"))
    ids = Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    found = token_files.read_token_files(spark, str(tmp_path / "t")).first()
    assert ids.count(50256) == 3
    assert (found.n_tokens, found.ids_crc32) == (len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes()))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    made = [(i, rng.normal(size=8).round(2).tolist()) for i in range(300)]
    made += [(i, made[3][1]) for i in range(300, 420)] + [made[5]] + [(900, None), (950, [float("nan")] * 8), (None, made[0][1]), (901, [None] * 8)]
    usable = [(i, np.floor(256 * np.array(v))) for i, v in made if i is not None and i < 900]
    expected = set()
    for q, v in usable:
        if q % 50 == 0:
            best = sorted((-int(v @ w), i) for i, w in usable if i != q)[:5]
            expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    table = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in topk.nearest(table).collect()} == expected
    assert topk.nearest(table.limit(0)).count() == 0


def test_page_text(spark):
    page = "<html><head><title>t</title></head><body><nav><a>menu</a></nav><article><h1>A &amp; {0}</h1><p>one <b>two</b>\n three<br><div class='comments'><p>no</p></div><p>{0}</article><footer>f</footer></body></html>"
    made = [(i, "http://a.example/x", page.format(i)) for i in range(8)] + [(8, "http://b.example", None), (9, None, ""), (10, "http://a.example", "plain <script>x</script>text")]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: (f"A & {i}\none two three\n{i}", 21) for i in range(8)} | {8: ("", 0), 9: ("", 0), 10: ("plain text", 10)}


def test_page_text_under_headings_with_their_own_ids(spark):
    page = "<html><body><nav>menu</nav><article><h1 id='page-{0}'>Title {0}</h1><p>body {0}</p></article><footer>f</footer></body></html>"
    made = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nbody {i}" for i in range(8)}


LAYOUTS = [
    ("<div class='header'>menu</div><div class='content'><p>first {0}</p><p>second</p></div>", "first {0}\nsecond"),
    ("<ul class='menu'><li>a</li></ul><div class='content'><h1>Title</h1><p>first {0}</p><ul><li>x<li>y</ul></div>", "Title\nfirst {0}\nx\ny"),
    ("<article><h1>T</h1><p class='ad'>buy<p>real one</p><p>real {0}</article>", "T\nreal one\nreal {0}"),
    ("<main><div class='sidebar'>s</div><div class='cookie'>c</div><p>text {0}</p></main><p>after</p>", "text {0}"),
    ("<article><svg class='icon'/><p>kept {0}</p><div>open<p>end</article>", "kept {0}\nopen\nend"),
    ("<p class='related-work'>earlier work {0}</p>", "earlier work {0}"),
]


@pytest.mark.parametrize("copies", [1, 2, 8])
def test_page_text_of_common_layouts(spark, copies):
    """A page has the same text however many pages its host has."""
    made, expected = [], {}
    for n, (page, text) in enumerate(LAYOUTS):
        for i in range(copies):
            made.append((n * 10 + i, f"http://h{n}.example/{i}", page.format(i)))
            expected[n * 10 + i] = text.format(i)
    found = page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == expected


def test_page_text_by_the_template_alone(spark):
    """Pages without telling names: what every page says is the site's, the rest is the page's."""
    page = "<div class='x1'><div>Home</div><div>About us</div></div><div class='x2'><h2>Story {0}</h2><div>It was {0}.</div></div><div>Terms</div>"
    made = [(i, "http://a.example", page.format(i), "clash") for i in range(8)] + [(9, "http://b.example", "<div>Home</div><div>x</div>", "clash")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string, text string")
    found = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert found == {i: f"Story {i}\nIt was {i}." for i in range(8)} | {9: "Home\nx"}
    assert page_text.extract_text(pages.limit(0)).isEmpty()


def test_page_text_leaves_out_template_slots_of_pages_that_name_parts(spark):
    """What every page says in the same place is the site's, also where pages name their menus or articles."""
    menu = "<nav>menu</nav><div>Latest</div><div>Read on</div><div><h2>Story {0}</h2><p>It was {0}.</p></div><div>Read on</div>"
    article = "<article>Join our club</article><article><h1>News</h1><p>Body {0}</p></article>"
    made = [(i, "http://a.example", menu.format(i)) for i in range(4)] + [(i, "http://b.example", article.format(i)) for i in range(4, 8)]
    # One story says in its own text what the site says elsewhere.
    made[3] = (3, "http://a.example", menu.format(3).replace("It was 3.", "Latest"))
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {i}\nIt was {i}." for i in range(3)} | {3: "Story 3\nLatest"} | {i: f"News\nBody {i}" for i in range(4, 8)}


def test_page_text_keeps_figures_and_headers_of_articles(spark):
    page = (
        "<html><body><div class='site-header'>menu</div><article><h2 class='section-header'>Part {0}</h2>"
        "<figure class='wp-block-table'><table><tr><th class='header'>Price</th></tr></table><figcaption>caption {0}</figcaption></figure>"
        "<p class='share-price'>five</p><div class='newsletter'>join</div></article></body></html>"
    )
    made = [(i, "http://a.example/x", page.format(i)) for i in range(8)]
    found = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(made, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Part {i}\nPrice\ncaption {i}\nfive" for i in range(8)}


def test_sampled_pieces(docs, rows, nothing):
    model = tokenizer_file("piece_bpe_32k.model")
    first, second = (sampled_pieces.encode_documents(d, model).collect() for d in (docs, docs.repartition(5)))
    assert len(first) == len(rows) and all(r.lossless for r in first)
    key = lambda r: (r.doc_id or -1, r.ids or [])
    assert sorted(first, key=key) == sorted(second, key=key)
    assert sampled_pieces.encode_documents(docs, model, seed=1).collect() != first
    assert sampled_pieces.encode_documents(nothing, model).count() == 0


def test_quality_on_held_out_documents(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    # "grumble" stands for abuse in these made-up texts.
    made = [(i, " ".join([*rng.choices(vocabulary, k=60), *(["Grumble!"] if i % 4 == 0 else [])]), f"s{i % 3}", None) for i in range(1200)]
    docs = spark.createDataFrame([*made, (None, None, None, "x")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(800)] + [(None, True), (5000, None)], "doc_id long, bad boolean")
    judged = quality.judge(docs, labels).select("doc_id", "__rejected").collect()
    assert len(judged) == 1201
    assert sum(r["__rejected"] == (r.doc_id % 4 == 0) for r in judged if r.doc_id is not None and r.doc_id >= 800) >= 396
    assert quality.keep_good(docs, labels.limit(0)).columns == docs.columns


def test_quality_sees_filler_after_a_normal_opening():
    opening = " ".join(f"word{i}" for i in range(200))
    filler = " ".join(["buy", "now"] * 300)
    variety = lambda text: {f for f in quality.features(text) if f.startswith("#variety")}
    assert variety(f"{opening} {filler}") == variety(f"{filler} {opening}") != variety(opening)
    assert variety(f"{opening} tail") == variety(opening)


def test_pipeline_stages_keep_the_columns(spark, docs, tmp_path):
    made = docs.drop("row")
    for name, rows in (("labels", [(0, 1, 0), (7, 0, 0)]), ("benchmark", [(1, "no such passage")])):
        schema = "doc_id long, quality int, toxic int" if name == "labels" else "item_id long, text string"
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    for table in (made, made.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).schema.simpleString() == made.schema.simpleString()
