"""Corpus operators against brute force on small rows made up for the tests, odd ones included."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import keep_one_of_each_group
from stardepot.llm import decontaminate, embedding_dedup, minhash_dedup
from stardepot.llm.components import components
from stardepot.llm.decontaminate import find_benchmark_passages
from stardepot.llm.embedding_dedup import near_duplicate_vectors
from stardepot.llm.main_text import extract_main_text, main_text
from stardepot.llm.minhash_dedup import near_duplicates
from stardepot.llm.packing import best_fit_rounds, pack_documents
from stardepot.llm.shared import by_size, file_system, local_or_store, new_folder
from stardepot.llm.suffix_array import DEPTH, suffix_array
from stardepot.llm.suffix_dedup import remove_repeats
from stardepot.llm.token_counts import count_pieces, count_tokens
from stardepot.llm.token_files import corpus_digests, write_token_files
from stardepot.llm.url_rules import apply_url_rules
from stardepot.llm.word_encoder import read_tokenizer, word_encoder

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, score double, items string"  # extra columns named like results


@pytest.fixture(scope="session")
def tokenizer():
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Ids as the tokenizers library gives them, from a tokenizer of its own."""
    loaded = Tokenizer.from_str(tokenizer)
    return lambda text: loaded.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def texts():
    random = np.random.default_rng(1)
    base = [" ".join(random.choice(WORDS, n)) for n in (300, 200, 120, 5)]
    near = base[0].replace(" w7 ", " changed ")
    return [*base, near, base[0], "start " + base[1][:300] + " end", None, "", " ", "two words", "two words", "é" * 60, "x" * 3000, "a text <|endoftext|> with a token's name"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0.5, "x") for i, t in enumerate(texts)], SCHEMA)


def test_tasks_work_on_texts_in_slices_of_bounded_size():
    rows = [(1, "a" * 6), (2, None), (3, "é" * 2), (4, "b" * 30), (5, ""), (6, "c"), (7, "d" * 10)]
    batch = pa.RecordBatch.from_pylist([{"doc_id": i, "text": t} for i, t in rows])
    slices = list(by_size([batch.slice(0, 0), batch, batch.slice(5)], 1, size=10))
    assert [part.column(0).to_pylist() for part in slices] == [[1, 2, 3], [4], [5, 6], [7], [6], [7]]


def test_url_rules(spark):
    urls = ["http://A.Example.ORG/es/x?q", "https://example.org/en/12", "http://notexample.org/es/", "x", None, "s://com/de/", "s://b.com"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("com", "/de/", "block")]
    judged = apply_url_rules(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judged.collect()}
    assert got[0] == ("a.example.org", "example.org/es/", "block")
    assert [got[i][1] for i in (1, 2, 3, 4, 5, 6)] == ["org/", "org/", None, None, "com/de/", None]
    assert got[4] == ("", None, "allow")


def test_encoder_equals_whole_text_encoding(tokenizer, plain_ids):
    encoder = word_encoder(tokenizer)
    random = np.random.default_rng(2)
    for _ in range(500):
        text = "".join(random.choice(["a", "b", " ", " ", "\n", "\t", "'s", "9", ".", "é", "　", "<|endoftext|>"], random.integers(1, 15)))
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == plain_ids(text), repr(text)


def test_token_files_round_trip(spark, docs, texts, tokenizer, plain_ids):
    folder = new_folder(spark)
    got = corpus_digests(write_token_files(docs, tokenizer, 0, folder), folder).orderBy("doc_id").collect()
    start = 0
    for doc, (row, text) in enumerate(zip(got, texts, strict=True)):
        ids = plain_ids(text) + [0]
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    folder = new_folder(spark)
    assert corpus_digests(write_token_files(docs.limit(0), tokenizer, 0, folder), folder).count() == 0


def test_packing_fills_sequences_without_gaps(spark, docs, texts, tokenizer, plain_ids):
    rows = pack_documents(docs, tokenizer, 2, capacity=128).orderBy("sequence_id", "offset").collect()
    ends = {}
    for r in rows:
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 128
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    assert pieces.keys() == set(range(len(texts)))
    for doc, text in enumerate(texts):
        ids, at = plain_ids(text) + [2], 0
        for number, (piece, start, length, crc) in enumerate(sorted(pieces[doc])):
            assert (piece, start) == (number, at) and (length == 128 or number == 0)
            assert crc == zlib.crc32(np.array(ids[at : at + length], "<u4").tobytes())
            at += length
        assert at == len(ids)
    assert len(ends) <= -(-sum(ends.values()) // 128) + 1
    assert pack_documents(docs.limit(0), tokenizer, 2).count() == 0


def test_best_fit_pairs_complements():
    runs, sequences = best_fit_rounds({6: 5, 4: 5, 3: 3, 7: 3}, 10)
    assert sequences == 8 and runs[:, 2].sum() == 16


def test_suffix_order():
    random = np.random.default_rng(3)
    for size in (1, 2, 50, 300):
        text = np.tile(random.integers(0, 3, size).astype(np.uint8), 2)
        padded = text.tobytes() + bytes(DEPTH)
        found = [padded[i : i + DEPTH] for i in suffix_array(text)]
        assert len(found) == len(text) and found == sorted(found)


def test_repeats_equal_brute_force(docs, texts):
    first, want = {}, {}
    for doc, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], doc) < doc:
                gone[i : i + 50] = b"\1" * 50
        want[doc] = (sum(gone), hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest())
    assert {r["doc_id"]: (r["n_removed"], r["kept_sha256"]) for r in remove_repeats(docs).collect()} == want


def test_near_duplicates_equal_brute_force(docs, texts):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()

    sets, label = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    assert {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()} == dict(enumerate(label))


def test_near_copies_among_documents_of_shared_lines(spark):
    random = np.random.default_rng(6)
    lines = [" ".join(random.choice(WORDS, 12)) for _ in range(60)]
    texts = [" ".join(random.choice(lines, 12, replace=False)) for _ in range(1500)]
    copies = [text.replace(text.split()[70], "changed", 1) for text in texts[-100:]]
    rows = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(rows).collect()}
    assert got == {i: i if i < 1500 else i - 100 for i in range(1600)}


def test_pipeline_drops_near_copies_with_an_appendix(spark):
    text, more = " ".join(f"a{i}" for i in range(1000)), " ".join(f"b{i}" for i in range(200))
    rows = spark.createDataFrame([(1, text), (2, f"{text} {more}"), (3, more)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in keep_one_of_each_group(spark, rows, "").collect()) == [1, 3]


def test_pipeline_keeps_repeated_rows_once(spark):
    rows = [(1, "one text of a few words"), (1, "one text of a few words"), (2, "another text"), (3, None), (3, None)]
    kept = keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2, 3]


def test_embedding_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((20, 64))
    vectors = np.concatenate([c + 0.02 * k * random.standard_normal((12, 64)) for k, c in enumerate(centres)]).astype(np.float32)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (units @ units.T >= 0.98).sum(1) - 1
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 64, 1), (902, [float("nan")] * 64, 1), (903, vectors[0].tolist(), None)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    got = {r["vec_id"]: r["n_links"] for r in found.collect()}
    assert links.sum() > 100
    assert got == dict(enumerate(links.tolist())) | dict.fromkeys((900, 901, 902, 903), 0)


def test_near_duplicate_vectors_in_split_cells(spark, monkeypatch):
    """A fine grid and cells cut into parts lose and repeat no link; most vectors share one label."""
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", 40)
    random = np.random.default_rng(6)
    centres = random.standard_normal((40, 16)) * ([3] + [1] * 15)
    vectors = np.repeat(centres, 15, axis=0) + 0.12 * random.standard_normal((600, 16))
    vectors[50:60] = vectors[50]
    labels = np.where(np.arange(600) % 7, 1, 2)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    reach = near.copy()
    for _ in range(10):
        reach = reach @ reach
    rows = spark.createDataFrame(
        [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<double>, label int"
    )
    got = [tuple(r) for r in near_duplicate_vectors(rows).orderBy("vec_id").collect()]
    first = reach.argmax(1)
    assert 1000 < near.sum() < 8000
    assert got == [(i, int(near[i].sum()) - 1, int(first[i]), bool(first[i] == i)) for i in range(600)]
    assert near_duplicate_vectors(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r["node"]: r["component"] for r in got} == dict.fromkeys(range(51), 0) | dict.fromkeys(range(100, 150), 100)


def test_benchmark_passages_are_cut(spark):
    item = " ".join(WORDS[:15])
    docs = spark.createDataFrame([(1, f"Before {item.upper()}, after"), (2, " ".join(WORDS[:9])), (3, None)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item), (5, item), (6, None), (7, "")], "item_id long, text string")
    got = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark, remove=True).collect()}
    assert got[1]["text"] == "Before , after" and got[1]["items"] == [5] and got[1]["n_words"] == 17
    assert got[2]["spans"] == [] and got[3]["n_words"] == 0


def test_benchmark_searched_in_parts(spark, monkeypatch):
    """Spans and items are the same whether the benchmark fits into one part or not."""
    random = np.random.default_rng(8)
    text = list(random.choice(WORDS, 400))
    items = [(i, " ".join(text[8 * i : 8 * i + 14])) for i in range(30)] + [(77, None), (78, "w1 w2"), (None, "w3")]
    docs = [(i, " ".join(text[30 * i : 30 * i + 70]), "x") for i in range(10)] + [(10, None, "x"), (11, "", "x"), (11, "w1 w2", None)]
    rows = spark.createDataFrame(docs, "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def found():
        return sorted(map(repr, find_benchmark_passages(rows, benchmark, remove=True).collect()))

    whole = found()
    monkeypatch.setattr(decontaminate, "BENCHMARK_BYTES", 1000)
    assert found() == whole and sum("items=[]" not in row for row in whole) > 8
    assert find_benchmark_passages(rows.limit(0), benchmark).count() == 0
    assert not any(r["items"] for r in find_benchmark_passages(rows, benchmark.limit(0)).collect())


def test_near_duplicates_in_split_groups(spark, monkeypatch):
    """Half of the documents share a template; blocks and their visitors are far smaller than this group."""
    monkeypatch.setattr(minhash_dedup, "BLOCK", 8)
    random = np.random.default_rng(9)
    template = list(random.choice(WORDS, 150))
    texts = [" ".join([*template, *random.choice(WORDS, 60)]) for _ in range(50)]
    texts += [f"{text} more words" for text in texts[::3]] + [" ".join(random.choice(WORDS, 200)) for _ in range(50)]
    sets = [{tuple(words[i : i + 3]) for i in range(len(words) - 2)} for words in map(str.split, texts)]
    near = np.array([[100 * len(a & b) >= 85 * len(a | b) for b in sets] for a in sets])
    reach = near.copy()
    for _ in range(8):
        reach = reach @ reach
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates(docs).collect()}
    assert got == dict(enumerate(reach.argmax(1).tolist())) and 10 < len(texts) - len(set(got.values())) < 40


def test_piece_counts_equal_separate_search():
    scores = {b"a": -3.0, b"b": -3.0, b"ab": -4.0, b"ba": -3.5, b"aba": -6.9, b" ": -1.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(s + best(word[len(p) :])[0], best(word[len(p) :])[1] - 1) for p, s in scores.items() if word.startswith(p)]
        return max(options)

    words = [b" ab", b" aba", b" abab", b"bbba", b"ababab"]
    assert count_pieces(words, scores) == {w: -best(w)[1] for w in words}


def test_main_text_of_a_page():
    long = "The cat is on the mat and it was there for a long time with the dog that is old."
    page = f"<nav><a>Home</a></nav><div class='ad'>{long}</div><main><h1>A &amp; B</h1><p>Short.<p>{long}</main><footer>{long}"
    assert main_text(page) == f"A & B\nShort.\n{long}"
    assert main_text(None) == main_text("") == main_text("<p") == ""


@pytest.mark.parametrize(
    "frame",
    ["<div class='layout sidebar-right'>", "<div class='elementor-widget'>", "<article class='post category-social'>", "<form action='/'>"],
)
def test_main_text_within_a_frame(frame):
    long = "The cat is on the mat and it was there for a long time with the dog that is old."
    page = f"<nav><a>Home</a></nav>{frame}<h1>Cats</h1><p>{long}<p>{long}<div class='comments'>{long}</div></{frame[1:].split()[0]}><footer>{long}"
    assert main_text(page) == f"Cats\n{long}\n{long}"


LONG_BLOCKS = {  # made-up articles in languages without known stop words, and a table of figures
    "ru": "Кошка долго сидела на старом ковре рядом с собакой и смотрела в окно на снег",
    "zh": "这只猫坐在垫子上看着窗外的雪，旁边还有一只很老的狗在睡觉。" * 3,
    "pt": "Vimos gatos dormindo sobre tapetes velhos enquanto cachorros brincavam lá fora ontem",
}


@pytest.mark.parametrize("language", LONG_BLOCKS)
def test_main_text_in_other_languages(language):
    text = LONG_BLOCKS[language]
    page = f"<nav><a>Home</a></nav><div><h1>Title</h1><p>{text}</p><p>{text}</p></div><div><a>{text}</a></div><footer>{text}</footer>"
    assert main_text(page) == f"Title\n{text}\n{text}"


def test_main_text_keeps_figures_between_paragraphs():
    long = "The cat is on the mat and it was there for a long time with the dog that is old."
    figures = "Year 2019 2020 2021 2022 Cats 1200 1300 1450 1500 Dogs 900 850 870 910 Birds 40 42 39 45"
    assert main_text(f"<div><p>{long}<p>{figures}<p>{long}</div>") == f"{long}\n{figures}\n{long}"


def test_pages_as_a_table(spark):
    long = "The cat is on the mat and it was there for a long time with the dog that is old."
    rows = [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", f"<p>{long}" * 3000, "x"), (3, "u", f"<p>{long}", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r["page_id"], r["n_chars"], r["text"]) for r in extract_main_text(pages).collect())
    assert got == [(1, 0, ""), (2, 0, ""), (3, len(long), long), (3, 3000 * (len(long) + 1) - 1, "\n".join([long] * 3000))]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_rules_of_one_length_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.b/xyz"), (1, "http://a.b/xyz")], "page_id long, url string")
    rules = spark.createDataFrame([("b", "/xyz", "allow"), ("a.b", "/x", "allow"), ("a.b", "/x", "block")], "host string, path string, verdict string")
    judged = [(r["rule"], r["verdict"]) for r in apply_url_rules(pages, rules).collect()]
    assert judged == [("a.b/x", "block")] * 2
    assert apply_url_rules(pages.limit(0), rules).count() == 0


def test_token_counts_of_a_table(spark):
    vocabulary = "\n".join(f"{base64.b64encode(piece).decode()} {rank}" for rank, piece in enumerate([b"a", b" ", b"b", b" ab", b"aaaa"]))
    rows = [(1, None, 5), (2, "", 5), (3, "ab ab", 5), (4, "a" * 40_000, 5), (4, " é", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    got = sorted(tuple(r) for r in count_tokens(docs, vocabulary).collect())
    assert got == [(1, 0, 0), (2, 0, 0), (3, 2, 3), (4, 1, 3), (4, 1, 10_000)]
    assert count_tokens(docs.limit(0), vocabulary).count() == 0


def test_benchmark_items_in_an_empty_corpus(spark):
    docs = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, "few words")], "item_id long, text string")
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_passages(docs, benchmark.limit(0)).first()["items"] == []


def test_addresses_that_only_spark_knows():
    assert local_or_store("s3a://bucket/checkpoints/a") == "s3://bucket/checkpoints/a"
    assert local_or_store("hdfs://host/a") == "hdfs://host/a"
    assert file_system("dbfs:/checkpoints/a")[1] == "/dbfs/checkpoints/a"
    assert file_system("file:///tmp/a")[1] == file_system("file:/tmp/a")[1] == "/tmp/a"


def test_whole_pipeline_on_a_small_corpus(spark):
    """Made-up documents: junk, a copy, a near copy, a shared passage and a benchmark item among clean ones."""
    random = np.random.default_rng(9)
    vocabulary = [f"word{i}" for i in range(2000)]
    sentence = lambda n: " ".join(random.choice(vocabulary, n))
    clean, shared, item = [sentence(120) for _ in range(80)], sentence(60), sentence(20)
    junk = [sentence(120).upper().replace("1", "$$") for _ in range(40)]
    texts = [*clean, clean[0], clean[1] + " more", f"{sentence(100)} {shared} {sentence(9)}", f"{sentence(100)} {shared}", f"{sentence(100)} {item} {sentence(50)}", *junk]
    rows = [(i, text, "en", "web", len(text)) for i, text in enumerate(texts)] + [(900, None, None, None, None)]
    folder = new_folder(spark)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 85), 0) for i in range(len(texts))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {row["doc_id"]: row for row in docs.collect()}
    assert set(range(80)) <= kept["quality_classifier"].keys() and not kept["quality_classifier"].keys() & set(range(85, 125))
    assert set(kept["minhash_near_dedup"]) == set(kept["quality_classifier"]) - {80, 81}
    assert shared in kept["suffix_array_dedup"][82]["text"] and shared[60:-60] not in kept["suffix_array_dedup"][83]["text"]
    assert item not in kept["benchmark_decontamination"][84]["text"]
    assert kept["benchmark_decontamination"][5]["text"] == clean[5]
    ends = {}
    for row in docs.orderBy("sequence_id", "offset").collect():
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 1024 and kept["best_fit_packing"].keys() == kept["benchmark_decontamination"].keys()
