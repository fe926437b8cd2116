"""Corpus operators on small made-up tables, against brute force, round trips and held-out labels."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from stancemeter.llm import (
    components, embeddings, exact, lines, minhash, mixing, pieces, revisits, token_counts, token_files, tokenizers,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string"
ODD_TEXTS = [None, "", " ", "a", "a  b\n", " a b ", "é́ 中文 \U0001f600", "x" * 3000, "w " * 6000, "<|endoftext|> </s>"]


def make_docs(spark, texts, source="s"):
    """Rows with a column whose name the operators use for columns of their own."""
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), "extra") for i, t in enumerate(texts)], DOCS)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    found = dict(components.components(spark.createDataFrame(links, "src long, dst long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}


def test_exact_duplicates(spark):
    docs = make_docs(spark, ["a b", "a \n b", "a b ", None, "", "c"]).union(make_docs(spark, ["a b"]))
    rows = exact.exact_duplicates(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == [
        (0, 0, 3, False), (0, 0, 3, True), (1, 0, 3, False), (2, 2, 1, True),
        (3, 3, 2, True), (4, 3, 2, False), (5, 5, 1, True),
    ]
    assert next(r for r in rows if r.doc_id == 1).text_sha256 == hashlib.sha256(b"a b").hexdigest()
    kept = exact.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 2, 3, 5]


def test_mix_takes_each_source_to_its_target(spark):
    rows = [(i, "w " * (i % 7 + 1), "en", s, 0, "x") for i, s in enumerate(["a"] * 30 + ["b"] * 300 + [None] * 5)]
    docs = spark.createDataFrame(rows + [(None, None, None, "a", None, None)], DOCS)
    found = mixing.mixed(docs).collect()
    by = {}
    for r in found:
        size, taken, target = by.get(r.source, (0, 0, 0))
        by[r.source] = (size + r["size"], taken + r.taken, r.target)
        assert 0 <= r.taken <= 3 * r["size"]
    total = sum(size for size, _, _ in by.values())
    # The sources weigh 1, 2 and 3; a and the missing one stop at three times their size.
    assert by["a"][2] == 3 * by["a"][0] and by[None][2] == 3 * by[None][0]
    assert abs(sum(target for _, _, target in by.values()) - total) < 1e-6
    assert all(abs(taken - target) <= 1 for _, taken, target in by.values())
    text = mixing.mixed_documents(docs)
    assert text.columns == docs.columns
    assert sum(len(r.text.split()) for r in text.collect()) == sum(r.taken for r in found)


def test_counts_equal_the_library_and_are_kept(spark, tokenizer_dir, tmp_path):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    docs, cache = make_docs(spark, ODD_TEXTS + ["a"]), str(tmp_path / "cache")
    for _ in range(2):
        counts = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path, cache).collect()}
        assert counts == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS + ["a"])}
        assert spark.read.parquet(cache).count() == len({t or "" for t in ODD_TEXTS})


def test_cut_texts_encode_as_whole_ones(tokenizer_dir):
    rng = random.Random(5)
    texts = ["".join(rng.choices("ab \n\t.é▁'<|>1　\x1c", k=40)) for _ in range(400)]
    for name in ("piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            memo = tokenizers.WordMemo(name, f.read(), tuple)
        whole = memo.encoder.encode(texts)
        assert [[i for ids in values for i in ids] for values in memo.values(texts)] == [list(x) for x in whole]


def test_a_full_memo_starts_anew(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokenizers, "MEMO_ENTRIES", 3)
    texts = ["one two three four.", "two five!! six", None, "four. one one seven", "two two"]
    for name in ("piece_bpe_32k.model", "word_bpe_49k.json"):
        with open(os.path.join(tokenizer_dir, name), "rb") as f:
            memo = tokenizers.WordMemo(name, f.read(), tuple)
        asked, encode = [], memo.encoder.encode_one
        monkeypatch.setattr(memo.encoder, "encode_one", lambda piece: asked.append(piece) or encode(piece))
        found = [[i for ids in values for i in ids] for values in memo.values(texts)]
        assert found == [list(x) for x in memo.encoder.encode([t or "" for t in texts])]
        assert asked.count("two") == 1 and asked.count("one") == 2 and len(memo) < 8


def test_token_files_round_trip(spark, tokenizer_dir, tmp_path):
    import tokenizers as library

    path, out = os.path.join(tokenizer_dir, "word_bpe_49k.json"), str(tmp_path / "files")
    token_files.write_token_files(make_docs(spark, ODD_TEXTS), path, out)
    model = library.Tokenizer.from_file(path)
    want, start = {}, 0
    for i, text in enumerate(ODD_TEXTS):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        want[i], start = (start, ids), start + len(ids)
    read = token_files.read_token_files(spark, out).collect()
    assert {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read} == want
    (one,) = token_files.read_token_files(spark, out, doc_id=5).collect()
    assert (one.start, np.frombuffer(one.ids, "<u4").tolist()) == want[5]


def test_pieces_round_trip_and_are_the_likeliest(spark, tokenizer_dir):
    model = pieces.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    decoded = pieces.decode(pieces.encode(make_docs(spark, ODD_TEXTS), model), model).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    score, number = {p: s for p, _, s in model.pieces}, {i: s for _, i, s in model.pieces}
    for word in ("representation", "thatched", "unlikely", "a", "unlikelyrepresentation" * 9):
        (row,) = pieces.encode_words(spark.createDataFrame([(" " + word,)], "word string"), model).collect()
        text, best = pieces.MARK + word, [0.0]
        for stop in range(1, len(text) + 1):
            best.append(max(best[k] + score.get(text[k:stop], -1e9) for k in range(stop)))
        assert abs(sum(number[i] for i in row.ids) - best[-1]) < 1e-9


def test_most_words_get_the_library_s_ids(spark, tokenizer_dir):
    import sentencepiece

    path = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library, model = sentencepiece.SentencePieceProcessor(model_file=path), pieces.read_model(path)
    text = """Every committee that meets in the autumn publishes its recommendations before winter, and the ministry
    answers them one by one. Some proposals are rejected because nobody estimated their costs; others return the next
    year with better arguments, new signatures and a longer list of supporters from neighbouring towns."""
    words = sorted(set(re.findall(r"[A-Za-z]+", text)))
    rows = pieces.encode_words(spark.createDataFrame([(" " + w,) for w in words], "word string"), model).collect()
    same = sum(list(r.ids) == library.encode(r.word.strip()) for r in rows)
    assert len(rows) == len(words) and same >= 0.9 * len(words)


def test_long_words_encode_like_short_ones(spark, tokenizer_dir, monkeypatch):
    model = pieces.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    words = spark.createDataFrame([(w,) for w in (" représentation", "   中文\U0001f600x", "<<==>>", "a", "  ")], "word string")
    short = {r.word: r.ids for r in pieces.encode_words(words, model).collect()}
    monkeypatch.setattr(pieces, "LONG_WORD", 0)
    assert {r.word: r.ids for r in pieces.encode_words(words, model).collect()} == short and len(short) == 5


def test_rare_words_are_encoded_where_they_stand(spark, tokenizer_dir, monkeypatch):
    model = pieces.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    joined, join = [], pieces.encode_words
    monkeypatch.setattr(pieces, "encode_words", lambda words, m: join(joined.append(words) or words, m))
    docs = make_docs(spark, [f"often seen, often {'unhat' * (i + 1)} 中" for i in range(50)] + ["often", None]).coalesce(1)
    common = {r.doc_id: list(r.ids) for r in pieces.encode(docs, model).collect()}
    assert {r.word for r in joined[0].collect()} >= {" often", " seen"} and joined[0].count() < 10
    monkeypatch.setattr(pieces, "COMMON_WORDS", 0)
    assert {r.doc_id: list(r.ids) for r in pieces.encode(docs, model).collect()} == common and joined[1].isEmpty()


def test_runs_of_spaces_have_pieces(spark, tokenizer_dir):
    model = pieces.read_model(os.path.join(tokenizer_dir, "piece_bpe_32k.model"))
    texts = ["if x:\n        return  x\n" + " " * 12 + "# y", "name      size   \na" + " " * 16 + "1", "     "]
    decoded = pieces.decode(pieces.encode(make_docs(spark, texts), model), model).collect()
    assert {r.doc_id: r.text for r in decoded} == dict(enumerate(texts))
    runs = {i: len(p) for p, i, _ in model.pieces if len(p) > 1 and not p.strip(pieces.MARK)}
    assert sorted(runs.values()) == [2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16]
    single = next(i for p, i, _ in model.pieces if p == pieces.MARK)
    for row in decoded:
        ids = list(row.ids)
        assert runs.keys() & set(ids) and (single, single) not in set(zip(ids, ids[1:]))


def test_linked_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    vectors = np.repeat(base, 15, axis=0) + rng.normal(scale=0.25, size=(300, 16))
    vectors[5] = vectors[4]
    vectors = vectors.astype("float32")
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, rows[0][1], None), (904, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicate_embeddings(table).collect()}
    unit = vectors.astype("float64")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    np.fill_diagonal(near, False)
    assert [found[i].n_links for i in range(300)] == near.sum(axis=1).tolist() and near.any()
    reach = np.linalg.matrix_power((near | np.eye(300, dtype=bool)).astype(float), 64) > 0
    assert [found[i].component_id for i in range(300)] == reach.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].kept for i, _, _ in odd)


def test_near_duplicates(spark):
    rng = random.Random(1)
    base = [sentence(rng, 120) for _ in range(30)]
    edited = [" ".join(w if k != 60 else "changed" for k, w in enumerate(t.split())) for t in base[:10]]
    texts = base + edited + [base[0].upper()] + [None, "", "short text", "short text"]
    found = {r.doc_id: r for r in minhash.near_duplicates(make_docs(spark, texts)).collect()}
    assert [found[i].group_id for i in range(30, 41)] == [*range(10), 0]
    assert found[0].group_size == 3 and all(found[i].kept for i in range(30))
    assert found[41].kept and found[42].kept and found[44].group_id == 43


def test_rarity_covers_every_word(spark):
    # More distinct words than any list of common words would hold: 70,000 in three documents, 70,000 in one.
    often = [" ".join(f"often{i}" for i in range(k, 70_000, 10)) for k in range(10)] * 3
    once = [" ".join(f"once{i}" for i in range(k, 70_000, 10)) for k in range(10)]
    rarity = minhash.word_rarity(make_docs(spark, often + once))
    for texts, n in ((often[:10], 3), (once, 1)):
        factors = np.concatenate([rarity.of(minhash.word_hashes(text)[:, 0]) for text in texts])
        assert np.mean(np.abs(factors - (1 + np.log(40 / n) / np.log(40))) < 1e-5) > 0.95


def test_shingles_are_built_where_the_texts_are_read(spark):
    docs = make_docs(spark, [f"text number {i} of some more" for i in range(200)])
    rarity = spark.sparkContext.broadcast(minhash.Rarity(np.ones(2 * minhash.COUNTERS, np.float32)))
    wanted = docs.where("doc_id % 50 = 3").select("doc_id")
    sets = minhash._shingle_sets(docs, wanted, rarity)
    assert "Join" not in (plan := sets._jdf.queryExecution().executedPlan().toString()) and "Exchange" not in plan
    assert {r.doc_id for r in sets.collect()} == {3, 53, 103, 153}


def test_near_copies_that_are_still_apart_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_BYTES", 1000)
    rarity = minhash.Rarity(np.ones(2 * minhash.COUNTERS, np.float32))
    texts = {i: " ".join(f"w{(i // 20) * 5 + k}" for k in range(60)) for i in range(40)}
    texts |= {i: " ".join(f"lone{i}x{k}" for k in range(60)) for i in range(40, 50)}
    sets = {i: minhash.shingle_weights(minhash.word_hashes(t)[:, 0], rarity) for i, t in texts.items()}
    rows = [(i, float(w.sum()), s.tobytes(), w.tobytes()) for i, (s, w) in sets.items()]
    table = spark.createDataFrame(rows, "doc_id long, total double, shingles binary, weights binary")
    buckets = spark.createDataFrame([(i, 1, 1) for i in texts], "doc_id long, bucket long, met long")
    groups = spark.createDataFrame([(i, i // 20 * 20) for i in range(40)], "node long, component long")
    found = minhash._remaining_links(buckets, groups, groups, table, 0.8).collect()
    outside = {a // 20 * 20 for a, _ in found}
    assert len(found) == 20 and outside | {b for _, b in found} == {0, 20}


def test_repeated_lines(spark):
    rng = random.Random(2)
    line = sentence(rng, 12).split()
    swapped, longer = [*line[:5], "other", *line[6:]], [*line[:3], "more", *line[3:]]
    far = ["one", "two", *line[2:]]
    texts = [" ".join(line) + "\n\nshort line", " ".join(swapped), "new\n" + " ".join(longer), " ".join(far), "short  line", None]
    found = {r.doc_id: r.dropped_lines for r in lines.repeated_lines(make_docs(spark, texts)).collect()}
    assert found == {0: [], 1: [0], 2: [1], 3: [], 4: [0], 5: []}
    cut = {r.doc_id: r.text for r in lines.without_repeated_lines(make_docs(spark, texts)).collect()}
    assert cut[2] == "new" and cut[0] == texts[0] and cut[5] is None


def test_repeated_lines_among_reordered_ones(spark):
    texts = ["A | B | C | D | E", "A | C | B | D | E", "A | C | B | D | E new", "A | C | B | D | new E", "C | B | D | E new"]
    found = {r.doc_id: r.n_dropped for r in lines.repeated_lines(make_docs(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 1, 3: 1, 4: 0}


def test_repeated_lines_equal_brute_force(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices("ab", k=rng.choice([7, 8, 9, 10]))) for _ in range(60)]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    words = [t.split() for t in texts]
    want = {
        i: int(any(a == b or max(len(a), len(b)) >= lines.LEAST_WORDS and near(a, b) for b in words[:i]))
        for i, a in enumerate(words)
    }
    found = {r.doc_id: r.n_dropped for r in lines.repeated_lines(make_docs(spark, texts)).collect()}
    assert found == want and 0 < sum(want.values()) < 60


def test_revisits(spark):
    rows = [
        (1, "response", "http://A.org:80/x#f", 100, {"ETag": '"1"', "Content-Length": "9", "Date": "old"}),
        (2, "revisit", "https://a.org/x", 100, {"etag": '"1"'}),
        (3, "revisit", "https://a.org/x", 900_000, {"etag": 'W/"1"', "Content-Length": "0", "date": "new"}),
        (4, "revisit", "https://a.org/x", 900_001, {"etag": '"2"'}),
        (5, "revisit", "https://a.org/x", 900_002, None),
        (6, "revisit", None, 5, {}),
    ]
    records = spark.createDataFrame(
        rows, "record_id long, kind string, url string, captured_at long, headers map<string,string>"
    )
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: r.outcome for i, r in found.items()} == {
        2: "missing", 3: "resolved", 4: "changed", 5: "unverified", 6: "missing"
    }
    assert found[3].response_id == 1
    assert found[3].headers == {"etag": 'W/"1"', "content-length": "9", "date": "new"}


def test_toxicity_on_held_out_texts(spark):
    # Invented words stand for insults.
    rng = random.Random(4)
    toxic = [i % 4 == 0 for i in range(600)]
    texts = [sentence(rng, 40) + (" zzork" + rng.choice(["", "en", "a"]) if t else "") for t in toxic]
    docs = make_docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(1, None)], "doc_id long, toxic int")
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels))
    rows = scored.withColumn("held_out", toxicity.is_held_out(scored["doc_id"])).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert sum(r.rejected == toxic[r.doc_id] for r in held) / len(held) > 0.97
    assert not rows[-1].rejected


def test_every_label_counts_for_the_thresholds(spark):
    # Invented words stand for insults.
    rng = random.Random(6)
    toxic = [i % 4 == 0 for i in range(900)]
    texts = [sentence(rng, 20) + (" zzork" if t else "") for t in toxic]
    rows = [(i, t, "small" if i % 10 < 2 else "large") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)], "doc_id long, toxic int")
    for most in (100, 4000):
        assert set(toxicity.train(docs, labels, most).thresholds) == {"small", "large"}


def test_empty_tables(spark, tokenizer_dir, tmp_path):
    docs = make_docs(spark, ["a"]).where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for empty in (
        exact.exact_duplicates(docs), mixing.mixed(docs), mixing.mixed_documents(docs), minhash.near_duplicates(docs),
        lines.repeated_lines(docs), embeddings.near_duplicate_embeddings(vectors), pieces.encoded_documents(docs),
        token_files.read_token_files(spark, str(tmp_path / "files")),
        token_counts.count_tokens(docs, path, str(tmp_path / "cache")),
        toxicity.with_toxicity(docs, toxicity.train(docs, labels)),
    ):
        assert empty.count() == 0


def test_word_hashes_follow_words_alone():
    from stancemeter.llm.words import word_hashes

    a, b = word_hashes("One, two; THREE one")[:, 0], word_hashes("(three) one")[:, 0]
    assert a[2] == b[0] and a[0] == a[3] == b[1] and len(set(a.tolist())) == 3
    text = "word " * 300_000
    assert len(word_hashes(text)) == len(re.findall("word", text)) and len(set(word_hashes(text)[:, 0].tolist())) == 1


def test_columns_of_any_name_survive(spark):
    schema = "doc_id long, text string, source string, row_key string, dropped_lines string, toxicity string, copy string"
    rows = [(1, "one two three four five six\nb", "s", "k", "d", "t", "c"), (2, "one two three four five six\nc", "s", "k", "d", "t", "c")]
    docs = spark.createDataFrame(rows + [(3, rows[0][1], "s", "k", "d", "t", "c")], schema)
    for kept in (exact.without_exact_duplicates(docs), lines.without_repeated_lines(docs), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns
        assert {tuple(r)[3:] for r in kept.collect()} == {("k", "d", "t", "c")}


def test_repeated_rows_add_up_to_the_target(spark):
    rows = [(1, "w " * 110, "en", "a", 220, "x")] * 20 + [(2, "v " * 110, "en", "a", 220, "x"), (3, "u " * 1000, "en", "b", 2000, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    for seed in range(3):
        written = mixing.mixed_documents(docs, seed=seed)
        words = {"a": 0, "b": 0}
        for r in written.collect():
            words[r.source] += len(r.text.split())
        targets = {r.source: round(r.target) for r in mixing.mixed(docs, seed=seed).collect()}
        assert words == targets


def test_pipeline_on_odd_and_empty_tables(spark, tmp_path):
    import corpus_pipeline

    # Made-up documents; every eleventh one is labelled toxic.
    rng = random.Random(2)
    texts = ODD_TEXTS + [sentence(rng, 30) + (" vile" * 5 if i % 11 == 0 else "") for i in range(60)]
    labels = [(i, 1, int(i % 11 == 10)) for i in range(10, 70)] + [(None, None, None)]
    for name, rows in (("odd", len(texts)), ("empty", 0)):
        folder = str(tmp_path / name)
        make_docs(spark, texts).drop("size").limit(rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").limit(rows).write.parquet(f"{folder}/labels.parquet")
        found = corpus_pipeline.run(spark, folder)
        assert found.columns == ["doc_id", "n_pieces", "ids", "text_sha256"]
        assert (found.count() > 0) == (rows > 0)
