"""Corpus operators against brute-force versions, on small invented texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardlens.llm import (best_fit_packing, curve_neighbours, extendible_shards, language_id, near_duplicates,
                          quality_trees, queries, repeated_passages, rule_ledger, suffix_levels, tree_encoding)
from cardlens.llm.chunks import store_chunks
from cardlens.llm.subwords import Encoder, load_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts():
    """Made-up texts: copies, near copies, shared passages, one-word texts, blanks, other scripts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, shared = prose(120), prose(60)
    near = base.split(" ")
    near[50] = "changed"
    texts = [base, " ".join(near), base, base.upper(), shared + "\n" + prose(40), prose(30) + " " + shared,
             None, "", " \n\t ", "single", "single", "Und " * 60, "#" * 900, "x\x0b y\r\n\n z",
             prose(5000), "ab" * 1500]
    return texts + [prose(rng.randint(1, 80)) for _ in range(30)]


@pytest.fixture(scope="module")
def docs(spark):
    """The texts under ids in mixed order, with columns that have the names of result columns."""
    rows = [(97 - k, t, "en", k, "x") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int, kept string").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {97 - k: t or "" for k, t in enumerate(_texts())}


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_rule_ledger_measures_like_a_loop(docs, texts):
    rows = rule_ledger.rule_ledger(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, lines = WORD.findall(texts[row.doc_id]), [x for x in texts[row.doc_id].split("\n") if WORD.search(x)]
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", texts[row.doc_id])),
            len(lines) - len(set(lines)), len(covered))
        assert bool(row.failed_rules & 1) == (len(words) < 20)


def test_policies_and_their_effects(docs):
    ledger = rule_ledger.rule_ledger(docs)
    gone = {r.doc_id for r in ledger.where(~rule_ledger.passes("clean-1")).collect()}
    assert {86, 85} <= gone and 97 not in gone  # stuttering and symbols go, prose stays
    effects = {(r.policy, r.rule): r for r in rule_ledger.policy_effects(ledger).collect()}
    short = effects["base", "too_few_words"]
    assert short.n_failed == ledger.where("n_words < 20").count() and short.n_documents == ledger.count()


def test_passages_of_smaller_ids_are_removed(docs, texts):
    first = {}
    for i in sorted(texts):
        words = WORD.findall(texts[i])
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k:k + 13]), i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        words = WORD.findall(text)
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < i for j in range(k, k + 13)}
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert found[i].kept_text == " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize(("length", "chunk_bytes"), [(400, 2 << 20), (40, 2 << 20), (40, 700)])
def test_repeated_strings_are_removed(docs, texts, length, chunk_bytes, monkeypatch):
    """Also with many small chunks, so that copies meet across batches, levels and parts."""
    monkeypatch.setattr(suffix_levels, "store_chunks", partial(
        suffix_levels.store_chunks, chunk_bytes=chunk_bytes, part_bytes=8 * chunk_bytes))
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[k:k + length] for t in data.values() for k in range(len(t) - length + 1))
    found = suffix_levels.remove_repeated_strings(docs, length)
    rows = {r.doc_id: r for r in found.collect()}
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        assert [(s.start, s.end) for s in rows[i].spans] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        assert rows[i].kept == bytes(b for b, g in zip(t, gone) if not g) and rows[i].n_removed == sum(gone)
    whole = {r.doc_id: r.text for r in suffix_levels.text_without(found).collect()}
    assert all(whole[i] == texts[i] for i in texts if not rows[i].n_removed and i != 91)


def test_copies_share_an_entry_in_a_level(spark, monkeypatch):
    """A text held by many chunks takes as much room in a level as one held by two."""
    monkeypatch.setattr(suffix_levels, "store_chunks", partial(suffix_levels.store_chunks, chunk_bytes=500))
    rng, held = random.Random(2), []
    text = "".join(rng.choice("abcdefgh ") for _ in range(900))

    class Watched(suffix_levels.SuffixLevels):
        def matches(self):
            held.append(sum(len(suffix_levels.unpacked(r.keys)) for _, level in self.levels for r in level.collect()))
            return super().matches()

    monkeypatch.setattr(suffix_levels, "SuffixLevels", Watched)
    for copies in (2, 60):
        docs = spark.createDataFrame([(i, text) for i in range(copies)], "doc_id long, text string").repartition(2)
        found = suffix_levels.remove_repeated_strings(docs, 100, batches=1)
        assert {r.n_removed for r in found.collect()} == {900}
    assert held[0] == held[1] > 0


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_like_all_pairs(docs, texts, words):
    sets = {}
    for i, text in texts.items():
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = near_duplicates.near_duplicates(store_chunks(docs), words).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), root[i]) for i in sets}
    left = near_duplicates.drop_near_duplicates(docs, words)
    assert {r.doc_id for r in left.collect()} == set(root.values()) and left.columns == docs.columns


def test_pairs_at_the_threshold_are_found_in_large_nodes(spark, monkeypatch):
    # Made-up words: each pair has 40 of its 50 words in common, and no words with other pairs.
    monkeypatch.setattr(near_duplicates, "LEAF_ROWS", 1)
    rows = [(2 * k + own, " ".join(f"w{k}x{i}" for i in [*range(40), *range(40 + 5 * own, 45 + 5 * own)]))
            for k in range(3000) for own in (0, 1)]
    found = near_duplicates.near_duplicates(store_chunks(spark.createDataFrame(rows, "doc_id long, text string")), 1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i, _ in rows}


def test_encoding_equals_the_tokenizer(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = load_tokenizer(path)
    twice = docs.unionByName(docs.where("doc_id = 82"))
    rows = tree_encoding.decode(tree_encoding.encode(twice, path, part_chars=500), path).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*texts, 82])
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.text == texts[r.doc_id]


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_remembered_words_change_no_ids(name):
    # Made-up texts: closing marks behind letters, digits, marks and accents; odd white space; no text at all.
    texts = ["It's done. Yes, done; 3.5, x: why?! \u0130. e\u0301. \u00e9. ...", "done done. done.\ndone, Done.", None, "",
             " lead", "two  gaps.", "tab\tdone.", "\u6f22. \u00aa. A", "done. It's"]
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json"), remembered=400)
    expected = encoder.encode_whole([t or "" for t in texts])
    for column in (pa.array(texts), pa.array(texts).slice(2)):
        ids, offsets = encoder.encode(column)
        assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == expected[-len(column):]


def test_decoding_ids_that_split_characters(spark, monkeypatch):
    monkeypatch.setattr(tree_encoding, "DECODED_IDS", 3)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = load_tokenizer(path).encode("a \u6f22\u5b57 b", add_special_tokens=False).ids
    rows = [(0, ids), (1, ids[:3]), (2, None), (3, []), (4, ids * 9), (5, ids[:3])]
    found = tree_encoding.decode(spark.createDataFrame(rows, "k int, ids array<int>"), path).collect()
    assert {r.k: r.text for r in found} == {k: load_tokenizer(path).decode(v or [], skip_special_tokens=False) for k, v in rows}


def test_joined_halves_equal_the_whole():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    table, rng = tree_encoding.token_bytes(path), random.Random(2)
    encode = lambda t: load_tokenizer(path).encode(t, add_special_tokens=False).ids
    for _ in range(300):
        text = "".join(rng.choice(["the", "ing", " ", "'s", "é", "漢", "!!", "aaaa", "<|endoftext|>"]) for _ in range(90))
        parts = tree_encoding.cut(text, 40, ("<|endoftext|>",))
        assert tree_encoding.join_tree([encode(p) for p in parts], encode, table) == encode(text)


def test_packing_is_gapless_and_tight(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = best_fit_packing.token_pieces(docs, path, capacity=512)
    rows = best_fit_packing.pack(pieces, capacity=512, block_items=16).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        own[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = [*load_tokenizer(path).encode(text, add_special_tokens=False).ids, 0]
        for k, r in enumerate(sorted(own[i], key=lambda r: r.piece)):
            part = ids[512 * k:512 * k + 512]
            assert (r.piece, r.start, r.length, r.ids) == (k, 512 * k, len(part), part)
        assert sum(r.length for r in own[i]) == len(ids)
    for places in sequences.values():
        places.sort()
        assert places[0][0] == 0 and sum(n for _, n in places) <= 512
        assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:]))
    assert len(sequences) <= -(-sum(r.length for r in rows) // 512) + 2


def test_digests_cover_ids_and_texts(spark, docs, texts, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    word, byte = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    for r in queries.encoded_documents(spark, str(tmp_path), byte).collect():
        ids = load_tokenizer(byte).encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    for r in queries.packed_sequences(spark, str(tmp_path), word).collect():
        ids = [*load_tokenizer(word).encode(texts[r.doc_id], add_special_tokens=False).ids, 0][r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids))


def test_only_texts_that_cutting_empties_are_dropped(spark):
    long = "".join(chr(97 + k * k % 23) for k in range(500))
    rows = [(1, None, 0, 9), (2, "", 0, 9), (3, "  ", 2, 9), (4, long, 500, 9), (5, long, 500, 9), (6, long + " rest", 505, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_bytes int")
    left = corpus_pipeline.cut_repeated_strings(spark, docs, "")
    assert {r.doc_id: (r.text, r.n_chars, r.n_bytes) for r in left.collect()} == {
        1: (None, 0, 9), 2: ("", 0, 9), 3: ("  ", 2, 9), 6: (" rest", 5, 9)}


def test_the_whole_pipeline_keeps_columns_and_clean_documents(spark, tmp_path):
    """Made-up prose, labelled by whether symbols spoil it, with copies and columns named like results."""
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(n)) + "."
    shared = prose(55)
    texts = {i: prose(60) + (" ###" * 60 if i % 5 == 0 else "") for i in range(200)}
    texts |= {201: texts[1], 202: texts[2] + " end", 203: prose(80) + " " + shared, 204: shared + " " + prose(80), 205: None}
    rows = [(i, t, len(t or ""), 0.25, 7, 8) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, score double, n_words int, n_bytes int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", "score", "n_words", "n_bytes"], name
        assert docs.where("score <> 0.25 OR n_words <> 7 OR n_bytes <> 8").count() == 0, name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert {i for i in range(200) if i % 5} <= kept.keys() and not {i for i in range(0, 200, 5)} & kept.keys()
    assert kept.keys().isdisjoint({201, 202}) and shared[:250] not in kept[203] + kept[204]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == kept.keys()


def test_shards_fit_and_split_identical_rows(spark, docs):
    same = spark.range(500).select(F.lit(1).cast("long").alias("doc_id"), F.lit("0123456789").alias("text"))
    rows = extendible_shards.assign_shards(docs.select("doc_id", "text").unionByName(same), 1000).collect()
    sizes, count = Counter(), Counter(r.shard for r in rows)
    for r in rows:
        sizes[r.shard] += r.n_bytes
    assert len(rows) == docs.count() + 500 and all(n <= 1000 or count[s] == 1 for s, n in sizes.items())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # no shard lies within another


def test_written_shards_hold_every_row_once(docs, tmp_path):
    ids = F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 3)  # null, 1 and 2, many times each
    odd = docs.withColumn("doc_id", ids)
    assert extendible_shards.write_shards(odd.withColumn("shard", F.lit(1)), str(tmp_path / "again"), 1000).count() == odd.count()
    written = extendible_shards.write_shards(odd, str(tmp_path / "shards"), 1000)
    assert Counter(map(tuple, written.drop("shard").collect())) == Counter(map(tuple, odd.collect()))
    sizes = written.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("n_bytes"), F.count("*").alias("n"))
    assert sizes.count() > 5 and sizes.where("n_bytes > 1000 and n > 1").count() == 0


def test_neighbours_like_brute_force(spark):
    rng = random.Random(3)
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(300)]
    vectors[10:40] = [vectors[0]] * 30  # many equal vectors
    rows = list(enumerate(vectors)) + [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] + [1.0] * 7)]
    found = curve_neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                     F.col("vec_id") % 50 == 0).collect()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    cosine = lambda a, b: dot(a, b) / (dot(a, a) ** 0.5 * dot(b, b) ** 0.5)
    right = 0
    for q in range(0, 300, 50):
        want = sorted((-round(cosine(vectors[q], v), 12), i) for i, v in enumerate(vectors) if i != q)[:5]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - cosine(vectors[q], vectors[r.vec_id])) < 1e-12 for r in own)
        right += len({i for _, i in want} & {r.vec_id for r in own})
    assert len(found) == 30 and right >= 27
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == 0] == [10, 11, 12, 13, 14]


def test_neighbours_in_the_same_direction_rank_by_score_and_id(spark):
    rng = random.Random(6)
    base = [rng.gauss(0, 1) for _ in range(8)]
    vectors = [[x * (1 + i / 7) for x in base] for i in range(31)]
    vectors += [[rng.gauss(0, 1) for _ in range(8)] for _ in range(100)]
    found = curve_neighbours.nearest(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"),
                                     F.col("vec_id") == 0).orderBy("rank").collect()

    def total(a, b):
        result = 0.0
        for x, y in zip(a, b):
            result += x * y
        return result

    score = lambda i: total(vectors[0], vectors[i]) / (total(vectors[0], vectors[0]) ** 0.5 * total(vectors[i], vectors[i]) ** 0.5)
    assert [(r.vec_id, r.score) for r in found] == sorted(((i, score(i)) for i in range(1, 131)), key=lambda x: (-x[1], x[0]))[:5]


def test_samples_stay_bounded_with_repeated_ids(spark, monkeypatch):
    rows = spark.range(3000).select(F.lit(7).cast("long").alias("doc_id"), F.concat(F.lit("some text "), "id").alias("text"),
                                    F.lit("aa").alias("lang"))
    seen = []
    monkeypatch.setattr(language_id, "train", lambda samples, *_: seen.append(len(samples)))
    monkeypatch.setattr(quality_trees, "grow", lambda x, y: seen.append(len(x)))
    language_id.fit_languages(rows)
    quality_trees.fit_quality(rows, spark.createDataFrame([(7, 1)], "doc_id long, quality int"))
    assert seen == [1, 1]


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(8)
    words = {"aa": ["the", "and", "with", "that"], "bb": ["und", "der", "nicht", "mit"]}  # invented languages
    rows = [(i, " ".join(rng.choices(words[lang], k=30)) + ("" if good else " ###" * 40), lang, good)
            for i in range(400) for lang, good in [(("aa", "bb")[i % 2], i % 3 > 0)]]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality boolean").withColumn(
        "quality", F.col("quality").cast("int"))
    learn, odd = data.where("doc_id < 300"), spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 !")], "doc_id long, text string")
    model = language_id.fit_languages(learn)
    found = language_id.identify_language(data.where("doc_id >= 300"), model)
    assert found.where("lang = lang_pred").count() == 100
    assert {(r.lang_pred, r.score) for r in language_id.identify_language(odd, model).collect()} == {("und", 0.0)}
    trees = quality_trees.fit_quality(learn.select("doc_id", "text"), learn.select("doc_id", "quality"))
    scored = quality_trees.score_quality(data.where("doc_id >= 300"), trees)
    assert scored.where("(score >= 0.5) = (quality = 1)").count() == 100
    assert all(0 <= r.score <= 1 for r in quality_trees.score_quality(odd, trees).collect())


def test_empty_tables_stay_empty(spark, no_docs, tmp_path):
    word, byte = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    assert language_id.identify_language(no_docs, language_id.fit_languages(no_docs)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_trees.score_quality(no_docs, quality_trees.fit_quality(no_docs, labels)).count() == 0
    assert best_fit_packing.pack(best_fit_packing.token_pieces(no_docs, word)).count() == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert rule_ledger.rule_ledger(no_docs).count() == 0
    assert suffix_levels.remove_repeated_strings(no_docs).count() == 0
    assert near_duplicates.near_duplicates(store_chunks(no_docs)).count() == 0
    assert tree_encoding.decode(tree_encoding.encode(no_docs, byte), byte).count() == 0
    assert extendible_shards.assign_shards(no_docs).count() == 0
    assert extendible_shards.write_shards(no_docs, str(tmp_path / "shards")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert curve_neighbours.nearest(vectors, F.col("vec_id") == 0).count() == 0
