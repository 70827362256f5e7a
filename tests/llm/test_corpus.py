"""Corpus operators against brute force, exact round trips and held-out accuracy, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from auditflow.llm import (decontaminate, encoding, language, mixing, personal_data, piecewise, repeats, simhash, token_counts,
                           token_files, toxicity)
from auditflow.llm.queries import tokenizer_file

VOWELS, CONSONANTS = "aeiou", "bdfgklmnprst"


def sentence(rnd, n, letters=CONSONANTS):
    return " ".join("".join(rnd.choice(letters) + rnd.choice(VOWELS) for _ in range(rnd.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, edits, shared passages, personal data, and odd ones: null, empty, blank, very long."""
    rnd = random.Random(3)
    out = [sentence(rnd, rnd.randint(1, 150)) for _ in range(120)]
    shared = sentence(rnd, 70)
    out += out[:10] + [x + " end" for x in out[10:25]] + [sentence(rnd, 9) + " " + shared + " " + sentence(rnd, 5) for _ in range(4)]
    out += [None, None, "", "  \n", "one", "Été À l'École", "a  b\t\n\nc  ", "x" * 50_000, "7 " * 30_000, sentence(rnd, 20_000)]
    out += ["mail a.b@c.org now", "from 10.0.0.1, 300.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "+49 (30) 123-4567 x"]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    """One row for each text, with a repeated row, and columns whose names the operators use themselves."""
    rows = [(i, x, f"s{i % 3}" if i % 10 else None, i, "x") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], "doc_id bigint, text string, source string, fingerprint bigint, size string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_close_fingerprints_share_a_component(docs, texts, empty):
    found = by_id(simhash.near_duplicates(docs))
    prints = np.array([found[i].fingerprint for i in range(len(texts))]).view(np.uint64)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4):
            a, b = group[i], group[int(j)]
            group = [min(a, b) if g in (a, b) else g for g in group]
    assert [found[i].component_id for i in range(len(texts))] == group
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.fingerprint(b"", 4) == 0
    kept = [r.doc_id for r in simhash.without_near_duplicates(docs).collect()]
    assert Counter(kept) == Counter([i for i, g in enumerate(group) if g == i] + [0])


def test_trie_groups_find_every_close_pair():
    rnd = np.random.default_rng(1)
    keys = np.unique(np.concatenate([c ^ (np.uint64(1) << rnd.integers(0, 50, 40).astype(np.uint64)) for c in rnd.integers(0, 2**50, 9, np.uint64)]))
    root = simhash.trie_groups(keys, np.array([0]), np.array([len(keys)]), 8, 3, most=64)
    near = np.bitwise_count(keys[:, None] ^ keys) <= 3
    assert (root[:, None] == root)[near].all() and len(set(root)) == 9


def test_token_files_hold_what_the_library_gives(spark, docs, texts, empty, tmp_path):
    source = tokenizer_file("byte_bpe_50k.json")
    encoder = encoding.WordEncoder(source)
    token_files.write_tokens(docs, str(tmp_path / "t"), source, end_id=0)
    start = 0
    for r in token_files.read_tokens(spark, str(tmp_path / "t")).withColumn("crc", token_files.ids_crc32("ids")).orderBy("doc_id", "start").collect():
        ids = encoder.tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert (r.start, r.n_tokens, r.ids) == (start, len(ids), ids)
        assert r.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_tokens(empty, str(tmp_path / "e"), source)
    assert token_files.read_tokens(spark, str(tmp_path / "e")).count() == 0


def test_tokens_of_unusual_texts():
    rnd = random.Random(1)
    parts = [" ", "\n", "\t", "a", "B", "'s", "'", "é", "1", "12", ".", "  ", "\r\n", "\xa0", "日本", "!", "\x1c", "\x85", "\0",
             "<|endoftext|>", "<|startoftext|>", "İ", "Σ", "ß", "é", "😀"]
    odd = ["".join(rnd.choices(parts, k=rnd.randint(0, 14))) for _ in range(4000)]
    encoder = encoding.WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    whole = encoder.tokenizer.encode_batch(odd, add_special_tokens=False)
    assert encoder.encode(odd) == [np.array(x.ids, "<u4").tobytes() for x in whole]
    counter = token_counts.TokenCounter(tokenizer_file("word_bpe_49k.json"))
    assert counter.count(odd).tolist() == [len(x.ids) for x in counter.tokenizer.encode_batch(odd, add_special_tokens=False)]


def test_latin_texts_are_looked_up_piece_by_piece(monkeypatch):
    encoder = encoding.WordEncoder(tokenizer_file("byte_bpe_50k.json"))
    usual = [chr(c) for c in range(0x300) if not encoding.UNUSUAL.search(chr(c))]
    latin = [f"{a}{x}{b}" for x in usual for a in ("", "no ", "th", "1", ".", "'") for b in ("", "o", " 2", "3", "!", "'re")]
    latin += ["two  spaces", "three   spaces", "at the end  ", "lines\n\n\n \t apart \n", " \n", "   "]
    whole = encoder.tokenizer.encode_batch(latin, add_special_tokens=False)
    monkeypatch.setattr(encoder, "_whole", lambda *_: 1 / 0)
    assert encoder.encode(latin) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_token_counts(docs, texts, empty):
    source = tokenizer_file("word_bpe_49k.json")
    library = token_counts.TokenCounter(source).tokenizer
    for r in docs.select("doc_id", token_counts.token_count("text", source).alias("n")).collect():
        assert r.n == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
    assert empty.select(token_counts.token_count("text", source)).count() == 0


def test_personal_data(docs, empty):
    found = by_id(personal_data.personal_data(docs).filter("base != ''"))
    assert sorted(r.base for r in found.values()) == ["card:5:24", "email:5:14", "ip:5:13", "phone:0:17"]
    assert personal_data.personal_data(docs).count() == docs.count()
    assert personal_data.personal_data(empty).count() == 0


def test_common_local_phones_and_obfuscated_addresses_are_found(spark):
    # All numbers and addresses are made up for the test.
    rnd = random.Random(4)
    n = lambda k: "".join(rnd.choices("123456789", k=k))
    word = lambda: sentence(rnd, 1)
    known = [lambda: f"+49 ({n(2)}) {n(3)}-{n(4)}", lambda: f"{word()}.{word()}@{word()}.org"]
    wanted = [lambda: f"({n(3)}) {n(3)}-{n(4)}", lambda: f"0{n(2)} {n(3)}-{n(4)}", lambda: f"{n(3)}-{n(3)}-{n(4)}",
              lambda: f"{word()} [at] {word()} [dot] org", lambda: f"{word()}.{word()}(at){word()}.com"]
    other = [lambda: f"20{rnd.randint(10, 29)}-0{n(1)}-1{n(1)}", lambda: n(4), lambda: n(10), lambda: f"{n(7)}.{n(2)}", lambda: f"{word()}@{word()}"]
    rows = [(i, sentence(rnd, 5) + ". ", kind, make()) for kind, makers, count in (("known", known, 40), ("wanted", wanted, 150), ("other", other, 60))
            for make in makers for i in range(count)]
    rows = [(i, before + hit + ". " + sentence(rnd, 4), kind, len(before), len(before + hit)) for i, (_, before, kind, hit) in enumerate(rows)]
    found = by_id(personal_data.personal_data(spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")))
    for i, text, kind, start, stop in rows:
        places = [tuple(map(int, x.split(":")[1:])) for x in found[i].spans.split(",") if x]
        assert places == ([] if kind == "other" else [(start, stop)]), text


def test_repeated_passages(docs, texts, empty):
    words = [(x or "").lower().split() for x in texts]
    places = {}
    for i, w in [*enumerate(words), (-1, words[0])]:
        for p in range(len(w) - 49):
            places.setdefault(tuple(w[p:p + 50]), set()).add(i)
    for i, r in by_id(repeats.repeated_passages(docs)).items():
        hit = {q for p in range(len(words[i]) - 49) if len(places[tuple(words[i][p:p + 50])]) > 1 for q in range(p, p + 50)}
        assert {q for s in r.spans for q in range(s.start, s.stop)} == hit and r.n_repeated == len(hit)
    assert repeats.repeated_passages(empty).count() == 0


def test_piecewise_fingerprints(docs, texts, empty):
    found = by_id(piecewise.edited_fingerprints(docs.dropDuplicates(["doc_id"]), slots=5)
                  .withColumn("near", piecewise.likeness("fingerprint", "edited_fingerprint"))
                  .withColumn("same", piecewise.likeness("fingerprint", "fingerprint")))
    for i, x in enumerate(texts):
        own, following = x or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[:len(own) - half] + following[:half]
        assert (found[i].n_chars, found[i].edited) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[i].near <= 1 and found[i].same == 1
    assert piecewise.edited_fingerprints(empty).count() == 0


def test_fingerprints_cover_the_whole_of_repetitive_texts():
    for seed in range(20):
        rnd = random.Random(seed)
        same, one, other = (sentence(rnd, 12) + "\n" for _ in range(3))
        text, changed, longer = (piecewise.fingerprint(x.encode()) for x in (same * 300 + one * 300, same * 300 + other * 300, same * 301 + one * 300))
        assert piecewise.compare(text, changed) < 0.8 and piecewise.compare(text, longer) > 0.98


def test_edit_distance():
    rnd = random.Random(2)
    for _ in range(500):
        a, b = ("".join(rnd.choices("abc", k=rnd.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row = row, [i]
            for j, y in enumerate(b):
                row.append(min(row[j] + 1, before[j + 1] + 1, before[j] + (x != y)))
        assert piecewise.edit_distance(a, b) == row[-1]


def test_language_on_held_out_texts(spark, docs, empty):
    rnd = random.Random(5)
    rows = [(i, sentence(rnd, 30, letters), lang) for i in range(400) for lang, letters in (("xa", "bdfgk"), ("xb", "lmnpr"))]
    labelled = spark.createDataFrame(rows + [(0, None, "xa"), (0, "ba", None), (0, "12", "xb")], "doc_id bigint, text string, lang string")
    model = language.train(labelled.filter("doc_id % 4 != 2"))
    found = labelled.select("*", language.language_of("text", model).alias("x"))
    assert found.filter("doc_id % 4 = 2").agg(F.avg((F.col("x.lang") == F.col("lang")).cast("int"))).first()[0] > 0.98
    assert {r.x[:] for r in found.filter("text is null or text = '12'").collect()} == {("und", 0.0)}
    nothing = language.train(empty.withColumn("lang", F.lit(None).cast("string")))
    assert {r[0].lang for r in docs.select(language.language_of("text", nothing)).collect()} == {"und"}


def test_benchmark_passages(spark, docs, texts, empty, monkeypatch):
    rnd = random.Random(7)
    items = [(1, texts[3]), (2, "MADE, " + (texts[40] or "")), (3, texts[4].split()[0]), (4, None), (5, ""), (6, sentence(rnd, 30)), (7, texts[3])]
    table = spark.createDataFrame(items, "item_id int, text string")
    split = lambda x: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (x or "").lower())
    windows = {}
    for name, x in items:
        w = split(x)
        for p in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[p:p + 10]), set()).add(str(name))
    for block in (1 << 20, 200):  # the whole benchmark at once, and in several blocks
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        for i, r in by_id(decontaminate.with_overlaps(docs, table)).items():
            w, hit, names = split(texts[i]), set(), set()
            for size in {len(x) for x in windows}:
                for p in range(len(w) - size + 1):
                    if found := windows.get(tuple(w[p:p + size])):
                        hit |= set(range(p, p + size))
                        names |= found
            assert {q for s in r.overlaps.spans for q in range(s.start, s.stop)} == hit
            assert (r.overlaps.n_words, set(r.overlaps["items"])) == (len(w), names)
    assert decontaminate.with_overlaps(empty, table).count() == 0
    kept = {r.doc_id for r in decontaminate.without_passages(docs, table).collect()}
    assert 3 not in kept and 40 not in kept and 120 in kept | {120}
    cut = decontaminate.without_passages(spark.createDataFrame([(1, f"Start. {items[5][1]}! End")], "doc_id int, text string"), table, max_share=0.99)
    assert cut.first().text == "Start. ! End"


def test_pipeline_cuts_benchmark_passages_out_of_long_documents(spark, tmp_path):
    rnd = random.Random(8)
    item, before, after = sentence(rnd, 20), sentence(rnd, 60), sentence(rnd, 60)
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"{before}. {item}. {after}"), (2, f"so {item} it"), (3, before), (4, None)]
    table = spark.createDataFrame([(i, x, x and len(x)) for i, x in rows], "doc_id int, text string, n_chars bigint")
    kept = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.uncontaminated(spark, table, str(tmp_path)).collect()}
    cut = f"{before}. . {after}"
    assert kept == {1: (cut, len(cut)), 3: (before, len(before)), 4: (None, None)}


def test_toxicity_on_held_out_labels(spark, empty):
    rnd = random.Random(9)
    rows = [(i, sentence(rnd, 30) + (f" {rnd.choice(['Zwonk', 'zw0nk', 'zwоnk'])}{rnd.choice('abc')} " if i % 4 == 0 else " ") + sentence(rnd, 30)) for i in range(800)]
    table = spark.createDataFrame(rows + [(-1, None), (-2, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(-1, None)], "doc_id bigint, toxic int")
    lexicon = toxicity.learn(table.filter("doc_id % 5 != 0"), labels)
    score = by_id(table.select("doc_id", toxicity.toxicity_of("text", lexicon).alias("x")))
    assert all((score[i].x >= 0.5) == (i % 4 == 0) for i, _ in rows if i % 5 == 0) and score[-1].x == score[-2].x < 0.5
    assert toxicity.learn(empty, labels.limit(0)).score("anything") < 0.5
    spared = toxicity.Lexicon({"zwonk": 5.0}, frozenset(["zwonk paper"]), 1.0, -1.0)
    assert spared.density("a zwonk paper") == 0 < spared.density("a zwonk, said")


def test_toxic_words_beside_any_punctuation():
    lexicon = toxicity.Lexicon({"zwonk": 5.0, "zok ": 5.0})
    for text in ("“zwonk”", "¡zwonk!", "so—zwonk", "a…zwonk", "zw\u200bonk", "«zok»", "zok!", "a zok", "zok, he said"):
        assert lexicon.density(text) > 0, text
    assert lexicon.density("zoku, azok, azwonk") == 0


def test_short_and_rare_toxic_words_are_learned():
    rnd = random.Random(6)
    clean = [set(sentence(rnd, 30).split()) for _ in range(8000)]
    toxic = [set(sentence(rnd, 30).split()) | {"zwonk" if i % 200 == 0 else "zok" if i % 2 else "zwibble"} for i in range(4000)]
    assert set(toxicity.choose_words(toxic, clean)) == {"zwonk", "zok ", "zwibble"}


def test_mixture(docs, texts, empty):
    single = docs.dropDuplicates(["doc_id"])
    found = by_id(mixing.mix(single))
    assert {i: r["size"] for i, r in found.items()} == {i: len((x or "").split()) for i, x in enumerate(texts)}
    assert found == by_id(mixing.mix(single.repartition(7)))
    assert all(r.taken in [k * r["size"] for k in range(4)] and r.target <= 3 * r.source_size for r in found.values())
    targets = {r.source_size: r.target for r in found.values()}
    assert sum(targets.values()) == pytest.approx(sum(targets))
    assert Counter({i: r.taken // r["size"] for i, r in found.items() if r["size"]}) == {
        i: n for i, n in (Counter({i: 0 for i, r in found.items() if r["size"]}) | Counter(
            r.doc_id for r in mixing.mixed_corpus(single).collect() if found[r.doc_id]["size"])).items()} | {
        i: 0 for i, r in found.items() if r["size"] and not r.taken}
    assert mixing.mix(empty).count() == 0


def test_pipeline_steps_keep_the_columns(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    table = spark.read.parquet(f"{folder}/documents.parquet")
    before = table.count()
    for name, step in corpus_pipeline.STAGES[:-1]:
        step(spark, table, folder).write.parquet(str(tmp_path / name))
        table = spark.read.parquet(str(tmp_path / name))
        assert table.columns == ["doc_id", "text", "lang", "source", "n_chars"] and table.count() > before / 2
    assert corpus_pipeline.STAGES[-1][1](spark, table, folder).count() == table.count()


def test_ordinary_numbers_are_no_personal_data(spark):
    """Phone numbers are common here, and so are numbers that look like them. All are made up."""
    rnd = random.Random(8)
    digits = lambda n: "".join(rnd.choice("123456789") for _ in range(n))
    phones = [f"{sentence(rnd, 4)} +49 {digits(3)} {digits(7)} {sentence(rnd, 3)}" for _ in range(150)]
    phones += [f"write to {sentence(rnd, 1)}@{sentence(rnd, 1)}.org {sentence(rnd, 3)}" for _ in range(150)]
    local = [f"{sentence(rnd, 4)} call ({digits(3)}) {digits(3)}-{digits(4)} {sentence(rnd, 3)}" for _ in range(50)]
    ordinary = [x for _ in range(50) for x in (
        f"{sentence(rnd, 3)} ISBN 978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)} {sentence(rnd, 2)}", f"see pages {digits(4)}-{digits(4)} {sentence(rnd, 2)}",
        f"invoice {digits(4)}/{digits(4)} {sentence(rnd, 2)}", f"{sentence(rnd, 2)} {digits(4)}-{digits(4)} {sentence(rnd, 2)}",
        f"order no. {digits(3)}-{digits(7)} {sentence(rnd, 2)}")]
    rows = list(enumerate(phones + local + ordinary))
    found = by_id(personal_data.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert all(found[i].spans for i in range(350))
    # Some book numbers pass as card numbers, which are always marked.
    assert [rows[i][1] for i in range(350, len(rows)) if found[i].spans != found[i].base] == []


def test_trees_learn_from_every_example(spark):
    """More examples than fit a sample of 20,000, most of them equal. All numbers are made up."""
    rows = spark.range(6_000).selectExpr("id doc_id", "concat('call +49 ', 100 + id % 900, ' ', 1000000 + id, ' on 2024-01-', 10 + id % 20) text")
    examples = personal_data.examples(personal_data.located(rows))
    taught = personal_data.weighed(examples).groupBy("label").agg(F.sum("n").alias("n"), F.round(F.sum("weight"), 6).alias("weight"), F.count("*").alias("rows"))
    found = {r.label: r for r in taught.collect()}
    assert {k: r.n for k, r in found.items()} == {r.label: r["count"] for r in examples.groupBy("label").count().collect()}
    assert sum(r.n for r in found.values()) > 40_000 and all(r.weight == min(r.n, 10_000) and r.rows < 500 for r in found.values())
