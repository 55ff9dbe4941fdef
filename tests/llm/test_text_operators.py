"""Text operators against brute force, exact round trips and texts not learned from.

All texts, labels and words are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from landtake.llm import chosenpaths, fingerprints, languages, mixing, packing, quality, repeats, toxicity, vectortrees
from landtake.llm.toolcalls import link_calls
from landtake.llm.wordarrays import buffers

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " ", "word", "a b c", "x" * 50_000, "tab\tand\nline", "<|endoftext|> é 中文 🙂", "two  blanks "]


def made_up(n=60, seed=3):
    """Random texts with copies, near copies and a shared passage, and the odd ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(300)]

    def words(k):
        return " ".join(rng.choices(vocabulary, k=k))

    passage, texts = words(30), list(ODD)
    for i in range(n):
        text = words(rng.randint(1, 150))
        if i % 4 == 1:
            text = texts[-1]
        elif i % 4 == 2:
            text = f"{texts[-1]} {words(2)}"
        elif i % 8 == 3:
            text = f"{text} {passage} {words(5)}"
        texts.append(text)
    return [(i * 7, t, "en", None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 5}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_packing_round_trip(spark, docs, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    got = packing.pack(docs, path, window=64, open_windows=3).toPandas().sort_values(["doc_id", "start"])
    for doc_id, text, *_ in rows:
        own = got[got.doc_id == doc_id]
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sequences = got.groupby("sequence_id").length.sum()
    assert sequences.max() <= 64 and (sequences < 64).sum() <= 1


def test_mix_takes_near_the_target(docs, rows):
    got = mixing.mix(docs).toPandas()
    again = mixing.mix(docs.repartition(5)).toPandas()
    assert got.set_index("doc_id").taken.to_dict() == again.set_index("doc_id").taken.to_dict()
    assert got.set_index("doc_id")["size"].to_dict() == {r[0]: len(split(r[1])) for r in rows}
    assert abs(got.groupby("source", dropna=False).target.first().sum() - 1.5 * got["size"].sum()) < 1e-6
    by_source = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"), most=("size", "max"))
    assert ((by_source.target - by_source.taken).abs() <= by_source.most / 2 + 1e-6).all()
    assert (got.taken <= 2 * got["size"]).all()


def test_repeats_equal_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_BYTES", 2000)  # many chunks
    got = {r.doc_id: r for r in repeats.drop_repeats(docs).collect()}
    seen = set()
    for doc_id, text, *_ in rows:
        words = split(text)
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        assert split(got[doc_id].text) == [w for w, k in zip(words, keep) if k]
        spaced = re.findall(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text or "")
        before = re.match(r"[\x20\x09-\x0D]*", text or "")[0]
        assert got[doc_id].text == before + "".join(w for w, k in zip(spaced, keep) if k)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(words), keep.count(False))


def test_repeats_leave_white_space(spark, scratch_dir):
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [f"\tdef f():\n\n    {passage}\r\n", f"  one\n\n{passage}\n\ttwo  three\n", "a\n  b\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [texts[0], "  one\n\ntwo  three\n", texts[2]]
    assert [r.text for r in repeats.drop_repeats(df).sort("doc_id").collect()] == kept
    df.write.parquet(f"{scratch_dir}/documents.parquet")
    sums = [r.kept_sha256 for r in repeats.documents_without_repeats(spark, scratch_dir).sort("doc_id").collect()]
    assert sums == [hashlib.sha256(" ".join(t.split()).encode()).hexdigest() for t in kept]


def test_near_duplicates_equal_brute_force(docs, rows, monkeypatch):
    monkeypatch.setattr(chosenpaths, "SMALL", 4)  # buckets are split, and compared in blocks
    monkeypatch.setattr(chosenpaths, "BLOCK", 3)
    got = {r.doc_id: r for r in chosenpaths.near_duplicates(docs).collect()}
    sets = {i: set(zip(*[w[k:] for k in range(5)])) or ({tuple(w)} if w else set()) for i, w in ((r[0], split(r[1])) for r in rows)}
    near = {i: [j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])] for i in sets}
    for i in sets:
        group, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - group
            group |= new
            todo += new
        assert (got[i].class_id, got[i].links) == (min(group), len(near[i]))


def test_fingerprints_equal_brute_force(docs, rows):
    got = {r.doc_id: r for r in fingerprints.compare_versions(docs).collect()}
    texts = {r[0]: r[1] or "" for r in rows}
    order = sorted(texts, reverse=True)

    def parts(text):
        return {p for p in text.split("\n") if p} | {(p,) for p in re.findall(fingerprints.PIECE, text)}

    for doc_id, following in zip(order, order[1:] + order[:1]):
        text = texts[doc_id]
        edited = text[: len(text) - len(text) // 3] + texts[following][: len(text) // 3]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        for near, other in ((row.near_edited, edited), (row.near_next, texts[following])):
            a, b = parts(text), parts(other)
            assert near == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    by_text = {}
    for doc_id, text in texts.items():
        assert by_text.setdefault(text, got[doc_id].fingerprint) == got[doc_id].fingerprint


def test_differences_are_the_digests_of_one_side(spark):
    rng = random.Random(4)
    pairs = [(0, [], []), (1, [5], [5]), (2, [0, 7], [7, -3]), (3, [4, 4, 9], [9]), (4, [], list(range(5000)))]
    for i in range(5, 60):
        both, a, b = ([rng.randrange(-(2**63), 2**63) for _ in range(rng.randint(0, 15 * i))] for _ in range(3))
        pairs.append((i, both + a, b + both))
    fingerprints.register(spark)
    table = spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>")
    sides = fingerprints.differences(F.col("a"), F.col("b"))
    for (_, a, b), row in zip(pairs, table.select("pair", sides.alias("d")).sort("pair").collect()):
        assert (sorted(row.d.only_a), sorted(row.d.only_b)) == (sorted(set(a) - set(b)), sorted(set(b) - set(a)))


def test_fingerprints_alone_tell_small_changes(spark):
    rng = random.Random(5)
    digests = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    # The second set is half as large as the first allows, so its smaller tables decide.
    pairs = [(0, digests, digests[3:]), (1, digests[:500], digests[:520]), (2, digests, digests), (3, digests[:400], digests[500:])]
    fingerprints.register(spark)
    table = spark.createDataFrame(pairs, "pair long, a array<long>, b array<long>")
    found = fingerprints.subtracted(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r.d for r in table.select("pair", found.alias("d")).sort("pair").collect()]
    assert (sorted(got[0].only_a), got[0].only_b) == (sorted(digests[:3]), [])
    assert (got[1].only_a, sorted(got[1].only_b)) == ([], sorted(digests[500:520]))
    assert (got[2].only_a, got[2].only_b) == ([], []) and got[3] is None


def test_likeness_follows_the_whole_text(spark):
    rng = random.Random(11)

    def words(k):
        return ["".join(rng.choices("abdeilnorsty", k=rng.randint(2, 8))) for _ in range(k)]

    opening = words(40)
    texts = [" ".join(opening + words(k)) for k in (400, 300, 500, 350)]  # one paragraph each, alike only at the start
    got = {r.doc_id: r for r in fingerprints.compare_versions(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}

    def runs(text):
        w = text.split()
        return set(zip(w, w[1:], w[2:]))

    for i, text in enumerate(texts):
        following = texts[i - 1]
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        for near, other in ((got[i].near_edited, edited), (got[i].near_next, following)):
            a, b = runs(text), runs(other)
            assert near == pytest.approx(len(a & b) / len(a | b), abs=0.12)


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectortrees, "SHARD_ROWS", 300)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(900, 8)).astype(np.float32)
    vectors[100:300] = vectors[5]  # many copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [None] * 8), (1003, [float("nan")] * 8), (None, [1.0] * 8), (1004, [1.0] * 3)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vectortrees.nearest(df, df.filter("vec_id % 100 = 0")).toPandas().sort_values(["query_id", "rank"])
    exact = vectors.astype(float)
    for query in range(0, 900, 100):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        distance[query] = np.inf
        assert got[got.query_id == query].vec_id.tolist() == np.lexsort([np.arange(900), distance])[:10].tolist()
    assert set(got.query_id) == set(range(0, 900, 100))


def labelled(spark, seed=5):
    rng = random.Random(seed)
    plain = ["".join(rng.choices("aeiourstlnm", k=rng.randint(2, 8))) for _ in range(400)]
    texts = []
    for i in range(400):
        words = rng.choices(plain, k=rng.randint(20, 60))
        bad, rude = i % 5 == 0, i % 4 == 0
        if bad:
            words = [w.upper() + "!!" for w in words]
        if rude:
            words[rng.randrange(len(words))] = "blockhead" if i % 8 else "nitwit"
        texts.append((i, " ".join(words), int(not bad), int(rude)))
    return spark.createDataFrame(texts, "doc_id long, text string, quality int, toxic int")


def test_quality_of_held_out_texts(spark):
    df = labelled(spark)
    model = quality.train(df.filter("doc_id % 3 > 0").selectExpr("text", "quality as y"))
    got = quality.score(df.filter("doc_id % 3 = 0"), model).collect()
    assert all((r.score >= 0.3) == bool(r.quality) for r in got)
    odd = quality.score(spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "score long, text string"), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_of_held_out_and_disguised_texts(spark):
    df = labelled(spark)
    model = toxicity.train(df.select("text"), df.filter("doc_id % 3 > 0").selectExpr("text", "toxic as y"))
    got = toxicity.score(df.filter("doc_id % 3 = 0"), model).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in got) >= 0.97 * len(got)
    disguised = ["you b l o c k h e a d", "what a bl0ckh3ad", "n1tw1t", "blooockhead"]
    assert [toxicity.restore(t.split("a ")[-1] if "what" in t else t.removeprefix("you "), model.letters) for t in disguised] == [
        "blockhead", "blockhead", "nitwit", "blockhead"]
    scored = toxicity.score(spark.createDataFrame([(t,) for t in [*disguised, *ODD]], "text string"), model).collect()
    assert all((r.score >= 0.3) == (r.text in disguised) for r in scored)


def test_toxicity_of_spaced_words_and_closing_signs(spark):
    rng = random.Random(2)  # the labelled texts are made up, too
    plain = "you are such a good friend and this is the old house of an honest man la vie est une école il a été là".split()
    texts = []
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = ("loser", "idiot", "débile", "ass")[i // 4 % 4]
        texts.append((" ".join(words), int(i % 4 == 0)))
    df = spark.createDataFrame(texts, "text string, y int")
    model = toxicity.train(df, df)
    meant = {"a l o s e r": "a loser", "y o u i d i o t": "you idiot", "d é b i l e": "débile", "a$$": "ass", "a$$!!": "ass", "é c o l e": "école"}
    assert {t: toxicity.restore(t, model.letters) for t in meant} == meant
    toxic = ["you a s s", "such a l o s e r", "y o u i d i o t", "il est d é b i l e", "you a$$", "d-é-b-i-l-e"]
    clean = ["such a f r i e n d", "é c o l e", "the old house", "il y a", "plan a b or c d"]
    scored = toxicity.score(spark.createDataFrame([(t,) for t in toxic + clean], "text string"), model).collect()
    assert [r.text for r in scored if r.score >= 0.3] == toxic


def test_languages_and_their_mixture(spark):
    rng = random.Random(9)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ent", "urg", "olf"], "cc": ["ez", "ix", "oq", "uy"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    train = [(text(lang, 60), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("x", None)]
    model = languages.train(spark.createDataFrame(train, "text string, lang string"))
    asked = [(text("aa", 40),), (text("bb", 40),), (f"{text('aa', 120)} {text('cc', 60)}",), ("123 !",), (None,), ("",)]
    got = languages.detect(spark.createDataFrame(asked, "text string").coalesce(1), model).collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert set(got[2].languages) == {"aa", "cc"} and got[2].languages["aa"] == pytest.approx(2 / 3, abs=0.1)


def test_language_of_a_text_ignores_its_neighbours(spark):
    rng = random.Random(12)
    syllables = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ent", "urg", "olf"], "cc": ["kat", "tom", "uy", "ix"]}

    def text(lang, n):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))

    model = languages.train(spark.createDataFrame([(text(lang, 60), lang) for lang in syllables for _ in range(9)], "text string, lang string"))
    texts = ["", "ka", "kato", "kat tom", *(f"{text('aa', k % 9)} {text('bb', k % 7)} {text('cc', k % 4)}" for k in range(60))]

    def found(rows):
        data, offsets = buffers(pa.array(rows))
        return languages.proportions(model, data, offsets)

    alone = np.concatenate([found([t]) for t in texts])
    assert alone[1] == pytest.approx([1 / 3] * 3)
    for _ in range(5):
        order = rng.sample(range(len(texts)), len(texts))
        assert found([texts[i] for i in order]) == pytest.approx(alone[order], abs=1e-7)  # but for rounding


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, 0, "a", "find", '{"q": "x \\"y\\"", "n": 2}', None), (1, 2, "b", "find", '{"n": "2"}', ["a"]), (1, 4, "c", "find", '{"q": "z"}', ["b"]),
        (1, 6, "d", "find", '{"q": "z"}', ["e"]), (1, 8, "e", "find", '{"q": "z"}', ["d"]), (1, 9, None, "find", "{}", None),
        (2, 0, "a", "none", "[1]", None), (2, 2, "b", "find", '{"q": "z"}', []), (2, 2, "b", "find", '{"q": "z"}', []),
    ], "conv_id long, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([(1, "a", 1, "found\n1"), (1, "b", 3, "r"), (1, "c", 3, "r"), (2, "a", 1, None)], "conv_id long, call_id string, turn long, content string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)], "tool string, name string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in link_calls(calls, results, tools).collect()}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "ok"), (1, "b"): (1, "invalid"), (1, "c"): (2, "early"), (1, "d"): (None, "circular"), (1, "e"): (None, "circular"),
        (1, None): (None, "unlinked"), (2, "a"): (0, "invalid"), (2, "b"): (0, "unanswered")}
    assert got[1, "b"].faults == ["missing q", "not integer n"] and got[2, "a"].faults == ["unknown tool"]
    assert got[1, "a"].json == '{"arguments":{"n":2,"q":"x \\"y\\""},"id":"a","result":"found\\n1","tool":"find"}'


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = toxicity.train(empty, spark.createDataFrame([], "text string, y int"))
    for result in (packing.pack(empty, path), mixing.mix(empty), repeats.drop_repeats(empty), chosenpaths.near_duplicates(empty),
                   fingerprints.compare_versions(empty), toxicity.score(empty, model), languages.detect(empty, languages.train(empty)),
                   quality.score(empty, quality.train(spark.createDataFrame([], "text string, y int")))):
        assert result.count() == 0


def test_parts_follow_the_id(spark):
    from landtake.llm.labelled import part

    got = spark.range(50).select("id", F.col("id").alias("doc_id")).withColumn("p", part(4)).collect()
    assert all(r.p == zlib.crc32(str(r.id).encode()) % 4 for r in got)
