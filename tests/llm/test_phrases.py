"""Phrases against a plain count over all pieces; all texts are made up for the tests."""

import random
import re
from collections import Counter

from landtake.llm import phrases

SCHEMA = "doc_id long, lang string, text string, phrase string, row long"


def by_hand(rows, least, longest, first):
    count, size = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", small):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang] += len(words)
            for n in range(1, longest + 1):
                for i in range(len(words) - n + 1):
                    count[lang, tuple(words[i : i + n])] += 1
    found = {}
    candidates = {k: a for k, a in count.items() if len(k[1]) > 1 and a >= least}
    for (lang, words), a in candidates.items():
        inside = any(
            other == lang and len(longer) > len(words) and 100 * b >= 80 * a
            and any(longer[i : i + len(words)] == words for i in range(len(longer)))
            for (other, longer), b in candidates.items())
        if not inside:
            cuts = []
            for k in range(1, len(words)):
                left, right = count[lang, words[:k]], count[lang, words[k:]]
                cuts.append((2_000_000 * a // (left + right), k, left, right))
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, size[lang], -score)
        for lang, those in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(those)[:first], 1))


def found(spark, rows, **kinds):
    docs = spark.createDataFrame([(i, lang, text, "x", 0) for i, (lang, text) in enumerate(rows)], SCHEMA)
    return sorted(tuple(r) for r in phrases.collocations(docs, **kinds).collect())


def test_equals_a_plain_count(spark):
    dice = random.Random(3)
    words = ["La", "la", "mer", "ÉTÉ", "été", "a-b", "x", "yz", "\xa0", "😀"]
    rows = [(dice.choice(["fr", "en", None]), "".join(dice.choice(words) + dice.choice(["  ", " ", "\t", ", ", "\n", ". "]) for _ in range(60)))
            for _ in range(60)]
    rows += [("fr", None), (None, ""), ("en", " ,. "), ("de", "only here")] + rows[:5]
    rows += [("en", "new york city hall. " * 40), ("fr", "x " * 3000)]
    for least, longest, first in ((3, 4, 50), (30, 4, 2000), (2, 3, 5)):
        want = by_hand(rows, least, longest, first)
        assert want and found(spark, rows, least=least, longest=longest, first=first) == want


def test_phrases_counted_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_BYTES", 500)
    dice = random.Random(5)
    rows = [(dice.choice(["fr", "en"]), " ".join(dice.choice("abcde") for _ in range(90))) for _ in range(50)]
    want = by_hand(rows, 4, 4, 2000)
    assert len(want) > 200 and found(spark, rows, least=4) == want


def test_stores_stretches_of_text_instead_of_single_occurrences(spark, monkeypatch):
    stored, save = [], phrases.save_work

    def noted(df):
        saved = save(df)
        stored.append(saved.count())
        return saved

    monkeypatch.setattr(phrases, "save_work", noted)
    assert found(spark, [("en", "one two three four. " * 50)] * 40)
    assert stored and max(stored) < 40 * 50


def test_phrases_never_cross_the_end_of_a_piece_or_text(spark):
    assert found(spark, [("en", "red. fox"), ("en", "red"), ("en", "fox")] * 40) == []
    assert [r[2] for r in found(spark, [("en", "the red\tfox")] * 40)] == ["the red fox"]


def test_no_rows(spark):
    assert found(spark, []) == []
