"""Phrases and their scores against a plain count over small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm import collocations


def expected(rows, least=10, top=2000):
    count, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in count.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = [n for p, n in f.items() if len(p) == 3 and n >= least and phrase in (p[:2], p[1:])]
            if len(phrase) == 2 and any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(found)


def texts():
    """Made-up texts of few words, so that phrases repeat: odd blanks, stops, capitals, missing values and repeated rows."""
    rnd = random.Random(8)
    vocabulary = ["new", "York", "city", "élan", "ÉLAN", "a", "the", "x\xa0y", "🙂", "of"]
    rows = []
    for _ in range(300):
        words = rnd.choices(vocabulary, weights=[9, 9, 5, 1, 1, 20, 20, 1, 1, 9], k=rnd.randint(0, 40))
        if rnd.random() < 0.5:
            words += ["New", "york", "City"] * rnd.randint(1, 3)
        rows.append((rnd.choice(["en", "en", "de", None, "und"]), "".join(w + rnd.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for w in words)))
    return rows + rows[:30] + [("fr", None), ("fr", ""), ("en", " .,\n "), (None, None), ("es", "solo"), ("en", "again and again " * 3000)]


@pytest.mark.parametrize("read", [1 << 24, 500])
def test_phrases_match_a_plain_count(spark, monkeypatch, read):
    monkeypatch.setattr(collocations, "READ", read)
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts()], "lang string, text string, phrase string, a int").repartition(5)
    found = sorted(map(tuple, collocations.collocations(docs).collect()))
    assert found == expected(texts())
    cut = sorted(map(tuple, collocations.collocations(docs, top=3).collect()))
    assert cut == expected(texts(), top=3)


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
