"""Windows of several sizes: every id in one place, no gaps, no padding, ids as the tokenizer gives them."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import context_tiers, tables


def texts():
    """Made-up texts: odd blanks, capitals, added tokens, missing and repeated ones, one longer than several windows."""
    rnd = random.Random(2)
    some = [" ".join("".join(rnd.choice("abcdeéß") for _ in range(rnd.randint(1, 7))) for _ in range(rnd.randint(0, 300))) for _ in range(150)]
    return some + [
        None, "", " \n\t ", "One's  OWN　words\tand\r\nΣΑΣ ΣΑΣ.", "a<|endoftext|>b <|startoftext|>", "<|ENDOFTEXT|> it's ITS'S a.'s x%%%.y z|> 'tis é.́a", "é ́e 日本語 🙂", some[0], some[0],
        "word " * 9000, "x" * 3000,
    ]


def test_every_id_has_one_place(spark):
    rows = list(enumerate(texts()))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    wanted = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    docs = spark.createDataFrame([(*r, "x", 7) for r in rows], "doc_id long, text string, context_ string, number_ int").repartition(5)
    ids = context_tiers.encoded(docs, path, 2, 4096)
    found = context_tiers.pack(tables.stored(ids, "encoded"), step_tokens=8192).collect()

    parts, windows, steps = defaultdict(list), defaultdict(list), defaultdict(int)
    for r in found:
        assert r.context_ == "x" and r.number_ == 7 and r.doc_tokens == len(wanted[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(r.ids) and len(r.ids) == 4 * r.length
        parts[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id, r.context, r.step].append((r.offset, r.length))
        steps[r.step] += r.length
    assert {i: sum((ids for _, ids in sorted(p)), []) for i, p in parts.items()} == wanted
    for i, there in parts.items():
        at = 0
        for start, ids in sorted(there):
            assert start == at
            at += len(ids)
    assert len({sequence for sequence, _, _ in windows}) == len(windows)
    for (_, context, _), there in windows.items():
        at = 0
        for offset, length in sorted(there):
            assert offset == at
            at += length
        assert at == context and context & (context - 1) == 0
    assert max(steps.values()) - min(steps.values()) <= 2 * 8192


@pytest.mark.parametrize("seed", range(30))
def test_plans_place_every_token_once(seed):
    rnd = np.random.default_rng(seed)
    contexts = (64, 32, 16)
    counts = np.zeros(65, np.int64)
    for length in rnd.integers(1, 64, rnd.integers(0, 40)):
        counts[length] += rnd.integers(1, 1000 if seed % 2 else 4)
    places = context_tiers.plan(counts, contexts)
    covered = defaultdict(int)
    for p in places:
        for number in range(p.run.first, p.run.first + p.count):
            covered[p.run.rest, number] += p.run.size
    assert covered == {(length, i): length for length in range(1, 64) for i in range(counts[length])}
    assert sum(p.count * p.context for p in places if not p.offset) == sum(counts * np.arange(65))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = context_tiers.encoded(docs, path, 2, 4096)
    assert context_tiers.pack(tables.stored(ids, "encoded")).collect() == []
