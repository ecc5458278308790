import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchmart.llm import packing


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


ODD = ["", " \n", "Don't STOP", "ΑΣ İstanbul étude ﬁ", "a b　c\x0bd", "x" * 5000, "日本語 text line", "<|endoftext|> it's 12,345!", "a,'s b.'t c'll, d”,e f-g'd --'re", "é,è. x*** y*"]


def test_word_by_word_equals_whole_text(path, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    whole, quick = Tokenizer.from_file(path), packing.WordTokenizer(path)
    for text in ODD * 2:
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        ids, before = quick.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids + [1]
        assert before.tolist() == [0, len(ids)]


def test_new_words_of_small_letters_are_tokenized_together(path):
    class Calls:
        def __init__(self, tokenizer):
            self.tokenizer, self.texts = tokenizer, []

        def encode_batch_fast(self, texts, **options):
            self.texts += texts
            return self.tokenizer.encode_batch_fast(texts, **options)

    whole, quick = Tokenizer.from_file(path), packing.WordTokenizer(path)
    single, together = Calls(quick.tokenizer), Calls(quick.letters)
    quick.tokenizer, quick.letters = single, together
    rng = random.Random(2)
    # Made-up words.
    text = " ".join("".join(rng.choices("abcdefghiklmnoprstuwzßäéñøÿ", k=rng.randrange(1, 12))) for _ in range(900)) + " E2 x-y"
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    ids, _ = quick.encode(data, np.array([0, len(data)]))
    assert ids.tolist() == whole.encode(text, add_special_tokens=False).ids + [1]
    assert sorted(single.texts) == ["e2", "x-y"] and len(together.texts) <= 9

def check(pieces, texts, path):
    """Every token lies in one piece, pieces have the right tokens, and sequences have no gaps."""
    whole = Tokenizer.from_file(path)
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    assert set(by_doc) == set(texts)
    for doc, text in texts.items():
        ids, at = whole.encode(text or "", add_special_tokens=False).ids + [1], 0
        for p in sorted(by_doc[doc], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.length > 0
            at += p.length
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start : at], dtype="<u4").tobytes())
        assert at == len(ids)
    for sequence, spans in by_sequence.items():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == packing.SEQUENCE_TOKENS or sequence == max(by_sequence)


@pytest.mark.parametrize("own_queues", [1000, 2])
def test_pieces_cover_all_tokens(documents, path, monkeypatch, own_queues):
    monkeypatch.setattr(packing, "OWN_QUEUES", own_queues)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["alpha", "beta", "gamma"]) for _ in range(rng.randrange(900))), rng.choice("aaaabcdefg")) for i in range(120)]
    rows += [(200 + i, t, None) for i, t in enumerate(ODD)] + [(300, None, "a")]
    pieces = packing.pack(documents(rows).withColumn("lot", F.lit("x")).withColumn("ids", F.lit(1)), path).collect()
    check(pieces, {r[0]: r[1] for r in rows}, path)


@pytest.mark.parametrize("own_queues", [1000, 1])
def test_sequences_hold_the_mixture(documents, path, monkeypatch, own_queues):
    monkeypatch.setattr(packing, "OWN_QUEUES", own_queues)
    rows = [(i, "word " * 400, "a" if i % 4 else "b") for i in range(200)]
    pieces = packing.pack(documents(rows), path, {"a": 1.0, "b": 1.0}, with_ids=True)
    found = pieces.collect()
    check(found, {r[0]: r[1] for r in rows}, path)
    source = {r[0]: r[2] for r in rows}
    tokens = collections.Counter()
    for p in found:
        tokens[p.sequence_id, source[p.doc_id]] += p.length
    # Source b holds a quarter of the tokens and lasts for the first half of the sequences.
    last = max(s for s, name in tokens if name == "b")
    assert all(abs(tokens[s, "b"] - 1024) <= 2 * packing.GRAIN for s in range(last))
    assert abs(last - 20050 / 1024) <= 1
    joined = {r.sequence_id: len(r.ids) for r in packing.sequences(pieces).collect()}
    assert joined == {s: 4 * sum(n for (t, _), n in tokens.items() if t == s) for s, _ in tokens}


def test_empty_table(documents, path):
    assert packing.pack(documents([]), path).count() == 0
